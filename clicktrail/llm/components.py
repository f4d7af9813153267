"""Connected components of a graph given by its edges, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import checkpointed


def connected(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected with, for all ids in ``edges`` (``a``, ``b``).

    In each round every id points to its smallest neighbour, pointers are
    followed a few steps, and edges move to where their ends point.  Ids never
    lie in memory together; an id with very many edges is summed up per task.
    """
    edges = checkpointed(edges.where("a <> b").select("a", "b").distinct())
    found = checkpointed(edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct().withColumn("component", F.col("id")))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        points = both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to"))
        for _ in range(2):
            points = checkpointed(points)
            further = points.select(F.col("a").alias("to"), F.col("to").alias("next"))
            points = points.join(further, "to").select("a", F.col("next").alias("to"))
        points = checkpointed(points)
        found = checkpointed(found.join(points, found["component"] == points["a"], "left").select(
            "id", F.coalesce("to", "component").alias("component")))
        ends = points.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        edges = checkpointed(edges.join(points, "a").join(ends, "b").where("to <> b_to").select(
            F.col("to").alias("a"), F.col("b_to").alias("b")).distinct())
    return found
