"""Mixing overlapping sources to target weights.

A document may belong to several sources, and each source has a quota of words.
Documents are counted by their pattern of sources, which leaves a small flow
problem: patterns supply words, sources take them up to their quotas, and
reading a pattern a second time costs more than a first time.  Its minimum-cost
flow says how often every pattern is read; seeded documents fill the last,
partial reading.

Only the totals per pattern reach the driver.  Documents are laid out on a
line per pattern in a seeded order by running sums over small buckets, so that
a source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.common import checkpointed, set_aside

#: Documents in a bucket of the seeded order, on average.
BUCKET = 5_000

#: Mean document sizes to either side of the end of a partial reading within which documents are chosen to fit.
FITTED = 32


def capped_shares(sizes: list[float], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """``total`` shared by ``weights``, no share above ``most`` times its size; excess goes to the others by weight."""
    shares, open_, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        for i in full or open_:
            shares[i] = most * sizes[i] if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(shares[i] for i in full)
        open_ -= full
    return shares


def cheapest_flow(supply: dict[tuple, int], quotas: dict, readings: int = 2) -> dict[tuple, dict]:
    """Words that each pattern of sources sends to each of its sources.

    ``supply`` maps patterns to the words of one reading, of which there may be
    ``readings``, each dearer than the one before.  The cost depends only on
    the reading, so filling quotas with first readings as far as rerouting
    allows, then with second ones, and so on, gives the minimum cost.
    """
    flow = {pattern: dict.fromkeys(pattern, 0) for pattern in supply}
    room, takers = dict(quotas), {source: [p for p in supply if source in p] for source in quotas}
    for _ in range(readings):
        left = dict(supply)
        for start in supply:
            while left[start]:
                came: dict[tuple[str, object], object] = {("p", start): None}
                queue, end = deque([start]), None
                while queue and end is None:
                    pattern = queue.popleft()
                    for source in pattern:
                        if ("s", source) in came:
                            continue
                        came["s", source] = pattern
                        if room[source]:
                            end = source
                            break
                        for other in takers[source]:
                            if flow[other][source] and ("p", other) not in came:
                                came["p", other] = source
                                queue.append(other)
                if end is None:
                    break
                path, source = [], end
                while source is not None:
                    pattern = came["s", source]
                    path.append((pattern, source, came["p", pattern]))
                    source = came["p", pattern]
                most = min([left[start], room[end], *(flow[p][back] for p, _, back in path if back is not None)])
                for pattern, source, back in path:
                    flow[pattern][source] += most
                    if back is not None:
                        flow[pattern][back] -= most
                left[start] -= most
                room[end] -= most
    return flow


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents, in order, that still fit before the end of the partial reading."""
    rows = rows.sort_values(["begins", "order", "id"], kind="stable")
    left, extra = rows["part"].iloc[0] - rows["begins"].iloc[0], []
    for size in rows["size"]:
        extra.append(size <= left)
        left -= size * extra[-1]
    return rows.assign(extra=extra)


def mixed(docs: DataFrame, quotas: dict, readings: int = 2, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, and for which source.

    ``docs`` has ``id``, ``size`` (words, null for none) and ``sources`` (an
    array; its null items count as a source named ``None``); ``quotas`` maps
    sources to words.  Documents of no source in ``quotas`` are not taken.
    ``taken`` is ``size`` times ``readings``, none for an empty document; ``taken_for`` names the
    source (of several, each has its stretch of the seeded order).  The same seed gives the same
    mix.  Other columns are kept, unless they are named like one of these results.
    """
    docs, kept = set_aside(docs, ["id", "size", "sources"], ["taken", "readings", "taken_for"])
    wanted = F.array_sort(F.array_distinct(F.transform("sources", lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("")))))
    rows = checkpointed(docs.withColumn("size", F.coalesce(F.col("size").cast("long"), F.lit(0)))
                        .withColumn("pattern", F.coalesce(F.to_json(wanted), F.lit("[]")))
                        .withColumn("order", F.xxhash64("id", F.lit(seed))))
    names = {"=" + source if source is not None else "": source for source in quotas}
    totals = {row["pattern"]: row for row in rows.groupBy("pattern").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows"), F.first(wanted).alias("sources")).collect()}
    member = {key: tuple(s for s in row["sources"] or () if s in names) for key, row in sorted(totals.items())}
    supply: dict[tuple, int] = {}
    for key, sources in member.items():
        supply[sources] = supply.get(sources, 0) + totals[key]["size"]
    flow = cheapest_flow(supply, {name: round(quotas[source]) for name, source in names.items()}, readings)
    plan = []
    for key, sources in member.items():
        size, whole = totals[key]["size"], supply[sources]
        sent = {s: v * size // whole for s, v in flow[sources].items()} if whole else {}
        full, part = divmod(sum(sent.values()), size) if size else (0, 0)
        shares, reached = [], 0
        for source, words in sorted(sent.items()):
            reached += words
            shares.append((names[source], reached))
        plan.append((key, full, part, 1 + totals[key]["rows"] // BUCKET, FITTED * (1 + size // totals[key]["rows"]), shares))
    readings_of = rows.sparkSession.createDataFrame(
        plan, "pattern string, full long, part long, buckets long, near long, shares array<struct<source: string, upto: long>>")
    laid = _laid_out(rows.join(F.broadcast(readings_of), "pattern")).withColumn("long", F.lit(None).cast("boolean"))
    laid = _long_ones_settled(checkpointed(laid))
    edge = F.col("long").isNull() & (F.col("size") > 0) & (F.col("part") > 0) & (F.abs(F.col("begins") - F.col("part")) <= F.col("near"))
    schema = laid.schema.add("extra", "boolean")
    fitted = laid.where(edge).groupBy("pattern").applyInPandas(_fit, schema)
    result = laid.where(~edge).withColumn("extra", F.coalesce("long", F.col("begins") < F.col("part"))).unionByName(fitted)
    readings_taken = F.when(F.col("size") > 0, F.col("full") + F.col("extra").cast("long")).otherwise(F.lit(0))
    taken = F.col("size") * readings_taken
    if any(len(shares) > 1 for *_, shares in plan):
        result = _laid_out(checkpointed(result.drop("begins", "bucket")), taken)
    stretch = F.coalesce(F.get(F.filter("shares", lambda share: (share["upto"] > F.col("begins")) | (F.size("shares") == 1)), F.lit(0)), F.try_element_at("shares", F.lit(-1)))
    return result.withColumns({"taken": taken, "readings": readings_taken.cast("int"), "taken_for": F.when(taken > 0, stretch["source"])}).select(
        *kept, "taken", "readings", "taken_for")


def _long_ones_settled(laid: DataFrame) -> DataFrame:
    """``laid`` with no long document across the end of a partial reading.

    Such a document leaves the line, as do those after it that are too long for
    the words it leaves open, and the documents behind it move up.  If those
    have too few words, it is read (``long`` is true) and the partial reading
    ends so much earlier.  What is open at least halves on average each time.
    """
    length = F.col("near") / 2
    across = (F.col("begins") < F.col("part")) & (F.col("begins") + F.col("size") > F.col("part")) & (F.col("size") > length)
    while True:
        found = laid.where(F.col("long").isNull() & across).select("pattern", "begins", "size", "part", "near").collect()
        if not found:
            return laid
        ends = laid.sparkSession.createDataFrame(
            [(row["pattern"], row["begins"], row["size"], max(row["part"] - row["begins"], row["near"] // 2)) for row in found],
            "pattern string, at long, across long, most long")
        after = laid.join(F.broadcast(ends), "pattern", "left")
        behind = F.col("long").isNull() & (F.col("begins") >= F.col("at"))
        words = {row["pattern"]: row["words"] for row in after.where(behind & (F.col("size") <= F.col("most"))).groupBy("pattern").agg(
            F.sum("size").alias("words")).collect()}
        read = [row["pattern"] for row in found if words.get(row["pattern"], 0) < row["part"] - row["begins"] and row["size"] <= row["part"]]
        taken = F.col("pattern").isin(read)
        itself = (F.col("begins") == F.col("at")) & (F.col("size") == F.col("across"))
        settled = F.when(behind & taken & itself, True).when(behind & ~taken & (F.col("size") > F.col("most")), False)
        after = after.withColumn("long", F.coalesce("long", settled)).withColumn("part", F.col("part") - F.when(taken, F.col("across")).otherwise(0))
        laid = checkpointed(_laid_out(after.drop("begins", "bucket", "at", "across", "most"), F.when(F.col("long").isNull(), F.col("size")).otherwise(0)))


def _laid_out(rows: DataFrame, size: Column | None = None) -> DataFrame:
    """``rows`` with ``begins``: the words before each document in the seeded order of its pattern, each counted as ``size``."""
    size = F.col("size") if size is None else size
    rows = rows.withColumn("bucket", F.pmod(F.shiftrightunsigned("order", 8), F.col("buckets")))
    sums = rows.groupBy("pattern", "bucket").agg(F.sum(size).alias("words"))
    before = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("pattern", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("pattern", "bucket").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1)
    running: Column = F.coalesce(F.sum(size).over(inside), F.lit(0))
    return rows.withColumn("begins", running).join(starts, ["pattern", "bucket"]).withColumn("begins", F.col("begins") + F.col("start")).drop("start")
