"""Mining hard negatives: for each anchor and each of its positives, other-label rows that score almost as high.

Scores are integer inner products of quantised vectors.  The anchors are a
stated set of rows, compared with all rows in blocks:

1. Blocks of anchors go to every task, which finds the best rows of the same
   label among its own.  Their union gives each anchor its positives.
2. A positive opens a window of scores, from its own down to a share of it.
   With the windows known, a task needs to pass on only the first few rows of
   other labels in each.
3. What the tasks found is shuffled by anchor and sorted within partitions by
   descending score and id.  An iterator reads each partition once: a positive
   opens its window, and the negatives that follow are given to all open ones,
   so no anchor's rows lie in memory together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.common import checkpointed

#: Anchors that are sent to the tasks at a time, which bounds what is broadcast.
ANCHORS = 16_384

#: Rows that a task compares with the anchors at a time, and anchors in a tile of scores.
ROWS, TILE = 16_384, 128

FOUND = "anchor_id long, id long, score long, negative boolean"

MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def complete(vector: Column) -> Column:
    """Whether ``vector`` and all of its components are there and finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def quantised(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """One row of whole numbers, ``floor(256 * x)``, per vector; short ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(256 * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    rows = np.zeros((len(vectors), max(width, int(sizes.max(initial=0)))))
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows[np.repeat(np.arange(len(vectors)), sizes), place] = values
    return rows


def _best(ranks: np.ndarray, wanted: np.ndarray, most: int) -> np.ndarray:
    """Which entries are among the ``most`` highest ``wanted`` ones of their row of ``ranks`` (all different)."""
    held = np.where(wanted, ranks, np.iinfo(np.int64).min)
    if most < held.shape[1]:
        wanted = wanted & (held >= np.partition(held, -most, axis=1)[:, -most:].min(axis=1)[:, None])
    return wanted


def _in_blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in blocks, each ordered by id and without repeated ids."""
    def block(parts: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(parts).combine_chunks()
        return table.take(pa.array(np.unique(table["id"].to_numpy(), return_index=True)[1]))

    held, count = [], 0
    for batch in rows:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            if count + part.num_rows > ROWS:
                yield block(held)
                held, count = [], 0
            held.append(part)
            count += part.num_rows
    if count:
        yield block(held)


def _searched(rows: DataFrame, anchors: DataFrame, chosen: Callable, negative: bool) -> DataFrame:
    """What ``chosen`` picks from the scores of all ``rows`` for each of the ``anchors``, which are sent block by block."""
    context = rows.sparkSession.sparkContext
    blocks = anchors.count() // ANCHORS + 1
    anchors = checkpointed(anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))))

    def search(block: int) -> DataFrame:
        sent = context.broadcast(anchors.where(F.col("block") == block).drop("block").toArrow())

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked = sent.value.combine_chunks()
            if not asked.num_rows:
                return
            vectors = quantised(asked["vector"].combine_chunks())
            for own in _in_blocks(batches):
                matrix = quantised(own["vector"].combine_chunks(), vectors.shape[1])
                ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
                for start in range(0, asked.num_rows, TILE):
                    tile = asked.slice(start, TILE)
                    scores = (vectors[start:start + TILE] @ matrix.T[:vectors.shape[1]]).astype(np.int64)
                    ranks = scores * len(ids) - np.arange(len(ids))  # equal scores: smaller id first
                    anchor, row = np.nonzero(chosen(tile, scores, ranks, ids, labels))
                    yield pa.RecordBatch.from_arrays(
                        [tile["id"].combine_chunks().take(pa.array(anchor)), pa.array(ids[row]), pa.array(scores[anchor, row]),
                         pa.array(np.full(len(row), negative))], names=["anchor_id", "id", "score", "negative"])
        return rows.mapInArrow(compare, FOUND)
    return reduce(DataFrame.union, [search(block) for block in range(blocks)])


def _read_in_order(negatives: int, percent: int):
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, last, windows = None, None, []
        for batch in batches:
            found = []
            for own, id_, score, negative in zip(*[column.to_pylist() for column in batch.columns]):
                if own != anchor:
                    anchor, last, windows = own, None, []
                if not negative:
                    windows.append([id_, score, 0])
                elif id_ != last:
                    last = id_
                    for window in windows:
                        if window[2] < negatives and percent * window[1] <= 100 * score:
                            window[2] += 1
                            found.append((anchor, window[0], window[2], id_, window[1], score))
            columns = list(zip(*found)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, pa.int32() if place == 2 else pa.int64()) for place, values in enumerate(columns)],
                names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])
    return mine


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """The hardest negatives of the rows that ``anchors`` selects, among all ``rows`` (``id``, ``label``, ``vector``).

    An anchor's positives are the ``positives`` best other rows of its label.
    For each, the result has the first ``negatives`` rows of another label
    whose score lies between the positive's and ``percent`` of a hundred of it.
    Higher scores come first, then smaller ids.

    Rows without id, label or a complete vector take no part; rows that repeat
    an id must be copies and count once.  Short vectors end in zeros.  Scores
    are exact up to 2^53.  An anchor without positives, or with none followed
    by such a negative, has no rows, and an empty table gives an empty one.
    """
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector"), F.coalesce(anchors, F.lit(False)).alias("asked"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & complete(F.col("vector")))
    asked = checkpointed(rows.where("asked").drop("asked").dropDuplicates(["id"]))
    rows = rows.drop("asked")

    def same_label(tile: pa.Table, scores, ranks, ids, labels) -> np.ndarray:
        others = ids != tile["id"].to_numpy()[:, None]
        return _best(ranks, others & (labels == tile["label"].to_numpy()[:, None]), positives)

    def in_windows(tile: pa.Table, scores, ranks, ids, labels) -> np.ndarray:
        differ = labels != tile["label"].to_numpy()[:, None]
        opened = tile["windows"].to_pylist()
        found = np.zeros(scores.shape, bool)
        for place in range(positives):
            have = np.array([place < len(own) for own in opened])
            top = np.array([own[place] if place < len(own) else 0 for own in opened])[:, None]
            found |= _best(ranks, have[:, None] & differ & (scores <= top) & (percent * top <= 100 * scores), negatives)
        return found

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = _searched(rows, asked, same_label, False).withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= positives)
    near = near.groupBy("anchor_id").agg(F.array_sort(F.collect_set(F.struct("place", "id", "score"))).alias("best"))
    near = checkpointed(near)
    windows = near.select(F.col("anchor_id").alias("id"), F.col("best.score").alias("windows"))
    found = _searched(rows, asked.join(windows, "id"), in_windows, True)
    opening = near.select("anchor_id", F.explode("best").alias("own")).select(
        "anchor_id", "own.id", "own.score", F.lit(False).alias("negative"))
    ordered = opening.union(found).repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return ordered.mapInArrow(_read_in_order(negatives, percent), MINED)
