"""Joining documents whose sets of word n-grams have a high Jaccard similarity, exactly.

The hash order of all n-grams is the global order.  It is cut into fragments,
so that a document's set becomes segments that are counted apart:

1. Documents with equal sets are represented by one of them.
2. The first fragments show which n-grams occur in no other document.  One
   with too many of those can't reach the similarity with any, and is done.
   That settles nearly all documents that have no near copy.
3. Among the rest, n-grams are ranked by how few documents have them.  Linked
   documents share one of their first few n-grams; documents that share one
   are compared unless their sizes or ranks rule a link out.  All are first
   compared with one document per n-gram, and then only across the components
   that this leaves, so a large group of near copies isn't compared pair by pair.
4. To compare two documents, the overlaps of their segments are counted
   separately and summed.

Every step is exact for any data; frequency and order only decide its cost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import checkpointed, slices, small_or_shuffled, split_words, tidy, window_hashes, word_hashes
from clicktrail.llm.components import connected

#: Fragments (a power of two) in which overlaps are counted.
FRAGMENTS = 8


def sets_of(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct word n-grams, A-Z in lower case; of all words if it has fewer."""
    split, counts = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(split)
    runs, ends = window_hashes(hashes, words), np.cumsum(counts)
    found = []
    for count, end in zip(counts.tolist(), ends.tolist()):
        if count >= words:
            found.append(np.unique(runs[end - count:end - words + 1]))
        else:
            found.append(window_hashes(hashes[end - count:end], count) + np.uint64(count) if count else np.zeros(0, np.uint64))
    return found


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(value) for value in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64))


def _summaries(words: int, part: float):
    bound = np.uint64(min(int(part * 2.0 ** 64), 2 ** 64 - 1))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = sets_of(batch.column("text"), words)
                keys = np.frombuffer(b"".join(hashlib.blake2b(own.tobytes(), digest_size=16).digest() for own in sets), "<i8")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([len(own) for own in sets], pa.int64()), pa.array(keys[::2]), pa.array(keys[1::2]),
                     _lists([own[:np.searchsorted(own, bound)] for own in sets])], names=["id", "n", "key", "key2", "first"])
    return summarise


def _segments(words: int):
    bounds = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64(2 ** 64 // FRAGMENTS)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                ids, sizes, fragments, parts = [], [], [], []
                for row, own in enumerate(sets_of(batch.column("text"), words)):
                    for fragment, part in enumerate(np.split(own, np.searchsorted(own, bounds))):
                        if len(part):
                            ids.append(row)
                            sizes.append(len(own))
                            fragments.append(fragment)
                            parts.append(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(ids, pa.int32())), pa.array(sizes, pa.int64()), pa.array(fragments, pa.int32()), _lists(parts)],
                    names=["id", "n", "fragment", "grams"])
    return segment


def _reaches(shared: Column, first: Column, second: Column, percent: int) -> Column:
    """Whether sets of the sizes ``first`` and ``second`` that share ``shared`` items have the similarity."""
    return shared * (100 + percent) >= (first + second) * percent


def _compared(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that are similar: overlaps counted per fragment and summed per pair."""
    ones = segments.select(F.col("id").alias("a"), F.col("n").alias("a_n"), "fragment", F.col("grams").alias("a_grams"))
    others = segments.select(F.col("id").alias("b"), F.col("n").alias("b_n"), "fragment", F.col("grams").alias("b_grams"))
    overlap = F.size(F.array_intersect("a_grams", "b_grams"))
    return (pairs.join(ones, "a").join(others, ["b", "fragment"]).groupBy("a", "b", "a_n", "b_n")
            .agg(F.sum(overlap).alias("shared")).where(_reaches(F.col("shared"), F.col("a_n"), F.col("b_n"), percent)).select("a", "b"))


def _first_grams(segments: DataFrame, percent: int) -> DataFrame:
    """For each document its rarest n-grams, as many as it must share one of, with their ranks; those it alone has left out."""
    grams = segments.select("id", "n", F.explode("grams").alias("gram"))
    common = grams.groupBy("gram").agg(F.count("*").alias("documents")).where("documents > 1")
    ranked = grams.join(common, "gram").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("documents", "gram"))).alias("grams"))
    alone = F.col("n") - F.size("grams")
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone
    rows = ranked.select("id", "n", alone.alias("alone"), F.posexplode(F.slice("grams", 1, F.greatest(first, F.lit(0)).cast("int"))))
    return rows.select("id", "n", (F.col("alone") + F.col("pos")).alias("rank"), F.col("col.gram").alias("gram"))


def _meeting(one: DataFrame, other: DataFrame, percent: int, further: str = "true") -> DataFrame:
    """Pairs that share a first n-gram and may be similar by their sizes and the ranks of that n-gram."""
    one = one.select("gram", *[F.col(name).alias("a_" + name) for name in one.columns if name != "gram"])
    other = other.select("gram", *[F.col(name).alias("b_" + name) for name in other.columns if name != "gram"])
    most = F.least(F.col("a_n") - F.col("a_rank"), F.col("b_n") - F.col("b_rank"))
    met = (one["gram"] == other["gram"]) & (F.col("a_id") != F.col("b_id")) & _reaches(most, F.col("a_n"), F.col("b_n"), percent)
    return one.join(other, met & F.expr(further)).select(
        F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct()


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``n_shingles`` (distinct n-grams of ``words`` words) and ``component_id``.

    Documents are linked if they share ``percent`` of a hundred of the n-grams
    that either has; a component is what links connect, named by its smallest
    id.  Null, empty and wordless texts have no n-grams and are linked with
    nothing.  Ids must not be null; rows that repeat an id must be copies.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    lacking = 1 - percent / 100
    part = min(1.0, max(0.2 + 0.5 * lacking, 1.5 * lacking))  # clearly more than the share of n-grams a linked document may have alone
    sets = checkpointed(docs.mapInArrow(tidy(_summaries(words, part)), f"id {kind}, n long, key long, key2 long, first array<long>"))
    classes = sets.where("n > 0").groupBy("key", "key2").agg(F.min("id").alias("class"), F.max("n").alias("n"))
    alone = (sets.select("key", F.explode("first").alias("gram")).groupBy("gram").agg(F.min("key").alias("key"), F.max("key").alias("last"))
             .where("key = last").groupBy("key").agg(F.count("*").alias("alone")))
    enough = 100 * (F.col("n") - F.coalesce("alone", F.lit(0))) >= percent * F.col("n")
    left = checkpointed(classes.join(alone, "key", "left").where(enough).select(F.col("class").alias("id")))
    chosen = docs.join(small_or_shuffled(left), "id").select("id", "text")
    segments = chosen.mapInArrow(tidy(_segments(words)), f"id {kind}, n long, fragment int, grams array<long>")
    if sets.count() > sets.select("id").distinct().count():
        segments = segments.dropDuplicates(["id", "fragment"])
    segments = checkpointed(segments)
    grams = checkpointed(_first_grams(segments, percent))
    centre = grams.groupBy("gram").agg(F.min(F.struct("rank", "id", "n")).alias("centre")).select("gram", "centre.*")
    links = checkpointed(_compared(_meeting(centre, grams, percent), segments, percent))
    reached = connected(links)
    placed = grams.join(reached, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_ = placed.groupBy("gram").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("gram")
    placed = checkpointed(placed.join(open_, "gram"))
    across = _meeting(placed, placed, percent, "a_id < b_id and a_component <> b_component")
    reached = connected(links.union(_compared(across, segments, percent)))
    named = classes.join(reached, classes["class"] == reached["id"], "left").select(
        "key", "key2", F.coalesce("component", "class").alias("component"))
    result = sets.select("id", "n", "key", "key2").join(named, ["key", "key2"], "left")
    return result.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
