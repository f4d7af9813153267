"""Mining phrases whose words occur together far more often than apart.

A phrase can be frequent only if its parts are, so candidates grow by a word at
a time: pairs of neighbouring frequent words, then pairs of overlapping
frequent phrases.  The texts themselves say which pairs occur.  A pair is
first counted under a short code of its two parts; parts that share a code add
up, so no frequent phrase is missed.

The candidates are then counted exactly.  They are built into double-array
tries of bounded size, which are sent to the tasks one at a time.  There all
positions of a text walk the trie at once, and the counts of all tasks are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm import word_trie
from clicktrail.llm.common import checkpointed, mixed, slices, word_hashes

#: Bytes that separate words, and those that also end a phrase.
BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"

#: Phrases in one trie, which bounds what is broadcast.
TRIE_PHRASES = 2_000_000

#: Bits of the map of frequent parts, 16 MB whatever the size of the corpus.
MAP_BITS = 27

#: Codes that a task collects before it passes on their counts.
HELD = 2_000_000

#: Counts that are summed together.
CHUNK = 1 << 16

SLICE = 4 << 20

UNKNOWN = "und"


def tokens(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``batch`` (``text``, ``lang``), A-Z in lower case: words, their texts' rows, keys, and which the next one follows in a phrase.

    The key of a word is a hash of it and its language.  A text takes about 20 times its size in memory.
    """
    texts = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    kinds = np.zeros(256, np.uint8)
    kinds[list(BLANKS)], kinds[list(BREAKS)] = 1, 2
    data = texts.buffers()[2]
    bytes_ = np.frombuffer(data, np.uint8)[:offsets[-1]] if data else np.zeros(0, np.uint8)
    kind = kinds[bytes_]
    inside = np.concatenate([[False], kind == 0, [False]])
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > offsets[0]) & (offsets[1:-1] < offsets[-1])]
    begins[edges], ends[edges - 1] = inside[1:-1][edges], inside[1:-1][edges - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    begins, ends = begins[begins >= offsets[0]], ends[ends > offsets[0]]
    if not len(begins):
        return pa.array([], pa.string()), begins, np.zeros(0, np.uint64), np.zeros(0, bool)
    cuts = np.stack([begins, ends], axis=1).ravel().astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts), data]).take(pa.array(np.arange(0, len(cuts) - 1, 2)))
    rows = np.searchsorted(offsets[1:], begins, side="right")
    pieces = np.searchsorted(np.sort(np.concatenate([np.flatnonzero(kind == 2), offsets[1:]])), begins, side="right")
    langs = pd.util.hash_array(pc.fill_null(batch.column("lang"), UNKNOWN).to_numpy(zero_copy_only=False), categorize=False)
    keys = mixed(word_hashes(words) + mixed(langs)[rows]) | np.uint64(1)
    return words, rows, keys, np.append(pieces[1:] == pieces[:-1], False)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text", SLICE):
            words, rows, keys, _ = tokens(batch)
            _, first, times = np.unique(keys, return_index=True, return_counts=True)
            langs = pc.fill_null(batch.column("lang"), UNKNOWN)
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(rows[first])), words.take(pa.array(first)), pa.array(keys[first].view(np.int64)),
                                              pa.array(times)], names=["lang", "word", "key", "n"])
            total = np.bincount(rows, minlength=len(langs))
            yield pa.RecordBatch.from_arrays([langs, pa.nulls(len(langs), pa.string()), pa.array(np.zeros(len(langs), np.int64)),
                                              pa.array(total)], names=["lang", "word", "key", "n"])


def _short(keys: np.ndarray) -> np.ndarray:
    return mixed(keys) >> np.uint64(32)


def _with_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("short", pa.array(_short(batch.column("key").to_numpy().view(np.uint64)).astype(np.int64)))


def _pairs(known: list):
    """Counts of the codes of two neighbouring parts; ``known`` maps the frequent words and, for longer phrases, the frequent pairs."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def counted() -> pa.RecordBatch:
            codes, times = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(times)], names=["key", "n"])

        for whole in batches:
            for batch in slices(whole, "text", SLICE):
                _, _, keys, joined = tokens(batch)
                for frequent in known:
                    short = _short(keys)
                    place = short >> np.uint64(32 - MAP_BITS)
                    bits = frequent.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0
                    both = joined[:-1] & bits[:-1] & bits[1:]
                    keys = (short[:-1] << np.uint64(32)) | short[1:]
                    joined = np.append(both[:-1] & both[1:], False)[:len(keys)]
                held.append(keys[both])
                count += len(held[-1])
                if count >= HELD:
                    yield counted()
                    held, count = [], 0
        yield counted()
    return collect


def _map_of(parts: DataFrame):
    """A map of fixed size with a bit set for each short code in ``parts``, sent to the tasks."""
    place = F.shiftright("short", 32 - MAP_BITS)
    cells = parts.select(F.shiftright(place, 6).alias("cell"), F.expr(f"shiftleft(1L, int(shiftright(short, {32 - MAP_BITS}) & 63))").alias("bit"))
    found = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    bits[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return parts.sparkSession.sparkContext.broadcast(bits)


def _joined(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """``pairs`` (``key``) with the ``parts`` that their codes may stand for, as ``one`` and ``other``."""
    own = F.struct(*parts.columns)
    one = parts.select(F.col("short").alias("left"), own.alias("one"))
    other = parts.select(F.col("short").alias("right"), own.alias("other"))
    coded = pairs.select("key", F.shiftrightunsigned("key", 32).alias("left"), F.col("key").bitwiseAND(F.lit(0xFFFFFFFF)).alias("right"))
    return coded.join(one, "left").join(other, "right").where("one.lang = other.lang")


def _counts(texts: DataFrame, candidates: DataFrame, most: int) -> DataFrame:
    """Exact occurrences ``a`` of each candidate (``id``, ``words``), from one trie after the other."""
    context = texts.sparkSession.sparkContext
    tries = candidates.count() // TRIE_PHRASES + 1

    def counted(number: int) -> DataFrame:
        own = candidates.where(F.pmod(F.xxhash64("id"), F.lit(tries)) == number).select("id", *[
            F.coalesce(F.get("words", F.lit(place)), F.lit(0)).alias(f"word{place}") for place in range(most)]).toArrow()
        ids = own["id"].to_numpy()
        phrases = np.stack([own[f"word{place}"].to_numpy().view(np.uint64) for place in range(most)], axis=1)
        sent = context.broadcast((ids, tuple(word_trie.build(phrases)) if len(ids) else ()))

        def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, arrays = sent.value
            total, trie = np.zeros(len(ids), np.int64), word_trie.Trie(*arrays) if arrays else None
            for whole in batches:
                for batch in slices(whole, "text", SLICE):
                    _, _, keys, joined = tokens(batch)
                    if len(keys) and len(ids):
                        total += word_trie.count(trie, keys, joined, most)
            starts = range(0, len(ids), CHUNK)
            yield pa.RecordBatch.from_arrays(
                [pa.array(starts, pa.int64()), pa.array([total[start:start + CHUNK].tobytes() for start in starts], pa.binary())], names=["start", "counts"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, start, total = sent.value[0], None, None
            for batch in batches:
                for own, counts in zip(batch.column("start").to_pylist(), batch.column("counts")):
                    if own != start:
                        if start is not None:
                            yield summed(ids, start, total)
                        start, total = own, 0
                    total = total + np.frombuffer(counts.as_buffer(), np.int64)
            if start is not None:
                yield summed(ids, start, total)

        def summed(ids: np.ndarray, start: int, total: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids[start:start + len(total)]), pa.array(total)], names=["id", "a"])

        parts = texts.mapInArrow(walk, "start long, counts binary")
        return parts.repartition("start").sortWithinPartitions("start").mapInArrow(add, "id long, a long")
    return reduce(DataFrame.union, [counted(number) for number in range(tries)])


def collocations(docs: DataFrame, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The best phrases of two or three words per language of ``docs`` (``text``, ``lang``; null: ``und``).

    A phrase occurs ``a`` times, at least ``least``, within a piece between
    punctuation or line ends.  It is cut in two where its parts, ``l`` and
    ``r`` times, explain it best: ``score`` is the lowest of
    ``floor(1000000 * a * a / (l * r))``.  Phrases that a longer one contains
    in ``share`` of a hundred of their occurrences are left out.  ``rank``
    goes by score, ``a`` and the phrase's bytes; ``n`` counts all words of the
    language.  Null and empty texts have no words; repeated rows count again;
    other columns are ignored.
    """
    texts = docs.select("text", "lang")
    words = texts.mapInArrow(_count_words, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
    words = checkpointed(words.where((F.col("n") >= least) | F.col("word").isNull()))
    totals = words.where("word is null").select("lang", F.col("n").alias("total"))

    def frequent(codes: DataFrame) -> DataFrame:
        return checkpointed(codes.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least))

    single = checkpointed(words.where("word is not null").mapInArrow(_with_short, "lang string, word string, key long, n long, short long"))
    known = [_map_of(single)]
    pairs = _joined(frequent(texts.mapInArrow(_pairs(known), "key long, n long")), single)
    pairs = pairs.select(F.col("key"), F.col("one.lang").alias("lang"), F.array("one.key", "other.key").alias("words"),
                         F.concat_ws(" ", "one.word", "other.word").alias("phrase"), F.col("one.n").alias("first"), F.col("other.n").alias("last"))
    coded = "key long, lang string, words array<long>, phrase string, first long, last long"
    pairs = pairs.mapInArrow(_with_short, f"{coded}, short long").withColumn("id", F.monotonically_increasing_id() * 2)
    pairs = checkpointed(pairs)
    known.append(_map_of(pairs))
    triples = _joined(frequent(texts.mapInArrow(_pairs(known), "key long, n long")), pairs).where("one.words[1] = other.words[0]")
    triples = checkpointed(triples.select(
        (F.monotonically_increasing_id() * 2 + 1).alias("id"), F.col("one.lang").alias("lang"), F.concat("one.words", F.slice("other.words", 2, 1)).alias("words"),
        F.concat_ws(" ", "one.phrase", F.substring_index("other.phrase", " ", -1)).alias("phrase"),
        F.col("one.first").alias("first"), F.col("other.last").alias("last"), F.col("one.id").alias("head"), F.col("other.id").alias("tail")))
    counts = checkpointed(_counts(texts, pairs.select("id", "words").union(triples.select("id", "words")), 3).where(F.col("a") >= least))

    twos, threes = pairs.join(counts, "id"), triples.join(counts, "id")
    parts = twos.select("id", F.col("a").alias("part"))
    threes = checkpointed(threes.join(parts.withColumnsRenamed({"id": "head", "part": "head_a"}), "head")
                          .join(parts.withColumnsRenamed({"id": "tail", "part": "tail_a"}), "tail"))
    longer = threes.select(F.explode(F.array("head", "tail")).alias("id"), "a").groupBy("id").agg(F.max("a").alias("longer"))
    twos = twos.join(longer, "id", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))

    def cut(place: int, left: str, right: str):
        # Exact beyond 64 bits: counts of up to 15 digits.
        score = F.expr(f"(1000000BD * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast({left} as decimal(15, 0)) * cast({right} as decimal(15, 0)))")
        return F.struct(score.cast("long").alias("score"), F.lit(place).alias("place"), F.col(left).alias("l"), F.col(right).alias("r"))

    found = twos.select("lang", "phrase", "a", cut(1, "first", "last").alias("cut")).union(
        threes.select("lang", "phrase", "a", F.least(cut(1, "first", "tail_a"), cut(2, "head_a", "last")).alias("cut")))
    found = found.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", "part"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
