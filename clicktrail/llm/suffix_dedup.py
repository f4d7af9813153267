"""Removing long passages that occur more than once, by sorting suffixes.

A byte is repeated if a string of ``span`` bytes that covers it also starts
anywhere else in the corpus.  Sorting every suffix would shuffle the corpus
many times over, so most are settled before:

1. Every start belongs to a run: neighbouring starts whose strings have the
   same short gram as the one of smallest hash.  Equal strings have equal
   smallest hashes, so runs whose hash occurs once hold nothing repeated, and
   runs with equal contents are repeated as a whole.
2. What is left, runs that share their smallest hash but not all contents, is
   gathered by that hash, and its suffixes are deep-shallow sorted: a multikey
   quicksort by 8-byte characters down to a shallow depth, and blind tries for
   the groups that still agree there.  A blind trie looks only at the
   characters where its suffixes branch; those that never branch are repeated.
3. A hash with very many contents is sorted in blocks.  Strings that a block
   shares only with another block are found by a hash of the whole string.

Sorting works on arrays of all suffixes of a few megabytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.common import checkpointed, mixed, slices, tidy

#: Bytes in the grams whose smallest hash gathers runs.
GRAM = 48

#: Low bits of a hash that give way to the place of its gram; a window is far shorter than they count.
PLACE_BITS = 22

#: Bytes compared before blind tries take over.
SHALLOW = 32

#: Different contents that are sorted together.
BLOCK = 4096

#: More than the blocks of any hash, to number pairs of hash and block.
BLOCK_KEYS = 1 << 31

#: Bytes of text hashed at a time; each takes some 100 bytes of memory meanwhile.
HASHED_BYTES = 1 << 19

#: Bytes of runs sorted at a time; a block is not cut.
SORTED_BYTES = 2 << 20

#: Places in texts that may be broadcast.
BROADCAST_PLACES = 3_000_000

ODD = np.uint64(0x9E3779B97F4A7C15)


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(ODD), exponent, 1 << 64))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text ends; null is empty."""
    parts = pc.cast(pc.fill_null(texts, ""), pa.binary()).to_pylist()
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(part) for part in parts])


def smallest_grams(data: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every gram, and for each start of ``span`` bytes the place of the smallest in them (the first of equal ones)."""
    sums, length, values = {}, 1, mixed(data.astype(np.uint64) + np.uint64(1))
    while length <= GRAM:
        sums[length] = values
        values = values[:-length] * _power(length) + values[length:]
        length *= 2
    count = len(data) - GRAM + 1
    grams, reached = np.zeros(count, np.uint64), 0
    for length in sorted(sums, reverse=True):
        if GRAM & length:
            grams = grams * _power(length) + sums[length][reached:reached + count]
            reached += length
    grams = mixed(grams)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, width, window = (grams & ~low) | (np.arange(count, dtype=np.uint64) & low), 1, span - GRAM + 1
    while width * 2 <= window:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    starts = np.arange(len(data) - span + 1, dtype=np.uint64)
    least = np.minimum(least[:len(starts)], least[window - width:window - width + len(starts)])
    return grams, (starts + ((least - starts) & low)).astype(np.int64)


def _content_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its end."""
    powers = np.cumprod(np.full(len(data), ODD))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(data.astype(np.uint64) + np.uint64(77)) * powers, dtype=np.uint64)])
    back = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(data), _power(-1)))])
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def _runs(span: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", HASHED_BYTES):
                data, ends = _bytes_of(batch.column("text"))
                if len(data) < span:
                    continue
                grams, least = smallest_grams(data, span)
                begins = np.concatenate([[0], ends[:-1]])
                owner = np.repeat(np.arange(len(ends)), ends - begins)[:len(least)]
                inside = np.arange(len(least)) + span <= ends[owner]
                starts = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])]))
                counts = np.diff(np.append(starts, len(least)))
                starts, counts = starts[inside[starts]], counts[inside[starts]]
                hashes = _content_hashes(data, starts, starts + counts + span - 1)
                offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner[starts], minlength=len(ends)))]).astype(np.int32))
                columns = [grams[least[starts]].view(np.int64), hashes.view(np.int64), (starts - begins[owner[starts]]).astype(np.int32), counts.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.ListArray.from_arrays(offsets, pa.array(column)) for column in columns]],
                                                 names=["id", "least", "content", "start", "count"])
    return find


def _strings(span: int):
    """Cuts the runs at ``places`` out of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                rows: list[tuple] = []
                ids = batch.column("id").to_pylist()
                for doc, text, places in zip(ids, pc.cast(batch.column("text"), pa.binary()).to_pylist(), batch.column("places").to_pylist()):
                    rows += [(doc, place["start"], place["single"], place["split"], place["least"], place["block"],
                              text[place["start"]:place["start"] + place["count"] + span - 1]) for place in places]
                names = ["id", "start", "single", "split", "least", "block", "string"]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                    zip(*rows), [batch.schema.field("id").type, pa.int32(), pa.bool_(), pa.bool_(), pa.int64(), pa.int32(), pa.binary()])], names=names)
    return cut


def _regrouped(starts: np.ndarray, groups: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes ordered by ``keys`` within their groups, and their new groups; suffixes alone in theirs are left out."""
    order = np.lexsort((keys, groups))
    starts, groups, keys = starts[order], groups[order], keys[order]
    new = np.concatenate([[True], (groups[1:] != groups[:-1]) | (keys[1:] != keys[:-1])])
    alone = new & np.append(new[1:], True)
    return starts[~alone], np.cumsum(new)[~alone]


def repeated_starts(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``starts`` whose ``span`` bytes equal those at another start of their group, and a class number for equal ones."""
    words = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        words = words[:-width] << np.uint64(8 * width) | words[width:]
    places = np.append(np.arange(0, span - 8, 8), span - 8)
    for place in places[:SHALLOW // 8]:
        if len(starts):
            starts, groups = _regrouped(starts, groups, words[starts + place])
    found, classes, depth = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], SHALLOW // 8
    while len(starts):
        first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        number = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(starts))))
        heads = starts[first][number]
        parts, same = np.full(len(starts), len(places)), np.arange(len(starts))
        for level in range(depth, len(places)):
            differ = words[starts[same] + places[level]] != words[heads[same] + places[level]]
            parts[same[differ]] = level
            same = same[~differ]
        branch = np.minimum.reduceat(parts, first)[number]
        equal = branch == len(places)
        found.append(starts[equal])
        classes.append(starts[first][number][equal])
        starts, groups, branch = starts[~equal], number[~equal], branch[~equal]
        if len(starts):
            starts, groups = _regrouped(starts, groups, words[starts + places[branch]])
        depth += 1
    return np.concatenate(found), np.concatenate(classes)


def _sorter(span: int):
    """Repeated stretches of runs that came sorted by ``least`` and ``block``.

    Rows with ``from`` and ``to`` are stretches to remove.  Of split hashes the
    strings not found repeated, and one of each class found, follow by hash.
    """
    def sort(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        strings = table.column("string").to_pylist()
        sizes = np.array([len(string) for string in strings])
        begins = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(strings), np.uint8)
        column = {name: table.column(name).to_numpy() for name in ("start", "single", "split", "least", "block")}
        counts = sizes - span + 1
        owner = np.repeat(np.arange(len(sizes)), counts)
        starts = begins[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        _, groups = np.unique(column["least"], return_inverse=True)
        found, classes = repeated_starts(data, starts, groups[owner] * BLOCK_KEYS + column["block"][owner], span)
        repeated = np.zeros(len(data) + 1, bool)
        repeated[found] = True
        wanted = np.flatnonzero(repeated[starts] & column["single"][owner])
        rows = owner[wanted]
        places = column["start"][rows] + starts[wanted] - begins[rows]
        joined = (np.diff(rows, prepend=-1) == 0) & (np.diff(places, prepend=-2) == 1)
        first = np.flatnonzero(~joined)
        last = np.append(first[1:], len(places))[:len(first)] - 1
        split = column["split"][owner]
        heads = np.zeros(len(data) + 1, bool)
        heads[classes] = True
        asked = np.flatnonzero(split & (~repeated[starts] | heads[starts]))
        hashes = _content_hashes(data, starts[asked], starts[asked] + span) if len(asked) else np.zeros(0, np.uint64)
        places_asked = column["start"][owner[asked]] + starts[asked] - begins[owner[asked]]
        none = [None] * len(first)
        return pa.RecordBatch.from_arrays([
            table.column("id").combine_chunks().take(pa.array(np.concatenate([rows[first], owner[asked]]))),
            pa.array(np.concatenate([places[first], places_asked]).astype(np.int64)),
            pa.array(np.concatenate([places[last], places_asked]).astype(np.int64) + span),
            pa.array(none + hashes.view(np.int64).tolist(), pa.int64()),
            pa.array(none + column["least"][owner[asked]].tolist(), pa.int64()),
            pa.array(none + column["block"][owner[asked]].tolist(), pa.int32())], names=["id", "from", "to", "hash", "least", "block"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            least, block = (batch.column(name).to_numpy() for name in ("least", "block"))
            sizes = np.cumsum(pc.binary_length(batch.column("string")).to_numpy(), dtype=np.int64)
            cuts = np.flatnonzero((least[1:] != least[:-1]) | (block[1:] != block[:-1])) + 1
            begin = 0
            if parts and batch.num_rows and (parts[-1].column("least")[-1].as_py(), parts[-1].column("block")[-1].as_py()) != (least[0], block[0]):
                cuts = np.concatenate([[0], cuts])
            for cut in cuts.tolist():
                size = held + (sizes[cut - 1] if cut else 0) - (sizes[begin - 1] if begin else 0)
                if size >= SORTED_BYTES:
                    if cut > begin:
                        parts.append(batch.slice(begin, cut - begin))
                    yield sort(parts)
                    parts, held, begin = [], 0, cut
            if begin < batch.num_rows:
                parts.append(batch.slice(begin))
                held += int(sizes[-1] - (sizes[begin - 1] if begin else 0))
        if parts:
            yield sort(parts)
    return read


def _with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with ``places`` (an array per document), which is broadcast if it holds few in all."""
    total = places.agg(F.sum(F.size("places") + 4)).first()[0] or 0
    return docs.join(F.broadcast(places) if total <= BROADCAST_PLACES else places, "id", how)


def repeated_spans(docs: DataFrame, span: int = 200) -> DataFrame:
    """``id`` and ``places``: the stretches (``from``, ``to`` in bytes) of repeated bytes of a text, apart and in order.

    ``docs`` has ``id``, one row each, and ``text``; ids without repeated bytes are left out.
    """
    if span < 2 * GRAM:
        raise ValueError(f"span must be at least {2 * GRAM} bytes")
    kind = docs.schema["id"].dataType.simpleString()
    texts = docs.select("id", "text").where(F.octet_length("text") >= span)
    runs = checkpointed(texts.mapInArrow(tidy(_runs(span)), f"id {kind}, least array<long>, content array<long>, start array<int>, count array<int>"))
    seen = runs.select(F.explode("least").alias("least")).groupBy("least").agg(F.count("*").alias("n")).where("n > 1").select("least")
    seen = checkpointed(seen)
    rows = runs.select("id", F.inline(F.arrays_zip("least", "content", "start", "count")))
    few = seen.count() <= BROADCAST_PLACES // 3
    rows = checkpointed(rows.join(F.broadcast(seen) if few else seen, "least"))
    contents = checkpointed(rows.groupBy("least", "content").agg(F.count("*").alias("n"), F.min(F.struct("id", "start", "count")).alias("one")))
    whole = rows.join(contents.where("n > 1").select("least", "content"), ["least", "content"]).select(
        "id", F.col("start").cast("long").alias("from"), (F.col("start") + F.col("count") + (span - 1)).cast("long").alias("to"))
    mixed_ = contents.groupBy("least").agg(F.count("*").alias("contents")).where("contents > 1")
    blocks = F.ceil(F.col("contents") / BLOCK)
    chosen = contents.join(mixed_, "least").select("one.id", F.struct(
        "one.start", "one.count", (F.col("n") == 1).alias("single"), (blocks > 1).alias("split"), "least",
        F.pmod("content", blocks).cast("int").alias("block")).alias("place"))
    places = checkpointed(chosen.groupBy("id").agg(F.collect_list("place").alias("places")))
    strings = _with_places(texts, places, "inner").mapInArrow(
        tidy(_strings(span)), f"id {kind}, start int, single boolean, split boolean, least long, block int, string binary")
    ordered = strings.repartition("least", "block").sortWithinPartitions("least", "block")
    sorted_ = checkpointed(ordered.mapInArrow(tidy(_sorter(span)), f"id {kind}, from long, to long, hash long, least long, block int"))
    asked = sorted_.where("hash is not null")
    across = asked.groupBy("least", "hash").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high")
    found = [whole, sorted_.where("hash is null").select("id", "from", "to"),
             asked.join(across.select("least", "hash"), ["least", "hash"]).select("id", "from", "to")]
    return _joined(found[0].union(found[1]).union(found[2])).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("places"))


def _joined(stretches: DataFrame) -> DataFrame:
    """``stretches`` (``id``, ``from``, ``to``) with those of a text that overlap or adjoin made one."""
    before = Window.partitionBy("id").orderBy("from", "to")
    reached = F.max("to").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = stretches.withColumn("new", F.coalesce(F.col("from") > reached, F.lit(True)).cast("int"))
    return apart.withColumn("number", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0))).groupBy("id", "number").agg(
        F.min("from").alias("from"), F.max("to").alias("to"))


def _narrowed(text: bytes, start: int, end: int) -> tuple[int, int]:
    """``start`` and ``end`` moved inwards to where characters begin."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _keeper(whole_characters: bool):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                kept, removed = [], []
                for text, places in zip(pc.cast(pc.fill_null(batch.column("text"), ""), pa.binary()).to_pylist(), batch.column("places").to_pylist()):
                    spans = [(place["from"], place["to"]) for place in places or ()]
                    if whole_characters:
                        spans = [_narrowed(text, *own) for own in spans]
                    edges = [0, *[edge for own in spans for edge in own], len(text)]
                    kept.append(b"".join(text[start:end] for start, end in zip(edges[::2], edges[1::2])))
                    removed.append([{"from": start, "to": end} for start, end in spans])
                kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("carried"), pa.array(kept, pa.binary()), pa.array(removed, kind)],
                                                 names=["id", "carried", "kept", "removed"])
    return keep


def without_repeats(docs: DataFrame, span: int = 200, carry: list[str] | None = None, whole_characters: bool = False) -> DataFrame:
    """``id``, ``kept`` (the remaining bytes) and ``removed`` (stretches ``from`` - ``to``, apart and in order) of every text.

    Every repeated byte goes, from all places where it stands, judged on the
    texts as they came; with ``whole_characters``, characters that were only
    repeated in part stay.  A null text is empty.  Ids must not be null; rows
    that repeat an id must be copies and give one row.  The columns named in
    ``carry`` come along in the struct ``carried``.
    """
    carried = F.struct(F.lit(True).alias("_"), *(carry or []))
    docs = docs.select("id", "text", carried.alias("carried"))
    ids = docs.select("id")
    if ids.count() > ids.distinct().count():
        docs = docs.dropDuplicates(["id"])
    kinds = {field.name: field.dataType.simpleString() for field in docs.schema}
    places = checkpointed(repeated_spans(docs, span))
    return _with_places(docs, places, "left").select("id", "text", "carried", "places").mapInArrow(
        tidy(_keeper(whole_characters)), f"id {kinds['id']}, carried {kinds['carried']}, kept binary, removed array<struct<from: long, to: long>>")
