"""Packing tokenised documents into training sequences, in their order.

The tokens of a task's documents form one stream.  Dynamic programming chooses
where to cut it into windows of at most ``length`` tokens: a window costs the
padding it needs, and a cut costs a penalty unless it falls between documents
(a smaller one at a sentence end than inside a sentence).  With costs summed
up to each possible cut, the best previous cut is a minimum over a sliding
range, which a monotone queue yields in constant time.

Nothing is shuffled: every task packs the documents of its own partition.
"""

from __future__ import annotations

import json
import re
import string
import sys
import types
import zlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import slices, tidy

#: Token ends a document; its id in the vocabulary.
END_ID = 1

#: Penalties in tokens of padding.
SENTENCE_CUT, INNER_CUT = 4, 48

#: Tokens gathered before cuts are chosen; the last, open window is carried over.
HORIZON = 1 << 20

#: Words whose tokens a worker remembers.
KNOWN_WORDS = 600_000

SCHEMA = ("doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, padding long")


def worker_memo(name: str) -> dict:
    """A dictionary that lives as long as the Python worker, so that later tasks find what earlier ones kept."""
    home = sys.modules.setdefault("clicktrail_worker_memo", types.ModuleType("clicktrail_worker_memo"))
    return home.__dict__.setdefault(name, {})


class WordTokens(dict):
    """Token ids of words, as little-endian 32-bit integers, computed when first asked for.

    Words between white space are tokenised alone, which gives the ids of the
    whole text as long as the tokenizer splits at white space and drops it.  If
    it also splits letters from punctuation, or ignores case, a word with a
    final comma or a capital shares the entry of the plain word.
    """

    #: Characters on which Python's idea of white space and the tokenizer's differ.
    UNSURE = re.compile("[\x1c-\x1f]")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = self.encode("a b") == self.encode("a") + self.encode(" \n b")
        self.punctuation_apart = self.encode("ab,") == self.encode("ab") + self.encode(",")
        self.ignores_case = all(self.encode(c) == self.encode(c.lower()) for c in ("A", "AB", "Ab", "aBc", string.ascii_uppercase))

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if self.punctuation_apart and word[-1] in ".," and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif self.ignores_case and word.isascii() and word.isalpha() and word != (lower := word.lower()):
            ids = self[lower]
        else:
            ids = self.encode(word)
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if not self.by_word or self.UNSURE.search(text):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))


def sentence_ends(definition: str) -> np.ndarray:
    """For each token id, whether it closes a sentence (only stops, exclamation and question marks)."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    ends = np.zeros(max(vocabulary.values(), default=0) + 1024, bool)
    ends[[i for token, i in vocabulary.items() if re.fullmatch(r"[.!?]+(</w>)?", token)]] = True
    return ends


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int, exact: frozenset[int] = frozenset()) -> list[int]:
    """The cheapest ascending cuts through ``places``, from the first to the last.

    Windows between cuts hold at most ``length`` tokens, which the gaps of
    ``places`` must allow.  A window costs what it lacks of ``length``, or
    nothing if its size is in ``exact``; each cut costs its penalty.  Of equal
    choices the earliest cut wins.
    """
    at, extra = places.tolist(), penalties.tolist()
    cost, before, index = [0.0] * len(at), [0] * len(at), {place: i for i, place in enumerate(at)}
    queue: deque[tuple[float, int]] = deque([(at[0], 0)])
    for i in range(1, len(at)):
        here = at[i]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        least, back = queue[0][0] + length - here, queue[0][1]
        for size in exact:
            j = index.get(here - size)
            if j is not None and cost[j] < least:
                least, back = cost[j], j
        cost[i], before[i] = least + extra[i], back
        key = cost[i] + here
        while queue and queue[-1][0] > key:
            queue.pop()
        queue.append((key, i))
    cuts, i = [at[-1]], len(at) - 1
    while i:
        i = before[i]
        cuts.append(at[i])
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, closes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, and what a cut there costs.

    Document and sentence ends; and where these lie over a quarter of
    ``length`` apart, places inside the sentence at that distance.
    """
    penalty = np.full(len(ids) + 1, -1, np.int32)
    penalty[1:][closes[np.minimum(ids, len(closes) - 1)]] = SENTENCE_CUT
    penalty[0], penalty[doc_ends] = 0, 0
    penalty[-1] = max(penalty[-1], 0)
    natural = np.flatnonzero(penalty >= 0)
    step = max(1, length // 4)
    gaps = np.diff(natural)
    for i in np.flatnonzero(gaps > step):
        penalty[natural[i] + step:natural[i + 1]:step] = INNER_CUT
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def _packer(definition, length: int, exact: frozenset[int]):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = worker_memo("tokens")
        if memo.get("definition") != definition.value:
            memo.update(definition=definition.value, words=WordTokens(definition.value))
        words, closes = memo["words"], sentence_ends(definition.value)
        base, sequence = TaskContext.get().partitionId() << 33, 0
        waiting: list[tuple[object, int, int, np.ndarray]] = []  # document, its tokens, start of the rest, the rest
        held = 0

        def flush(last: bool) -> pa.RecordBatch | None:
            nonlocal waiting, held, sequence
            if not waiting:
                return None
            ids = np.concatenate([rest for *_, rest in waiting])
            ends = np.cumsum([len(rest) for *_, rest in waiting])
            cuts = choose_cuts(*possible_cuts(ids, ends, closes, length), length, exact)
            if not last and len(cuts) > 2:
                cuts = cuts[:-1]
            rows, k, begin = [], 0, 0
            for start, end in zip(cuts, cuts[1:]):
                place = start
                while place < end:
                    doc, total, first, _ = waiting[k]
                    stop = min(end, int(ends[k]))
                    rows.append((doc, first + place - begin, stop - place, zlib.crc32(ids[place:stop].tobytes()), total,
                                 base + sequence, place - start,
                                 0 if (size := end - start) & (size - 1) == 0 else length - size))
                    if stop == ends[k]:
                        k, begin = k + 1, stop
                    place = stop
                sequence += 1
            rest = waiting[k:]
            if rest:
                doc, total, first, tokens = rest[0]
                done = cuts[-1] - begin
                rest[0] = (doc, total, first + done, tokens[done:])
            waiting, held = rest, sum(len(tokens) for *_, tokens in rest)
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "padding"]
            return pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))

        for whole in batches:
            for batch in slices(whole, "text"):
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    ids = np.frombuffer(words.of(text or "") + END_ID.to_bytes(4, "little"), "<u4")
                    waiting.append((doc, len(ids), 0, ids))
                    held += len(ids)
                    if held >= HORIZON:
                        yield flush(False)
        while waiting:
            yield flush(True)
    return pack


def packed(docs: DataFrame, tokenizer_definition: str, length: int = 2048, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts there, its tokens, and its place in a sequence.

    ``tokenizer_definition`` is the JSON text of a tokenizer.  Every document
    gets a closing token, so a null or empty text is one token long.  A
    sequence is padded to ``length``, unless its size is a power of two;
    ``padding`` says by how much.  The choice of cuts uses such sizes from an
    eighth of ``length`` on.  Sequences are numbered within partitions.
    """
    exact = frozenset(size for k in range(length.bit_length()) if length // 8 <= (size := 1 << k) <= length)
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = SCHEMA.format(id=chosen.schema["doc_id"].dataType.simpleString())
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition)
    return chosen.mapInArrow(tidy(_packer(definition, length, exact)), schema).withColumnRenamed("doc_id", id_column)
