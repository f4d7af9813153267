"""Scoring text quality with random-indexing word vectors and a small network.

Random indexing gives every word a fixed, sparse vector of a few random signs,
drawn from its hash.  A word's vector is the sum of those of its neighbours
over the whole corpus, so words used alike get like vectors; it needs one pass
and no vocabulary, as words share a fixed number of rows.  Signs that stick to
words ("***") count as words of their own.

A document is the mean of its words' vectors, with its length and the share of
its phrases that repeat, which a mean can't show.  A network with one hidden
layer, trained with numpy on a bounded number of labelled rows, turns that into
a score, and a temperature fitted on rows kept aside makes it a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import checkpointed, mixed, slices, window_hashes, word_hashes

#: Rows that all words share, and the length of a vector.
ROWS, WIDTH = 8192, 32

#: Random signs in the fixed vector of a word.
SIGNS = 4

PHRASE = 4

SLICE = 1 << 20


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and attached signs, the text each is in, and which are words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    if not len(codes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    signs = pc.replace_substring_regex(coded.dictionary, r"[\pL\pN]+", "")
    plain = pc.replace_substring_regex(coded.dictionary, r"[^\pL\pN]+", "")
    hashes = np.stack([word_hashes(plain)[codes], word_hashes(signs)[codes]], axis=1).ravel()
    filled = np.stack([(pc.binary_length(part).to_numpy(zero_copy_only=False) > 0)[codes] for part in (plain, signs)], axis=1).ravel()
    return hashes[filled], np.repeat(owner, 2)[filled].astype(np.int64), np.tile([True, False], len(codes))[filled]


def _row(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % ROWS


def _context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's sums of neighbours' fixed vectors, by row."""
    sums = np.zeros(ROWS * WIDTH)
    for whole in batches:
        for batch in slices(whole, "text", SLICE):
            hashes, owner, _ = _tokens(batch.column("text"))
            if len(hashes) < 2:
                continue
            beside = owner[1:] == owner[:-1]
            left, right = hashes[:-1][beside], hashes[1:][beside]
            for number in range(SIGNS):
                for word, neighbour in ((left, right), (right, left)):
                    drawn = mixed(neighbour + np.uint64(number))
                    place = _row(word) * WIDTH + (drawn % np.uint64(WIDTH)).astype(np.int64)
                    sums += np.bincount(place, np.where(drawn >> np.uint64(63), 1.0, -1.0), ROWS * WIDTH)
    table = sums.reshape(ROWS, WIDTH).astype(np.int64)
    used = np.flatnonzero(table.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(table[used, i]) for i in range(WIDTH)]],
                                     names=["row", *[f"v{i}" for i in range(WIDTH)]])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all rows of words, of length one (or zero, if unused), from every ``text`` of ``docs``."""
    names = [f"v{i}" for i in range(WIDTH)]
    sums = docs.select("text").mapInArrow(_context, "row long, " + ", ".join(f"{name} long" for name in names))
    vectors = np.zeros((ROWS, WIDTH), np.float32)
    for row in sums.groupBy("row").agg(*[F.sum(name).alias(name) for name in names]).collect():
        vectors[row["row"]] = row[1:]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _pooler(vectors):
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", SLICE):
                hashes, owner, words = _tokens(batch.column("text"))
                n = batch.num_rows
                counts = np.bincount(owner, minlength=n)
                rows, used = _row(hashes), np.flatnonzero(counts)
                pooled = np.zeros((n, WIDTH + 3), np.float32)
                if len(used):
                    starts = (np.cumsum(counts) - counts)[used]
                    pooled[used, :WIDTH] = np.add.reduceat(vectors.value[rows], starts, axis=0) / counts[used, None]
                pooled[:, WIDTH] = np.log1p(counts) / 5
                spoken, speaker = hashes[words], owner[words]
                if len(spoken) >= PHRASE:
                    inside = speaker[PHRASE - 1:] == speaker[:1 - PHRASE]
                    phrases, speaker = window_hashes(spoken, PHRASE)[inside], speaker[:1 - PHRASE][inside]
                    distinct = np.unique(mixed(phrases + speaker.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
                    total = np.bincount(speaker, minlength=n)
                    pooled[:, WIDTH + 1] = 1 - np.bincount(speaker[distinct], minlength=n) / np.maximum(total, 1)
                    pooled[total == 0, WIDTH + 1] = 0
                pooled[:, WIDTH + 2] = np.bincount(owner[~words], minlength=n) / np.maximum(counts, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * (WIDTH + 3), pooled.ravel())],
                    names=["id", "pooled"])
    return pool


def pooled_documents(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``id`` and ``pooled`` (numbers that describe the text) per row of ``docs``; all zero for a text without words."""
    kind = docs.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    return docs.select("id", "text").mapInArrow(_pooler(shared), f"id {kind}, pooled array<float>")


class Network:
    """A network with one hidden layer that tells two classes apart."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 80, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.mean, self.spread, self.temperature = inputs.mean(0), inputs.std(0) + 1e-6, 1.0
        aside = np.arange(len(inputs)) % 5 == 0
        x, y = self._scaled(inputs), labels.astype(float)
        self.weights = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), draw.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        self._train(x[~aside], y[~aside], epochs, draw)
        logits = self._logits(x[aside])
        losses = {t: np.logaddexp(0, np.where(y[aside] > 0, -logits, logits) / t).mean() for t in np.geomspace(0.25, 8, 41)} if aside.any() else {1.0: 0}
        self.temperature = min(losses, key=losses.get)

    def _scaled(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip((inputs - self.mean) / self.spread, -8, 8)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        first, shift, second, bias = self.weights
        return np.tanh(x @ first + shift) @ second + bias

    def _train(self, x: np.ndarray, y: np.ndarray, epochs: int, draw: np.random.Generator) -> None:
        """Adam on the logistic loss."""
        means, squares, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(epochs):
            for rows in np.array_split(draw.permutation(len(x)), max(1, len(x) // 256)):
                first, shift, second, bias = self.weights
                inner = np.tanh(x[rows] @ first + shift)
                error = (1 / (1 + np.exp(-np.clip(inner @ second + bias, -50, 50))) - y[rows]) / max(1, len(rows))
                back = np.outer(error, second) * (1 - inner ** 2)
                slopes = [x[rows].T @ back + 1e-4 * first, back.sum(0), inner.T @ error + 1e-4 * second, error.sum(keepdims=True)]
                step += 1
                for weight, slope, mean, square in zip(self.weights, slopes, means, squares):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope ** 2 - square)
                    weight -= 0.003 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        return 1 / (1 + np.exp(-np.clip(self._logits(self._scaled(inputs)) / self.temperature, -50, 50)))


def _scorer(network):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch.column("pooled").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(network.value.scores(inputs))], names=["id", "score"])
    return score


def quality_scores(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher for label 1) per row of ``docs`` (``id``, ``text``).

    The network learns from at most ``most_labels`` rows of ``labels`` (``id``,
    ``label`` 0 or 1), chosen by hash; word vectors come from all texts.  Rows
    with a null label teach nothing.  With labels of one class only, that class
    is every score; with none, a half.
    """
    docs = docs.select("id", "text")
    pooled = checkpointed(pooled_documents(docs, word_vectors(docs)))
    chosen = labels.where("label is not null").select("id", "label").orderBy(F.xxhash64("id"), "id", "label").limit(most_labels)
    known = sorted((row["id"], row["label"], row["pooled"]) for row in pooled.join(chosen, "id").collect())
    classes = {label for _, label, _ in known}
    if len(classes) < 2:
        return pooled.select("id", F.lit(float(next(iter(classes), 0.5))).alias("score"))
    order = np.random.default_rng(0).permutation(len(known))
    network = Network(np.array([row[2] for row in known], float)[order], np.array([row[1] for row in known])[order])
    kind = pooled.schema["id"].dataType.simpleString()
    return pooled.mapInArrow(_scorer(docs.sparkSession.sparkContext.broadcast(network)), f"id {kind}, score double")
