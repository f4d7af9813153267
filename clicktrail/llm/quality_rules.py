"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes "good", votes "poor" or
abstains.  How far a rule can be trusted isn't given: expectation-maximisation
estimates, from the agreement of the votes alone, how many texts are good and
how often each rule votes each way on good texts and on each kind of poor ones
(a latent-class model).  A text is kept if its posterior probability of being
good reaches a threshold.  So a single "poor" vote that other rules hardly ever
confirm doesn't discard it, as an all-must-pass filter would.

Votes are few, so texts are counted by their pattern of votes; the model is
fitted on those counts of all texts, and the posterior is joined back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import slices, split_words, tidy, window_hashes, word_hashes

#: Words in a repeated passage.
REPEAT_WINDOW = 8

#: Rules find the same kind of fault if they vote "poor" together this often, against the rarer of them.
AGREEMENT = 0.3

SYMBOLS = r"[#*$%&|<>]"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letterless", "n_repeat_pairs")


def _per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of ``values``, ``counts[i]`` of which belong to text i."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def _repeated_words(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window of eight words found twice or more in the text."""
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    if len(owner) < REPEAT_WINDOW:
        return np.zeros(len(counts), np.int64)
    keys = window_hashes(hashes, REPEAT_WINDOW) + owner[:1 - REPEAT_WINDOW] * np.uint64(0x9E3779B97F4A7C15)
    inside = np.flatnonzero(owner[:1 - REPEAT_WINDOW] == owner[REPEAT_WINDOW - 1:])
    order = inside[np.argsort(keys[inside], kind="stable")]
    same = keys[order][1:] == keys[order][:-1]
    repeated = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    edges = np.zeros(len(owner) + 1, np.int64)
    edges[repeated] += 1
    np.add.at(edges, repeated + REPEAT_WINDOW, -1)
    return _per_text(np.cumsum(edges[:-1]) > 0, counts)


def _repeated_pairs(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pairs of neighbouring words of each text that equal an earlier pair of it."""
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    inside = owner[:-1] == owner[1:]
    keys = (window_hashes(hashes, 2) + owner[:-1] * np.uint64(0x9E3779B97F4A7C15))[inside]
    first = np.unique(keys, return_index=True)[1]
    return np.maximum(counts - 1, 0) - np.bincount(owner[:-1][inside][first].astype(np.int64), minlength=len(counts))


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lists = pc.split_pattern(texts, "\n")
    lines, owner = lists.flatten(), pc.list_parent_indices(lists)
    worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    lines, owner = lines.filter(worded), owner.filter(worded).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    if not len(codes):
        return np.zeros(len(texts), np.int64)
    _, first = np.unique(owner * (codes.max() + 1) + codes, return_index=True)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(owner[first], minlength=len(texts))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            texts = batch.column("text")
            words, counts = split_words(texts)
            hashes = word_hashes(words)
            lettered = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
            columns = [
                counts, _per_text(pc.utf8_length(words).to_numpy(zero_copy_only=False), counts),
                pc.fill_null(pc.count_substring_regex(texts, SYMBOLS), 0).to_numpy(zero_copy_only=False).astype(np.int64),
                _repeated_lines(texts), _repeated_words(hashes, counts), _per_text(lettered == 0, counts), _repeated_pairs(hashes, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns)], names=["id", *MEASURES])


def text_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, words, characters in words, symbols, repeated lines, words in repeated passages,
    words without a letter and repeated pairs of neighbouring words.

    Null and empty texts count 0 throughout; repeated ids keep a row each.
    """
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join(f"{name} long" for name in MEASURES)
    return chosen.mapInArrow(tidy(_measured), schema).withColumnRenamed("id", id_column)


def _vote(poor: Column, good: Column) -> Column:
    """-1 for poor, 1 for good, 0 to abstain."""
    return F.when(poor, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The votes over the columns of ``text_measures``; texts without words are poor by length and symbols."""
    words, mean = F.col("n_words"), F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "length": _vote(words < 20, words >= 30),
        "word_length": _vote((mean < 2.5) | (mean > 12), (mean >= 3.5) & (mean <= 9)),
        "symbols": _vote((F.col("n_symbols") * 10 > words) | (words == 0), F.col("n_symbols") * 100 <= words),
        "repeated_lines": _vote(F.col("n_dup_lines") >= 3, F.col("n_dup_lines") == 0),
        "repeated_words": _vote(F.col("n_repeat_words") * 5 > words, F.col("n_repeat_words") * 50 <= words),
        "letterless": _vote(F.col("n_letterless") * 5 > words, F.col("n_letterless") * 50 <= words),
        "repeated_pairs": _vote(F.col("n_repeat_pairs") * 5 > words * 2, F.col("n_repeat_pairs") * 10 <= words),
    }


def kinds_of_fault(poor: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Groups of rules, as rows of flags, whose "poor" votes tend to coincide; a rule that no other confirms is in none.

    Without any such group, all rules together are one.
    """
    both = np.einsum("pi,pj,p->ij", poor, poor, weights)
    agree = (both > 0) & (both >= AGREEMENT * np.minimum.outer(np.diag(both), np.diag(both)))
    for _ in range(len(agree)):
        agree = agree @ agree
    groups = np.unique(agree[agree.sum(1) > 1], axis=0)
    return groups if len(groups) else np.ones((1, poor.shape[1]), bool)


def fit_votes(votes: np.ndarray, weights: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Probability that each pattern of ``votes`` (-1, 0, 1 per rule) comes from a good text.

    Expectation-maximisation over good texts and one class per kind of fault;
    abstaining says nothing.  The classes' shares and the rules' votes in each
    are all estimated.  It starts from texts with a "poor" vote being half
    good, and half of the kinds of fault whose rules gave it.  Some
    pseudo-votes settle rules that hardly vote.
    """
    if not len(votes):
        return np.zeros(0)
    poor = (votes == -1).astype(float)
    groups = kinds_of_fault(poor, weights)
    kinds = np.stack([votes == kind for kind in (-1, 1)], axis=2).astype(float)
    belief = np.array([[1.0, 19.0]] + [[5.0, 5.0]] * len(groups))
    belong = np.concatenate([np.full((1, len(votes)), 0.5), groups @ poor.T])
    belong /= belong.sum(0)
    for _ in range(rounds):
        classes = belong * weights
        shares = (classes.sum(1) + 1) / (classes.sum() + len(classes))
        counts = np.einsum("cp,prk->crk", classes, kinds) + belief[:, None, :]
        rates = np.log(counts / counts.sum(2, keepdims=True))
        scores = np.einsum("crk,prk->cp", rates, kinds) + np.log(shares)[:, None]
        after = np.exp(scores - scores.max(0))
        after /= after.sum(0)
        if np.abs(after - belong).max() < 1e-9:
            break
        belong = after
    return belong[0]


def judged(measures: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``measures`` with the rules' votes, ``quality`` (posterior probability) and ``kept``.

    Patterns of votes number at most three to the power of the rules, whatever
    the input, so their counts fit the driver and a broadcast.
    """
    rules = rule_votes()
    pattern = F.concat_ws(",", *[vote.cast("string") for vote in rules.values()])
    voted = measures.withColumn("votes", pattern)
    counts = sorted((row["votes"], row["count"]) for row in voted.groupBy("votes").count().collect())
    votes = np.array([[int(vote) for vote in key.split(",")] for key, _ in counts]).reshape(-1, len(rules))
    good = fit_votes(votes, np.array([count for _, count in counts], float))
    table = measures.sparkSession.createDataFrame(
        [(key, float(value)) for (key, _), value in zip(counts, good)], "votes string, quality double")
    return voted.join(F.broadcast(table), "votes").withColumn("kept", F.col("quality") >= threshold)
