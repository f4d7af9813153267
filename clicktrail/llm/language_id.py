"""Language identification by Bayesian fusion of evidence.

Four kinds of evidence speak for a language: the text itself, the language its
markup declares, the suffix of its address, and the host it comes from.  The
text's likelihood comes from byte trigrams counted per language in labelled
documents.  How much the other kinds can be trusted isn't assumed but counted:
grouped sums of the texts' own probabilities say which languages a declaration,
a suffix or a host goes with.  A host with few texts leans on its domain, and
that on the whole corpus.

A background in which all trigrams are equally likely competes with the
languages, so that a text which fits none of them stays unnamed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import checkpointed, set_aside, slices, small_or_shuffled, tidy

#: Classes that byte trigrams are counted in.
BUCKETS = 1 << 14

#: Steps in which the share of texts to learn from is set.
HASHES = 1 << 40

#: Trigrams of a text that count in full; the evidence of longer texts is scaled to so many, as they aren't independent.
TRIGRAMS = 60

#: Texts that a group needs to weigh as much as what it leans on.
LEAN = 20.0

#: Least share of a language's trigrams that is left to those its labelled texts don't have.
UNSEEN = 0.01

#: Weight of the background against a language before a text is read; two or three strange trigrams don't outweigh it.
BACKGROUND = 1e-4

#: Unknown language.
UNKNOWN = "und"


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The class of each byte trigram of the texts, A-Z in lower case, and where each text's trigrams end.

    Every text gets a space before and after it.  Trigrams of spaces or with a
    digit, sign or control character, and those across two texts, get the class
    ``BUCKETS``, which says nothing.
    """
    lower = pc.cast(pc.binary_join_element_wise(" ", pc.fill_null(pc.ascii_lower(texts), ""), " ", ""), pa.large_binary())
    sizes = pc.binary_length(lower).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(lower.to_pylist()), np.uint8)
    if len(data) < 3:
        return np.full(len(data), BUCKETS), ends
    letters = np.zeros(256, bool)
    letters[[*b" abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
    known, wide, spoken = letters[data], data.astype(np.uint32), data != 32
    codes = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)) >> np.uint32(32 - 14)
    classes = np.full(len(data), BUCKETS, np.int64)
    classes[:-2] = np.where(known[:-2] & known[1:-1] & known[2:] & (spoken[:-2] | spoken[1:-1] | spoken[2:]), codes, BUCKETS)
    for back in (1, 2):
        classes[np.maximum(ends[ends > 0] - back, 0)] = BUCKETS
    return classes, ends


def _counter(languages: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BUCKETS + 1), np.int64)
        for whole in batches:
            for batch in slices(whole, "text"):
                classes, ends = _trigrams(batch.column("text"))
                spoken = pc.index_in(batch.column("language"), pa.array(languages)).to_numpy(zero_copy_only=False).astype(np.int64)
                owner = np.repeat(spoken, np.diff(ends, prepend=0))
                totals += np.bincount(owner * (BUCKETS + 1) + classes, minlength=totals.size).reshape(totals.shape)
        language, bucket = np.nonzero(totals[:, :BUCKETS])
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(bucket), pa.array(totals[language, bucket])], names=["language", "bucket", "n"])
    return count


def _sampled(labelled: DataFrame, most: int) -> tuple[list[str], DataFrame]:
    """All languages of ``labelled``, and about ``most`` distinct texts of each, chosen by hash."""
    labelled = labelled.where("language is not null and text is not null").select("text", "language", F.xxhash64("text").alias("hash"))
    texts = {row["language"]: row["n"] for row in labelled.groupBy("language").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    parts = [(language, HASHES if n <= most else 1 + HASHES * most // n) for language, n in texts.items()]
    below = labelled.sparkSession.createDataFrame(parts, "language string, below long")
    chosen = labelled.join(F.broadcast(below), "language").where(F.pmod("hash", F.lit(HASHES)) < F.col("below"))
    return sorted(texts), chosen.dropDuplicates(["language", "hash"]).select("text", "language")


def trigram_model(labelled: DataFrame, most: int = 5_000) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of each trigram class under each (the last class says nothing).

    Knows every language of ``labelled`` (``text``, ``language``), however rare,
    and learns each from about ``most`` distinct texts, or all if it has fewer.
    """
    languages, chosen = _sampled(labelled, most)
    counts = np.zeros((len(languages), BUCKETS + 1))
    summed = chosen.mapInArrow(tidy(_counter(languages)), "language long, bucket long, n long")
    for row in summed.groupBy("language", "bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["language"], row["bucket"]] += row["n"]
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    unseen = np.where(total > 0, np.maximum(UNSEEN, kinds / np.maximum(total + kinds, 1)), 1.0)
    model = np.log((1 - unseen) * counts / np.maximum(total, 1) + unseen / BUCKETS)
    model[:, BUCKETS] = 0
    return languages, model


def _reader(model):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                classes, ends = _trigrams(batch.column("text"))
                starts = np.concatenate([[0], ends[:-1]])

                def summed(values: np.ndarray) -> np.ndarray:
                    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
                    return sums[ends] - sums[starts]

                known = summed(classes < BUCKETS)
                scores = np.stack([*[summed(row[classes]) for row in model.value], -np.log(BUCKETS) * known], axis=1)
                scores *= (np.minimum(known, TRIGRAMS) / np.maximum(known, 1))[:, None]
                scores[:, -1] += np.log(BACKGROUND)
                scores = np.exp(scores - scores.max(1, keepdims=True))
                scores /= scores.sum(1, keepdims=True)
                width = scores.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(known.astype(np.int64)),
                     pa.ListArray.from_arrays(np.arange(len(ends) + 1, dtype=np.int32) * width, scores.ravel())], names=["row", "trigrams", "by_text"])
    return read


def _leaning(texts: DataFrame, key: str, classes: int, on: Column) -> DataFrame:
    """Per value of ``key`` the shares of languages and background among its texts, leaning on ``on`` where texts are few."""
    sums = [F.sum(F.col("by_text")[i]).alias(f"s{i}") for i in range(classes)]
    grouped = texts.where(F.col(key).isNotNull()).groupBy(key).agg(*sums, F.count("*").alias("n"), F.first(on).alias("_on"))
    return grouped.select(key, F.array(*[(F.col(f"s{i}") + LEAN * F.col("_on")[i]) / (F.col("n") + LEAN) for i in range(classes)]).alias(f"by_{key}"))


def identified(texts: DataFrame, languages: list[str], model: np.ndarray, least: float = 0.5) -> DataFrame:
    """``texts`` with ``language``, ``confidence`` and ``by_text`` (the text's own probabilities, in order of ``languages``, and last that of the background).

    ``texts`` has ``text``, ``declared`` (language of the markup), ``suffix``
    (of the address), ``host`` and ``domain``, any of which may be null.  The
    language is ``und`` if the text has no letters or no language reaches
    ``least`` against the others and the background.  All columns but ``text`` are kept,
    unless they are named like the results; repeated rows too.
    """
    texts, kept = set_aside(texts, ["text", "declared", "suffix", "host", "domain"], ["text", "language", "confidence", "by_text"])
    count = len(languages) + 1
    if not languages:
        return texts.select(*kept, F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"), F.array().cast("array<double>").alias("by_text"))
    evidence = [name for name in texts.columns if name != "text"]
    kinds = ", ".join(f"`{field.name}`: {field.dataType.simpleString()}" for field in texts.drop("text").schema)
    shared = texts.sparkSession.sparkContext.broadcast(model)
    read = checkpointed(texts.select("text", F.struct(*evidence).alias("row")).mapInArrow(
        tidy(_reader(shared)), f"row struct<{kinds}>, trigrams long, by_text array<double>").select("row.*", "trigrams", "by_text"))
    voiced = read.where("trigrams > 0")
    total = voiced.agg(F.count("*").alias("n"), *[F.sum(F.col("by_text")[i]).alias(f"s{i}") for i in range(count)]).first()
    overall = [((total[f"s{i}"] or 0) + 1) / (total["n"] + count) for i in range(count)]
    everywhere = F.array(*[F.lit(share) for share in overall])
    domains = _leaning(voiced, "domain", count, everywhere)
    read = read.join(small_or_shuffled(domains, 100_000), "domain", "left").withColumn("by_domain", F.coalesce("by_domain", everywhere))
    for key, on in (("host", F.col("by_domain")), ("declared", everywhere), ("suffix", everywhere)):
        groups = _leaning(read.where("trigrams > 0"), key, count, on)
        read = read.join(small_or_shuffled(groups, 100_000), key, "left")
    prior = F.coalesce("by_host", "by_domain")

    def weight(i: int) -> Column:
        """The text's word times the host's prior times what declaration and suffix add to the corpus' shares."""
        added = [F.coalesce(F.col(name)[i] / overall[i], F.lit(1.0)) for name in ("by_declared", "by_suffix")]
        return (F.col("by_text")[i] + 1e-12) * prior[i] * added[0] * added[1]

    read = read.withColumn("weights", F.array(*[weight(i) for i in range(count)]))
    best = F.array_max(F.slice("weights", 1, len(languages)))
    confidence = F.when(F.col("trigrams") > 0, best / F.aggregate("weights", F.lit(0.0), lambda a, b: a + b)).otherwise(0.0)
    named = F.element_at(F.array(*[F.lit(name) for name in [*languages, UNKNOWN]]), F.array_position("weights", best).cast("int"))
    read = read.withColumn("confidence", confidence)
    return read.withColumn("language", F.when(F.col("confidence") >= least, named).otherwise(UNKNOWN)).select(*kept, "language", "confidence", "by_text")


def markup_evidence(url: Column, html: Column) -> dict[str, Column]:
    """The columns ``identified`` takes, from a page: its text without tags, declared language, suffix, host and domain."""
    text = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>", " "), r"<[^>]*>", " ")
    host = F.lower(F.regexp_extract(url, r"^\w+://([^/:?#]+)", 1))
    return {"text": text, "declared": _filled(F.lower(F.regexp_extract(html, r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))),
            "suffix": _filled(F.substring_index(host, ".", -1)), "host": _filled(host), "domain": _filled(F.substring_index(host, ".", -2))}


def _filled(value: Column) -> Column:
    return F.when(value != "", value)
