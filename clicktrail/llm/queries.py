"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import (collocations, jaccard_join, language_id, mixing, packing, quality_classifier, quality_rules, secret_scan,
                            sharding, suffix_dedup)
from clicktrail.llm.common import WORD, checkpointed


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict, share: float = 1.5) -> dict:
    """``share`` of all words over the sources, weighted 3, 1, 2 in turn by name, at most two readings of each."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = [(3.0, 1.0, 2.0)[i % 3] for i in range(len(names))]
    return dict(zip(names, mixing.capped_shares([sizes[name] for name in names], weights, share * sum(sizes.values()))))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix of all sources reads each document, with the target of its source."""
    docs = checkpointed(documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sizes = {row["source"]: row["size"] for row in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes)
    taken = mixing.mixed(docs.select(F.col("doc_id").alias("id"), "size", "source", F.array("source").alias("sources")), targets)
    facts = spark.createDataFrame([(name, sizes[name], targets[name]) for name in sizes],
                                  "source string, source_size long, target double")
    return taken.join(F.broadcast(facts), taken["source"].eqNullSafe(facts["source"]), "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def tokenizer_definition(name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.packed(documents(spark, folder), tokenizer_definition())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every text and whether it is kept: not plainly unusable, and good by the rules' joint vote."""
    measures = quality_rules.text_measures(documents(spark, folder))
    judged = quality_rules.judged(checkpointed(measures))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *quality_rules.MEASURES[:5], failed.alias("base_failed"),
                         (~failed & F.col("kept")).alias("kept"), "quality", "votes", *quality_rules.MEASURES[5:])


def sharded_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """All documents in 24 shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select(
        F.col("doc_id").alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("group"))
    placed = sharding.sharded(checkpointed(docs), shards)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 90% of their three-word shingles."""
    return jaccard_join.similar_documents(documents(spark, folder), words=3, percent=90)


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every text as the labels mark it; a quarter of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scores = quality_classifier.quality_scores(
        documents(spark, folder).select(F.col("doc_id").alias("id"), "text"),
        labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def labelled_languages(docs: DataFrame) -> tuple:
    """The trigram model of the languages that ``docs`` are labelled with."""
    return language_id.trigram_model(docs.select("text", F.col("lang").alias("language")))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text of the corpus: all documents (``doc_id``) and all web pages (``page_id``).

    Documents have a source in place of a host, and neither markup nor address.
    """
    docs, pages = documents(spark, folder), spark.read.parquet(f"{folder}/pages.parquet")
    none = F.lit(None).cast("string")
    texts = docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", none.alias("declared"), none.alias("suffix"),
                        F.col("source").alias("host"), none.alias("domain"))
    found = language_id.markup_evidence(F.col("url"), F.col("html"))
    texts = texts.unionByName(pages.select(F.lit(None).cast("long").alias("doc_id"), "page_id", *[column.alias(name) for name, column in found.items()]))
    return language_id.identified(texts, *labelled_languages(docs)).select(
        "doc_id", "page_id", "host", "declared", "language", "confidence", (F.col("language") != language_id.UNKNOWN).alias("kept"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without the passages of 200 bytes or more that occur again anywhere."""
    docs = documents(spark, folder).select(F.col("doc_id").alias("id"), "text")
    left = suffix_dedup.without_repeats(docs)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, own: total + own["to"] - own["from"])
    return left.select(F.col("id").alias("doc_id"), (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text: how many of the three basic kinds, a digest of where those are, and the places of all kinds."""
    docs = documents(spark, folder).select(F.col("doc_id").alias("id"), "text")
    found = secret_scan.secrets(docs)

    def number(rank: int):
        return F.size(F.filter("found", lambda own: own["rank"] == rank)).cast("long").alias("n_" + secret_scan.RULES[rank].kind)

    basic = secret_scan.written(F.filter("found", lambda own: own["rank"] < 3))
    return found.select(F.col("id").alias("doc_id"), *[number(rank) for rank in range(3)], F.sha2(basic.cast("binary"), 256).alias("base_sha256"),
                        secret_scan.written(F.col("found")).alias("spans"))


def text_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of two or three words in each language."""
    return collocations.collocations(documents(spark, folder))
