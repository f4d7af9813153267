"""From raw documents to packed training sequences, in five stages.

Every stage takes all documents that the one before it kept and returns the
columns of ``documents``; the last returns pieces of packed sequences.  ``run``
writes each stage's result, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import jaccard_join, language_id, mixing, packing, suffix_dedup
from clicktrail.llm.common import checkpointed, shared_folder, small_or_shuffled
from clicktrail.llm.queries import labelled_languages, source_targets, tokenizer_definition, word_count


#: Confidence from which the language of a text overrules its label.
SURE = 0.9


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a recognisable language, and names the language where it was missing or plainly another."""
    none = F.lit(None).cast("string")
    texts = docs.select("doc_id", "text", "lang", none.alias("declared"), none.alias("suffix"), F.col("source").alias("host"), none.alias("domain"))
    found = language_id.identified(texts, *labelled_languages(docs))
    other = (F.col("language") != F.col("lang")) & (F.col("confidence") >= SURE)
    changed = found.where((F.col("language") == language_id.UNKNOWN) | F.col("lang").isNull() | other).select("doc_id", "language").distinct()
    kept = docs.join(small_or_shuffled(checkpointed(changed)), "doc_id", "left").where(
        F.col("language").isNull() | (F.col("language") != language_id.UNKNOWN))
    return kept.withColumn("lang", F.coalesce("language", "lang")).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group that is linked by sharing 80% of its five-word shingles."""
    groups = jaccard_join.similar_documents(docs, words=5, percent=80)
    copies = checkpointed(groups.where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(small_or_shuffled(copies), "doc_id", "left_anti").select(*docs.columns)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 200 bytes or more that occur again anywhere out of all texts."""
    rest = [name for name in docs.columns if name not in ("doc_id", "text", "n_chars")]
    left = suffix_dedup.without_repeats(docs.withColumnRenamed("doc_id", "id"), carry=rest, whole_characters=True)
    text = F.col("kept").cast("string")
    return left.select(F.col("id").alias("doc_id"), text.alias("text"), F.length(text).cast("long").alias("n_chars"),
                       *[F.col("carried")[name].alias(name) for name in rest]).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reads the documents of each source as often as its target asks: not at all, once or twice."""
    sized = checkpointed(docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")))
    sizes = {row["source"]: row["size"] for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    taken = mixing.mixed(sized.select("id", "size", F.array("source").alias("sources")), source_targets(sizes))
    readings = small_or_shuffled(checkpointed(taken.where("readings > 0").select(F.col("id").alias("doc_id"), "readings")))
    once = docs.join(readings, "doc_id")
    return once.select(*docs.columns).union(once.where("readings > 1").select(*docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of at most 2048 tokens."""
    return packing.packed(docs, tokenizer_definition())


STAGES = [
    ("known_language", known_language),
    ("one_of_near_copies", one_of_near_copies),
    ("unrepeated_passages", unrepeated_passages),
    ("mixed_sources", mixed_sources),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the documents in ``folder``."""
    place = f"{shared_folder(spark).rstrip('/')}/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
