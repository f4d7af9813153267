"""Columns of the caller that share a name with working or result columns."""

from pyspark.sql import functions as F

from clicktrail.llm import language_id, mixing, sharding

WORKING = ["part", "pattern", "order", "bucket", "begins", "_shard", "_slot", "row", "weights", "trigrams", "n"]


def test_callers_columns_come_back_unchanged(spark, prose):
    rows = [(n, n % 7, prose.text(20)) for n in range(60)]
    base = spark.createDataFrame(rows, "id long, size long, text string").withColumns({name: F.concat(F.lit(name), F.col("id")) for name in WORKING})
    none = F.lit(None).cast("string")
    found = {
        "taken": mixing.mixed(base.withColumns({"sources": F.array(F.lit("a")), "taken": F.lit("old")}), {"a": 90}),
        "shard": sharding.sharded(base.withColumns({"group": F.col("size"), "shard": F.lit("old")}), 4),
        "language": language_id.identified(base.withColumns({"declared": none, "suffix": none, "host": none, "domain": none, "language": F.lit("old")}),
                                           *language_id.trigram_model(base.select("text", F.lit("xx").alias("language"))))}
    for result, df in found.items():
        assert df.columns.count(result) == 1
        back = df.collect()
        assert len(back) == 60 and all(row[name] == f"{name}{row['id']}" for row in back for name in WORKING)
        assert all(row[result] != "old" for row in back)
