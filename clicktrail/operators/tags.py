"""Repairing campaign tags: spelling variants, and campaigns that tracking lost.

Visits and spend meet by their tags, compared exactly.  ``CPC`` and ``cpc`` or a
stray space keep them apart, and a missing campaign matches nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.columns import UTM, col

#: Spaces, tabs and line breaks, the no-break space included.
WHITE_SPACE = " \t\n\x0b\x0c\r\x85\xa0"

SESSION_TAGS = ["source", "medium", "campaign"]


def clean_tag(tag) -> Column:
    """``tag`` in lower case without white space at either end; NULL stays NULL, inner white space stays."""
    return F.lower(F.trim(col(tag), F.lit(WHITE_SPACE)))


def tag_columns(table: str) -> list[str]:
    """The tag columns of the visits or of a spend feed."""
    return SESSION_TAGS if table == "sessions" else UTM


def with_clean_tags(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` of ``table`` with clean tags and all else unchanged."""
    return rows.withColumns({name: clean_tag(name) for name in tag_columns(table)})


def repaired_spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct tag that cleaning changes, per table and column, with the number of rows that hold it."""
    def of_table(name: str, rows: DataFrame) -> DataFrame:
        tags = F.array(*[F.struct(F.lit(tag).alias("column_name"), F.col(tag).alias("raw_value")) for tag in tag_columns(name)])
        found = rows.select(F.inline(tags)).withColumn("clean_value", clean_tag("raw_value")).where("raw_value <> clean_value")
        return found.groupBy(F.lit(name).alias("table_name"), "column_name", "raw_value", "clean_value").agg(F.count("*").alias("rows"))
    return reduce(DataFrame.union, [of_table(name, rows) for name, rows in tables.items()])


def _filled(rows: DataFrame, campaign: str, known: DataFrame, keys: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """All ``rows``, missing campaigns filled where ``known`` has one campaign for the row's ``keys``; and the filled rows alone.

    Only rows that may be filled take part in the join.
    """
    only = (known.where("utm_campaign is not null").groupBy(*[F.col(name).alias(f"_{name}") for name in keys])
            .agg(F.min("utm_campaign").alias("_found"), F.max("utm_campaign").alias("_last")).where("_found = _last").drop("_last"))
    open_ = F.col(campaign).isNull() & reduce(Column.__and__, [F.col(own).isNotNull() for own in keys.values()])
    same = reduce(Column.__and__, [F.col(f"_{name}") == F.col(own) for name, own in keys.items()])
    tried = rows.where(open_).join(only, same, "left").withColumn(campaign, F.col("_found")).select(*rows.columns)
    return rows.where(~open_).union(tried), tried.where(F.col(campaign).isNotNull())


def recovered_campaigns(sessions: DataFrame, feeds: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The visits and feeds with missing campaigns filled in, and the rows that were filled, by table.

    A spend row takes the one campaign that its ad has elsewhere in the feed;
    then a visit takes the one campaign that ads with its source, medium and
    content have.  Where there is none, or more than one, it stays missing.
    """
    filled = {name: _filled(rows, "utm_campaign", rows, {"ad_id": "ad_id"}) for name, rows in feeds.items()}
    ads = reduce(DataFrame.union, [rows.select(*UTM, "utm_content") for rows, _ in filled.values()])
    filled["sessions"] = _filled(sessions, "campaign", ads, {"utm_source": "source", "utm_medium": "medium", "utm_content": "content"})
    return {name: rows for name, (rows, _) in filled.items()}, {name: found for name, (_, found) in filled.items()}


def recovery_report(filled: dict[str, DataFrame]) -> DataFrame:
    """How many rows of each table were given which campaign, and the spend that they carry."""
    def of_table(name: str, rows: DataFrame) -> DataFrame:
        if name == "sessions":
            rows = rows.select(F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign"),
                               F.col("content").alias("utm_content"), F.lit(0).alias("daily_spent"))
        return rows.groupBy(F.lit(name).alias("table_name"), *UTM, "utm_content").agg(
            F.count("*").alias("rows"), F.coalesce(F.sum("daily_spent"), F.lit(0)).cast("long").alias("total_cost"))
    return reduce(DataFrame.union, [of_table(name, rows) for name, rows in filled.items()])
