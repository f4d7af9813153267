"""Loading raw inputs into clean tables, with a quarantine for unusable rows.

Each loader reads with the fixed schema (no inference), splits the rows
into valid output and quarantined rows with a reason, and writes both as
versioned tables (:mod:`clicktrail.sources.outputs`), so a rerun after a
stop simply writes a complete new version and the last committed one stays
readable meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.spend import union_ad_feeds
from clicktrail.sources import outputs

VISITOR_ID_PATTERN = r"\A[0-9a-f]{40}\z"
SESSION_COLUMNS = ["visitor_id", "visit_date", "visit_day", "landing_page", "source", "medium",
                   "campaign", "content", "received_at"]


def session_problem(visitor="visitor_id", visit="visit_date"):
    """Reason a visit row is unusable, or NULL when it is valid."""
    v = F.col(visitor)
    return (F.when(F.col(visit).isNull(), F.lit("null_visit_date"))
            .when(v.isNull(), F.lit("null_visitor_id"))
            .when(~v.rlike(VISITOR_ID_PATTERN), F.lit("bad_visitor_id")))


def split_sessions(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid visits with ``visit_day``, quarantined rows with ``reason``).

    Repeated rows are kept, since the reports count them.
    """
    tagged = sessions.withColumn("_reason", session_problem())
    valid = (tagged.where(F.col("_reason").isNull())
             .withColumn("visit_day", F.col("visit_date").cast("date"))
             .select(*SESSION_COLUMNS))
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, bad


def split_leads(leads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per lead_id, rows without lead_id or created_at with ``reason``).

    Rows sharing a lead_id are copies of one deal, so any one of them is kept;
    the dedup combines map-side before its shuffle.
    """
    reason = (F.when(F.col("lead_id").isNull(), F.lit("null_lead_id"))
              .when(F.col("created_at").isNull(), F.lit("null_created_at")))
    tagged = leads.withColumn("_reason", reason)
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason").dropDuplicates(["lead_id"])
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, bad


def ingest_sessions(sessions: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Writes valid visits partitioned by ``visit_day`` and the quarantine; returns the written table."""
    valid, bad = split_sessions(sessions)
    outputs.write_versioned(bad, quarantine_dir)
    outputs.write_versioned(valid, table_dir, partition_by=["visit_day"])
    return outputs.read_versioned(sessions.sparkSession, table_dir, valid.schema).select(*SESSION_COLUMNS)


def ingest_leads(leads: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Writes one row per lead and the quarantine; returns the written table."""
    valid, bad = split_leads(leads)
    outputs.write_versioned(bad, quarantine_dir)
    outputs.write_versioned(valid, table_dir)
    return outputs.read_versioned(leads.sparkSession, table_dir, valid.schema).select(*leads.columns)


def ingest_ad_feeds(feeds, table_dir: str) -> DataFrame:
    """Writes all spend rows of every feed in one shape, partitioned by ``spend_date``."""
    rows = union_ad_feeds(feeds)
    spark = rows.sparkSession
    outputs.write_versioned(rows, table_dir, partition_by=["spend_date"])
    return outputs.read_versioned(spark, table_dir, rows.schema).select(*rows.columns)
