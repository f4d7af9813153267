"""Data-quality counts for the raw inputs.

Duplicate counts need distinct full rows, so each report first groups equal
raw rows (a map-side combined aggregate) and then derives every count from
those groups weighted by their size.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from clicktrail.config import DEFAULT_CONFIG, AttributionConfig
from clicktrail.functions.columns import UTM, is_paid, to_day
from clicktrail.sources.ingest import VISITOR_ID_PATTERN


# The Python functions below run on executors; ship them with the job so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _count_if(cond, weight="_n"):
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("long")


def _row_digest(df: DataFrame):
    """SHA-256 of a whole row, so that long texts aren't shuffled to find repeats.
    Each value is preceded by its length; NULL is a dash."""
    texts = [F.col(c).cast("string") for c in df.columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]), 256))


def sessions_quality_report(sessions: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per calendar day of ``received_at``: rows, repeats, missing values,
    off-list spellings of paid media, late arrivals and malformed visitor ids."""
    med = F.col("medium")
    counted = {
        "null_visit_date": F.col("visit_date").isNull(),
        "null_source_or_medium": F.col("source").isNull() | med.isNull(),
        "offlist_paid_medium": (~is_paid("medium", cfg)) & F.lower(F.trim(med)).isin(list(cfg.paid_media)),
        "late_rows": F.col("received_at") > F.col("visit_date") + F.expr("INTERVAL 1 HOUR"),
        "bad_visitor_id": ~F.coalesce(F.col("visitor_id").rlike(VISITOR_ID_PATTERN), F.lit(False)),
    }
    rows = sessions.select(to_day("received_at").alias("received_day"), _row_digest(sessions).alias("_row"),
                           *[c.alias(name) for name, c in counted.items()])
    groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (groups.groupBy("received_day")
            .agg(F.sum("_n").cast("long").alias("rows"),
                 (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
                 *[_count_if(F.col(name)).alias(name) for name in counted]))


@pandas_udf(T.StringType())
def _fold_text(s: pd.Series) -> pd.Series:
    """NFC-normalised, space-trimmed, lower-cased text (NULL stays NULL)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip(" ").lower())


def leads_quality_report(sessions: DataFrame, leads: DataFrame,
                         cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row of lead-export quality counts (see the column names).

    Only the distinct reason texts go through the text-folding function, so
    the Python step sees a handful of values whatever the table size.
    """
    distinct = leads.dropDuplicates(["lead_id"])
    first_visit = (sessions.where(F.col("visitor_id").isNotNull())
                   .groupBy("visitor_id").agg(F.min("visit_date").alias("first_visit")))
    target = unicodedata.normalize("NFC", cfg.success_reason).strip(" ").lower()
    reasons = (distinct.select("closing_reason").where(F.col("closing_reason").isNotNull()).distinct()
               .select("closing_reason",
                       ((_fold_text("closing_reason") == F.lit(target))
                        & (F.col("closing_reason") != F.lit(cfg.success_reason))).alias("_variant")))
    j = (distinct.join(first_visit, "visitor_id", "left")
         .join(reasons, "closing_reason", "left"))
    one = F.lit(1)
    per_lead = j.agg(
        F.count(one).alias("distinct_leads"),
        F.count(F.when(F.col("visitor_id").isNull(), one)).alias("null_visitor"),
        F.count(F.when(F.col("created_at") < F.col("first_visit"), one)).alias("before_first_visit"),
        F.count(F.when(F.col("status_id").isNull(), one)).alias("null_status"),
        F.count(F.when(F.coalesce(F.col("_variant"), F.lit(False)), one)).alias("reason_variants"))
    known = sessions.where(F.col("visitor_id").isNotNull()).select("visitor_id").distinct()
    unknown = (distinct.where(F.col("visitor_id").isNotNull()).join(known, "visitor_id", "left_anti")
               .agg(F.count(one).alias("unknown_visitor")))
    rows = leads.agg(F.count(one).alias("rows"))
    # Three one-row aggregates side by side: stack them and take each value.
    stacked = (rows.select(F.struct(F.col("rows").alias("a")).alias("r"), F.lit(None).alias("p"),
                           F.lit(None).alias("u"))
               .unionByName(per_lead.select(F.lit(None).alias("r"), F.struct("*").alias("p"), F.lit(None).alias("u")),
                            allowMissingColumns=True)
               .unionByName(unknown.select(F.lit(None).alias("r"), F.lit(None).alias("p"),
                                           F.struct("*").alias("u")), allowMissingColumns=True))
    return stacked.agg(F.max("r").alias("r"), F.max("p").alias("p"), F.max("u").alias("u")).select(
        F.col("r.a").cast("long").alias("rows"), F.col("p.distinct_leads").cast("long").alias("distinct_leads"),
        F.col("p.null_visitor").cast("long").alias("null_visitor"),
        F.col("u.unknown_visitor").cast("long").alias("unknown_visitor"),
        F.col("p.before_first_visit").cast("long").alias("before_first_visit"),
        F.col("p.null_status").cast("long").alias("null_status"),
        F.col("p.reason_variants").cast("long").alias("reason_variants"))


def ad_spend_quality_report(sessions: DataFrame, feeds) -> DataFrame:
    """Per spend feed: rows, repeats, missing tags and spend, refunds, odd
    casing of the source, and fully tagged campaign-days without visits."""
    traffic = (sessions.select(to_day("visit_date").alias("d"), F.col("source").alias("utm_source"),
                               F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign"))
               .where(F.col("d").isNotNull()).distinct())
    items = feeds.items() if isinstance(feeds, dict) else [(f"feed_{i}", f) for i, f in enumerate(feeds)]
    parts = []
    for name, df in items:
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        counts = groups.agg(
            F.sum("_n").cast("long").alias("rows"),
            (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
            _count_if(F.col("utm_campaign").isNull()).alias("null_campaign"),
            _count_if(F.col("daily_spent").isNull()).alias("null_spent"),
            _count_if(F.col("daily_spent") == 0).alias("zero_spent"),
            _count_if(F.col("daily_spent") < 0).alias("negative_spent"),
            _count_if(F.col("utm_source") != F.lower(F.col("utm_source"))).alias("not_lower_source"))
        keys = (df.select(to_day("campaign_date").alias("d"), *UTM)
                .where(F.col("d").isNotNull() & F.col("utm_source").isNotNull() & F.col("utm_medium").isNotNull()
                       & F.col("utm_campaign").isNotNull()).distinct())
        lonely = keys.join(traffic, ["d", *UTM], "left_anti").agg(F.count(F.lit(1)).alias("k"))
        both = (counts.select(F.struct("*").alias("c"), F.lit(None).cast("long").alias("k"))
                .unionByName(lonely.select(F.lit(None).alias("c"), F.col("k").cast("long")), allowMissingColumns=True)
                .agg(F.max("c").alias("c"), F.max("k").alias("k")))
        parts.append(both.select(F.lit(name).alias("feed"), "c.*",
                                 F.coalesce("k", F.lit(0)).alias("keys_without_visits")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
