"""All-touch funnel: visits paired with every lead of the same visitor.

The dashboards join visits to leads on the visitor alone, with no time
bound, so a sale counts once for every visit of its buyer.  Materialising
those pairs costs visits × leads rows per visitor.  Every measure the
reports take from the pairs is additive per visitor, so the operators here
never build them:

* visits are reduced to one row per (report key, visitor) with a visit count;
* leads are reduced to one row per visitor (:func:`visitor_lead_totals`);
* a pair count is ``visits × lead rows`` and a pair sum ``visits × lead sum``;
* distinct leads of a key are the sum of each visitor's distinct leads,
  because a lead id belongs to one visitor (rows sharing it are copies).

Both reductions combine map-side before their shuffle, and the join that
follows has at most one row per visitor on the lead side, so a visitor with
a huge number of visits costs no more than its number of distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, AttributionConfig
from clicktrail.functions.columns import (UTM, day_difference, to_day, won_by_status,
                                          won_by_status_or_reason)

TRAFFIC_KEY = ["visit_date", *UTM]


def purchase_flags(leads: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per distinct lead_id with both purchase rules as non-NULL booleans.

    ``won_by_status``: status 142.  ``won_by_status_or_reason``: that, or the
    closing reason is exactly the success text (byte comparison).
    """
    status = F.coalesce(won_by_status("status_id", cfg), F.lit(False))
    reason = F.coalesce(F.col("closing_reason") == F.lit(cfg.success_reason), F.lit(False))
    return (leads.dropDuplicates(["lead_id"])
            .select("lead_id", status.alias("won_by_status"),
                    (status | reason).alias("won_by_status_or_reason")))


def dashboard_purchase(cfg: AttributionConfig = DEFAULT_CONFIG) -> Column:
    """The dashboards' purchase test on a leads row (three-valued)."""
    return won_by_status_or_reason("status_id", "closing_reason", cfg)


def traffic_keys(sessions: DataFrame) -> DataFrame:
    """Sessions with the campaign-day key: calendar day and tags renamed to UTM names."""
    return sessions.select("visitor_id", to_day("visit_date").alias("visit_date"),
                           F.col("source").alias("utm_source"),
                           F.col("medium").alias("utm_medium"),
                           F.col("campaign").alias("utm_campaign"))


def visits_per_key_visitor(keyed: DataFrame, key: list) -> DataFrame:
    """One row per (key, visitor_id) with ``visits``, the number of rows."""
    return keyed.groupBy(*key, "visitor_id").agg(F.count(F.lit(1)).alias("visits"))


def visitor_lead_totals(leads: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per visitor: the lead measures the pair reports multiply by visit counts.

    ``lead_rows``: rows with a lead_id (repeated rows each count, as pairs do);
    ``distinct_leads``: distinct lead_id; ``purchase_rows``: rows passing the
    dashboard purchase test; ``purchase_amount``: their amount summed (NULL
    if none or all NULL).  Leads with a NULL visitor never pair.
    """
    won = dashboard_purchase(cfg)
    return (leads.where(F.col("visitor_id").isNotNull())
            .groupBy("visitor_id")
            .agg(F.count("lead_id").alias("lead_rows"),
                 F.count_distinct("lead_id").alias("distinct_leads"),
                 F.count(F.when(won, F.col("lead_id"))).alias("purchase_rows"),
                 F.sum(F.when(won & F.col("lead_id").isNotNull(), F.col("amount"))).alias("purchase_amount")))


def pair_totals(sessions: DataFrame, leads: DataFrame, key: list,
                cfg: AttributionConfig = DEFAULT_CONFIG, keyed: DataFrame | None = None) -> DataFrame:
    """Per ``key`` of the traffic side, the all-touch pair measures.

    Columns: ``visits`` (rows with a visitor), ``visitors_count`` (distinct
    visitors), ``lead_pairs``, ``leads_count`` (distinct leads),
    ``purchases_count`` (purchase pairs) and ``revenue`` (amount summed over
    purchase pairs, NULL if none).  ``keyed`` is the traffic with ``key``
    columns already derived; by default :func:`traffic_keys`.
    """
    keyed = traffic_keys(sessions) if keyed is None else keyed
    per_visitor = visits_per_key_visitor(keyed, key)
    joined = per_visitor.join(visitor_lead_totals(leads, cfg), "visitor_id", "left")
    v = F.col("visits")
    has_visitor = F.col("visitor_id").isNotNull()
    return joined.groupBy(*key).agg(
        F.coalesce(F.sum(F.when(has_visitor, v)), F.lit(0)).cast("long").alias("visits"),
        F.count("visitor_id").alias("visitors_count"),
        F.coalesce(F.sum(v * F.col("lead_rows")), F.lit(0)).cast("long").alias("lead_pairs"),
        F.coalesce(F.sum("distinct_leads"), F.lit(0)).cast("long").alias("leads_count"),
        F.coalesce(F.sum(v * F.col("purchase_rows")), F.lit(0)).cast("long").alias("purchases_count"),
        F.sum(v * F.col("purchase_amount")).cast("long").alias("revenue"),
    )


def all_touch_funnel(sessions: DataFrame, leads: DataFrame,
                     cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per campaign-day over all traffic: distinct visitors and leads, and
    purchases and revenue credited to every visit of the buyer.

    NULL key parts form their own groups.  Purchases count pairs, so a buyer
    with several visits counts several times and purchases may exceed leads.
    """
    t = pair_totals(sessions, leads, TRAFFIC_KEY, cfg)
    return t.select(*TRAFFIC_KEY, "visitors_count", "leads_count", "purchases_count", "revenue")


def purchase_pairs(sessions: DataFrame, leads: DataFrame,
                   cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every (visit, purchase lead row) pair of the same visitor, no time bound,
    with the signed calendar days from visit to lead creation.

    This is a row-level output, so its size is the number of pairs; the
    aggregate reports use :func:`lag_counts` instead.
    """
    won = leads.where(dashboard_purchase(cfg) & F.col("visitor_id").isNotNull())
    return (sessions.where(F.col("visitor_id").isNotNull())
            .select("visitor_id", "visit_date")
            .join(won.select("visitor_id", "lead_id", "created_at"), "visitor_id")
            .select("visitor_id", "lead_id", "visit_date", "created_at",
                    day_difference("created_at", "visit_date").alias("days_to_close")))


def lag_counts(sessions: DataFrame, leads: DataFrame,
               cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Number of purchase pairs per ``days_to_close`` value (NULL values dropped).

    Visits are reduced to (visitor, day) counts and purchase rows to
    (visitor, creation day) counts before the join, so the join emits at
    most visit-days × lead-days rows per visitor instead of visits × leads.
    """
    visit_days = (sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
                  .groupBy("visitor_id", to_day("visit_date").alias("vday"))
                  .agg(F.count(F.lit(1)).alias("nv")))
    lead_days = (leads.where(dashboard_purchase(cfg) & F.col("visitor_id").isNotNull()
                             & F.col("created_at").isNotNull())
                 .groupBy("visitor_id", to_day("created_at").alias("lday"))
                 .agg(F.count(F.lit(1)).alias("nl")))
    return (visit_days.join(lead_days, "visitor_id")
            .groupBy(F.datediff("lday", "vday").alias("days_to_close"))
            .agg(F.sum(F.col("nv") * F.col("nl")).cast("long").alias("pairs")))
