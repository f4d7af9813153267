"""The attribution and dashboard reports, as lazy DataFrame functions.

Each report takes the input DataFrames (``sessions``, ``leads`` and the spend
``feeds``, a mapping of feed name to DataFrame) and returns a DataFrame;
nothing is collected.  Reports deliberately differ where the dashboards they
reproduce differ -- see the docstrings: which visits count, whether counts
are distinct, and how missing spend or revenue shows up.

The dashboard reports (:func:`campaign_daily_spend`, :func:`source_summary`,
:func:`campaign_detail`, :func:`campaign_profitability`, :func:`source_roi`,
:func:`source_recommendation`) do no attribution: a sale is credited to every
visit of its buyer, even visits after the sale, which overstates return for
sources with repeat visitors.  The attributed reports credit one paid visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, AttributionConfig
from clicktrail.functions.columns import (UTM, exact_ratio, format_day, month_start, roi,
                                          roi_label, to_day, week_start, whole_percent)
from clicktrail.operators import funnel as fn
from clicktrail.operators import spend as sp
from clicktrail.operators import touches as tc

KEY = ["visit_date", *UTM]


def _asc(cols):
    return [F.col(c).asc_nulls_last() for c in cols]


# ---------------------------------------------------------------- attribution

def last_paid_click(sessions: DataFrame, leads: DataFrame,
                    cfg: AttributionConfig = DEFAULT_CONFIG, attributed: DataFrame | None = None) -> DataFrame:
    """Row-level last-paid-click: every paid visit row, with the lead it won.

    The attributed leads are joined back to the paid visits by plain
    equality of visitor, timestamp and tags, so a visit with a NULL in any
    of them carries no lead, a visit winning k leads appears k times, and
    identical copies of a winning visit all carry the lead.
    Order: amount descending (NULL last), then visit time and tags.
    ``attributed`` is a precomputed :func:`~clicktrail.operators.touches.attribute_leads`.
    """
    paid = tc.paid_sessions(sessions, cfg)
    won = tc.attribute_leads(paid, leads, cfg) if attributed is None else attributed
    keys = ["visitor_id", "visit_date", *UTM]
    out = paid.join(won.select(*keys, "lead_id", "created_at", "amount", "closing_reason", "status_id"),
                    keys, "left")
    return (out.select(*keys, "lead_id", "created_at", "amount", "closing_reason", "status_id")
            .orderBy(F.col("amount").desc_nulls_last(), *_asc(["visit_date", *UTM])))


def top_attributed_sales(sessions: DataFrame, leads: DataFrame, n: int = 10,
                         cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ``n`` highest-value rows of :func:`last_paid_click` under a total order.

    Spark plans ``orderBy().limit()`` as a top-k per partition followed by a
    merge, so no global sort of the attribution happens.
    """
    rows = last_paid_click(sessions, leads, cfg)
    return rows.orderBy(F.col("amount").desc_nulls_last(),
                        *_asc(["visit_date", *UTM, "visitor_id", "lead_id"])).limit(n)


def attributed_funnel(attributed: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per campaign-day of the winning visit: attributed leads, purchases (status
    142 only) and their revenue (NULL if none)."""
    won = F.col("status_id") == F.lit(cfg.won_status)
    return (attributed.groupBy(to_day("visit_date").alias("visit_date"), *UTM)
            .agg(F.count_distinct("lead_id").alias("leads_count"),
                 F.count_distinct(F.when(won, F.col("lead_id"))).alias("purchases_count"),
                 F.sum(F.when(won, F.col("amount"))).alias("revenue")))


def aggregate_last_paid_click(sessions: DataFrame, leads: DataFrame, feeds,
                              cfg: AttributionConfig = DEFAULT_CONFIG,
                              attributed: DataFrame | None = None) -> DataFrame:
    """Daily attributed campaign report.

    Rows are the campaign-days that are some visitor's last paid visit ever;
    visitors count there once.  Spend of both feeds is merged per key.  Leads
    go to their last paid visit *before the lead*, so leads and spend of a
    campaign-day that is nobody's last visit are not shown.  A key with a
    NULL part matches no spend and no lead.  ``visit_date`` is ISO text.
    """
    paid = tc.paid_sessions(sessions, cfg)
    won = tc.attribute_leads(paid, leads, cfg) if attributed is None else attributed
    return assemble_campaign_report(tc.last_paid_visit(paid), sp.merged_spend(feeds, day_name="visit_date"),
                                    won, cfg)


def assemble_campaign_report(last_visits: DataFrame, spend: DataFrame, attributed: DataFrame,
                             cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The daily attributed campaign report from its three parts: each
    visitor's last paid visit, merged spend per campaign-day (``visit_date``
    and tags) and the attributed leads."""
    visitors = (last_visits
                .groupBy(to_day("visit_date").alias("visit_date"), *UTM)
                .agg(F.count("visitor_id").alias("visitors_count")))
    funnel = attributed_funnel(attributed, cfg)
    out = visitors.join(spend, KEY, "left").join(funnel, KEY, "left")
    return (out.select(format_day("visit_date").alias("visit_date"), "visitors_count", *UTM,
                       F.col("total_cost").cast("long").alias("total_cost"),
                       F.coalesce("leads_count", F.lit(0)).alias("leads_count"),
                       F.coalesce("purchases_count", F.lit(0)).alias("purchases_count"),
                       F.col("revenue").cast("long").alias("revenue"))
            .orderBy(F.col("visit_date").asc_nulls_last(), F.col("visitors_count").desc(),
                     *_asc(UTM), F.col("revenue").desc_nulls_last()))


def top_campaign_days(sessions: DataFrame, leads: DataFrame, feeds, n: int = 15,
                      cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ``n`` campaign-days of :func:`aggregate_last_paid_click` with the most revenue."""
    return (aggregate_last_paid_click(sessions, leads, feeds, cfg)
            .orderBy(F.col("revenue").desc_nulls_last(), *_asc(KEY)).limit(n))


def attributed_campaign_day_metrics(sessions: DataFrame, leads: DataFrame, feeds,
                                    cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """:func:`aggregate_last_paid_click` with unit costs, ROI and conversion rates.

    Missing cost or revenue counts as 0; every ratio is exact, rounded to two
    places half away from zero, NULL on a zero divisor.
    """
    r = aggregate_last_paid_click(sessions, leads, feeds, cfg)
    cost = F.coalesce("total_cost", F.lit(0))
    rev = F.coalesce("revenue", F.lit(0))
    return r.select("*",
                    exact_ratio(cost, "visitors_count", 2).alias("cpu"),
                    exact_ratio(cost, "leads_count", 2).alias("cpl"),
                    exact_ratio(cost, "purchases_count", 2).alias("cppu"),
                    roi(rev, cost, 2).alias("roi"),
                    exact_ratio("leads_count", "visitors_count", 2, times=100).alias("visit_to_lead_conversion"),
                    exact_ratio("purchases_count", "leads_count", 2, times=100).alias("lead_to_sale_conversion"))


# ------------------------------------------------------------ dashboard base

def _null_unless_full_key(c: str):
    full = F.col("utm_source").isNotNull() & F.col("utm_medium").isNotNull() \
        & F.col("utm_campaign").isNotNull() & F.col("visit_date").isNotNull()
    return F.when(full, F.col(c)).alias(c)


def _dashboard_spend(feeds, cfg):
    """Spend per campaign-day as the dashboards join it: per feed, or over both feeds."""
    if cfg.merge_feeds:
        return sp.merged_spend(feeds, day_name="visit_date")
    return sp.per_feed_spend(feeds, day_name="visit_date").drop("feed")


def campaign_daily_spend(sessions: DataFrame, leads: DataFrame, feeds,
                         cfg: AttributionConfig = DEFAULT_CONFIG, shared: dict | None = None) -> DataFrame:
    """Dashboard base table per campaign-day and feed.

    ``visitors_count`` counts visits, not people; ``leads_count`` and
    ``purchases_count`` count (visit, lead row) pairs of the same visitor.
    Spend is summed per feed, so a key found in both feeds gives two rows
    (one with ``cfg.merge_feeds``).
    The lead measures are joined by plain equality of the key, so a key with
    a NULL part shows NULL leads, purchases, revenue and cost.
    """
    t, spend = _shared_parts(sessions, leads, feeds, cfg, shared)
    traffic = t.select(*KEY, F.col("visits").alias("visitors_count"),
                       _null_unless_full_key("lead_pairs"),
                       _null_unless_full_key("purchases_count"),
                       _null_unless_full_key("revenue"))
    out = traffic.join(spend, KEY, "left")
    return (out.select("visit_date", "visitors_count", *UTM,
                       F.col("total_cost").cast("long").alias("total_cost"),
                       F.col("lead_pairs").alias("leads_count"), "purchases_count", "revenue")
            .orderBy(F.col("visit_date").asc_nulls_last(), F.col("visitors_count").desc(),
                     *_asc(UTM), F.col("revenue").desc_nulls_last()))


def shared_dashboard_parts(sessions: DataFrame, leads: DataFrame, feeds,
                           cfg: AttributionConfig = DEFAULT_CONFIG) -> dict:
    """The parts several dashboard reports share: the all-touch measures per
    campaign-day (:func:`~clicktrail.operators.funnel.pair_totals`) and the spend (``visit_date`` and tags).  A refresh
    writes them once and passes them to each report as ``shared``."""
    return {"funnel": fn.pair_totals(sessions, leads, KEY, cfg),
            "spend": _dashboard_spend(feeds, cfg)}


def _shared_parts(sessions, leads, feeds, cfg, shared):
    parts = shared if shared is not None else shared_dashboard_parts(sessions, leads, feeds, cfg)
    return parts["funnel"], parts["spend"]


def _funnel_with_feed_spend(sessions, leads, feeds, cfg, shared=None):
    funnel, spend = _shared_parts(sessions, leads, feeds, cfg, shared)
    return funnel.join(spend, KEY, "left")


def source_summary(sessions: DataFrame, leads: DataFrame, feeds,
                   cfg: AttributionConfig = DEFAULT_CONFIG, shared: dict | None = None) -> DataFrame:
    """Campaign-day funnel and per-feed spend summed to ``utm_source``.

    Sums of the distinct per-key counts, so a visitor active on several days
    counts several times; a key in both feeds counts its funnel twice.
    Spend on keys without visits is not included.  Ratios are exact and
    unrounded.  Order: ROI descending, NULL last.
    """
    s = (_funnel_with_feed_spend(sessions, leads, feeds, cfg, shared)
         .groupBy("utm_source")
         .agg(F.sum("visitors_count").alias("visitors_count"),
              F.sum("total_cost").alias("total_cost"),
              F.sum("leads_count").alias("leads_count"),
              F.sum("purchases_count").alias("purchases_count"),
              F.sum("revenue").alias("revenue")))
    return (s.select("utm_source",
                     *[F.col(c).cast("long").alias(c) for c in
                       ["visitors_count", "total_cost", "leads_count", "purchases_count", "revenue"]],
                     exact_ratio("total_cost", "visitors_count").alias("cpu"),
                     exact_ratio("total_cost", "leads_count").alias("cpl"),
                     exact_ratio("total_cost", "purchases_count").alias("cppu"),
                     roi("revenue", "total_cost").alias("roi"))
            .orderBy(F.col("roi").desc_nulls_last()))


def campaign_detail(sessions: DataFrame, leads: DataFrame, feeds,
                    cfg: AttributionConfig = DEFAULT_CONFIG, truncate_conversions: bool = True,
                    shared: dict | None = None) -> DataFrame:
    """Dashboard detail per campaign-day (and feed when a key is in both).

    Cost and revenue are zero-filled; unit costs and ROI are exact and
    rounded to two places.  The conversion rates are 100 × the whole-number
    quotient of the counts, as the dashboard computes them
    (``truncate_conversions=False`` gives exact percentages instead).
    """
    j = _funnel_with_feed_spend(sessions, leads, feeds, cfg, shared)
    cost = F.coalesce(F.col("total_cost"), F.lit(0)).cast("long")
    rev = F.coalesce(F.col("revenue"), F.lit(0)).cast("long")
    j = j.select(*KEY, "visitors_count", cost.alias("total_cost"), "leads_count",
                 "purchases_count", rev.alias("revenue"))
    if truncate_conversions:
        v2l = whole_percent("leads_count", "visitors_count")
        l2s = whole_percent("purchases_count", "leads_count")
    else:
        v2l = exact_ratio("leads_count", "visitors_count", 2, times=100)
        l2s = exact_ratio("purchases_count", "leads_count", 2, times=100)
    return (j.select("*",
                     exact_ratio("total_cost", "visitors_count", 2).alias("cpu"),
                     exact_ratio("total_cost", "leads_count", 2).alias("cpl"),
                     exact_ratio("total_cost", "purchases_count", 2).alias("cppu"),
                     roi("revenue", "total_cost", 2).alias("roi"),
                     v2l.alias("visit_to_lead_conversion"),
                     l2s.alias("lead_to_sale_conversion"),
                     week_start("visit_date").alias("week"),
                     month_start("visit_date").alias("month"))
            .orderBy(F.col("visit_date").asc_nulls_last(), F.col("visitors_count").desc(),
                     *_asc(UTM), F.col("revenue").desc_nulls_last()))


def filter_campaign_detail(detail: DataFrame, start=None, end=None, sources=(), media=(),
                           campaigns=()) -> DataFrame:
    """Slices :func:`campaign_detail` by an inclusive day range and tag lists.

    An empty list or a missing bound applies no filter; a NULL value fails
    any filter on its column.  The predicates stay above the joins, and
    Catalyst pushes the tag and date tests down to the scans where it can.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("visit_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("visit_date") <= F.lit(end).cast("date"))
    for c, values in (("utm_source", sources), ("utm_medium", media), ("utm_campaign", campaigns)):
        if values:
            cond = cond & F.col(c).isin(list(values))
    return detail.where(cond)


def campaign_profitability(sessions: DataFrame, leads: DataFrame, feeds,
                           cfg: AttributionConfig = DEFAULT_CONFIG, shared: dict | None = None) -> DataFrame:
    """One row per feed and campaign-day with a spend record.

    The all-touch funnel is zero-filled where the key has no visits, so
    spend without traffic shows ROI −100.  Order: ROI descending NULL last,
    then date and source.
    """
    funnel, spend = _shared_parts(sessions, leads, feeds, cfg, shared)
    j = spend.join(funnel, KEY, "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
         for c in ["visitors_count", "leads_count", "purchases_count", "revenue"]}
    j = j.select(F.col("visit_date").alias("date"), *UTM,
                 F.col("total_cost").cast("long").alias("total_cost"), *z.values())
    return (j.select("*",
                     exact_ratio("total_cost", "visitors_count", 2).alias("cpu"),
                     exact_ratio("total_cost", "leads_count", 2).alias("cpl"),
                     exact_ratio("total_cost", "purchases_count", 2).alias("cppu"),
                     roi("revenue", "total_cost", 2).alias("roi"))
            .orderBy(F.col("roi").desc_nulls_last(), F.col("date").asc_nulls_last(),
                     F.col("utm_source").asc_nulls_last()))


def _source_cost_and_revenue(sessions, leads, feeds, cfg, shared=None):
    cost = sp.source_spend(feeds)
    if shared is None:
        revenue = (fn.pair_totals(sessions, leads, ["utm_source"], cfg, keyed=fn.traffic_keys(sessions))
                   .select("utm_source", "revenue"))
    else:   # every pair belongs to one campaign-day, so revenue adds up over them
        revenue = shared["funnel"].groupBy("utm_source").agg(F.sum("revenue").alias("revenue"))
    return (cost.join(revenue, "utm_source", "left")
            .select("utm_source", F.col("total_cost").cast("long").alias("total_cost"),
                    F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue")))


def source_roi(sessions: DataFrame, leads: DataFrame, feeds,
               cfg: AttributionConfig = DEFAULT_CONFIG, shared: dict | None = None) -> DataFrame:
    """Per source with spend: all-time cost, revenue of every purchase pair of
    the source's visits, and ROI rounded to two places.  Sources join on
    exact text only, so this can disagree with :func:`source_summary`.
    Order: ROI descending, NULL first."""
    base = _source_cost_and_revenue(sessions, leads, feeds, cfg, shared)
    return (base.select("*", roi("revenue", "total_cost", 2).alias("roi"))
            .orderBy(F.col("roi").desc_nulls_first()))


def source_recommendation(sessions: DataFrame, leads: DataFrame, feeds,
                          cfg: AttributionConfig = DEFAULT_CONFIG, shared: dict | None = None) -> DataFrame:
    """:func:`source_roi` with a keep / improve / pause / no-data label decided on
    the unrounded ROI.  Order: ROI descending, NULL last."""
    base = _source_cost_and_revenue(sessions, leads, feeds, cfg, shared)
    r = roi("revenue", "total_cost")
    return (base.select("*", roi("revenue", "total_cost", 2).alias("roi"),
                        roi_label(r, cfg).alias("recommendation"))
            .orderBy(F.col("roi").desc_nulls_last()))


def all_touch_funnel(sessions: DataFrame, leads: DataFrame,
                     cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    return fn.all_touch_funnel(sessions, leads, cfg)


all_touch_funnel.__doc__ = fn.all_touch_funnel.__doc__


# ----------------------------------------------------------- simple counts

def total_visitors(sessions: DataFrame) -> DataFrame:
    """Distinct non-NULL visitors over all traffic; one row, 0 when empty."""
    return sessions.agg(F.count_distinct("visitor_id").alias("visitors"))


def daily_visitors(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per calendar day; NULL days form one row.  Order: day."""
    return (sessions.groupBy(to_day("visit_date").alias("date"))
            .agg(F.count_distinct("visitor_id").alias("visitors_count"))
            .orderBy(F.col("date").asc_nulls_last()))


def source_visitors(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per exact source value.  Order: count descending."""
    return (sessions.groupBy(F.col("source").alias("utm_source"))
            .agg(F.count_distinct("visitor_id").alias("visitors_count"))
            .orderBy(F.col("visitors_count").desc(), F.col("utm_source").asc_nulls_last()))


def total_leads(leads: DataFrame) -> DataFrame:
    """Lead rows with a lead id, repeated rows included; one row."""
    return leads.agg(F.count("lead_id").alias("total_leads"))


def click_to_lead_conversion(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """100 × distinct leads of visitors who visited ÷ distinct visitors; NULL on
    no visitors.  May exceed 100.

    Visitors are reduced to distinct ids and leads to distinct (visitor,
    lead) before the left join, so it emits one row per visitor and lead.
    """
    visitors = sessions.where(F.col("visitor_id").isNotNull()).select("visitor_id").distinct()
    lead_ids = (leads.where(F.col("visitor_id").isNotNull() & F.col("lead_id").isNotNull())
                .select("visitor_id", "lead_id").distinct())
    c = visitors.join(lead_ids, "visitor_id", "left").agg(
        F.count_distinct("lead_id").alias("n"), F.count_distinct("visitor_id").alias("d"))
    return c.select(exact_ratio("n", "d", times=100).alias("click_to_lead_conversion"))


def lead_to_sale_conversion(leads: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """100 × purchase rows ÷ rows with a lead id, over all lead rows; NULL when empty."""
    won = fn.dashboard_purchase(cfg)
    c = leads.agg(F.count(F.when(won, F.col("lead_id"))).alias("n"), F.count("lead_id").alias("d"))
    return c.select(exact_ratio("n", "d", times=100).alias("lead_to_sale_conversion"))


def source_daily_spend(feeds) -> DataFrame:
    """Spend per day and exact source over both feeds.  Order: day, then cost
    descending with NULL first."""
    u = sp.union_ad_feeds(feeds)
    return (u.groupBy(F.col("spend_date").alias("date"), "utm_source")
            .agg(F.sum("daily_spent").cast("long").alias("total_cost"))
            .orderBy(F.col("date").asc_nulls_last(), F.col("total_cost").desc_nulls_first()))


def monthly_organic_visitors(sessions: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct visitors per month among visits whose source is exactly organic."""
    return (sessions.where(F.col("source") == F.lit(cfg.organic_source))
            .groupBy(month_start(to_day("visit_date")).alias("month"))
            .agg(F.count_distinct("visitor_id").alias("organic_visitors"))
            .orderBy(F.col("month").asc_nulls_last()))


def monthly_ad_spend(feeds) -> DataFrame:
    """Spend per month across both feeds."""
    u = sp.union_ad_feeds(feeds)
    return (u.groupBy(month_start("spend_date").alias("month"))
            .agg(F.sum("daily_spent").cast("long").alias("advertising_cost"))
            .orderBy(F.col("month").asc_nulls_last()))


def days_to_close_p90(sessions: DataFrame, leads: DataFrame,
                      cfg: AttributionConfig = DEFAULT_CONFIG, p: float | None = None) -> DataFrame:
    """Exact interpolated percentile (default 0.9) of visit-to-lead days over
    all purchase pairs of the same visitor; NULL when there are none.

    The pairs are counted per day value (:func:`lag_counts`) and the
    percentile takes those counts as frequencies, which gives the same value
    as sorting every pair.
    """
    p = cfg.close_percentile if p is None else p
    counts = fn.lag_counts(sessions, leads, cfg)
    return counts.agg(F.percentile(F.col("days_to_close"), F.lit(p), F.col("pairs"))
                      .cast("double").alias("days_until_90_percent_sales"))


def conversion_lag(sessions: DataFrame, leads: DataFrame,
                   cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per purchase pair: signed calendar days from the visit to lead creation."""
    return fn.purchase_pairs(sessions, leads, cfg)


def conversion_lag_histogram(sessions: DataFrame, leads: DataFrame,
                             cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Purchase pairs per day count with the cumulative share up to it.

    The running share is a window over the distinct day values only, which
    are few whatever the traffic.
    """
    from pyspark.sql import Window
    counts = fn.lag_counts(sessions, leads, cfg)
    w = Window.orderBy("days_to_close").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("pairs").over(Window.partitionBy())
    return (counts.select("days_to_close", "pairs",
                          (F.sum("pairs").over(w) / total).cast("double").alias("cumulative_share"))
            .orderBy("days_to_close"))


def conversion_lag_by_source(sessions: DataFrame, leads: DataFrame,
                             cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Median and 90th percentile of days from the attributed paid click to a
    won lead, per source of the click."""
    paid = tc.paid_sessions(sessions, cfg)
    won = tc.attribute_leads(paid, leads, cfg).where(F.col("status_id") == F.lit(cfg.won_status))
    lag = F.datediff(to_day("created_at"), to_day("visit_date"))
    return (won.groupBy("utm_source")
            .agg(F.count("lead_id").alias("purchases"),
                 F.percentile(lag, F.lit(0.5)).cast("double").alias("p50_days"),
                 F.percentile(lag, F.lit(0.9)).cast("double").alias("p90_days")))


# ------------------------------------------------------ visitors by period

def source_visitors_by_period(sessions: DataFrame, grains=("day", "week", "month")) -> DataFrame:
    """Distinct visitors per source and period at each grain, recounted from
    the visits at every grain (distinct counts do not add up).

    Visits are first reduced to one row per (day, source, visitor); each
    grain then counts over that much smaller set.
    """
    base = (sessions.where(F.col("visit_date").isNotNull())
            .select(to_day("visit_date").alias("d"), "source", "visitor_id")
            .dropDuplicates(["d", "source", "visitor_id"]))
    start = {"day": F.col("d"), "week": week_start("d"), "month": month_start("d")}
    parts = [base.groupBy(F.lit(g).alias("grain"), start[g].alias("period_start"), "source")
             .agg(F.count_distinct("visitor_id").alias("visitors_count")) for g in grains]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------- correlation

def pearson(df: DataFrame, x: str, y: str, n_name: str) -> DataFrame:
    """Row count and Pearson's r of two columns; NULL when fewer than two rows
    or either side is constant (no division by a zero deviation)."""
    return df.agg(F.count(F.lit(1)).alias(n_name),
                  F.covar_samp(x, y).alias("_c"), F.stddev_samp(x).alias("_sx"),
                  F.stddev_samp(y).alias("_sy")) \
        .select(n_name, F.when((F.col(n_name) >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
                               F.col("_c") / (F.col("_sx") * F.col("_sy"))).alias("correlation"))


def organic_spend_correlation(sessions: DataFrame, feeds,
                              cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pearson's r between monthly organic visitors and monthly ad spend,
    aligned on the union of months with a missing side as 0."""
    org = monthly_organic_visitors(sessions, cfg).where(F.col("month").isNotNull())
    cost = monthly_ad_spend(feeds).where(F.col("month").isNotNull())
    j = org.join(cost, "month", "full_outer").select(
        F.coalesce("organic_visitors", F.lit(0)).cast("double").alias("x"),
        F.coalesce("advertising_cost", F.lit(0)).cast("double").alias("y"))
    return pearson(j, "x", "y", "months").select(F.col("months").cast("long"), "correlation")
