"""Analyses around the dashboards: data gaps, visitor behaviour, spend
anomalies, attribution-model comparison and attributed returns.

All are lazy DataFrame functions over the same inputs as the reports.
Where several measures come from differently keyed sources (traffic,
attribution, spend), they are unioned into one shape and summed with a
single ``groupBy``, which treats a NULL key as a group and needs one
shuffle instead of a chain of full outer joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, AttributionConfig
from clicktrail.functions.columns import (UTM, exact_ratio, is_paid, month_start, roi, roi_label,
                                          to_day, week_start)
from clicktrail.operators import funnel as fn
from clicktrail.operators import spend as sp
from clicktrail.operators import touches as tc
from clicktrail.operators.timeline import ordered_scan
from clicktrail.sources.outputs import checkpointed
from clicktrail.plans import reports as rp

KEY4 = ["date", *UTM]


def _all_not_null(cols):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _stack_and_sum(parts: list[DataFrame], keys: list[str], measures: list[str]) -> DataFrame:
    """Unions frames that each carry some of ``measures`` and sums them per key."""
    full = [p.select(*keys, *[(F.col(m) if m in p.columns else F.lit(None)).alias(m) for m in measures])
            for p in parts]
    u = reduce(DataFrame.unionByName, full)
    return u.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


# ------------------------------------------------------------------ gaps

def spend_without_visits(sessions: DataFrame, feeds) -> DataFrame:
    """Merged spend of fully tagged campaign-days that no visit carries."""
    spend = sp.merged_spend(feeds).where(_all_not_null(UTM))
    traffic = (fn.traffic_keys(sessions).select(F.col("visit_date").alias("date"), *UTM)
               .where(_all_not_null(KEY4)).distinct())
    return spend.join(traffic, KEY4, "left_anti").select(*KEY4, "total_cost")


def visits_without_spend(sessions: DataFrame, feeds,
                         cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Paid campaign-days with visits but no spend row in any feed."""
    paid = (tc.paid_sessions(sessions, cfg)
            .select("visitor_id", to_day("visit_date").alias("date"), *UTM)
            .where(_all_not_null(["date", "utm_source", "utm_campaign"])))
    spent = sp.union_ad_feeds(feeds).select(F.col("spend_date").alias("date"), *UTM).distinct()
    return (paid.join(spent, KEY4, "left_anti")
            .groupBy(*KEY4)
            .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor_id").alias("visitors")))


def unattributed_leads(sessions: DataFrame, leads: DataFrame,
                       cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Leads last-paid-click cannot credit, with the first reason that applies."""
    lead_rows = tc.distinct_leads(leads)
    won = tc.attribute_leads(tc.paid_sessions(sessions, cfg), leads, cfg).select("lead_id")
    missing = lead_rows.join(won, "lead_id", "left_anti")
    per_visitor = (sessions.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id")
                   .agg(F.count(F.lit(1)).alias("visits"),
                        F.count(F.when(is_paid("medium", cfg), F.lit(1))).alias("paid_visits")))
    j = missing.join(per_visitor, "visitor_id", "left")
    reason = (F.when(F.col("visitor_id").isNull(), F.lit("no_visitor"))
              .when(F.col("visits").isNull(), F.lit("no_visits"))
              .when(F.col("paid_visits") == 0, F.lit("no_paid_visits"))
              .otherwise(F.lit("only_later_paid_visits")))
    return j.select("lead_id", reason.alias("reason"), "status_id", "amount")


# ------------------------------------------------------ visitor behaviour

def new_vs_returning_visitors_daily(sessions: DataFrame) -> DataFrame:
    """Per day, visitors on their first day versus visitors seen on an earlier day."""
    days = (sessions.where(F.col("visit_date").isNotNull() & F.col("visitor_id").isNotNull())
            .select("visitor_id", to_day("visit_date").alias("date")).distinct())
    first = days.groupBy("visitor_id").agg(F.min("date").alias("first_day"))
    j = days.join(first, "visitor_id")
    return (j.groupBy("date")
            .agg(F.count(F.when(F.col("first_day") == F.col("date"), F.lit(1))).alias("new_visitors"),
                 F.count(F.when(F.col("first_day") < F.col("date"), F.lit(1))).alias("returning_visitors")))


def weekly_new_visitor_retention(sessions: DataFrame) -> DataFrame:
    """Share of each week's first-time visitors seen again in each later week.

    A visitor's cohort is the week (Monday start) of their first visit over
    all traffic.  One row per cohort week and later week in which at least
    one of its visitors came back: ``weeks_after`` (1 = the next week),
    the cohort size, the returning visitors and their share.  Weeks in which
    nobody of the cohort came back have no row.

    Visits are first reduced to distinct (visitor, week) pairs -- combined
    map-side, so a visitor with a flood of visits leaves at most one row per
    week -- and the cohort size is read from each cohort's own week, so the
    only join is between the pairs and one row per visitor.
    """
    weeks = (sessions.where(F.col("visit_date").isNotNull() & F.col("visitor_id").isNotNull())
             .select("visitor_id", week_start(to_day("visit_date")).alias("week")).distinct())
    first = weeks.groupBy("visitor_id").agg(F.min("week").alias("cohort_week"))
    counts = (weeks.join(first, "visitor_id")
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
              .agg(F.count(F.lit(1)).alias("visitors")))
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("visitors"))).over(
        Window.partitionBy("cohort_week"))
    return (counts.withColumn("cohort_visitors", size)
            .where(F.col("weeks_after") > 0)
            .select("cohort_week", "weeks_after", "cohort_visitors",
                    F.col("visitors").alias("returning_visitors"),
                    (F.col("visitors") / F.col("cohort_visitors")).alias("retention")))


def suspected_bot_visitors(sessions: DataFrame, threshold: int = 100) -> DataFrame:
    """Visitor ids with more than ``threshold`` visit rows on some day."""
    per_day = (sessions.where(F.col("visitor_id").isNotNull())
               .groupBy("visitor_id", to_day("visit_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("n")))
    busiest = F.min(F.when(F.col("day").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("day"))))
    v = per_day.groupBy("visitor_id").agg(busiest.alias("b"), F.sum("n").alias("total_visits"))
    return (v.where(-F.col("b.neg") > threshold)
            .select("visitor_id", F.col("b.day").alias("busiest_day"),
                    (-F.col("b.neg")).cast("long").alias("max_daily_visits"),
                    F.col("total_visits").cast("long").alias("total_visits")))


def first_touch_cohort_revenue(sessions: DataFrame, leads: DataFrame,
                               cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Visitors by month and source of their first visit, with the leads,
    purchases and revenue those visitors bring at any time."""
    vd = F.col("visit_date")
    first = (sessions.where(vd.isNotNull() & F.col("visitor_id").isNotNull())
             .groupBy("visitor_id")
             .agg(F.min(F.struct(vd.alias("t"), F.col("source").isNull().alias("n"),
                                 F.col("source").alias("source"))).alias("f"))
             .select("visitor_id", month_start(to_day("f.t")).alias("cohort_month"),
                     F.col("f.source").alias("first_source")))
    won = F.col("status_id") == F.lit(cfg.won_status)
    per_visitor = (tc.distinct_leads(leads).where(F.col("visitor_id").isNotNull())
                   .groupBy("visitor_id")
                   .agg(F.count("lead_id").alias("leads"),
                        F.count(F.when(won, F.lit(1))).alias("purchases"),
                        F.sum(F.when(won, F.col("amount"))).alias("revenue")))
    return (first.join(per_visitor, "visitor_id", "left")
            .groupBy("cohort_month", "first_source")
            .agg(F.count("visitor_id").alias("visitors"),
                 F.coalesce(F.sum("leads"), F.lit(0)).cast("long").alias("leads"),
                 F.coalesce(F.sum("purchases"), F.lit(0)).cast("long").alias("purchases"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue")))


def channel_overlap(sessions: DataFrame) -> DataFrame:
    """Visitors shared by each pair of source values.

    Visits are reduced to distinct (visitor, source) first; the self-join on
    the visitor then emits, per visitor, one row per pair of the sources it
    used, which is bounded by the size of the source vocabulary, not by the
    visitor's traffic.
    """
    vs = (sessions.where(F.col("visitor_id").isNotNull() & F.col("source").isNotNull())
          .select("visitor_id", "source").distinct())
    a = vs.select("visitor_id", F.col("source").alias("source_a"))
    b = vs.select("visitor_id", F.col("source").alias("source_b"))
    pairs = a.join(b, "visitor_id").where(F.col("source_a") < F.col("source_b"))
    return pairs.groupBy("source_a", "source_b").agg(F.count(F.lit(1)).alias("shared_visitors"))


# ------------------------------------------------------------- spend

def daily_source_spend_dense(feeds) -> DataFrame:
    """Spend per source and day over both feeds, NULL spend as 0."""
    return (sp.union_ad_feeds(feeds)
            .groupBy("utm_source", F.col("spend_date").alias("date"))
            .agg(F.coalesce(F.sum("daily_spent"), F.lit(0)).cast("long").alias("x")))


def daily_spend_anomalies(feeds, days: int = 14, z_limit: float = 3.0) -> DataFrame:
    """Source-days whose spend departs more than ``z_limit`` sample deviations
    from the mean of the previous ``days`` days (missing days count 0).

    A range frame over the day number sums spend and squared spend over the
    baseline window; days without rows add nothing to either sum, which is
    the same as counting them 0.  The window runs per source over one row
    per day, so its size is bounded by the calendar.
    """
    x = daily_source_spend_dense(feeds)
    dn = F.datediff("date", F.lit("1970-01-01").cast("date"))
    w_src = Window.partitionBy("utm_source")
    w = Window.partitionBy("utm_source").orderBy("_dn").rangeBetween(-days, -1)
    d = (x.withColumn("_dn", dn)
         .withColumn("_first", F.min("_dn").over(w_src))
         .withColumn("_s", F.coalesce(F.sum("x").over(w), F.lit(0)).cast("long"))
         .withColumn("_ss", F.coalesce(F.sum(F.col("x") * F.col("x")).over(w), F.lit(0)).cast("long")))
    n = days
    mean = F.col("_s").cast("double") / F.lit(float(n))
    # Exact integer numerator of the sample variance: n·Σx² − (Σx)².
    var = (F.col("_ss") * F.lit(n) - F.col("_s") * F.col("_s")).cast("double") / F.lit(float(n * (n - 1)))
    d = d.where(F.col("_dn") - F.col("_first") >= days).select(
        "date", "utm_source", F.col("x").alias("total_cost"), mean.alias("baseline_mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("baseline_std"))
    z = (F.col("total_cost") - F.col("baseline_mean")) / F.col("baseline_std")
    return (d.where((F.col("baseline_std") > 0)
                    & (F.abs(F.col("total_cost") - F.col("baseline_mean")) > F.lit(z_limit) * F.col("baseline_std")))
            .select("*", z.alias("z")))


def campaign_pacing(feeds, overspend_ratio: float = 1.2) -> DataFrame:
    """Per campaign-day with spend: month-to-date spend of both feeds against
    the pace of the campaign's previous calendar month.

    ``expected_to_date_cost`` is the previous month's spend per day times the
    day of the month; ``pace`` is month-to-date spend over that, and
    ``overspending`` is true when pace exceeds ``overspend_ratio``.  A
    campaign with no spend in the previous month, or whose spend and refunds there
    add up to 0, has nothing to be measured against (NULL pace, not flagged).  NULL tags form their own campaign, as in the spend
    reports.

    Spend is summed per campaign-day first; the running sum then sees at
    most one row per day of one campaign-month, and the previous month's
    totals are one row per campaign-month, so nothing grows with raw rows.
    """
    daily = sp.merged_spend(feeds).where(F.col("date").isNotNull())
    month = month_start("date")
    monthly = (daily.groupBy(*UTM, month.alias("_m")).agg(F.sum("total_cost").alias("_mc"))
               .select(*[F.col(c).alias(f"_p_{c}") for c in UTM],
                       F.add_months("_m", 1).alias("_next"),
                       (F.col("_mc") / F.dayofmonth(F.last_day("_m"))).alias("previous_month_daily_cost")))
    w = (Window.partitionBy(*UTM, month).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = daily.select("date", *UTM, "total_cost",
                           F.sum("total_cost").over(w).alias("month_to_date_cost"),
                           month.alias("_m"))
    on = reduce(lambda a, b: a & b, [running[c].eqNullSafe(monthly[f"_p_{c}"]) for c in UTM],
                running["_m"] == monthly["_next"])
    expected = F.col("previous_month_daily_cost") * F.dayofmonth("date")
    pace = F.col("month_to_date_cost") / F.nullif(F.col("expected_to_date_cost"), F.lit(0.0))
    return (running.join(monthly, on, "left")
            .select("date", *UTM, "total_cost", "month_to_date_cost", "previous_month_daily_cost",
                    expected.alias("expected_to_date_cost"))
            .withColumn("pace", pace)
            .withColumn("overspending", F.coalesce(F.col("pace") > F.lit(overspend_ratio), F.lit(False))))


def _organic_visitor_days(sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    return (sessions.where((F.col("source") == F.lit(cfg.organic_source)) & F.col("visit_date").isNotNull()
                           & F.col("visitor_id").isNotNull())
            .select("visitor_id", to_day("visit_date").alias("day")).distinct())


def campaign_start_organic_lift(sessions: DataFrame, feeds,
                                cfg: AttributionConfig = DEFAULT_CONFIG, days: int = 7) -> DataFrame:
    """Organic visitors in the ``days`` before and from each campaign's first
    positive spend day.

    Distinct counts over a week cannot be added from days.  Instead each visit
    day stands for the start dates to which it is its visitor's nearest visit
    on that side, so a visitor counts once per start date.  Those dates form one
    range a side; range starts and ends are summed per day, and a running total over the
    calendar gives the visitors of every date.
    """
    starts = (sp.union_ad_feeds(feeds).where(_all_not_null(UTM) & (F.col("daily_spent") > 0))
              .groupBy(*UTM).agg(F.min("spend_date").alias("start_date")))
    visits = Window.partitionBy("visitor_id").orderBy("day")
    d = F.col("day")
    near = _organic_visitor_days(sessions, cfg).select(
        "day",
        F.greatest(F.date_add(F.lag("day").over(visits), 1), F.date_sub(d, days - 1)).alias("after_from"),
        F.least(F.lead("day").over(visits), F.date_add(d, days)).alias("before_to"))

    def edge(day, before, after):
        return F.struct(day.alias("start_date"), F.lit(before).alias("before"), F.lit(after).alias("after"))

    edges = near.select(F.inline(F.array(
        edge(F.col("after_from"), 0, 1), edge(F.date_add(d, 1), 1, -1), edge(F.date_add("before_to", 1), -1, 0))))
    dates = starts.select("start_date", F.lit(0).alias("before"), F.lit(0).alias("after")).distinct()
    per_day = edges.unionByName(dates).groupBy("start_date").agg(F.sum("before").alias("before"),
                                                                 F.sum("after").alias("after"))
    calendar = Window.partitionBy(F.lit(0)).orderBy("start_date")  # one row a day
    counts = per_day.select("start_date", F.sum("before").over(calendar).alias("organic_before"),
                            F.sum("after").over(calendar).alias("organic_after"))
    j = starts.join(counts, "start_date", "left")
    before = F.coalesce("organic_before", F.lit(0))
    after = F.coalesce("organic_after", F.lit(0))
    return j.select(*UTM, "start_date", before.alias("organic_before"), after.alias("organic_after"),
                    F.when(before > 0, after / before - 1).cast("double").alias("lift"))


def lagged_organic_spend_correlation(sessions: DataFrame, feeds,
                                     cfg: AttributionConfig = DEFAULT_CONFIG, max_lag: int = 14) -> DataFrame:
    """Pearson's r of daily spend with daily organic visitors ``lag`` days later.

    The calendar runs from the earliest to the latest day of either series;
    missing days are 0.  Each spend day is copied once per lag and joined to
    the organic series on the shifted day.
    """
    spend = sp.union_ad_feeds(feeds).groupBy(F.col("spend_date").alias("t")).agg(
        F.coalesce(F.sum("daily_spent"), F.lit(0)).alias("spend"))
    org = (_organic_visitor_days(sessions, cfg).groupBy(F.col("day").alias("t"))
           .agg(F.count(F.lit(1)).alias("organic")))
    all_days = spend.select("t").unionByName(org.select("t")).agg(F.min("t").alias("lo"),
                                                                  F.max("t").alias("hi"))
    cal = all_days.select(F.explode(F.sequence("lo", "hi")).alias("t"), "hi")
    s = cal.join(spend, "t", "left").select("t", "hi", F.coalesce("spend", F.lit(0)).cast("double").alias("x"))
    o = cal.join(org, "t", "left").select(F.col("t").alias("u"),
                                           F.coalesce("organic", F.lit(0)).cast("double").alias("y"))
    lagged = (s.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
              .withColumn("u", F.date_add("t", F.col("lag")))
              .where(F.col("u") <= F.col("hi")))
    j = lagged.join(o, "u")
    g = j.groupBy("lag").agg(F.count(F.lit(1)).alias("days"), F.covar_samp("x", "y").alias("c"),
                             F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    return g.select(F.col("lag").cast("int"), F.col("days").cast("long"),
                    F.when((F.col("days") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
                           F.col("c") / (F.col("sx") * F.col("sy"))).alias("correlation"))


def spend_response_regression(sessions: DataFrame, feeds,
                              cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per source, least squares of daily paid visitors on daily spend over
    the days with a spend row."""
    x = daily_source_spend_dense(feeds)
    y = (tc.paid_sessions(sessions, cfg).where(F.col("visit_date").isNotNull())
         .groupBy("utm_source", to_day("visit_date").alias("date"))
         .agg(F.count_distinct("visitor_id").alias("y")))
    j = (x.join(y, ["utm_source", "date"], "left")
         .select("utm_source", F.col("x").cast("double").alias("x"),
                 F.coalesce("y", F.lit(0)).cast("double").alias("y")))
    g = j.groupBy("utm_source").agg(F.count(F.lit(1)).alias("days"), F.covar_samp("x", "y").alias("cxy"),
                                    F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"),
                                    F.avg("x").alias("mx"), F.avg("y").alias("my"))
    ok = (F.col("days") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    return g.select("utm_source", F.col("days").cast("long"), slope.alias("slope"),
                    F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
                    F.when(ok & (F.col("vy") > 0),
                           F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"))


# ------------------------------------------------------- attribution models

def attribution_model_comparison(sessions: DataFrame, leads: DataFrame,
                                 cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Leads and won revenue per source under last-paid, first-paid and linear credit."""
    return _compare_models(sessions, leads, cfg, ["last_click", "first_click", "linear"])


def multi_touch_model_comparison(sessions: DataFrame, leads: DataFrame,
                                 cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Leads and won revenue per source under all five paid models: last and
    first click, linear, position-based and time-decay credit."""
    return _compare_models(sessions, leads, cfg,
                           ["last_click", "first_click", "linear", "position_based", "time_decay"])


def _compare_models(sessions: DataFrame, leads: DataFrame, cfg: AttributionConfig,
                    models: list[str]) -> DataFrame:
    """Per-source totals of each model over one set of journeys, stacked and summed with one groupBy."""
    j = tc.paid_journeys(tc.paid_sessions(sessions, cfg), leads, cfg)

    def by_source(name, df, leads, revenue):
        return df.groupBy("utm_source").agg(F.sum(leads).alias(f"{name}_leads"), F.sum(revenue).alias(f"{name}_revenue"))

    def shared(name, df):
        return by_source(name, df, "credited_leads", "credited_revenue")

    build = {
        "last_click": lambda: by_source("last_click", j.leads.select("_last.utm_source", F.lit(1).alias("_n"), "_won"),
                                        "_n", "_won"),
        "first_click": lambda: by_source("first_click", tc.first_click_totals(j), "leads", "won"),
        "linear": lambda: shared("linear", tc.linear_paid_credit(j, cfg)),
        "position_based": lambda: shared("position_based", tc.position_based_paid_credit(j, cfg)),
        "time_decay": lambda: shared("time_decay", tc.time_decay_paid_credit(j, cfg)),
    }
    whole_models = {"last_click", "first_click"}
    cols = [f"{m}_leads" for m in models] + [f"{m}_revenue" for m in models]
    s = _stack_and_sum([build[m]() for m in models], ["utm_source"], cols)
    types = {f"{m}_{part}": ("long" if m in whole_models else "double")
             for m in models for part in ("leads", "revenue")}
    return s.select("utm_source", *[F.coalesce(F.col(c), F.lit(0)).cast(types[c]).alias(c) for c in cols])


def _attributed_by(sessions, leads, feeds, keys, cfg):
    paid = tc.paid_sessions(sessions, cfg)
    won = F.col("status_id") == F.lit(cfg.won_status)
    att = (tc.attribute_leads(paid, leads, cfg).where(_all_not_null(keys)).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("leads_count"), F.count(F.when(won, F.lit(1))).alias("purchases_count"),
                F.sum(F.when(won, F.col("amount"))).alias("revenue")))
    cost = (sp.union_ad_feeds(feeds).where(_all_not_null(keys)).groupBy(*keys)
            .agg(F.sum("daily_spent").alias("total_cost")))
    s = _stack_and_sum([att, cost], keys, ["total_cost", "leads_count", "purchases_count", "revenue"])
    return s.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                             for c in ["total_cost", "leads_count", "purchases_count", "revenue"]])


def attributed_campaign_roi(sessions: DataFrame, leads: DataFrame, feeds,
                            cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole-period return per fully tagged campaign under last-paid-click, with a label."""
    b = _attributed_by(sessions, leads, feeds, UTM, cfg)
    r = roi("revenue", "total_cost")
    return b.select("*", r.alias("roi"), roi_label(r, cfg).alias("recommendation"))


def attributed_source_roi(sessions: DataFrame, leads: DataFrame, feeds,
                          cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole-period return per source under last-paid-click; each sale counts once."""
    b = _attributed_by(sessions, leads, feeds, ["utm_source"], cfg)
    return b.select("*", exact_ratio("total_cost", "leads_count").alias("cpl"),
                    exact_ratio("total_cost", "purchases_count").alias("cppu"),
                    roi("revenue", "total_cost").alias("roi"))


def weekly_source_summary(sessions: DataFrame, leads: DataFrame, feeds,
                          cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per source and week: paid visitors, attributed leads, purchases, revenue, spend and ROI."""
    paid = tc.paid_sessions(sessions, cfg)
    won = F.col("status_id") == F.lit(cfg.won_status)
    k = ["week", "utm_source"]
    visitors = (paid.where(F.col("utm_source").isNotNull() & F.col("visit_date").isNotNull())
                .groupBy(week_start(to_day("visit_date")).alias("week"), "utm_source")
                .agg(F.count_distinct("visitor_id").alias("paid_visitors")))
    att = (tc.attribute_leads(paid, leads, cfg).where(F.col("utm_source").isNotNull())
           .groupBy(week_start(to_day("visit_date")).alias("week"), "utm_source")
           .agg(F.count(F.lit(1)).alias("leads_count"), F.count(F.when(won, F.lit(1))).alias("purchases_count"),
                F.sum(F.when(won, F.col("amount"))).alias("revenue")))
    cost = (sp.union_ad_feeds(feeds).where(F.col("utm_source").isNotNull())
            .groupBy(week_start("spend_date").alias("week"), "utm_source")
            .agg(F.sum("daily_spent").alias("total_cost")))
    m = ["paid_visitors", "leads_count", "purchases_count", "revenue", "total_cost"]
    s = _stack_and_sum([visitors, att, cost], k, m)
    s = s.select(*k, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in m])
    return s.select("*", roi("revenue", "total_cost").alias("roi"))


# --------------------------------------------------------- approximations

def approx_daily_visitors(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per day (fixed memory per day)."""
    return (sessions.where(F.col("visit_date").isNotNull())
            .groupBy(to_day("visit_date").alias("date"))
            .agg(F.approx_count_distinct("visitor_id", rsd).cast("double").alias("visitors_estimate")))


def approx_source_visitors(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per source."""
    return (sessions.groupBy(F.col("source").alias("utm_source"))
            .agg(F.approx_count_distinct("visitor_id", rsd).cast("double").alias("visitors_estimate")))


def approx_campaign_day_visitors(sessions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate of distinct visitors per campaign-day (standard error about 0.7%).

    There are many campaign-days and most have few visitors, so this uses
    sketches that stay as small as their set until it is large.
    """
    sketch = F.hll_sketch_agg("visitor_id", lg_config_k)
    return (fn.traffic_keys(sessions).groupBy(*rp.KEY)
            .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("visitors_estimate")))


def approx_days_to_close_p90(sessions: DataFrame, leads: DataFrame, p: float = 0.9,
                             cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Nearest-rank percentile of visit-to-lead days from the pair histogram.

    The histogram has one row per distinct day count (a bounded domain), and
    the answer is the smallest value whose cumulative share reaches ``p``,
    so it is always one of the values and its rank error is zero.
    """
    h = rp.conversion_lag_histogram(sessions, leads, cfg)
    return (h.where(F.col("cumulative_share") >= F.lit(p))
            .agg(F.min("days_to_close").cast("double").alias("days_until_90_percent_sales")))


# ------------------------------------------------------------ consistency

def report_consistency_checks(sessions: DataFrame, leads: DataFrame, feeds,
                              cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Totals that must agree across reports after a refresh, one row per check."""
    paid = tc.paid_sessions(sessions, cfg)
    att = checkpointed(tc.attribute_leads(paid, leads, cfg))
    agg = rp.aggregate_last_paid_click(sessions, leads, feeds, cfg, attributed=att)
    feed_total = sp.union_ad_feeds(feeds).agg(F.sum("daily_spent").alias("v"))

    def side(name, frame: DataFrame, which: str) -> DataFrame:
        return frame.select(F.lit(name).alias("check"), F.lit(which).alias("side"),
                            F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("v"))

    def one(name, left: DataFrame, right: DataFrame | None = None) -> list[DataFrame]:
        parts = [side(name, left, "left")]
        if right is not None:
            parts.append(side(name, right, "right"))
        return parts

    checks = [
        *one("visitors_add_up", agg.agg(F.sum("visitors_count").alias("v")),
             paid.where(F.col("visitor_id").isNotNull()).agg(F.count_distinct("visitor_id").alias("v"))),
        *one("one_winner_per_lead", att.agg(F.count(F.lit(1)).alias("v")),
             att.agg(F.count_distinct("lead_id").alias("v"))),
        *one("no_later_winner",
             att.agg(F.count(F.when(F.col("visit_date") > F.col("created_at"), 1)).alias("v"))),
        *one("daily_spend_total", rp.source_daily_spend(feeds).agg(F.sum("total_cost").alias("v")), feed_total),
        *one("monthly_spend_total", rp.monthly_ad_spend(feeds).agg(F.sum("advertising_cost").alias("v")),
             feed_total),
    ]
    # Each side is a one-row total; stacking them and pivoting by side
    # avoids joining single rows together.
    stacked = reduce(DataFrame.unionByName, checks)
    out = stacked.groupBy("check").agg(
        F.coalesce(F.max(F.when(F.col("side") == "left", F.col("v"))), F.lit(0)).alias("left"),
        F.coalesce(F.max(F.when(F.col("side") == "right", F.col("v"))), F.lit(0)).alias("right"))
    return out.select("*", (F.col("left") == F.col("right")).alias("passed"))


# ------------------------------------------------------------ channel paths

# Steps by which paths with equally many leads are compared before any full path is built.
PATH_HEAD_STEPS = 50


def path_steps(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """The ``source/medium`` labels that visitors with a lead went through, in
    order and numbered from 1; consecutive equal labels are one step."""
    label = F.concat(F.coalesce("source", F.lit("(null)")), F.lit("/"), F.coalesce("medium", F.lit("(null)")))
    tags = ("source", "medium", "campaign")
    order = [F.col(c).asc_nulls_last() for c in tags]
    visits = (tc.visits_of_lead_visitors(sessions, leads)
              .select("visitor_id", "visit_date", *tags, label.alias("label"), F.lit(1).alias("_one")))
    last_key = F.struct("visit_date", *[x for c in tags for x in (F.col(c).isNull(), F.col(c))])
    prev = ordered_scan(visits, "visitor_id", "visit_date", order, "label", "_prev", how="last",
                        include_current=False, pick_key=last_key, pick="max")
    changes = prev.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("label")))
    numbered = ordered_scan(changes, "visitor_id", "visit_date", order, "_one", "step", how="sum")
    return numbered.select("visitor_id", "visit_date", "step", "label")


def path_groups(steps: DataFrame, leads: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Leads, purchases and revenue per distinct path, without any path's text.

    A lead's path is the first ``steps`` steps of its visitor.  Equal paths are
    told by that number and two running sums of 64-bit hashes of (step, label).
    ``visitor_id`` is one visitor who took the path.
    """
    def digest(*of):
        return F.xxhash64(*of).cast("decimal(20,0)")

    rows = steps.select("visitor_id", F.col("visit_date").alias("_t"), "step", F.lit(0).alias("_kind"),
                        F.lit(1).alias("_one"), digest("step", "label").alias("_a"), digest("label", "step").alias("_b"))
    lead_rows = (tc.distinct_leads(leads).where(F.col("visitor_id").isNotNull())
                 .select("visitor_id", F.col("created_at").alias("_t"), F.lit(1).alias("_kind"), "status_id", "amount"))
    scanned = ordered_scan(rows.unionByName(lead_rows, allowMissingColumns=True), "visitor_id", "_t",
                           [F.col("_kind"), F.col("step")], ["_one", "_a", "_b"], ["steps", "digest_a", "digest_b"],
                           how="sum", emit=F.col("_kind") == 1)
    won = F.col("status_id") == F.lit(cfg.won_status)
    return (scanned.groupBy("steps", "digest_a", "digest_b")
            .agg(F.min("visitor_id").alias("visitor_id"), F.count(F.lit(1)).alias("leads"),
                 F.count(F.when(won, F.lit(1))).alias("purchases"),
                 F.coalesce(F.sum(F.when(won, F.col("amount"))), F.lit(0)).cast("long").alias("revenue")))


def _with_path(groups: DataFrame, steps: DataFrame) -> DataFrame:
    """Adds ``path``, the text of each group's steps found in ``steps``; ``(none)`` without any."""
    taken = steps.select("visitor_id", "step", "label")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("step").isNotNull(),
                                                                      F.struct("step", "label")))),
                                    lambda s: s["label"]), " > ")
    return (groups.join(taken.withColumnRenamed("visitor_id", "_owner"),
                        (F.col("visitor_id") == F.col("_owner")) & (F.col("step") <= F.col("steps")), "left")
            .groupBy(*groups.columns).agg(F.when(F.col("steps") == 0, F.lit("(none)")).otherwise(text).alias("path")))


def top_conversion_paths(sessions: DataFrame, leads: DataFrame, n: int = 20,
                         cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ``n`` channel paths with most leads, with purchases and revenue.

    Paths are counted by digest.  Only those with enough leads are compared as
    text, first by their opening steps, and only paths that can still be in the
    result are built in full: a visitor with a very long history costs a long
    text only where that text is part of the report.
    """
    steps = checkpointed(path_steps(sessions, leads))
    groups = checkpointed(path_groups(steps, leads, cfg))
    fewest = groups.orderBy(F.col("leads").desc()).limit(n).agg(F.min("leads")).first()[0]
    heads = _with_path(groups.where(F.col("leads") >= F.lit(fewest)), steps.where(F.col("step") <= PATH_HEAD_STEPS))
    order = [F.col("leads").desc(), F.col("path").asc()]
    first = heads.orderBy(*order).limit(n).select("leads", "path").collect()
    if first:
        head = F.lit(first[-1]["path"])
        heads = heads.where((F.col("leads") > F.lit(fewest)) | (F.col("path") <= head) | F.col("path").startswith(head))
    return (_with_path(heads.drop("path"), steps).select("path", "leads", "purchases", "revenue")
            .orderBy(*order).limit(n))
