"""Forward-looking views: revenue forecast, budget reallocation and lead scoring.

These have no single correct answer; each function states its model.  All
fitting is done by Spark: least squares with the built-in regression
aggregates per source, logistic regression with ``pyspark.ml``.  Only
per-source summaries (one row per source) meet pandas, in the budget
allocation, whose water-filling needs a sort over the sources.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.config import DEFAULT_CONFIG, AttributionConfig
from clicktrail.functions.columns import is_paid, to_day
from clicktrail.operators import spend as sp
from clicktrail.operators import touches as tc
from clicktrail.operators.timeline import ordered_scan
from clicktrail.sources.outputs import checkpointed

# The Python function below runs on executors; ship it with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def daily_source_history(sessions: DataFrame, leads: DataFrame, feeds,
                         cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per source and calendar day: won attributed revenue (by day of the won
    lead) and spend.  All sources share one calendar, from the first to the last
    day of either series of any source; missing days are 0."""
    won_leads = tc.distinct_leads(leads).where(F.col("status_id") == F.lit(cfg.won_status))
    # Few visitors have a won lead.  Their visits are kept, as attribution reads them twice.
    visits = checkpointed(tc.visits_of_lead_visitors(tc.paid_sessions(sessions, cfg), won_leads))
    won = (tc.attribute_leads(visits, won_leads, cfg).where(F.col("utm_source").isNotNull())
           .groupBy("utm_source", to_day("created_at").alias("date"))
           .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue")))
    spend = (sp.union_ad_feeds(feeds).where(F.col("utm_source").isNotNull())
             .groupBy("utm_source", F.col("spend_date").alias("date"))
             .agg(F.coalesce(F.sum("daily_spent"), F.lit(0)).alias("spend")))
    # Kept, as the calendar and the forecasts read these few rows several times.
    both = checkpointed(won.unionByName(spend, allowMissingColumns=True))
    whole = Window.partitionBy()
    span = (both.groupBy("utm_source").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
            .select("utm_source", F.min("lo").over(whole).alias("lo"), F.max("hi").over(whole).alias("hi")))
    cal = span.select("utm_source", F.explode(F.sequence("lo", "hi")).alias("date"))
    daily = both.groupBy("utm_source", "date").agg(F.sum("revenue").alias("revenue"), F.sum("spend").alias("spend"))
    return (cal.join(daily, ["utm_source", "date"], "left")
            .select("utm_source", "date", F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue"),
                    F.coalesce("spend", F.lit(0)).cast("double").alias("spend")))


def daily_revenue_forecast(sessions: DataFrame, leads: DataFrame, feeds, horizon_days: int = 28,
                           half_life_days: int = 56, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily won revenue per source for the ``horizon_days`` after the last day of all data.

    Model per source: a line of daily revenue on recent spend (the mean of the
    28 days up to that day), fitted by least squares over the whole history,
    where a day counts half as much as one ``half_life_days`` later; times a
    weekday factor (mean revenue on that weekday over the mean of all days);
    floored at 0.  Spend is taken to stay at its latest level.
    """
    h = daily_source_history(sessions, leads, feeds, cfg)
    source = Window.partitionBy("utm_source")
    h = h.withColumns({"recent_spend": F.avg("spend").over(source.orderBy("date").rowsBetween(-27, 0)),
                       "last_day": F.max("date").over(source)})
    h = h.withColumn("_w", F.pow(F.lit(2.0), F.datediff("date", "last_day") / half_life_days))
    x, y, w = F.col("recent_spend"), F.col("revenue"), F.col("_w")
    sums = h.groupBy("utm_source", "last_day").agg(
        F.sum(w).alias("w"), F.sum(w * x).alias("x"), F.sum(w * y).alias("y"), F.sum(w * x * x).alias("xx"),
        F.sum(w * x * y).alias("xy"), F.max_by("recent_spend", "date").alias("recent_spend"))
    spread = F.col("xx") - F.col("x") * F.col("x") / F.col("w")
    slope = F.when(spread > 1e-9 * F.col("xx"), (F.col("xy") - F.col("x") * F.col("y") / F.col("w")) / spread).otherwise(0.0)
    line = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("y") - F.col("slope") * F.col("x")) / F.col("w"))
    wd = (h.groupBy("utm_source", F.dayofweek("date").alias("wd")).agg(F.avg("revenue").alias("wd_mean"))
          .withColumn("_all", F.avg("wd_mean").over(source))
          .select("utm_source", "wd", F.when(F.col("_all") > 0, F.col("wd_mean") / F.col("_all"))
                  .otherwise(F.lit(1.0)).alias("weekday_factor")))
    days = F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days)))
    future = line.select("*", days.alias("date")).withColumn("wd", F.dayofweek("date"))
    level = F.col("intercept") + F.col("slope") * F.col("recent_spend")
    return future.join(wd, ["utm_source", "wd"], "left").select(
        "utm_source", "date",
        F.greatest(F.lit(0.0), level * F.coalesce("weekday_factor", F.lit(1.0))).alias("forecast_revenue"),
        "slope", "intercept", "recent_spend")


_ALLOC = T.StructType([T.StructField("utm_source", T.StringType()),
                       T.StructField("suggested_daily_spend", T.DoubleType())])


def _water_fill(pdf: pd.DataFrame) -> pd.DataFrame:
    """Maximises Σ b·ln(1 + s) subject to Σ s = budget, s >= 0 (sources with b <= 0 get 0).

    Without any b > 0 nothing speaks for a move, and spend stays as it is."""
    budget = float(pdf["budget"].iloc[0])
    b = pdf["response"].fillna(0.0).to_numpy(dtype=float)
    s = np.zeros(len(b))
    active = b > 0
    if not active.any():
        s = pdf["current"].to_numpy(dtype=float)
    while active.any():
        lam = b[active].sum() / (budget + active.sum())     # s_i = b_i / lam - 1
        s_try = np.where(active, b / lam - 1.0, 0.0)
        if (s_try[active] >= 0).all():
            s = s_try
            break
        active &= s_try > 0
    return pd.DataFrame({"utm_source": pdf["utm_source"], "suggested_daily_spend": s})


def budget_reallocation(sessions: DataFrame, leads: DataFrame, feeds,
                        cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Moves the daily budget between sources to maximise attributed revenue.

    Response per source: least squares of daily won revenue on ln(1 + daily
    spend) over days with spend (diminishing returns); ``response`` is the
    slope.  The budget is the mean daily spend of all sources from the first to
    the last day with spend; the suggestion maximises the summed fitted revenue
    under that budget (``s_i = response_i / λ − 1`` where positive).
    """
    h = daily_source_history(sessions, leads, feeds, cfg)
    spent = F.col("spend") > 0
    fitted = h.groupBy("utm_source").agg(
        F.regr_slope(F.when(spent, F.col("revenue")), F.when(spent, F.log1p(F.greatest("spend", F.lit(0.0))))).alias("response"),
        F.count_if(spent).alias("spend_days"), F.sum("spend").alias("_total"),
        F.min(F.when(spent, F.col("date"))).alias("_from"), F.max(F.when(spent, F.col("date"))).alias("_to"))
    whole = Window.partitionBy()
    days = F.datediff(F.max("_to").over(whole), F.min("_from").over(whole)) + 1
    base = fitted.withColumn("current_daily_spend", F.greatest(F.col("_total"), F.lit(0.0)) / days).where("spend_days > 0")
    base = base.withColumn("budget", F.sum("current_daily_spend").over(Window.partitionBy()))
    alloc = (base.select(F.lit(0).alias("_g"), "utm_source", "response", "budget", F.col("current_daily_spend").alias("current"))
             .groupBy("_g").applyInPandas(_water_fill, _ALLOC))
    out = base.join(alloc, "utm_source")
    gain = (F.coalesce("response", F.lit(0.0))
            * (F.log1p("suggested_daily_spend") - F.log1p("current_daily_spend")))
    return out.select("utm_source", "current_daily_spend", "suggested_daily_spend", "response", "spend_days",
                      gain.alias("expected_daily_revenue_change"))


# ------------------------------------------------------------ lead scoring

FEATURES = ["visits_before", "paid_visits_before", "paid_share", "visits_per_day", "days_since_first_visit", "hour_created"]


def lead_features(sessions: DataFrame, leads: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per distinct lead: visit-history features up to its creation.

    Running visit counts come from an ordered scan over the visitor's
    timeline (no visit × lead pairs); the first visit is a per-visitor
    minimum.  Visit counts are logarithms.  The lead's amount is left out: it is
    mostly filled in once a lead is won, so it would give the answer away.
    """
    lead_rows = tc.distinct_leads(leads).where(F.col("created_at").isNotNull())
    visits = (sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
              .select("visitor_id", F.col("visit_date").alias("_t"), F.lit(0).alias("_kind"),
                      F.lit(1).alias("_one"), F.when(is_paid("medium", cfg), 1).otherwise(0).alias("_paid")))
    lr = lead_rows.where(F.col("visitor_id").isNotNull()).select(
        "visitor_id", F.col("created_at").alias("_t"), F.lit(1).alias("_kind"), F.lit(0).alias("_one"),
        F.lit(0).alias("_paid"), "lead_id")
    counted = ordered_scan(visits.unionByName(lr, allowMissingColumns=True), "visitor_id", "_t",
                           [F.col("_kind")], ["_one", "_paid"], ["visits_before", "paid_visits_before"],
                           how="sum", bucket_hours=cfg.timeline_bucket_hours, emit=F.col("_kind") == 1)
    first = visits.groupBy("visitor_id").agg(F.min("_t").alias("first_visit"))
    j = (lead_rows.join(counted.select("lead_id", "visits_before", "paid_visits_before"), "lead_id", "left")
         .join(first, "visitor_id", "left"))
    since = F.when(F.col("first_visit") <= F.col("created_at"),
                   F.datediff(to_day("created_at"), to_day("first_visit"))).otherwise(0)
    visits_, paid = (F.coalesce(name, F.lit(0)).cast("double") for name in ("visits_before", "paid_visits_before"))
    since = F.coalesce(since, F.lit(0)).cast("double")
    return j.select("lead_id", "status_id",
                    F.log1p(visits_).alias("visits_before"), F.log1p(paid).alias("paid_visits_before"),
                    (paid / F.greatest(visits_, F.lit(1.0))).alias("paid_share"),
                    F.log1p(visits_ / (since + 1)).alias("visits_per_day"), since.alias("days_since_first_visit"),
                    F.hour("created_at").cast("double").alias("hour_created"))


def fit_propensity(features: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG):
    """Logistic regression of won (142) against lost (143) on the lead features."""
    closed = (features.where(F.col("status_id").isin(cfg.won_status, cfg.lost_status))
              .withColumn("label", (F.col("status_id") == F.lit(cfg.won_status)).cast("double")))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features"),
                            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    return pipe.fit(closed)


def lead_purchase_propensity(sessions: DataFrame, leads: DataFrame,
                             cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open leads (neither won nor lost) with their modelled chance to be won."""
    # Kept, as every step of the fit reads the features again.
    feats = checkpointed(lead_features(sessions, leads, cfg))
    model = fit_propensity(feats, cfg)
    open_leads = feats.where(~F.coalesce(F.col("status_id").isin(cfg.won_status, cfg.lost_status), F.lit(False)))
    scored = model.transform(open_leads)
    from pyspark.ml.functions import vector_to_array
    return scored.select("lead_id", "status_id", *FEATURES,
                         vector_to_array("probability")[1].alias("propensity"))
