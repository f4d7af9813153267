"""What paid traffic brought in the end: per landing page, ad, weekday, campaign week and customer.

The reports here follow a click to the deal's outcome.  Leads are credited to
their last paid click (:func:`clicktrail.operators.touches.attribute_leads`);
the later course of a deal comes from its history
(:func:`clicktrail.operators.lead_state.lead_history`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, AttributionConfig
from clicktrail.functions.columns import UTM, day_difference, is_paid, month_start, to_day, week_start
from clicktrail.operators import lead_state as ls
from clicktrail.operators import spend as sp
from clicktrail.operators import touches as tc
from clicktrail.sources.outputs import checkpointed

AD = [*UTM, "utm_content"]


def _won(cfg: AttributionConfig) -> Column:
    return F.col("status_id") == F.lit(cfg.won_status)


def _won_amount(cfg: AttributionConfig) -> Column:
    return F.coalesce(F.sum(F.when(_won(cfg), F.col("amount"))), F.lit(0)).cast("long")


def landing_page_results(sessions: DataFrame, leads: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Paid visits and the leads they won, per landing page without its parameters.

    The page of a lead is that of its winning visit; where several visits
    equal the winner in time and tags, the first page in byte order, NULL last.
    """
    page = F.substring_index(F.substring_index("landing_page", "?", 1), "#", 1)
    paid = sessions.where(is_paid("medium", cfg)).select(
        "visitor_id", "visit_date", F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"), page.alias("landing_page"))
    traffic = paid.groupBy("landing_page").agg(F.count("*").alias("visits"), F.count_distinct("visitor_id").alias("visitors_count"))
    results = (tc.attribute_leads(paid, leads, cfg, carry=("landing_page",)).groupBy(F.col("landing_page").alias("page"))
               .agg(F.count("*").alias("leads_count"), F.count_if(_won(cfg)).alias("purchases_count"), _won_amount(cfg).alias("revenue")))
    none = F.lit(0).cast("long")
    return traffic.join(results, F.col("landing_page").eqNullSafe(F.col("page")), "left").select(
        "landing_page", "visits", "visitors_count", *[F.coalesce(name, none).alias(name) for name in ("leads_count", "purchases_count", "revenue")])


def campaign_payback_days(sessions: DataFrame, leads: DataFrame, feeds, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days from the click until a campaign's spend of a week came back as revenue; NULL if it hasn't.

    Sales count for the week of their winning click, however late they came.
    Amounts are summed per day of delay before they are accumulated, so a busy
    campaign is a short series.
    """
    key = ["week", *UTM]
    spend = (sp.union_ad_feeds(feeds).groupBy(week_start("spend_date").alias("week"), *UTM)
             .agg(F.coalesce(F.sum("daily_spent"), F.lit(0)).cast("long").alias("total_cost"))
             .where((F.col("total_cost") > 0) & F.expr(" and ".join(f"{tag} is not null" for tag in UTM))))
    sales = (tc.attribute_leads(tc.paid_sessions(sessions, cfg), leads, cfg).where(_won(cfg))
             .groupBy(week_start(to_day("visit_date")).alias("week"), *UTM, day_difference("created_at", "visit_date").alias("lag"))
             .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")))
    so_far = F.sum("amount").over(Window.partitionBy(*key).orderBy("lag"))
    return (spend.join(sales.withColumn("so_far", so_far), key, "left").groupBy(*key, "total_cost")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("revenue"),
                 F.min(F.when(F.col("so_far") >= F.col("total_cost"), F.col("lag"))).alias("payback_days")))


def click_to_close_days(sessions: DataFrame, leads: DataFrame, changes: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Median and 90th percentile of the days from the winning click until a deal was first won, per source.

    Deals are those that are won now; one that was reopened counts from the
    first time it was won.  The percentiles need one count per number of days.
    """
    history = checkpointed(ls.lead_history(leads, changes).where(_won(cfg)))
    closed = history.groupBy("lead_id").agg(F.min("valid_from").alias("closed_at"))
    clicks = tc.attribute_leads(tc.paid_sessions(sessions, cfg), history.where("valid_to is null"), cfg)
    days = clicks.join(closed, "lead_id").select("utm_source", day_difference("closed_at", "visit_date").alias("days"))
    return days.groupBy("utm_source").agg(
        F.count("*").alias("purchases"), F.percentile("days", F.lit(0.5)).alias("p50_days"), F.percentile("days", F.lit(0.9)).alias("p90_days"))


def ad_wear_out(sessions: DataFrame, feeds) -> DataFrame:
    """Cost per visitor of each ad over the weeks of its life, and against its first week.

    An ad's life begins on its first day with spend, so weeks of different ads
    begin on different weekdays.  Visitors are counted once per ad and week.
    """
    spend = sp.union_ad_feeds(feeds).where(" and ".join(f"{tag} is not null" for tag in AD))
    born = spend.where("daily_spent > 0").groupBy(*AD).agg(F.min("spend_date").alias("first_day"))

    def week(day: str) -> Column:
        return F.floor(F.datediff(day, "first_day") / 7).cast("int").alias("week_of_life")

    cost = (spend.join(born, AD).where("spend_date >= first_day").groupBy(*AD, week("spend_date"))
            .agg(F.coalesce(F.sum("daily_spent"), F.lit(0)).cast("long").alias("total_cost")))
    visits = sessions.select("visitor_id", to_day("visit_date").alias("day"), *[
        F.col(name).alias(tag) for name, tag in zip(("source", "medium", "campaign", "content"), AD)])
    visitors = (visits.join(born, AD).where("day >= first_day").groupBy(*AD, week("day"))
                .agg(F.count_distinct("visitor_id").alias("visitors_count")))
    rows = cost.join(visitors, [*AD, "week_of_life"], "left").select(
        *AD, "week_of_life", "total_cost", F.coalesce("visitors_count", F.lit(0)).cast("long").alias("visitors_count"))
    rows = rows.withColumn("cpu", F.try_divide(F.col("total_cost").cast("double"), F.col("visitors_count")))
    first = F.max(F.when(F.col("week_of_life") == 0, F.col("cpu"))).over(Window.partitionBy(*AD))
    return rows.withColumn("cpu_ratio", F.try_divide("cpu", first))


def weekday_source_profile(sessions: DataFrame, leads: DataFrame, feeds, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Spend, distinct paid visitors, attributed leads and won revenue per source and weekday (1: Monday).

    Leads belong to the weekday of their winning click.
    """
    def weekday(ts: str) -> Column:
        return (F.weekday(to_day(ts)) + 1).alias("weekday")

    paid = tc.paid_sessions(sessions, cfg)
    parts = [
        sp.union_ad_feeds(feeds).groupBy("utm_source", weekday("spend_date")).agg(F.sum("daily_spent").alias("total_cost")),
        paid.groupBy("utm_source", weekday("visit_date")).agg(F.count_distinct("visitor_id").alias("paid_visitors")),
        tc.attribute_leads(paid, leads, cfg).groupBy("utm_source", weekday("visit_date")).agg(
            F.count("*").alias("leads_count"), _won_amount(cfg).alias("revenue"))]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return stacked.where("utm_source is not null and weekday is not null").groupBy("utm_source", "weekday").agg(*[
        F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in ("total_cost", "paid_visitors", "leads_count", "revenue")])


def revenue_restatement(sessions: DataFrame, leads: DataFrame, changes: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attributed leads and revenue per month of the click and source, as the CRM knew them at each month end.

    Every version of a deal is credited once, like a lead of its own, and then
    counts at all month ends at which it held.
    """
    months = (leads.select(F.col("updated_at").alias("at")).union(changes.select("changed_at"))
              .select(F.add_months(month_start(to_day("at")), 1).alias("as_of")).where("as_of is not null").distinct())
    ends = F.array(*[F.lit(row["as_of"]) for row in months.collect()]).cast("array<date>")  # one value per month
    held = F.struct("lead_id", "valid_from", "valid_to")
    versions = ls.lead_history(leads, changes).select(held.alias("lead_id"), "visitor_id", "created_at", "amount", "closing_reason", "status_id")
    clicks = tc.attribute_leads(tc.paid_sessions(sessions, cfg), versions, cfg)
    since, until = F.col("lead_id.valid_from"), F.col("lead_id.valid_to")
    known = F.filter(ends, lambda end: (since < end.cast("timestamp_ntz")) & (until.isNull() | (until >= end.cast("timestamp_ntz"))))
    return (clicks.select(F.explode(known).alias("as_of"), month_start(to_day("visit_date")).alias("click_month"), "utm_source", "status_id", "amount")
            .groupBy("as_of", "click_month", "utm_source")
            .agg(F.count("*").alias("leads_count"), F.count_if(_won(cfg)).alias("purchases_count"), _won_amount(cfg).alias("revenue")))


def customer_acquisition_costs(sessions: DataFrame, leads: DataFrame, feeds, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each customer's paid visits up to the first purchase cost, against what the customer paid in all.

    The spend of a campaign-day is shared equally by all of its paid visits.
    """
    day = ["day", *UTM]
    paid = tc.paid_sessions(sessions, cfg).withColumn("day", to_day("visit_date"))
    price = (sp.merged_spend(feeds, day_name="day").join(paid.groupBy(*day).agg(F.count("*").alias("visits")), day)
             .select(*day, (F.col("total_cost") / F.col("visits")).alias("price")))
    buyers = (tc.distinct_leads(leads).where(_won(cfg) & F.col("visitor_id").isNotNull()).groupBy("visitor_id")
              .agg(F.min("created_at").alias("first_deal_at"), F.count("*").alias("deals"), F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue")))
    before = (paid.join(buyers.select("visitor_id", "first_deal_at"), "visitor_id").where("visit_date <= first_deal_at")
              .groupBy("visitor_id", *day).agg(F.count("*").alias("visits")))
    costs = before.join(price, day, "left").groupBy("visitor_id").agg(
        F.sum("visits").alias("paid_visits"), F.sum(F.col("visits") * F.col("price")).alias("ad_cost"))
    return buyers.join(costs, "visitor_id", "left").select(
        "visitor_id", "first_deal_at", "deals", F.col("revenue").cast("long").alias("revenue"),
        F.coalesce("paid_visits", F.lit(0)).cast("long").alias("paid_visits"), F.coalesce("ad_cost", F.lit(0.0)).alias("ad_cost"))
