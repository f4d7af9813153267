"""Reports whose rows are worked out by hand from a few visits, leads and spend records."""

from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG
from clicktrail.operators import funnel as fn
from clicktrail.operators import touches as tc
from clicktrail.plans import analysis as an
from clicktrail.plans import reports as rp
from clicktrail.sources import outputs
from rows import feeds, found, leads, visits

CLICK = ("vk", "cpc", "spring")
OTHER = ("yandex", "cpm", "summer")


def in_order(df, *columns):
    return [tuple(row[name] for name in columns) for row in df.collect()]


def test_purchases_under_both_rules(spark):
    reasons = {1: (142, None), 2: (143, DEFAULT_CONFIG.success_reason), 3: (None, DEFAULT_CONFIG.success_reason + " "), 4: (None, None),
               5: (13, "completado con éxito"), 6: (13, "Completado con éxito")}
    rows = leads(spark, *[(lead, "a", "2024-03-01", 1, status) for lead, (status, _) in reasons.items()], (1, "a", "2024-03-01", 1, 142))
    reason = F.create_map(*[F.lit(part) for lead, (_, text) in reasons.items() if text for part in (lead, text)])
    assert found(fn.purchase_flags(rows.withColumn("closing_reason", reason[F.col("lead_id").cast("int")]))) == [
        (1, True, True), (2, False, True), (3, False, False), (4, False, False), (5, False, False), (6, False, False)]


def test_highest_sales_come_first_with_ties_in_order(spark):
    sessions = visits(spark, ("b", "2024-03-01", *CLICK), ("a", "2024-03-01", *CLICK), ("c", "2024-03-02", *OTHER), ("d", "2024-03-01", *OTHER),
                      ("e", "2024-02-01", *CLICK), ("f", "2024-02-01", "vk", "CPC", "spring"))
    deals = leads(spark, (2, "b", "2024-03-05", 50, 13), (1, "a", "2024-03-05", 50, 13), (4, "a", "2024-03-06", 50, 13), (3, "c", "2024-03-05", 90, 13),
                  (5, "d", "2024-03-05", None, 142), (6, "f", "2024-03-05", 999, 142))
    rows = in_order(rp.top_attributed_sales(sessions, deals), "visitor_id", "lead_id", "amount")
    assert rows == [("c", 3, 90), ("a", 1, 50), ("a", 4, 50), ("b", 2, 50), ("e", None, None), ("d", 5, None)]
    assert in_order(rp.top_attributed_sales(sessions, deals, n=2), "lead_id") == [(3,), (1,)]


def test_campaign_days_with_most_revenue(spark):
    sessions = visits(spark, ("a", "2024-03-01", *CLICK), ("b", "2024-03-02", *CLICK), ("c", "2024-03-02", *OTHER), ("d", "2024-03-03", *CLICK))
    deals = leads(spark, (1, "a", "2024-03-05", 10, 142), (2, "b", "2024-03-05", 10, 142), (3, "c", "2024-03-05", 70, 142), (4, "d", "2024-03-05", 99, 143))
    report = rp.top_campaign_days(sessions, deals, feeds(spark, (1, "2024-03-02", *OTHER, "x", 5)))
    assert in_order(report, "visit_date", "utm_source", "revenue", "total_cost", "leads_count", "purchases_count") == [
        ("2024-03-02", "yandex", 70, 5, 1, 1), ("2024-03-01", "vk", 10, None, 1, 1), ("2024-03-02", "vk", 10, None, 1, 1), ("2024-03-03", "vk", None, None, 1, 0)]


def test_detail_is_cut_by_days_and_tags(spark):
    sessions = visits(spark, *[(day, f"2024-{day}", *CLICK) for day in ("03-31", "04-01", "04-30", "05-01")], ("x", "2024-04-02", *OTHER),
                      ("y", "2024-04-02", None, "cpc", "spring"), ("z", None, *CLICK), ("w", "2024-04-03", "VK", "cpc", "spring"))
    detail = rp.campaign_detail(sessions, leads(spark), feeds(spark))

    def kept(**filters):
        return found(rp.filter_campaign_detail(detail, **filters).select("visit_date", "utm_source"))
    assert kept(start="2024-04-01", end="2024-04-30", sources=("vk",)) == [("2024-04-01", "vk"), ("2024-04-30", "vk")]
    assert kept(start="2024-04-30") == [("2024-04-30", "vk"), ("2024-05-01", "vk")]
    assert kept(media=("cpm",), campaigns=("summer", "spring")) == [("2024-04-02", "yandex")]
    assert len(kept()) == 8


def test_visitors_are_recounted_per_period(spark):
    # 31 March is a Sunday: its week began on the 25th, the next day begins a new week and month.
    sessions = visits(spark, ("a", "2024-03-30T10:00", *CLICK), ("a", "2024-03-31T23:59", *CLICK), ("b", "2024-03-31", *CLICK), ("a", "2024-04-01", *CLICK),
                      ("a", "2024-04-01", None, None, None), ("c", None, *CLICK))
    assert found(rp.source_visitors_by_period(sessions)) == [
        ("day", "2024-03-30", "vk", 1), ("day", "2024-03-31", "vk", 2), ("day", "2024-04-01", "vk", 1), ("day", "2024-04-01", None, 1),
        ("month", "2024-03-01", "vk", 2), ("month", "2024-04-01", "vk", 1), ("month", "2024-04-01", None, 1),
        ("week", "2024-03-25", "vk", 2), ("week", "2024-04-01", "vk", 1), ("week", "2024-04-01", None, 1)]


def test_correlation_of_organic_visitors_with_spend(spark):
    organic = ("organic", "organic", None)
    sessions = visits(spark, ("a", "2024-01-05", *organic), ("a", "2024-01-06", *organic), ("b", "2024-02-05", *organic), ("c", "2024-02-05", *organic), ("d", None, *organic))
    # Visitors 1, 2, 0 against spend 0, 3, 3: covariance 0, so no correlation.
    assert found(rp.organic_spend_correlation(sessions, feeds(spark, (1, "2024-02-01", *CLICK, "x", 3), (1, "2024-03-01", *CLICK, "x", 3)))) == [(3, 0.0)]
    months, r = rp.organic_spend_correlation(sessions, feeds(spark, (1, "2024-01-01", *CLICK, "x", 5), (1, "2024-02-01", *CLICK, "x", 9))).first()
    assert months == 2 and abs(r - 1) < 1e-12
    assert found(rp.organic_spend_correlation(sessions.limit(0), feeds(spark, (1, "2024-01-01", *CLICK, "x", 5)))) == [(1, None)]


def test_why_leads_are_not_credited(spark):
    sessions = visits(spark, ("a", "2024-03-01", "vk", "CPC", "spring"), ("b", "2024-03-09", *CLICK), ("c", None, *CLICK), ("d", "2024-03-01", *CLICK))
    deals = leads(spark, (1, None, "2024-03-05", 1, 13), (2, "z", "2024-03-05", 2, None), (3, "a", "2024-03-05", 3, 13), (4, "b", "2024-03-05", 4, 13),
                  (5, "c", "2024-03-05", 5, 13), (6, "d", "2024-03-01", 6, 13), (1, None, "2024-03-05", 1, 13))
    assert found(an.unattributed_leads(sessions, deals).select("lead_id", "reason", "status_id", "amount")) == [
        (1, "no_visitor", 13, 1), (2, "no_visits", None, 2), (3, "no_paid_visits", 13, 3), (4, "only_later_paid_visits", 13, 4), (5, "only_later_paid_visits", 13, 5)]


def test_spend_and_visits_that_miss_each_other(spark):
    sessions = visits(spark, ("a", "2024-03-01T22:00", *CLICK), ("a", "2024-03-02", *CLICK), ("a", "2024-03-02", *CLICK), ("b", "2024-03-02", "VK", "cpc", "spring"))
    ads = feeds(spark, (1, "2024-03-01T05:00", *CLICK, "x", 5), (1, "2024-03-03", *CLICK, "x", 4), (2, "2024-03-03", *CLICK, "y", 3), (3, "2024-03-03", "vk", "cpc", None, "x", 9))
    assert found(an.spend_without_visits(sessions, ads)) == [("2024-03-03", *CLICK, 7)]
    assert found(an.visits_without_spend(sessions, ads)) == [("2024-03-02", "VK", "cpc", "spring", 1, 1), ("2024-03-02", *CLICK, 2, 1)]


def test_first_click_and_first_day(spark):
    sessions = visits(spark, ("a", "2024-03-02", *OTHER), ("a", "2024-03-02", *CLICK), ("a", "2024-03-01", "organic", "organic", None), ("a", "2024-03-03", *CLICK), ("b", "2024-03-03", *CLICK))
    won = tc.first_paid_click(tc.paid_sessions(sessions), leads(spark, (1, "a", "2024-03-04", 1, 13), (2, "b", "2024-03-02", 1, 13)))
    assert found(won.select("lead_id", "visit_date", "utm_source")) == [(1, "2024-03-02 00:00:00", "vk")]
    assert found(an.new_vs_returning_visitors_daily(sessions)) == [("2024-03-01", 1, 0), ("2024-03-02", 0, 1), ("2024-03-03", 1, 1)]


def test_days_are_written_to_few_files(spark, tmp_path):
    rows = spark.range(4000).repartition(8).select("id", (F.col("id") % 20).alias("day"))
    folder = outputs.write_versioned(rows, str(tmp_path), partition_by=["day"])
    files = spark.read.parquet(folder).select("_metadata.file_path").distinct().count()
    assert files == 20 and spark.read.parquet(folder).count() == 4000
