"""Edge cases: empty inputs, a label decided on the unrounded ROI, and weeks
that cross a year boundary."""

import datetime as dt

from pyspark.sql import functions as F

from clicktrail import schemas
from clicktrail.config import DEFAULT_CONFIG
from clicktrail.functions.columns import roi, roi_label, week_start
from clicktrail.plans import reports as rp


def _empty(spark):
    return (spark.createDataFrame([], schemas.SESSIONS), spark.createDataFrame([], schemas.LEADS),
            {n: spark.createDataFrame([], s) for n, s in schemas.AD_FEEDS.items()})


def test_reports_on_empty_tables(spark):
    s, l, f = _empty(spark)
    assert rp.total_visitors(s).collect()[0][0] == 0
    assert rp.total_leads(l).collect()[0][0] == 0
    assert rp.click_to_lead_conversion(s, l).collect()[0][0] is None
    assert rp.lead_to_sale_conversion(l).collect()[0][0] is None
    assert rp.days_to_close_p90(s, l).collect()[0][0] is None
    for df in (rp.last_paid_click(s, l), rp.aggregate_last_paid_click(s, l, f), rp.campaign_detail(s, l, f),
               rp.campaign_profitability(s, l, f), rp.source_roi(s, l, f), rp.source_summary(s, l, f)):
        assert df.count() == 0
    assert rp.organic_spend_correlation(s, f).collect()[0]["correlation"] is None


def test_label_uses_unrounded_roi(spark):
    # revenue 199996 on cost 100000 gives ROI 99.996: shown as 100.0, labelled "improve".
    df = spark.createDataFrame([(199996, 100000)], "revenue long, total_cost long")
    r = df.select(roi("revenue", "total_cost", 2).alias("shown"),
                  roi_label(roi("revenue", "total_cost"), DEFAULT_CONFIG).alias("label")).first()
    assert r["shown"] == 100.0 and r["label"] == DEFAULT_CONFIG.label_improve


def test_week_start_across_new_year(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2024, 12, 29),)], "d date")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [dt.date(2024, 12, 30), dt.date(2024, 12, 23)]


def test_null_visitor_and_times_never_attribute(spark):
    v = "a" * 40
    sessions = spark.createDataFrame([(None, dt.datetime(2024, 1, 1), None, "vk", "cpc", "x", None,
                                       dt.datetime(2024, 1, 1)),
                                      (v, None, None, "vk", "cpc", "x", None, dt.datetime(2024, 1, 1))],
                                     schemas.SESSIONS)
    leads = spark.createDataFrame([(1, None, dt.datetime(2024, 1, 2), 10, None, 142, dt.datetime(2024, 1, 2)),
                                   (2, v, dt.datetime(2024, 1, 2), 10, None, 142, dt.datetime(2024, 1, 2))],
                                  schemas.LEADS)
    assert rp.last_paid_click(sessions, leads).where(F.col("lead_id").isNotNull()).count() == 0
