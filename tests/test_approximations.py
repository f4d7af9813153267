"""Estimates stay within their promised distance of the exact counts."""

import pytest
from pyspark.sql import functions as F

from clicktrail.plans import jobs
from clicktrail.sources.tables import load_inputs
from compare import data_dir

DAY = "cast(visit_date as date)"
# Report: its keys, and the distance in visitors allowed for small groups.
KEYS = {
    "approx_daily_visitors": ([DAY], 0),
    "approx_source_visitors": (["source"], 0),
    "approx_campaign_day_visitors": ([DAY, "source", "medium", "campaign"], 2),
}


@pytest.mark.parametrize("sample", ["sf0.1", "odd"])
@pytest.mark.parametrize("name", KEYS)
def test_visitor_estimates(spark, name, sample):
    base, (keys, floor) = data_dir(sample), KEYS[name]
    sessions = load_inputs(spark, base).sessions
    if name == "approx_daily_visitors":
        sessions = sessions.where("visit_date is not null")
    exact = sessions.groupBy(*map(F.expr, keys)).agg(F.count_distinct("visitor_id").alias("n"))
    want = {tuple(r)[:-1]: r["n"] for r in exact.collect()}
    got = {tuple(r)[:-1]: r["visitors_estimate"] for r in getattr(jobs, name)(spark, base).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - n) <= max(floor, 0.05 * n) for k, n in want.items())


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_close_percentile_is_within_one_percent_of_its_rank(spark, sample):
    base = data_dir(sample)
    days = sorted(r["days_to_close"] for r in jobs.conversion_lag(spark, base).collect()
                  if r["days_to_close"] is not None)
    (value,) = jobs.approx_days_to_close_p90(spark, base).first()
    below, upto = sum(d < value for d in days), sum(d <= value for d in days)
    assert below <= 0.91 * len(days) and upto >= 0.89 * len(days)
