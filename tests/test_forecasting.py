"""Forward-looking models: held-out accuracy of lead scoring, and the
budget and forecast invariants."""

import datetime as dt
import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clicktrail.operators.spend import union_ad_feeds
from clicktrail.plans import forecasting as fc
from clicktrail.sources.tables import load_inputs
from compare import data_dir
from rows import feeds, leads, visits


SAMPLES = ["sf0.01", "sf0.1"]


@pytest.mark.parametrize("sample", SAMPLES)
def test_propensity_uses_visit_history_only(spark, sample):
    i = load_inputs(spark, data_dir(sample))
    feats = fc.lead_features(i.sessions, i.leads)
    changed = fc.lead_features(i.sessions, i.leads.withColumn("amount", F.lit(7).cast("long")))
    assert sorted(map(repr, feats.collect())) == sorted(map(repr, changed.collect()))


def test_propensity_learns_from_visit_history(spark):
    """Made-up leads: those with more visits before are won more often."""
    draw = random.Random(3)
    rows = []
    for i in range(800):
        history = [draw.uniform(0, 3) for _ in fc.FEATURES]
        rows.append((i, 142 if history[0] + draw.gauss(0, 0.7) > 1.5 else 143, *history))
    feats = spark.createDataFrame(rows, ["lead_id", "status_id", *fc.FEATURES])
    scored = fc.fit_propensity(feats.where("lead_id < 600")).transform(
        feats.where("lead_id >= 600").withColumn("label", (F.col("status_id") == 142).cast("double")))
    assert BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored) > 0.8


@pytest.mark.parametrize("sample", SAMPLES)
def test_budget_is_kept_and_covers_every_source_with_spend(spark, sample):
    i = load_inputs(spark, data_dir(sample))
    rows = fc.budget_reallocation(i.sessions, i.leads, i.feeds).collect()
    current = sum(r["current_daily_spend"] for r in rows)
    assert current > 0
    assert math.isclose(current, sum(r["suggested_daily_spend"] for r in rows), rel_tol=1e-9)
    assert all(r["suggested_daily_spend"] >= 0 for r in rows)
    spending = union_ad_feeds(i.feeds).where("daily_spent > 0 and utm_source is not null").select("utm_source").distinct()
    assert {r["utm_source"] for r in rows} == {r["utm_source"] for r in spending.collect()}


@pytest.mark.parametrize("sample", SAMPLES)
def test_forecast_starts_after_all_data(spark, sample):
    i = load_inputs(spark, data_dir(sample))
    f = fc.daily_revenue_forecast(i.sessions, i.leads, i.feeds, horizon_days=14)
    last = fc.daily_source_history(i.sessions, i.leads, i.feeds).agg(F.max("date")).first()[0]
    spans = f.groupBy("utm_source").agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("first")).collect()
    assert spans and {(r["n"], r["first"]) for r in spans} == {(14, last + dt.timedelta(days=1))}
    assert f.where("forecast_revenue < 0 or forecast_revenue is null").count() == 0
    assert f.where("forecast_revenue > 0").count() > 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_propensity_computes_the_features_once(spark):
    i = load_inputs(spark, data_dir("sf0.01"))
    plan = _plan(fc.lead_purchase_propensity(i.sessions, i.leads))
    assert "Exchange" not in plan and "FileScan" not in plan


def test_budget_attributes_leads_once(spark):
    i = load_inputs(spark, data_dir("sf0.01"))
    assert "FileScan" not in _plan(fc.budget_reallocation(i.sessions, i.leads, i.feeds))


def test_forecast_attributes_leads_once(spark):
    i = load_inputs(spark, data_dir("sf0.01"))
    assert "FileScan" not in _plan(fc.daily_revenue_forecast(i.sessions, i.leads, i.feeds))


def test_history_attributes_only_visits_of_visitors_with_a_won_lead(spark, monkeypatch):
    """Made-up rows: one visitor with a won lead, one with a lost lead, one without a lead."""
    sessions = visits(spark, *[(visitor, f"2024-03-01 {hour}:00", source, "cpc", "c") for visitor in ("won", "lost", "none")
                               for hour, source in ((10, "yandex"), (11, "vk"))])
    won = (1, "won", "2024-03-01 12:00", 70, 142)
    deals = leads(spark, won, won, (2, "lost", "2024-03-01 12:00", 50, 143))
    seen, attribute = [], fc.tc.attribute_leads
    monkeypatch.setattr(fc.tc, "attribute_leads", lambda paid, *rest: seen.append(paid) or attribute(paid, *rest))
    history = fc.daily_source_history(sessions, deals, feeds(spark)).collect()
    assert [tuple(r) for r in history] == [("vk", dt.date(2024, 3, 1), 70.0, 0.0)]
    assert [r["visitor_id"] for r in seen[0].collect()] == ["won", "won"]
