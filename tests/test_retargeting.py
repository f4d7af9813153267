"""Scores of visitors without a lead: what they may know, and how well they rank."""

import datetime as dt

from pyspark.sql import functions as F

from clicktrail import schemas
from clicktrail.plans import retargeting as rt
from clicktrail.sources.tables import load_inputs
from compare import data_dir


def test_scores_rank_a_later_period(spark):
    i = load_inputs(spark, data_dir("sf0.01"))
    row = rt.ranking_quality(i.sessions, i.leads).first()
    assert row["ranking"] > 0.55 and 0 < row["with_lead"] < row["visitors"]


def test_every_visitor_without_a_lead_has_a_score(spark):
    i = load_inputs(spark, data_dir("odd"))
    rows = rt.retargeting_scores(i.sessions, i.leads).collect()
    known = {r[0] for r in i.leads.select("visitor_id").distinct().collect()}
    assert sorted(r["visitor_id"] for r in rows) == sorted({r[0] for r in i.sessions.select("visitor_id").distinct().collect()} - known)
    assert all(0 <= r["lead_score"] <= 1 for r in rows)


def test_later_visits_and_leads_change_no_score(spark):
    i = load_inputs(spark, data_dir("sf0.001"))
    day = dt.date(2024, 5, 1)
    seen = i.sessions.where("visit_date < '2024-05-01'"), i.leads.where("created_at < '2024-05-01'")

    def scores(sessions, leads):
        found = rt.scored(rt.fit(sessions, leads, day), rt.visit_histories(sessions, day)).select("visitor_id", F.round("lead_score", 9))
        return sorted(tuple(row) for row in found.collect())
    assert scores(i.sessions.where("visit_date is not null"), i.leads) == scores(*seen)


def test_no_visits(spark):
    s, l = spark.createDataFrame([], schemas.SESSIONS), spark.createDataFrame([], schemas.LEADS)
    assert rt.retargeting_scores(s, l).count() == 0
    assert rt.ranking_quality(s, l).count() == 0
