"""A small worked example of all dashboard and attribution reports.

Made-up visits, leads and spend rows, chosen to exercise the differences
between the reports: NULL campaign keys, a campaign-day in both feeds, a
purchase by closing reason only, a visit after the lead, spend without
visits and a lead whose visitor never visits.
"""

import datetime as dt
import math

import pytest

from clicktrail import schemas
from clicktrail.plans import reports as rp

V = {k: k * 40 for k in "abcdef"}


def t(month_day, hm="00:00"):
    m, d = map(int, month_day.split("-"))
    h, mi = map(int, hm.split(":"))
    return dt.datetime(2024, m, d, h, mi)


SESSIONS = [
    ("a", "01-01", "10:00", "vk", "cpc", "x"), ("a", "01-03", "10:00", "yandex", "cpc", "y"),
    ("a", "01-04", "10:00", "organic", "organic", None), ("b", "01-01", "12:00", "vk", "cpc", "x"),
    ("c", "01-02", "09:00", "telegram", "tg", "z"), ("c", "01-03", "09:00", "yandex", "cpc", "y"),
    ("d", "01-02", "08:00", "vk", "social", None), ("f", "01-01", "13:00", "vk", "cpc", "x"),
]
LEADS = [
    ("a", 1, "01-02", "10:00", 1000, "Успешная продажа", 142),
    ("b", 2, "01-01", "12:00", 500, "Completado con éxito", 143),
    ("c", 3, "01-02", "18:00", 300, None, 142),
    ("d", 4, "01-05", "08:00", 200, None, 142),
    ("e", 5, "01-05", "09:00", 0, None, 143),
]
FEEDS = [
    ("vk_ads", "01-01", "vk", "cpc", "x", 600), ("vk_ads", "01-02", "telegram", "tg", "z", 400),
    ("ya_ads", "01-01", "vk", "cpc", "x", 250), ("ya_ads", "01-03", "yandex", "cpc", "y", 1300),
    ("ya_ads", "01-03", "google", "youtube", "w", 0),
]


@pytest.fixture(scope="module")
def data(spark):
    sessions = spark.createDataFrame(
        [(V[v], t(d, hm), None, s, m, c, None, t(d, hm)) for v, d, hm, s, m, c in SESSIONS], schemas.SESSIONS)
    leads = spark.createDataFrame(
        [(lid, V[v], t(d, hm), amt, reason, st, t(d, hm)) for v, lid, d, hm, amt, reason, st in LEADS],
        schemas.LEADS)
    feeds = {}
    for name, schema in schemas.AD_FEEDS.items():
        rows = [(i, 1, "camp", s, m, c, "ad", t(d) if name == "vk_ads" else t(d).date(), spent)
                for i, (f, d, s, m, c, spent) in enumerate(FEEDS) if f == name]
        feeds[name] = spark.createDataFrame(rows, schema)
    return sessions, leads, feeds


def test_last_paid_click(data):
    s, l, _ = data
    rows = rp.last_paid_click(s, l).collect()
    assert len(rows) == 7
    assert [r["lead_id"] for r in rows[:3]] == [1, 2, 3]
    visit7 = [r for r in rows if r["visitor_id"] == V["d"]][0]
    assert visit7["lead_id"] is None


def test_aggregate_last_paid_click(data):
    s, l, f = data
    got = sorted(tuple(r) for r in rp.aggregate_last_paid_click(s, l, f).collect())
    assert got == sorted([("2024-01-01", 2, "vk", "cpc", "x", 850, 2, 1, 1000),
                          ("2024-01-02", 1, "vk", "social", None, None, 0, 0, None),
                          ("2024-01-03", 2, "yandex", "cpc", "y", 1300, 0, 0, None)])


def test_campaign_daily_spend(data):
    s, l, f = data
    rows = rp.campaign_daily_spend(s, l, f).collect()
    assert len(rows) == 6
    jan1 = [r for r in rows if r["visit_date"] == dt.date(2024, 1, 1)]
    assert sorted(r["total_cost"] for r in jan1) == [250, 600]
    assert all(r["leads_count"] is None for r in rows if r["utm_campaign"] is None)


def test_source_summary(data):
    s, l, f = data
    rows = {r["utm_source"]: r for r in rp.source_summary(s, l, f).collect()}
    vk = rows["vk"]
    assert (vk["visitors_count"], vk["total_cost"], vk["leads_count"], vk["purchases_count"], vk["revenue"]) \
        == (7, 850, 5, 5, 3200)
    assert rows["organic"]["total_cost"] is None and rows["organic"]["roi"] is None


def test_campaign_detail(data):
    s, l, f = data
    rows = rp.campaign_detail(s, l, f).collect()
    assert len(rows) == 6
    jan1 = [r for r in rows if r["visit_date"] == dt.date(2024, 1, 1)]
    assert len(jan1) == 2
    for r in jan1:
        assert (r["visitors_count"], r["leads_count"], r["visit_to_lead_conversion"],
                r["lead_to_sale_conversion"]) == (3, 2, 0.0, 100.0)


def test_counts_and_conversions(data):
    s, l, f = data
    assert rp.total_visitors(s).first()[0] == 5
    assert [r[1] for r in rp.daily_visitors(s).collect()] == [3, 2, 2, 1]
    sv = [(r[0], r[1]) for r in rp.source_visitors(s).collect()]
    assert sv[:2] == [("vk", 4), ("yandex", 2)] and sorted(sv[2:]) == [("organic", 1), ("telegram", 1)]
    assert rp.total_leads(l).first()[0] == 5
    assert math.isclose(rp.click_to_lead_conversion(s, l).first()[0], 80.0)
    assert math.isclose(rp.lead_to_sale_conversion(l).first()[0], 80.0)


def test_spend_reports(data):
    s, l, f = data
    daily = sorted((r[0].isoformat(), r[1], r[2]) for r in rp.source_daily_spend(f).collect())
    assert daily == sorted([("2024-01-01", "vk", 850), ("2024-01-02", "telegram", 400),
                            ("2024-01-03", "yandex", 1300), ("2024-01-03", "google", 0)])
    assert [tuple(r) for r in rp.monthly_ad_spend(f).collect()] == [(dt.date(2024, 1, 1), 2550)]
    assert [tuple(r) for r in rp.monthly_organic_visitors(s).collect()] == [(dt.date(2024, 1, 1), 1)]


def test_profitability_and_roi(data):
    s, l, f = data
    rois = [r["roi"] for r in rp.campaign_profitability(s, l, f).collect()]
    assert rois == [500.0, 150.0, 0.0, -25.0, None]
    roi = [(r["utm_source"], r["roi"]) for r in rp.source_roi(s, l, f).collect()]
    assert roi == [("google", None), ("vk", 100.0), ("yandex", 0.0), ("telegram", -25.0)]
    labels = {r["utm_source"]: r["recommendation"] for r in rp.source_recommendation(s, l, f).collect()}
    assert labels == {"vk": "Mantener / aumentar inversión", "yandex": "Mejorar ejecución",
                      "telegram": "Pausar o revisar", "google": "Sin datos"}


def test_days_to_close_p90(data):
    s, l, _ = data
    assert math.isclose(rp.days_to_close_p90(s, l).first()[0], 1.8, abs_tol=1e-9)
