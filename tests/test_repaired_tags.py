"""Cleaned tags, recovered campaigns, and the runs that publish reports from them."""

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import tags as tg
from clicktrail.plans import jobs, nightly
from clicktrail.plans import reports as rp
from clicktrail.sources import outputs
from clicktrail.sources.tables import Inputs, load_inputs
from compare import data_dir
from rows import changes, feeds, found, leads, spend, visits

CLICK = ("vk", "cpc", "spring")


def test_only_case_and_outer_white_space_change(spark):
    # Made-up spellings of tags.
    texts = [" CPC ", "\tcpc\r\n", "cpc", "Весна  2024 ", "É t é", "", " ", None]
    df = spark.createDataFrame([(text,) for text in texts], "tag string").select(tg.clean_tag("tag"))
    assert [row[0] for row in df.collect()] == ["cpc", "cpc", "cpc", "весна  2024", "é t é", "", "", None]


@pytest.mark.parametrize("job, again", [("conform_campaign_tags", tg.repaired_spellings),
                                        ("recover_missing_campaigns", lambda t: tg.recovery_report(tg.recovered_campaigns(t.pop("sessions"), t)[1]))])
def test_second_run_finds_nothing(spark, job, again):
    base = data_dir("odd")
    assert getattr(jobs, job)(spark, base).count() > 0
    i = load_inputs(spark, base)
    tables = {}
    for name, rows in {"sessions": i.sessions, **i.feeds}.items():
        tables[name] = outputs.read_versioned(spark, f"{jobs._out(spark, job, base)}/{name}", rows.schema)
        changed = tg.tag_columns(name)
        assert tables[name].count() == rows.count()
        assert tables[name].drop(*changed).exceptAll(rows.drop(*changed)).isEmpty()
    assert again(tables).count() == 0


def test_campaign_is_filled_only_where_it_is_certain(spark):
    ads = feeds(spark, (1, "2024-03-01", "vk", "cpc", None, "red", 5), (1, "2024-03-02", *CLICK, "red", 1), (2, "2024-03-01", "vk", "cpc", None, "blue", 5),
                (2, "2024-03-01", *CLICK, "blue", 5), (2, "2024-03-01", "vk", "cpc", "", "blue", 5), (3, "2024-03-01", "vk", "cpc", None, "green", 5))
    sessions = visits(spark, ("a", "2024-03-01", "vk", "cpc", None, {"content": "red"}), ("b", "2024-03-01", "vk", "cpc", None, {"content": "blue"}),
                      ("c", "2024-03-01", "vk", "cpc", None), ("d", "2024-03-01", "vk", "cpc", "own", {"content": "red"}))
    tables, filled = tg.recovered_campaigns(sessions, ads)
    assert found(tg.recovery_report(filled)) == [("sessions", *CLICK, "red", 1, 0), ("vk_ads", *CLICK, "red", 1, 5)]
    assert found(tables["sessions"].select("visitor_id", "campaign")) == [("a", "spring"), ("b", None), ("c", None), ("d", "own")]


@pytest.fixture
def deliveries(spark):
    a, b = "a" * 40, "b" * 40
    return Inputs(
        sessions=visits(spark, (a, "2024-03-01T08:00", " VK", "CPC", "Spring"), (b, "2024-03-01T09:00", "vk", "cpc", None, {"content": "red"}),
                        ("not an id", "2024-03-01", *CLICK), (a, None, *CLICK)),
        leads=leads(spark, (1, a, "2024-03-02", 0, 13)),
        lead_updates=changes(spark, (1, 1, "update", "2024-03-05", a, "2024-03-02", 70, 142)),
        feeds={"vk_ads": spend(spark, "vk_ads", (1, "2024-03-01", *CLICK, "red", 30), (1, "2024-03-01", "VK", "cpc", "spring", "red", 30)),
               "ya_ads": spend(spark, "ya_ads", (9, "2024-03-01", *CLICK, "red", 4))})


def test_nightly_report(spark, deliveries, tmp_path, monkeypatch):
    want = [("2024-03-01", 2, *CLICK, 34, 1, 1, 70)]
    assert found(nightly.nightly_campaign_report(spark, deliveries, str(tmp_path))) == want
    twice = Inputs(sessions=deliveries.sessions.union(deliveries.sessions), leads=deliveries.leads.union(deliveries.leads),
                   lead_updates=deliveries.lead_updates.union(deliveries.lead_updates), feeds={name: rows.union(rows) for name, rows in deliveries.feeds.items()})
    assert found(nightly.nightly_campaign_report(spark, twice, str(tmp_path))) == want
    reasons = outputs.read_versioned(spark, f"{tmp_path}/quarantine").select("reason").distinct()
    assert found(reasons) == [("bad_visitor_id",), ("null_visit_date",)]

    whole = rp.aggregate_last_paid_click
    monkeypatch.setattr(rp, "aggregate_last_paid_click", lambda *args: whole(*args).withColumn("visitors_count", F.lit(1).cast("long")))
    with pytest.raises(nightly.FailedCheck):
        nightly.nightly_campaign_report(spark, deliveries, str(tmp_path))
    assert found(outputs.read_versioned(spark, f"{tmp_path}/report")) == want


def test_merged_dashboard_adds_up(spark):
    base = data_dir("odd")
    rows = {row["report"]: row for row in jobs.merged_feed_dashboard(spark, base).collect()}
    spent = sum(feed.agg(F.sum("daily_spent")).first()[0] for feed in load_inputs(spark, base).feeds.values())
    assert rows["campaign_profitability"]["total_cost"] == spent
    assert len({rows[name]["total_cost"] for name in ("campaign_daily_spend", "source_summary", "campaign_detail")}) == 1
    assert jobs.merged_feed_dashboard(spark, base).count() == 4
