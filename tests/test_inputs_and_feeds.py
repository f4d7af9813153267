"""Inputs from catalog tables, and the rule that combines the spend feeds."""

import dataclasses

from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG
from clicktrail.plans import reports
from clicktrail.sources.tables import load_catalog_inputs, load_inputs
from compare import data_dir


def test_catalog_tables_give_the_same_report(spark):
    i = load_inputs(spark, data_dir("odd"))
    for name, df in {"sessions": i.sessions, "leads": i.leads, **i.feeds}.items():
        df.withColumn("extra", F.lit(1)).createOrReplaceTempView(name)
    c = load_catalog_inputs(spark)
    assert (c.sessions.schema, c.leads.schema) == (i.sessions.schema, i.leads.schema)
    got = reports.aggregate_last_paid_click(c.sessions, c.leads, c.feeds).collect()
    assert got == reports.aggregate_last_paid_click(i.sessions, i.leads, i.feeds).collect()


def test_merged_feeds_count_a_shared_campaign_day_once(spark):
    i = load_inputs(spark, data_dir("sf0.001"))
    one = (i.sessions.where("source is not null and medium is not null and campaign is not null "
                            "and visit_date is not null and visitor_id is not null").limit(1).collect()[0])
    visits = spark.createDataFrame([one], i.sessions.schema)
    feeds = {}
    for (name, df), spent in zip(i.feeds.items(), (30, 12)):
        tags = {"utm_source": one["source"], "utm_medium": one["medium"], "utm_campaign": one["campaign"]}
        day = F.lit(one["visit_date"]).cast(df.schema["campaign_date"].dataType)
        feeds[name] = df.limit(1).withColumns({**{c: F.lit(v) for c, v in tags.items()}, "campaign_date": day,
                                               "daily_spent": F.lit(spent).cast(df.schema["daily_spent"].dataType)})
    merged = dataclasses.replace(DEFAULT_CONFIG, merge_feeds=True)
    for report in (reports.campaign_daily_spend, reports.campaign_detail, reports.campaign_profitability):
        assert sorted(r["total_cost"] for r in report(visits, i.leads, feeds).collect()) == [12, 30]
        assert [r["total_cost"] for r in report(visits, i.leads, feeds, merged).collect()] == [42]
    (apart,), (once,) = (reports.source_summary(visits, i.leads, feeds, c).collect() for c in (DEFAULT_CONFIG, merged))
    assert (apart["visitors_count"], once["visitors_count"]) == (2, 1)
    assert apart["total_cost"] == once["total_cost"] == 42
