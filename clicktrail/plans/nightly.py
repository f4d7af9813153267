"""Runs that publish reports from raw deliveries, after repairs and checks."""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, AttributionConfig
from clicktrail.operators import tags as tg
from clicktrail.operators import touches as tc
from clicktrail.plans import refresh as rf
from clicktrail.plans import reports as rp
from clicktrail.sources import ingest as ig
from clicktrail.sources import outputs
from clicktrail.sources.tables import Inputs

MEASURES = ["visitors_count", "leads_count", "purchases_count", "revenue", "total_cost"]


class FailedCheck(RuntimeError):
    """A report that doesn't add up; what was published before stays."""


def checked_campaign_report(report: DataFrame, sessions: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """``report`` if its visitors add up to the distinct visitors with a paid visit; each of them counts on one campaign-day."""
    shown = report.agg(F.coalesce(F.sum("visitors_count"), F.lit(0))).first()[0]
    visitors = tc.paid_sessions(sessions, cfg).agg(F.count_distinct("visitor_id")).first()[0]
    if shown != visitors:
        raise FailedCheck(f"the report shows {shown} visitors, the visits have {visitors}")
    return report


def nightly_campaign_report(spark: SparkSession, i: Inputs, root: str, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publishes the daily attributed campaign report from raw deliveries and returns it.

    Unusable visits go to quarantine, the change feed is merged into the deals,
    tags are cleaned, redelivered spend rows count once, and missing campaigns
    are filled in.  The report is published only after its check, so a failed
    run leaves the previous one.
    """
    visits = ig.ingest_sessions(i.sessions, f"{root}/sessions", f"{root}/quarantine").select(*i.sessions.columns)
    deals = rf.upsert_leads_table(spark, i.leads, i.lead_updates, f"{root}/lead_state")
    feeds = {name: tg.with_clean_tags(rows, name).distinct() for name, rows in i.feeds.items()}
    tables, _ = tg.recovered_campaigns(tg.with_clean_tags(visits, "sessions"), feeds)
    sessions = tables.pop("sessions")
    report = outputs.checkpointed(rp.aggregate_last_paid_click(sessions, deals, tables, cfg))
    outputs.write_versioned(checked_campaign_report(report, sessions, cfg), f"{root}/report")
    return outputs.read_versioned(spark, f"{root}/report", report.schema)


def merged_feed_dashboard(spark: SparkSession, i: Inputs, root: str, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Writes the four campaign-day dashboard reports with the spend of both feeds summed first, and returns their totals."""
    cfg = dataclasses.replace(cfg, merge_feeds=True)
    shared = {name: outputs.checkpointed(part) for name, part in rp.shared_dashboard_parts(i.sessions, i.leads, i.feeds, cfg).items()}
    reports = {"campaign_daily_spend": rp.campaign_daily_spend(i.sessions, i.leads, i.feeds, cfg),
               "source_summary": rp.source_summary(i.sessions, i.leads, i.feeds, cfg, shared=shared),
               "campaign_detail": rp.campaign_detail(i.sessions, i.leads, i.feeds, cfg, shared=shared),
               "campaign_profitability": rp.campaign_profitability(i.sessions, i.leads, i.feeds, cfg, shared=shared)}
    totals = []
    for name, report in reports.items():
        outputs.write_versioned(report, f"{root}/{name}")
        stored = outputs.read_versioned(spark, f"{root}/{name}", report.schema)
        totals.append(stored.agg(F.count("*").alias("rows"), *[
            F.coalesce(F.sum(measure), F.lit(0)).cast("long").alias(measure) for measure in MEASURES]).select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.union, totals)
