"""Report jobs over a folder of input tables.

Every function here takes a ``SparkSession`` and the folder that holds the
input tables (``sessions.parquet``, ``leads.parquet``, ``vk_ads.parquet``,
``ya_ads.parquet``, one Parquet dataset each) and returns the report as a
lazy DataFrame.  Inputs are read with their fixed schemas; Catalyst prunes
the columns each report needs and pushes its filters into the scans.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from clicktrail.config import DEFAULT_CONFIG
from clicktrail.operators import funnel as fn
from clicktrail.operators import lead_state as ls
from clicktrail.operators import spend as sp
from clicktrail.operators import tags as tg
from clicktrail.operators import touches as tc
from clicktrail.plans import analysis as an
from clicktrail.plans import campaign_results as cr
from clicktrail.plans import channel_models as cm
from clicktrail.plans import forecasting as fc
from clicktrail.plans import incremental as inc
from clicktrail.plans import nightly as ni
from clicktrail.plans import quality as qa
from clicktrail.plans import refresh as rf
from clicktrail.plans import reports as rp
from clicktrail.plans import retargeting as rt
from clicktrail.sources import ingest as ig
from clicktrail.sources import outputs
from clicktrail.sources.tables import load_catalog_inputs, load_inputs, table_path
from clicktrail.streaming import streams as st

# The dashboard filter used when the filtered detail view runs as a job.
DETAIL_FILTER = {"start": "2024-04-01", "end": "2024-04-30", "sources": ("yandex", "vk"),
                 "media": (), "campaigns": ()}


def _in(spark: SparkSession, base_dir: str):
    return load_inputs(spark, base_dir)


def _table(spark: SparkSession, base_dir: str, name: str, report: DataFrame, order: list) -> DataFrame:
    """Writes ``report`` as a new version of its table and returns the table in the report's order."""
    folder = _out(spark, name, base_dir)
    outputs.write_versioned(report, folder)
    return outputs.read_versioned(spark, folder, report.schema).orderBy(*order)


def last_paid_click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return _table(spark, base_dir, "last_paid_click_attribution", rp.last_paid_click(i.sessions, i.leads),
                  rf.attribution_order())


def aggregate_last_paid_click(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return _table(spark, base_dir, "aggregate_last_paid_click",
                  rp.aggregate_last_paid_click(i.sessions, i.leads, i.feeds), rf.campaign_report_order())


def top_attributed_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.top_attributed_sales(i.sessions, i.leads)


def top_campaign_days(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.top_campaign_days(i.sessions, i.leads, i.feeds)


def attribute_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return tc.attribute_leads(tc.paid_sessions(i.sessions), i.leads)


def last_paid_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return tc.last_paid_visit(tc.paid_sessions(i.sessions))


def paid_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return tc.paid_sessions(_in(spark, base_dir).sessions)


def attributed_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.attributed_funnel(tc.attribute_leads(tc.paid_sessions(i.sessions), i.leads))


def first_paid_click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return tc.first_paid_click(tc.paid_sessions(i.sessions), i.leads)


def linear_paid_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return tc.linear_paid_attribution(tc.paid_sessions(i.sessions), i.leads)


def position_based_paid_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return tc.position_based_paid_attribution(tc.paid_sessions(i.sessions), i.leads)


def time_decay_paid_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return tc.time_decay_paid_attribution(tc.paid_sessions(i.sessions), i.leads)


def paid_touches_per_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return tc.paid_touches_per_lead(tc.paid_sessions(i.sessions), i.leads)


def campaign_daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.campaign_daily_spend(i.sessions, i.leads, i.feeds)


def source_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.source_summary(i.sessions, i.leads, i.feeds)


def campaign_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.campaign_detail(i.sessions, i.leads, i.feeds)


def campaign_profitability(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.campaign_profitability(i.sessions, i.leads, i.feeds)


def filter_campaign_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.filter_campaign_detail(campaign_detail(spark, base_dir), **DETAIL_FILTER)


def all_touch_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return fn.all_touch_funnel(i.sessions, i.leads)


def per_feed_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return sp.per_feed_spend(_in(spark, base_dir).feeds)


def merged_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return sp.merged_spend(_in(spark, base_dir).feeds)


def union_ad_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return sp.union_ad_feeds(_in(spark, base_dir).feeds)


def lead_purchase_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return fn.purchase_flags(_in(spark, base_dir).leads)


def total_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.total_visitors(_in(spark, base_dir).sessions)


def daily_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.daily_visitors(_in(spark, base_dir).sessions)


def source_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.source_visitors(_in(spark, base_dir).sessions)


def total_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.total_leads(_in(spark, base_dir).leads)


def click_to_lead_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.click_to_lead_conversion(i.sessions, i.leads)


def lead_to_sale_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.lead_to_sale_conversion(_in(spark, base_dir).leads)


def source_daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.source_daily_spend(_in(spark, base_dir).feeds)


def monthly_organic_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.monthly_organic_visitors(_in(spark, base_dir).sessions)


def monthly_ad_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.monthly_ad_spend(_in(spark, base_dir).feeds)


def source_visitors_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.source_visitors_by_period(_in(spark, base_dir).sessions)


def source_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.source_roi(i.sessions, i.leads, i.feeds)


def source_recommendation(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.source_recommendation(i.sessions, i.leads, i.feeds)


def days_to_close_p90(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.days_to_close_p90(i.sessions, i.leads)


def conversion_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.conversion_lag(i.sessions, i.leads)


def conversion_lag_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.conversion_lag_histogram(i.sessions, i.leads)


def conversion_lag_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.conversion_lag_by_source(i.sessions, i.leads)


def organic_spend_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.organic_spend_correlation(i.sessions, i.feeds, DEFAULT_CONFIG)


def attributed_campaign_day_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return rp.attributed_campaign_day_metrics(i.sessions, i.leads, i.feeds)


def spend_without_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.spend_without_visits(i.sessions, i.feeds)


def visits_without_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.visits_without_spend(i.sessions, i.feeds)


def unattributed_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.unattributed_leads(i.sessions, i.leads)


def weekly_new_visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.weekly_new_visitor_retention(i.sessions)


def new_vs_returning_visitors_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.new_vs_returning_visitors_daily(i.sessions)


def suspected_bot_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.suspected_bot_visitors(i.sessions, threshold=100)


def first_touch_cohort_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.first_touch_cohort_revenue(i.sessions, i.leads)


def channel_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.channel_overlap(i.sessions)


def campaign_pacing(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.campaign_pacing(i.feeds)


def daily_spend_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.daily_spend_anomalies(i.feeds)


def campaign_start_organic_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.campaign_start_organic_lift(i.sessions, i.feeds)


def lagged_organic_spend_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.lagged_organic_spend_correlation(i.sessions, i.feeds)


def spend_response_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.spend_response_regression(i.sessions, i.feeds)


def multi_touch_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.multi_touch_model_comparison(i.sessions, i.leads)


def attribution_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.attribution_model_comparison(i.sessions, i.leads)


def attributed_campaign_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.attributed_campaign_roi(i.sessions, i.leads, i.feeds)


def attributed_source_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.attributed_source_roi(i.sessions, i.leads, i.feeds)


def weekly_source_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.weekly_source_summary(i.sessions, i.leads, i.feeds)


def approx_daily_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.approx_daily_visitors(i.sessions)


def approx_source_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.approx_source_visitors(i.sessions)


def approx_campaign_day_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.approx_campaign_day_visitors(i.sessions)


def approx_days_to_close_p90(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.approx_days_to_close_p90(i.sessions, i.leads)


def report_consistency_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.report_consistency_checks(i.sessions, i.leads, i.feeds)


# ------------------------------------------------------------ writing jobs

def _out(spark: SparkSession, job: str, base_dir: str) -> str:
    """Output folder of a writing job for one input folder (kept apart per input)."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{outputs.output_root(spark)}/{job}/{tag}"


def export_attribution_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    df = rp.last_paid_click(i.sessions, i.leads)
    return rf.export_report(spark, df, _out(spark, "export_attribution_csv", base_dir),
                            rf.attribution_order(), "last_paid_click.csv")


def export_campaign_report_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    df = rp.aggregate_last_paid_click(i.sessions, i.leads, i.feeds)
    return rf.export_report(spark, df, _out(spark, "export_campaign_report_csv", base_dir),
                            rf.campaign_report_order(), "aggregate_last_paid_click.csv")


def ingest_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    root = _out(spark, "ingest_sessions", base_dir)
    return ig.ingest_sessions(_in(spark, base_dir).sessions, f"{root}/sessions", f"{root}/quarantine")


def ingest_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    root = _out(spark, "ingest_leads", base_dir)
    return ig.ingest_leads(_in(spark, base_dir).leads, f"{root}/leads", f"{root}/quarantine")


def ingest_ad_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    root = _out(spark, "ingest_ad_feeds", base_dir)
    return ig.ingest_ad_feeds(_in(spark, base_dir).feeds, f"{root}/spend")


def upsert_leads_from_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    i = load_inputs(spark, base_dir, with_updates=True)
    return rf.upsert_leads_table(spark, i.leads, i.lead_updates,
                                 f"{_out(spark, 'upsert_leads_from_changes', base_dir)}/lead_state")


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return rf.dashboard_refresh(spark, _in(spark, base_dir), _out(spark, "dashboard_refresh", base_dir))


def sessions_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.sessions_quality_report(_in(spark, base_dir).sessions)


def leads_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return qa.leads_quality_report(i.sessions, i.leads)


def ad_spend_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return qa.ad_spend_quality_report(i.sessions, i.feeds)


# --------------------------------------------------------------- streaming

def streaming_daily_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.run_daily_visitors(spark, base_dir, _out(spark, "streaming_daily_visitors", base_dir))


def streaming_campaign_day_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.run_campaign_day_traffic(spark, base_dir, _out(spark, "streaming_campaign_day_traffic", base_dir))


def streaming_spend_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.run_spend_totals(spark, base_dir, _out(spark, "streaming_spend_totals", base_dir))


def streaming_lead_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.run_lead_state(spark, base_dir, _out(spark, "streaming_lead_state", base_dir))


def streaming_lead_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.run_lead_attribution(spark, base_dir, _out(spark, "streaming_lead_attribution", base_dir))


def streaming_attributed_campaign_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.run_attributed_campaign_report(spark, base_dir,
                                             _out(spark, "streaming_attributed_campaign_report", base_dir))


def incremental_attribution_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return inc.incremental_attribution_refresh(
        spark, i.sessions, i.leads, f"{_out(spark, 'incremental_attribution_refresh', base_dir)}/attribution")


def markov_channel_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return cm.markov_channel_attribution(i.sessions, i.leads)


def shapley_channel_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return cm.shapley_channel_attribution(i.sessions, i.leads)


def daily_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return fc.daily_revenue_forecast(i.sessions, i.leads, i.feeds)


def budget_reallocation(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return fc.budget_reallocation(i.sessions, i.leads, i.feeds)


def lead_purchase_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return fc.lead_purchase_propensity(i.sessions, i.leads)


def top_conversion_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return an.top_conversion_paths(i.sessions, i.leads)


# ------------------------------------------------ outcomes of paid traffic

def landing_page_results(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return cr.landing_page_results(i.sessions, i.leads)


def campaign_payback_days(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return cr.campaign_payback_days(i.sessions, i.leads, i.feeds)


def ad_wear_out(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return cr.ad_wear_out(i.sessions, i.feeds)


def weekday_source_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return cr.weekday_source_profile(i.sessions, i.leads, i.feeds)


def customer_acquisition_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _in(spark, base_dir)
    return cr.customer_acquisition_costs(i.sessions, i.leads, i.feeds)


def click_to_close_days(spark: SparkSession, base_dir: str) -> DataFrame:
    i = load_inputs(spark, base_dir, with_updates=True)
    return cr.click_to_close_days(i.sessions, i.leads, i.lead_updates)


def revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    i = load_inputs(spark, base_dir, with_updates=True)
    return cr.revenue_restatement(i.sessions, i.leads, i.lead_updates)


def lead_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the history of all deals as a table and returns it."""
    i = load_inputs(spark, base_dir, with_updates=True)
    history, folder = ls.lead_history(i.leads, i.lead_updates), _out(spark, "lead_history", base_dir)
    outputs.write_versioned(history, folder)
    return outputs.read_versioned(spark, folder, history.schema)


# ------------------------------------------------------- repaired tables

def conform_campaign_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes visits and feeds with clean tags and returns the spellings repaired."""
    i = _in(spark, base_dir)
    tables = {"sessions": i.sessions, **i.feeds}
    for name, rows in tables.items():
        outputs.write_versioned(tg.with_clean_tags(rows, name), f"{_out(spark, 'conform_campaign_tags', base_dir)}/{name}")
    return tg.repaired_spellings(tables)


def recover_missing_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes visits and feeds with missing campaigns filled in and returns what was filled."""
    i = _in(spark, base_dir)
    tables, filled = tg.recovered_campaigns(i.sessions, i.feeds)
    for name, rows in tables.items():
        outputs.write_versioned(rows, f"{_out(spark, 'recover_missing_campaigns', base_dir)}/{name}")
    return tg.recovery_report(filled)


def nightly_campaign_report(spark: SparkSession, base_dir: str) -> DataFrame:
    i = load_inputs(spark, base_dir, with_updates=True)
    return ni.nightly_campaign_report(spark, i, _out(spark, "nightly_campaign_report", base_dir))


def merged_feed_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registers the folder's tables in a database of their own and rebuilds the merged dashboard from them."""
    folder = _out(spark, "merged_feed_dashboard", base_dir)
    database = f"clicktrail_{folder.rsplit('/', 1)[1]}"
    spark.sql(f"create database if not exists {database}")
    for name in ("sessions", "leads", "vk_ads", "ya_ads"):
        spark.sql(f"create table if not exists {database}.{name} using parquet options (path '{table_path(base_dir, name)}')")
    return ni.merged_feed_dashboard(spark, load_catalog_inputs(spark, database), folder)


def retargeting_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores all visitors without a lead, and writes how well such scores ranked visitors in the last weeks."""
    i = _in(spark, base_dir)
    outputs.write_versioned(rt.ranking_quality(i.sessions, i.leads), _out(spark, "retargeting_quality", base_dir))
    return rt.retargeting_scores(i.sessions, i.leads)
