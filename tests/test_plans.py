"""Physical plans of the reports: no cartesian products or nested-loop joins,
no Python in the core reports, and the paid filter reaches the Parquet scan."""

import pytest

from clicktrail.plans import jobs
from compare import data_dir

READ_ONLY = [
    "last_paid_click_attribution", "aggregate_last_paid_click", "top_attributed_sales", "top_campaign_days",
    "attribute_leads", "last_paid_visit", "paid_sessions", "attributed_funnel", "first_paid_click_attribution",
    "linear_paid_attribution", "position_based_paid_attribution", "time_decay_paid_attribution",
    "paid_touches_per_lead",
    "campaign_daily_spend", "source_summary", "campaign_detail",
    "campaign_profitability", "filter_campaign_detail", "all_touch_funnel", "per_feed_spend", "merged_spend",
    "union_ad_feeds", "lead_purchase_flags", "total_visitors", "daily_visitors", "source_visitors",
    "total_leads", "click_to_lead_conversion", "lead_to_sale_conversion", "source_daily_spend",
    "monthly_organic_visitors", "monthly_ad_spend", "source_visitors_by_period", "source_roi",
    "source_recommendation", "days_to_close_p90", "conversion_lag", "conversion_lag_histogram",
    "conversion_lag_by_source", "organic_spend_correlation", "attributed_campaign_day_metrics",
    "spend_without_visits", "visits_without_spend", "unattributed_leads", "new_vs_returning_visitors_daily", "weekly_new_visitor_retention",
    "suspected_bot_visitors", "first_touch_cohort_revenue", "channel_overlap", "daily_spend_anomalies", "campaign_pacing",
    "campaign_start_organic_lift", "lagged_organic_spend_correlation", "spend_response_regression",
    "attribution_model_comparison", "multi_touch_model_comparison", "attributed_campaign_roi", "attributed_source_roi",
    "weekly_source_summary", "approx_daily_visitors", "approx_source_visitors",
    "approx_campaign_day_visitors", "approx_days_to_close_p90", "report_consistency_checks",
    "sessions_quality_report", "ad_spend_quality_report", "top_conversion_paths",
    "shapley_channel_attribution",
]
WITH_PYTHON = {"leads_quality_report", "markov_channel_attribution"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_cartesian_or_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name}: {bad}"


def test_paid_filter_reaches_the_scan(spark):
    plan = _plan(jobs.attribute_leads(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(medium, [cpa,cpc,cpm,cpp,social,tg,youtube])" in plan
    assert "ReadSchema: struct<visitor_id:string,visit_date:timestamp_ntz,source:string,medium:string,campaign:string>" in plan
