"""DuckDB statements of what the streaming jobs hold once every input has
been processed: the same results as the batch reports over the whole input."""

from clicktrail.plans.io_sql import UPSERT_LEADS_FROM_CHANGES_SQL

STREAMING_DAILY_VISITORS_SQL = """SELECT CAST(visit_date AS DATE) AS date, count(DISTINCT visitor_id) AS visitors_count
FROM sessions WHERE visit_date IS NOT NULL GROUP BY 1"""

STREAMING_CAMPAIGN_DAY_TRAFFIC_SQL = """SELECT CAST(visit_date AS DATE) AS visit_date, source AS utm_source,
       medium AS utm_medium, campaign AS utm_campaign, count(*) AS visits, count(DISTINCT visitor_id) AS visitors
FROM sessions WHERE visit_date IS NOT NULL GROUP BY ALL"""

BY_REPORT: dict[str, str] = {
    "streaming_daily_visitors": STREAMING_DAILY_VISITORS_SQL,
    "streaming_campaign_day_traffic": STREAMING_CAMPAIGN_DAY_TRAFFIC_SQL,
    "streaming_lead_state": UPSERT_LEADS_FROM_CHANGES_SQL,
}
