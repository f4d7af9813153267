"""Independent DuckDB statements of the loading and merging jobs, over views
named after the input tables (see :mod:`clicktrail.plans.report_sql`)."""

from clicktrail.plans.report_sql import DISTINCT_LEADS_CTE, PAID_MEDIA, UNION_AD_FEEDS_SQL

INGEST_SESSIONS_SQL = """SELECT visitor_id, visit_date, CAST(visit_date AS DATE) AS visit_day, landing_page, source,
       medium, campaign, content, received_at
FROM sessions WHERE visit_date IS NOT NULL AND regexp_full_match(visitor_id, '[0-9a-f]{40}')"""

INGEST_LEADS_SQL = f"""WITH {DISTINCT_LEADS_CTE}
SELECT lead_id, visitor_id, created_at, amount, closing_reason, status_id, updated_at
FROM dl WHERE lead_id IS NOT NULL AND created_at IS NOT NULL"""

UPSERT_LEADS_FROM_CHANGES_SQL = f"""WITH {DISTINCT_LEADS_CTE},
v AS (SELECT lead_id, updated_at AS t, 0 AS is_change, -9223372036854775808 AS change_id, false AS deleted,
             visitor_id, created_at, amount, closing_reason, status_id FROM dl
      UNION ALL
      SELECT DISTINCT lead_id, changed_at, 1, change_id, change_type = 'delete',
             visitor_id, created_at, amount, closing_reason, status_id FROM lead_updates),
w AS (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY t DESC, is_change DESC, change_id DESC) AS rn
      FROM v)
SELECT lead_id, visitor_id, created_at, amount, closing_reason, status_id, t AS updated_at
FROM w WHERE rn = 1 AND NOT deleted"""

BY_REPORT: dict[str, str] = {
    "ingest_sessions": INGEST_SESSIONS_SQL,
    "ingest_leads": INGEST_LEADS_SQL,
    "ingest_ad_feeds": UNION_AD_FEEDS_SQL,
    "upsert_leads_from_changes": UPSERT_LEADS_FROM_CHANGES_SQL,
}

SESSIONS_QUALITY_REPORT_SQL = f"""WITH g AS (SELECT *, count(*) AS n FROM sessions GROUP BY ALL)
SELECT CAST(received_at AS DATE) AS received_day, CAST(SUM(n) AS BIGINT) AS rows,
       CAST(SUM(n) - count(*) AS BIGINT) AS duplicate_rows,
       CAST(coalesce(SUM(n) FILTER (WHERE visit_date IS NULL), 0) AS BIGINT) AS null_visit_date,
       CAST(coalesce(SUM(n) FILTER (WHERE source IS NULL OR medium IS NULL), 0) AS BIGINT) AS null_source_or_medium,
       CAST(coalesce(SUM(n) FILTER (WHERE medium NOT IN {PAID_MEDIA} AND lower(trim(medium)) IN {PAID_MEDIA}), 0)
            AS BIGINT) AS offlist_paid_medium,
       CAST(coalesce(SUM(n) FILTER (WHERE received_at > visit_date + INTERVAL 1 HOUR), 0) AS BIGINT) AS late_rows,
       CAST(coalesce(SUM(n) FILTER (WHERE NOT coalesce(regexp_full_match(visitor_id, '[0-9a-f]{{40}}'), false)), 0)
            AS BIGINT) AS bad_visitor_id
FROM g GROUP BY 1"""

AD_SPEND_QUALITY_REPORT_SQL = """WITH f AS (
  SELECT 'vk_ads' AS feed, ad_id, campaign_id, campaign_name, utm_source, utm_medium, utm_campaign, utm_content,
         CAST(campaign_date AS VARCHAR) AS raw_date, CAST(campaign_date AS DATE) AS d, daily_spent FROM vk_ads
  UNION ALL
  SELECT 'ya_ads', ad_id, campaign_id, campaign_name, utm_source, utm_medium, utm_campaign, utm_content,
         CAST(campaign_date AS VARCHAR), CAST(campaign_date AS DATE), daily_spent FROM ya_ads),
k AS (SELECT DISTINCT feed, d, utm_source, utm_medium, utm_campaign FROM f
      WHERE utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL AND d IS NOT NULL),
lonely AS (SELECT feed, count(*) AS k FROM k WHERE NOT EXISTS (
             SELECT 1 FROM sessions s WHERE CAST(s.visit_date AS DATE) = k.d AND s.source = k.utm_source
             AND s.medium = k.utm_medium AND s.campaign = k.utm_campaign) GROUP BY feed),
c AS (SELECT feed, count(*) AS rows,
             count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM f f2 WHERE f2.feed = f.feed)) AS duplicate_rows,
             count(*) FILTER (WHERE utm_campaign IS NULL) AS null_campaign,
             count(*) FILTER (WHERE daily_spent IS NULL) AS null_spent,
             count(*) FILTER (WHERE daily_spent = 0) AS zero_spent,
             count(*) FILTER (WHERE daily_spent < 0) AS negative_spent,
             count(*) FILTER (WHERE utm_source <> lower(utm_source)) AS not_lower_source
      FROM f GROUP BY feed)
SELECT c.*, coalesce(lonely.k, 0) AS keys_without_visits FROM c LEFT JOIN lonely USING (feed)"""

BY_REPORT["sessions_quality_report"] = SESSIONS_QUALITY_REPORT_SQL
BY_REPORT["ad_spend_quality_report"] = AD_SPEND_QUALITY_REPORT_SQL

LEADS_QUALITY_REPORT_SQL = f"""WITH {DISTINCT_LEADS_CTE},
fv AS (SELECT visitor_id, min(visit_date) AS fv FROM sessions WHERE visitor_id IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM leads) AS rows, count(*) AS distinct_leads,
       count(*) FILTER (WHERE dl.visitor_id IS NULL) AS null_visitor,
       count(*) FILTER (WHERE dl.visitor_id IS NOT NULL AND fv.visitor_id IS NULL) AS unknown_visitor,
       count(*) FILTER (WHERE dl.created_at < fv.fv) AS before_first_visit,
       count(*) FILTER (WHERE dl.status_id IS NULL) AS null_status,
       count(*) FILTER (WHERE dl.closing_reason <> 'Completado con éxito'
                        AND lower(trim(nfc_normalize(dl.closing_reason), ' '))
                            = lower(trim(nfc_normalize('Completado con éxito'), ' '))) AS reason_variants
FROM dl LEFT JOIN fv ON dl.visitor_id = fv.visitor_id"""

BY_REPORT["leads_quality_report"] = LEADS_QUALITY_REPORT_SQL
