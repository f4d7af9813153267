"""Independent DuckDB statements of the reports in :mod:`clicktrail.plans.campaign_results`,
of the deal history and of the repaired tags (see :mod:`clicktrail.plans.report_sql`)."""

from clicktrail.plans.report_sql import ADS_CTE, DISTINCT_LEADS_CTE, PAID_CTE, PAID_MEDIA, TAGS

VERSIONS_CTE = f"""{DISTINCT_LEADS_CTE},
versions AS (
  SELECT lead_id, updated_at AS t, 0 AS is_change, 0 AS change_id, false AS deleted,
         visitor_id, created_at, amount, closing_reason, status_id FROM dl
  UNION ALL
  SELECT DISTINCT lead_id, changed_at, 1, change_id, change_type = 'delete',
         visitor_id, created_at, amount, closing_reason, status_id FROM lead_updates),
counted AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY lead_id, t ORDER BY is_change DESC, change_id DESC) = 1),
history AS (
  SELECT * FROM (SELECT *, lead(t) OVER (PARTITION BY lead_id ORDER BY t) AS t_end FROM counted) WHERE NOT deleted)"""

LEAD_HISTORY_SQL = f"""WITH {VERSIONS_CTE}
SELECT lead_id, t AS valid_from, t_end AS valid_to, visitor_id, created_at, amount, closing_reason, status_id FROM history"""


def _winners(leads: str, key: str = "lead_id") -> str:
    """Rows of ``leads`` with the last paid click of their visitor, by ranking all earlier clicks."""
    return f"""won AS (
  SELECT l.*, p.* EXCLUDE (visitor_id) FROM {leads} l JOIN paid p ON p.visitor_id = l.visitor_id AND p.visit_date <= l.created_at
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY p.visit_date DESC, utm_source NULLS LAST, utm_medium NULLS LAST,
                             utm_campaign NULLS LAST) = 1)"""


LANDING_PAGE_RESULTS_SQL = f"""WITH {DISTINCT_LEADS_CTE},
paid AS (SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
                regexp_extract(landing_page, '^[^?#]*') AS page FROM sessions WHERE medium IN {PAID_MEDIA}),
won AS (
  SELECT l.*, p.page FROM dl l JOIN paid p ON p.visitor_id = l.visitor_id AND p.visit_date <= l.created_at
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY p.visit_date DESC, utm_source NULLS LAST, utm_medium NULLS LAST,
                             utm_campaign NULLS LAST, page NULLS LAST) = 1),
pages AS (SELECT page, count(*) AS visits, count(DISTINCT visitor_id) AS visitors_count FROM paid GROUP BY page)
SELECT page AS landing_page, visits, visitors_count,
       (SELECT count(*) FROM won WHERE won.page IS NOT DISTINCT FROM pages.page) AS leads_count,
       (SELECT count(*) FROM won WHERE won.page IS NOT DISTINCT FROM pages.page AND status_id = 142) AS purchases_count,
       CAST((SELECT coalesce(sum(amount), 0) FROM won WHERE won.page IS NOT DISTINCT FROM pages.page AND status_id = 142)
            AS BIGINT) AS revenue
FROM pages"""

CAMPAIGN_PAYBACK_DAYS_SQL = f"""WITH {PAID_CTE}, {DISTINCT_LEADS_CTE}, {ADS_CTE}, {_winners("dl")},
spend AS (SELECT CAST(date_trunc('week', d) AS DATE) AS week, {TAGS}, CAST(coalesce(sum(daily_spent), 0) AS BIGINT) AS total_cost
          FROM ads WHERE utm_source || utm_medium || utm_campaign IS NOT NULL GROUP BY ALL HAVING coalesce(sum(daily_spent), 0) > 0),
sales AS (SELECT CAST(date_trunc('week', visit_date) AS DATE) AS week, {TAGS}, coalesce(amount, 0) AS amount,
                 date_diff('day', CAST(visit_date AS DATE), CAST(created_at AS DATE)) AS lag FROM won WHERE status_id = 142)
SELECT week, {TAGS}, total_cost, CAST(coalesce((SELECT sum(amount) FROM sales WHERE {{same}}), 0) AS BIGINT) AS revenue,
       (SELECT min(lag) FROM sales WHERE {{same}} AND
          (SELECT sum(amount) FROM sales earlier WHERE {{earlier}} AND earlier.lag <= sales.lag) >= total_cost) AS payback_days
FROM spend""".format(
    same=" AND ".join(f"sales.{c} = spend.{c}" for c in ("week", "utm_source", "utm_medium", "utm_campaign")),
    earlier=" AND ".join(f"earlier.{c} = sales.{c}" for c in ("week", "utm_source", "utm_medium", "utm_campaign")))

CLICK_TO_CLOSE_DAYS_SQL = f"""WITH {PAID_CTE}, {VERSIONS_CTE},
deals AS (SELECT *, (SELECT min(t) FROM history h WHERE h.lead_id = history.lead_id AND h.status_id = 142) AS closed_at
          FROM history WHERE t_end IS NULL AND status_id = 142),
{_winners("deals")},
days AS (SELECT utm_source, date_diff('day', CAST(visit_date AS DATE), CAST(closed_at AS DATE)) AS days FROM won)
SELECT utm_source, count(*) AS purchases, quantile_cont(days, 0.5) AS p50_days, quantile_cont(days, 0.9) AS p90_days
FROM days GROUP BY utm_source"""

AD_WEAR_OUT_SQL = f"""WITH {ADS_CTE},
born AS (SELECT {TAGS}, utm_content, min(d) AS first_day FROM ads
         WHERE daily_spent > 0 AND utm_source || utm_medium || utm_campaign || utm_content IS NOT NULL GROUP BY ALL),
cost AS (SELECT {TAGS}, utm_content, first_day, CAST((d - first_day) // 7 AS INT) AS week_of_life,
                CAST(coalesce(sum(daily_spent), 0) AS BIGINT) AS total_cost
         FROM ads JOIN born USING ({TAGS}, utm_content) WHERE d >= first_day GROUP BY ALL),
rows_ AS (SELECT *, (SELECT count(DISTINCT visitor_id) FROM sessions s WHERE s.source = utm_source AND s.medium = utm_medium
                     AND s.campaign = utm_campaign AND s.content = utm_content
                     AND CAST(visit_date AS DATE) BETWEEN first_day + 7 * week_of_life AND first_day + 7 * week_of_life + 6) AS visitors_count
          FROM cost),
unit AS (SELECT *, total_cost / nullif(visitors_count, 0) AS cpu FROM rows_)
SELECT {TAGS}, utm_content, week_of_life, total_cost, visitors_count, cpu,
       cpu / nullif((SELECT cpu FROM unit f WHERE f.week_of_life = 0 AND f.utm_source = unit.utm_source AND f.utm_medium = unit.utm_medium
                     AND f.utm_campaign = unit.utm_campaign AND f.utm_content = unit.utm_content), 0) AS cpu_ratio
FROM unit"""

WEEKDAY_SOURCE_PROFILE_SQL = f"""WITH {PAID_CTE}, {DISTINCT_LEADS_CTE}, {ADS_CTE}, {_winners("dl")},
spend AS (SELECT utm_source, isodow(d) AS weekday, sum(daily_spent) AS total_cost FROM ads GROUP BY ALL),
traffic AS (SELECT utm_source, isodow(visit_date) AS weekday, count(DISTINCT visitor_id) AS paid_visitors FROM paid GROUP BY ALL),
results AS (SELECT utm_source, isodow(visit_date) AS weekday, count(*) AS leads_count, sum(amount) FILTER (status_id = 142) AS revenue
            FROM won GROUP BY ALL)
SELECT utm_source, CAST(weekday AS INT) AS weekday, CAST(coalesce(total_cost, 0) AS BIGINT) AS total_cost,
       coalesce(paid_visitors, 0) AS paid_visitors, coalesce(leads_count, 0) AS leads_count, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue
FROM spend FULL JOIN traffic USING (utm_source, weekday) FULL JOIN results USING (utm_source, weekday)
WHERE utm_source IS NOT NULL AND weekday IS NOT NULL"""

REVENUE_RESTATEMENT_SQL = f"""WITH {PAID_CTE}, {VERSIONS_CTE}, {_winners("history", "lead_id, t")},
ends AS (SELECT DISTINCT CAST(date_trunc('month', stamp) + INTERVAL 1 MONTH AS DATE) AS as_of
         FROM (SELECT updated_at AS stamp FROM leads UNION ALL SELECT changed_at FROM lead_updates) WHERE stamp IS NOT NULL)
SELECT as_of, CAST(date_trunc('month', visit_date) AS DATE) AS click_month, utm_source, count(*) AS leads_count,
       count(*) FILTER (status_id = 142) AS purchases_count, CAST(coalesce(sum(amount) FILTER (status_id = 142), 0) AS BIGINT) AS revenue
FROM ends JOIN won ON t < as_of AND (t_end IS NULL OR t_end >= as_of) GROUP BY ALL"""

CUSTOMER_ACQUISITION_COSTS_SQL = f"""WITH {PAID_CTE}, {DISTINCT_LEADS_CTE}, {ADS_CTE},
clicks AS (SELECT CAST(visit_date AS DATE) AS d, {TAGS}, count(*) AS visits FROM paid GROUP BY ALL),
price AS (SELECT d, {TAGS}, sum(daily_spent) / any_value(visits) AS price FROM ads JOIN clicks USING (d, {TAGS}) GROUP BY d, {TAGS}),
buyers AS (SELECT visitor_id, min(created_at) AS first_deal_at, count(*) AS deals, CAST(coalesce(sum(amount), 0) AS BIGINT) AS revenue
           FROM dl WHERE status_id = 142 AND visitor_id IS NOT NULL GROUP BY visitor_id)
SELECT b.*, count(p.visitor_id) AS paid_visits, coalesce(sum(price), 0.0) AS ad_cost
FROM buyers b LEFT JOIN paid p ON p.visitor_id = b.visitor_id AND p.visit_date <= first_deal_at
LEFT JOIN price ON d = CAST(p.visit_date AS DATE) AND price.utm_source = p.utm_source AND price.utm_medium = p.utm_medium
                   AND price.utm_campaign = p.utm_campaign
GROUP BY ALL"""

# White space that tags are freed from at either end.
SPACES = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160)"

CONFORM_CAMPAIGN_TAGS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value, lower(trim({column}, {SPACES})) AS clean_value,
       count(*) AS rows FROM {table} WHERE {column} <> lower(trim({column}, {SPACES})) GROUP BY ALL"""
    for table, columns in (("sessions", ("source", "medium", "campaign")), ("vk_ads", ("utm_source", "utm_medium", "utm_campaign")),
                           ("ya_ads", ("utm_source", "utm_medium", "utm_campaign"))) for column in columns)

FILLED_CTE = "".join(f"""{feed}_known AS (SELECT ad_id, min(utm_campaign) AS found FROM {feed} GROUP BY ad_id HAVING count(DISTINCT utm_campaign) = 1),
{feed}_filled AS (SELECT f.* REPLACE (coalesce(utm_campaign, found) AS utm_campaign), utm_campaign IS NULL AND found IS NOT NULL AS filled
                  FROM {feed} f LEFT JOIN {feed}_known USING (ad_id)),
""" for feed in ("vk_ads", "ya_ads"))

RECOVER_MISSING_CAMPAIGNS_SQL = f"""WITH {FILLED_CTE}
ads AS (SELECT {TAGS}, utm_content FROM vk_ads_filled UNION ALL SELECT {TAGS}, utm_content FROM ya_ads_filled),
known AS (SELECT utm_source, utm_medium, utm_content, min(utm_campaign) AS found FROM ads GROUP BY ALL HAVING count(DISTINCT utm_campaign) = 1)
SELECT 'sessions' AS table_name, {TAGS}, utm_content, count(*) AS rows, CAST(0 AS BIGINT) AS total_cost
FROM (SELECT utm_source, utm_medium, found AS utm_campaign, utm_content FROM sessions JOIN known
      ON source = utm_source AND medium = utm_medium AND content = utm_content WHERE campaign IS NULL) GROUP BY ALL
UNION ALL
SELECT 'vk_ads', {TAGS}, utm_content, count(*), CAST(coalesce(sum(daily_spent), 0) AS BIGINT) FROM vk_ads_filled WHERE filled GROUP BY ALL
UNION ALL
SELECT 'ya_ads', {TAGS}, utm_content, count(*), CAST(coalesce(sum(daily_spent), 0) AS BIGINT) FROM ya_ads_filled WHERE filled GROUP BY ALL"""

BY_REPORT: dict[str, str] = {
    "lead_history": LEAD_HISTORY_SQL,
    "landing_page_results": LANDING_PAGE_RESULTS_SQL,
    "campaign_payback_days": CAMPAIGN_PAYBACK_DAYS_SQL,
    "click_to_close_days": CLICK_TO_CLOSE_DAYS_SQL,
    "ad_wear_out": AD_WEAR_OUT_SQL,
    "weekday_source_profile": WEEKDAY_SOURCE_PROFILE_SQL,
    "revenue_restatement": REVENUE_RESTATEMENT_SQL,
    "customer_acquisition_costs": CUSTOMER_ACQUISITION_COSTS_SQL,
    "conform_campaign_tags": CONFORM_CAMPAIGN_TAGS_SQL,
    "recover_missing_campaigns": RECOVER_MISSING_CAMPAIGNS_SQL,
}
