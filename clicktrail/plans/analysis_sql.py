"""Independent DuckDB statements of the analyses in :mod:`clicktrail.plans.analysis`.

Same conventions as :mod:`clicktrail.plans.report_sql`: views named after
the input tables, pairs and windows written out directly.
"""

from clicktrail.plans.report_sql import (ADS_CTE, DISTINCT_LEADS_CTE, PAID_CTE,
                                            PAID_MEDIA, TAGS, _ratio)

_LABEL = """CASE WHEN {r} >= 100 THEN 'Mantener / aumentar inversión' WHEN {r} >= 0 THEN 'Mejorar ejecución'
            WHEN {r} < 0 THEN 'Pausar o revisar' ELSE 'Sin datos' END"""

SPEND_WITHOUT_VISITS_SQL = f"""WITH {ADS_CTE},
m AS (SELECT d AS date, {TAGS}, CAST(SUM(daily_spent) AS BIGINT) AS total_cost FROM ads GROUP BY ALL)
SELECT * FROM m
WHERE utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sessions s WHERE CAST(s.visit_date AS DATE) = m.date
                  AND s.source = m.utm_source AND s.medium = m.utm_medium AND s.campaign = m.utm_campaign)"""

VISITS_WITHOUT_SPEND_SQL = f"""WITH {ADS_CTE},
p AS (SELECT visitor_id, CAST(visit_date AS DATE) AS date, source AS utm_source, medium AS utm_medium,
             campaign AS utm_campaign FROM sessions
      WHERE medium IN {PAID_MEDIA} AND visit_date IS NOT NULL AND source IS NOT NULL AND campaign IS NOT NULL)
SELECT date, {TAGS}, count(*) AS visits, count(DISTINCT visitor_id) AS visitors FROM p
WHERE NOT EXISTS (SELECT 1 FROM ads a WHERE a.d = p.date AND a.utm_source = p.utm_source
                  AND a.utm_medium = p.utm_medium AND a.utm_campaign = p.utm_campaign)
GROUP BY ALL"""

NEW_VS_RETURNING_VISITORS_DAILY_SQL = """WITH v AS (SELECT DISTINCT visitor_id, CAST(visit_date AS DATE) AS date
           FROM sessions WHERE visit_date IS NOT NULL AND visitor_id IS NOT NULL),
f AS (SELECT visitor_id, min(date) AS first_day FROM v GROUP BY 1)
SELECT v.date, count(*) FILTER (WHERE f.first_day = v.date) AS new_visitors,
       count(*) FILTER (WHERE f.first_day < v.date) AS returning_visitors
FROM v JOIN f USING (visitor_id) GROUP BY 1"""

WEEKLY_NEW_VISITOR_RETENTION_SQL = """WITH v AS (SELECT DISTINCT visitor_id, date_trunc('week', visit_date)::DATE AS week
           FROM sessions WHERE visit_date IS NOT NULL AND visitor_id IS NOT NULL),
f AS (SELECT visitor_id, min(week) AS cohort_week FROM v GROUP BY 1),
c AS (SELECT cohort_week, count(*) AS cohort_visitors FROM f GROUP BY 1)
SELECT *, returning_visitors / cohort_visitors AS retention FROM (
  SELECT f.cohort_week, CAST(datediff('day', f.cohort_week, v.week) / 7 AS INTEGER) AS weeks_after,
         c.cohort_visitors, count(*) AS returning_visitors
  FROM v JOIN f USING (visitor_id) JOIN c USING (cohort_week)
  WHERE v.week > f.cohort_week GROUP BY 1, 2, 3)"""

CAMPAIGN_PACING_SQL = f"""WITH {ADS_CTE},
d AS (SELECT d AS date, utm_source, utm_medium, utm_campaign, SUM(daily_spent) AS total_cost
      FROM ads WHERE d IS NOT NULL GROUP BY ALL),
m AS (SELECT utm_source, utm_medium, utm_campaign, date_trunc('month', date)::DATE AS mo,
             SUM(total_cost) / dayofmonth(last_day(date_trunc('month', date)::DATE)) AS daily_avg
      FROM d GROUP BY 1, 2, 3, 4),
r AS (SELECT *, SUM(total_cost) OVER (PARTITION BY utm_source, utm_medium, utm_campaign,
                                          date_trunc('month', date) ORDER BY date) AS month_to_date_cost
      FROM d)
SELECT r.date, r.utm_source, r.utm_medium, r.utm_campaign, r.total_cost, r.month_to_date_cost,
       m.daily_avg AS previous_month_daily_cost,
       m.daily_avg * dayofmonth(r.date) AS expected_to_date_cost,
       r.month_to_date_cost / nullif(m.daily_avg * dayofmonth(r.date), 0) AS pace,
       coalesce(r.month_to_date_cost / nullif(m.daily_avg * dayofmonth(r.date), 0) > 1.2, false) AS overspending
FROM r LEFT JOIN m ON r.utm_source IS NOT DISTINCT FROM m.utm_source
  AND r.utm_medium IS NOT DISTINCT FROM m.utm_medium
  AND r.utm_campaign IS NOT DISTINCT FROM m.utm_campaign
  AND date_trunc('month', r.date)::DATE = (m.mo + INTERVAL 1 MONTH)::DATE"""

SUSPECTED_BOT_VISITORS_SQL = """WITH d AS (SELECT visitor_id, CAST(visit_date AS DATE) AS day, count(*) AS n
           FROM sessions WHERE visitor_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY n DESC, day ASC) AS rn
      FROM d WHERE day IS NOT NULL),
t AS (SELECT visitor_id, SUM(n) AS total FROM d GROUP BY 1)
SELECT r.visitor_id, r.day AS busiest_day, r.n AS max_daily_visits, CAST(t.total AS BIGINT) AS total_visits
FROM r JOIN t USING (visitor_id) WHERE r.rn = 1 AND r.n > 100"""

FIRST_TOUCH_COHORT_REVENUE_SQL = f"""WITH {DISTINCT_LEADS_CTE},
f AS (SELECT visitor_id, visit_date, source FROM (
        SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date, source ASC NULLS LAST) AS rn
        FROM sessions WHERE visit_date IS NOT NULL AND visitor_id IS NOT NULL) WHERE rn = 1),
x AS (SELECT CAST(date_trunc('month', CAST(f.visit_date AS DATE)) AS DATE) AS cohort_month,
             f.source AS first_source, f.visitor_id, l.lead_id, l.status_id, l.amount
      FROM f LEFT JOIN dl l ON l.visitor_id = f.visitor_id)
SELECT cohort_month, first_source, count(DISTINCT visitor_id) AS visitors, count(lead_id) AS leads,
       count(lead_id) FILTER (WHERE status_id = 142) AS purchases,
       CAST(coalesce(SUM(amount) FILTER (WHERE status_id = 142), 0) AS BIGINT) AS revenue
FROM x GROUP BY 1, 2"""

CHANNEL_OVERLAP_SQL = """WITH v AS (SELECT DISTINCT visitor_id, source FROM sessions
           WHERE visitor_id IS NOT NULL AND source IS NOT NULL)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared_visitors
FROM v a JOIN v b ON a.visitor_id = b.visitor_id AND a.source < b.source GROUP BY 1, 2"""

DAILY_SPEND_ANOMALIES_SQL = f"""WITH {ADS_CTE},
x AS (SELECT utm_source, d, CAST(coalesce(SUM(daily_spent), 0) AS BIGINT) AS x FROM ads GROUP BY 1, 2),
f AS (SELECT utm_source, min(d) AS first_day FROM x GROUP BY 1),
cal AS (SELECT f.utm_source, CAST(g.day AS DATE) AS d
        FROM f, (SELECT generate_series AS day FROM generate_series(
                   (SELECT min(d) FROM x)::TIMESTAMP, (SELECT max(d) FROM x)::TIMESTAMP, INTERVAL 1 DAY)) g),
dense AS (SELECT c.utm_source, c.d, coalesce(x.x, 0) AS x FROM cal c LEFT JOIN x
          ON c.utm_source IS NOT DISTINCT FROM x.utm_source AND c.d = x.d),
b AS (SELECT x.utm_source, x.d, x.x, avg(CAST(p.x AS DOUBLE)) AS m, stddev_samp(CAST(p.x AS DOUBLE)) AS s
      FROM x JOIN f ON x.utm_source IS NOT DISTINCT FROM f.utm_source
      JOIN dense p ON p.utm_source IS NOT DISTINCT FROM x.utm_source
       AND p.d BETWEEN x.d - INTERVAL 14 DAY AND x.d - INTERVAL 1 DAY
      WHERE x.d >= f.first_day + INTERVAL 14 DAY GROUP BY 1, 2, 3)
SELECT d AS date, utm_source, x AS total_cost, m AS baseline_mean, s AS baseline_std, (x - m) / s AS z
FROM b WHERE s > 0 AND abs(x - m) > 3 * s"""

CAMPAIGN_START_ORGANIC_LIFT_SQL = f"""WITH {ADS_CTE},
c AS (SELECT {TAGS}, min(d) AS start_date FROM ads
      WHERE daily_spent > 0 AND utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL
      GROUP BY ALL),
o AS (SELECT DISTINCT visitor_id, CAST(visit_date AS DATE) AS day FROM sessions
      WHERE source = 'organic' AND visit_date IS NOT NULL AND visitor_id IS NOT NULL),
k AS (SELECT c.utm_source, c.utm_medium, c.utm_campaign, c.start_date,
        (SELECT count(DISTINCT visitor_id) FROM o WHERE o.day BETWEEN c.start_date - 7 AND c.start_date - 1) AS b,
        (SELECT count(DISTINCT visitor_id) FROM o WHERE o.day BETWEEN c.start_date AND c.start_date + 6) AS a
      FROM c)
SELECT {TAGS}, start_date, b AS organic_before, a AS organic_after,
       CASE WHEN b > 0 THEN CAST(a AS DOUBLE) / b - 1 END AS lift FROM k"""

LAGGED_ORGANIC_SPEND_CORRELATION_SQL = f"""WITH {ADS_CTE},
s AS (SELECT d AS t, coalesce(SUM(daily_spent), 0) AS spend FROM ads GROUP BY 1),
o AS (SELECT CAST(visit_date AS DATE) AS t, count(DISTINCT visitor_id) AS organic FROM sessions
      WHERE source = 'organic' AND visit_date IS NOT NULL AND visitor_id IS NOT NULL GROUP BY 1),
r AS (SELECT min(t) AS lo, max(t) AS hi FROM (SELECT t FROM s UNION ALL SELECT t FROM o)),
cal AS (SELECT CAST(generate_series AS DATE) AS t
        FROM generate_series((SELECT lo FROM r)::TIMESTAMP, (SELECT hi FROM r)::TIMESTAMP, INTERVAL 1 DAY)),
x AS (SELECT cal.t, CAST(coalesce(s.spend, 0) AS DOUBLE) AS x, CAST(coalesce(o.organic, 0) AS DOUBLE) AS y
      FROM cal LEFT JOIN s ON s.t = cal.t LEFT JOIN o ON o.t = cal.t),
lags AS (SELECT range AS lag FROM range(0, 15)),
p AS (SELECT lags.lag, a.x, b.y FROM lags, x a JOIN x b ON b.t = a.t + CAST(lags.lag AS INTEGER))
SELECT CAST(lag AS INTEGER) AS lag, count(*) AS days,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM p GROUP BY lag"""

SPEND_RESPONSE_REGRESSION_SQL = f"""WITH {ADS_CTE},
x AS (SELECT utm_source, d, CAST(coalesce(SUM(daily_spent), 0) AS DOUBLE) AS x FROM ads GROUP BY 1, 2),
y AS (SELECT source AS utm_source, CAST(visit_date AS DATE) AS d, count(DISTINCT visitor_id) AS y FROM sessions
      WHERE medium IN {PAID_MEDIA} AND visit_date IS NOT NULL GROUP BY 1, 2),
j AS (SELECT x.utm_source, x.x, CAST(coalesce(y.y, 0) AS DOUBLE) AS y FROM x LEFT JOIN y
      ON x.utm_source = y.utm_source AND x.d = y.d),
g AS (SELECT utm_source, count(*) AS days, covar_samp(x, y) AS cxy, var_samp(x) AS vx, var_samp(y) AS vy,
             avg(x) AS mx, avg(y) AS my FROM j GROUP BY 1)
SELECT utm_source, days,
       CASE WHEN days >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN days >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN days >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM g"""

_FIRST_CTE = """first_att AS (SELECT * EXCLUDE (rn) FROM (
  SELECT l.lead_id, p.utm_source, l.amount, l.status_id,
         row_number() OVER (PARTITION BY l.lead_id ORDER BY p.visit_date ASC,
           p.utm_source ASC NULLS LAST, p.utm_medium ASC NULLS LAST, p.utm_campaign ASC NULLS LAST) AS rn
  FROM dl l JOIN paid p ON p.visitor_id = l.visitor_id AND p.visit_date <= l.created_at) WHERE rn = 1),
lin AS (SELECT p.utm_source, 1.0 / count(*) OVER (PARTITION BY l.lead_id) AS share,
               CASE WHEN l.status_id = 142 THEN coalesce(l.amount, 0) ELSE 0 END AS won
        FROM dl l JOIN paid p ON p.visitor_id = l.visitor_id AND p.visit_date <= l.created_at)"""

TOP_CONVERSION_PATHS_SQL = f"""WITH {DISTINCT_LEADS_CTE},
t AS (SELECT l.lead_id, s.visit_date, s.source, s.medium, s.campaign,
             coalesce(s.source, '(null)') || '/' || coalesce(s.medium, '(null)') AS label
      FROM dl l JOIN sessions s ON s.visitor_id = l.visitor_id AND s.visit_date IS NOT NULL
       AND s.visit_date <= l.created_at),
o AS (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY visit_date, source ASC NULLS LAST,
                                   medium ASC NULLS LAST, campaign ASC NULLS LAST) AS rn FROM t),
c AS (SELECT *, lag(label) OVER (PARTITION BY lead_id ORDER BY rn) AS prev FROM o),
p AS (SELECT lead_id, string_agg(label, ' > ' ORDER BY rn) AS path FROM c
      WHERE prev IS NULL OR prev <> label GROUP BY lead_id),
x AS (SELECT l.status_id, l.amount, coalesce(p.path, '(none)') AS path
      FROM dl l LEFT JOIN p USING (lead_id) WHERE l.visitor_id IS NOT NULL)
SELECT path, count(*) AS leads, count(*) FILTER (WHERE status_id = 142) AS purchases,
       CAST(coalesce(SUM(amount) FILTER (WHERE status_id = 142), 0) AS BIGINT) AS revenue
FROM x GROUP BY path ORDER BY leads DESC, path ASC LIMIT 20"""

BY_REPORT: dict[str, str] = {
    "top_conversion_paths": TOP_CONVERSION_PATHS_SQL,
    "spend_without_visits": SPEND_WITHOUT_VISITS_SQL,
    "visits_without_spend": VISITS_WITHOUT_SPEND_SQL,
    "new_vs_returning_visitors_daily": NEW_VS_RETURNING_VISITORS_DAILY_SQL,
    "suspected_bot_visitors": SUSPECTED_BOT_VISITORS_SQL,
    "weekly_new_visitor_retention": WEEKLY_NEW_VISITOR_RETENTION_SQL,
    "campaign_pacing": CAMPAIGN_PACING_SQL,
    "first_touch_cohort_revenue": FIRST_TOUCH_COHORT_REVENUE_SQL,
    "channel_overlap": CHANNEL_OVERLAP_SQL,
    "daily_spend_anomalies": DAILY_SPEND_ANOMALIES_SQL,
    "campaign_start_organic_lift": CAMPAIGN_START_ORGANIC_LIFT_SQL,
    "lagged_organic_spend_correlation": LAGGED_ORGANIC_SPEND_CORRELATION_SQL,
    "spend_response_regression": SPEND_RESPONSE_REGRESSION_SQL,
}
