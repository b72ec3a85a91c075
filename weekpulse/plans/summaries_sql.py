"""Reference SQL (DuckDB dialect) for the weekly summaries and the restatement report."""

from weekpulse.plans.weekly_sql import _WITH_KPI

AFFILIATE_EXECUTIVE_SUMMARY_SQL = _WITH_KPI + """,
moved AS (
  SELECT k.campaign, k.week_name, k.affiliate_id, k.ncac,
         CASE WHEN k.ncac < 310 AND k.ncac < p.ncac THEN 'top' WHEN k.ncac > 310 AND k.ncac > p.ncac THEN 'red' ELSE 'neutral' END AS zone,
         unnest([{'metric': 'ncac', 'value': k.ncac, 'previous': p.ncac, 'good': -1},
                 {'metric': 'all_revenue', 'value': k.all_revenue::DOUBLE, 'previous': p.all_revenue::DOUBLE, 'good': 1},
                 {'metric': 'all_conversions', 'value': k.all_conversions::DOUBLE, 'previous': p.all_conversions::DOUBLE, 'good': 1}]) AS m
  FROM kpi k JOIN kpi p ON p.campaign = k.campaign AND p.affiliate_id = k.affiliate_id AND p.week_name = k.week_name - 1
  WHERE k.week_name = (SELECT max(week_name) FROM kpi x WHERE x.campaign = k.campaign)),
changes AS (
  SELECT campaign, week_name, affiliate_id, zone, m.metric AS metric, m.value AS value, round(m.value - m.previous, 6) AS change,
         CASE WHEN (m.value - m.previous) * m.good > 0 THEN 'improved' ELSE 'declined' END AS direction
  FROM moved WHERE round(m.value - m.previous, 6) <> 0)
SELECT campaign, week_name, metric, direction,
       CAST(row_number() OVER (PARTITION BY campaign, metric, direction ORDER BY abs(change) DESC, affiliate_id) AS INTEGER) AS rank,
       affiliate_id, value, change, zone
FROM changes QUALIFY rank <= 2"""

CAMPAIGN_CHANNEL_DIGEST_SQL = _WITH_KPI + """,
sheet AS (
  SELECT campaign, week_name, traffic_source AS channel, sum(total_spend)::DOUBLE AS spend, sum(all_revenue)::DOUBLE AS revenue,
         sum(new_conversions)::DOUBLE AS new_conversions
  FROM kpi WHERE traffic_source IS NOT NULL GROUP BY ALL),
latest AS (
  SELECT s.campaign, s.week_name, s.channel, round(s.spend / nullif(s.new_conversions, 0), 6) AS ncac,
         round(100.0 * (s.revenue - p.revenue) / nullif(abs(p.revenue), 0), 6) AS revenue_change_pct
  FROM sheet s LEFT JOIN sheet p ON p.campaign = s.campaign AND p.channel = s.channel AND p.week_name = s.week_name - 1
  WHERE s.week_name = (SELECT max(week_name) FROM sheet x WHERE x.campaign = s.campaign)),
long AS (
  SELECT campaign, week_name, channel, 'ncac' AS metric, ncac AS value, ncac AS cost FROM latest WHERE ncac IS NOT NULL
  UNION ALL
  SELECT campaign, week_name, channel, 'revenue_change_pct', revenue_change_pct, -revenue_change_pct FROM latest
  WHERE revenue_change_pct IS NOT NULL),
best AS (SELECT *, row_number() OVER (PARTITION BY campaign, metric ORDER BY cost, channel) AS r FROM long),
worst AS (SELECT *, row_number() OVER (PARTITION BY campaign, metric ORDER BY cost DESC, channel) AS w FROM best WHERE r > 2)
SELECT campaign, week_name, metric, 'top' AS side, CAST(r AS INTEGER) AS rank, channel, value FROM best WHERE r <= 2
UNION ALL
SELECT campaign, week_name, metric, 'bottom', CAST(w AS INTEGER), channel, value FROM worst WHERE w <= 2"""

KPI_RESTATEMENT_REPORT_SQL = _WITH_KPI + """,
in_time AS (
  SELECT campaign, week_name, affiliate_id, payout AS spend FROM ef_placed
  WHERE NOT coalesce(date_diff('day', week_end_date,
      CAST(try_strptime(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1), '%Y-%m-%d') AS DATE)) > 1, false)
  UNION ALL
  SELECT campaign, week_name, affiliate_id, spend FROM sd_calendar),
first_week AS (SELECT campaign, week_name, affiliate_id, sum(spend) AS first_spend FROM in_time GROUP BY ALL),
both_sums AS (
  SELECT k.campaign, k.week_name, k.affiliate_id, f.first_spend, k.total_spend AS current_spend, k.ncac AS current_ncac,
         f.first_spend::DOUBLE / nullif(k.new_conversions::DOUBLE, 0) AS first_ncac
  FROM kpi k LEFT JOIN first_week f ON f.campaign = k.campaign AND f.week_name = k.week_name AND f.affiliate_id = k.affiliate_id)
SELECT campaign, week_name, affiliate_id, first_spend, current_spend, first_ncac, current_ncac,
       coalesce((first_ncac < 310 AND current_ncac > 310) OR (first_ncac > 310 AND current_ncac < 310), false) AS crossed_threshold
FROM both_sums WHERE first_spend IS DISTINCT FROM current_spend"""
