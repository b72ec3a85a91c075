"""Reference SQL (DuckDB dialect) for the weekly spend, attribution and KPI jobs.

Each constant states, independently of the DataFrame code, what one job
returns when the raw tables are registered as views under their own names.
The tests run both and compare.  The SQL deliberately uses a plain range
join on an exploded calendar, where the jobs use calendar arithmetic.
"""


def _ratio(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"


def _pct_change(cur: str, prev: str) -> str:
    return f"(100.0 * (CAST({cur} AS DOUBLE) - CAST({prev} AS DOUBLE)) / NULLIF(abs(CAST({prev} AS DOUBLE)), 0))"


def _day(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d %H:%M:%S') AS DATE) END")


def _iso(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


CALENDAR_CTE = """calendar AS (
  SELECT campaign, CAST(w AS INTEGER) AS week_name,
         CAST(calendar_start + CAST((w - 1) * 7 AS INTEGER) AS DATE) AS week_start_date,
         CAST(calendar_start + CAST((w - 1) * 7 + 6 AS INTEGER) AS DATE) AS week_end_date
  FROM (SELECT campaign, calendar_start, unnest(range(1, calendar_weeks + 1)) AS w
        FROM campaign_settings WHERE calendar_weeks >= 1))"""

EVERFLOW_PLACED_CTE = f"""ef_placed AS (
  SELECT c.campaign, c.week_name, c.week_start_date, c.week_end_date, p.file_name,
         p.network_affiliate_id AS affiliate_id, p.affiliate_name, p.payout
  FROM (SELECT *, {_day('date')} AS day FROM everflow_payouts) p
  JOIN calendar c ON c.campaign = p.campaign AND p.day BETWEEN c.week_start_date AND c.week_end_date)"""

EVERFLOW_WEEKLY_CTE = """ef_weekly AS (
  SELECT campaign, week_name, week_start_date, week_end_date, affiliate_id, affiliate_name,
         'Everflow' AS affiliate_network_platform, sum(payout) AS spend
  FROM ef_placed
  GROUP BY campaign, week_name, week_start_date, week_end_date, affiliate_id, affiliate_name)"""

_SD_RE = "^W(\\d+)_([A-Za-z]+)(\\d+)_([A-Za-z]+)(\\d+)(.*)\\.csv$"
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def _month(expr: str) -> str:
    return f"NULLIF(coalesce(list_position({_MONTHS}, lower(substr({expr}, 1, 3))), 0), 0)"


SQUAREDANCE_ROWS_CTE = f"""sd_parts AS (
  SELECT q.*, s.calendar_start,
         TRY_CAST(regexp_extract(q.file_name, '{_SD_RE}', 1) AS INTEGER) AS wn,
         {_month(f"regexp_extract(q.file_name, '{_SD_RE}', 2)")} AS m1,
         TRY_CAST(regexp_extract(q.file_name, '{_SD_RE}', 3) AS INTEGER) AS d1,
         {_month(f"regexp_extract(q.file_name, '{_SD_RE}', 4)")} AS m2,
         TRY_CAST(regexp_extract(q.file_name, '{_SD_RE}', 5) AS INTEGER) AS d2
  FROM squaredance_spend q JOIN campaign_settings s ON s.campaign = q.campaign),
sd_years AS (
  SELECT *, year(calendar_start)
            + CASE WHEN m1 * 100 + d1 < month(calendar_start) * 100 + day(calendar_start) THEN 1 ELSE 0 END AS y1
  FROM sd_parts),
sd_dates AS (
  SELECT *,
    CAST(try_strptime(printf('%04d-%02d-%02d', y1, m1, d1), '%Y-%m-%d') AS DATE) AS sd_start,
    CAST(try_strptime(printf('%04d-%02d-%02d', y1 + CASE WHEN m2 * 100 + d2 < m1 * 100 + d1 THEN 1 ELSE 0 END,
                             m2, d2), '%Y-%m-%d') AS DATE) AS sd_end
  FROM sd_years),
sd_rows AS (
  SELECT campaign, file_name, wn AS week_name, sd_start AS week_start_date, sd_end AS week_end_date,
         affiliate_id, affiliate_name, 'Squaredance' AS affiliate_network_platform, money AS spend
  FROM sd_dates
  WHERE wn IS NOT NULL AND sd_start IS NOT NULL AND sd_end IS NOT NULL
    AND m1 IS NOT NULL AND m2 IS NOT NULL AND d1 < 100 AND d2 < 100)"""

SQUAREDANCE_CALENDAR_CTE = """sd_calendar AS (
  SELECT c.campaign, c.week_name, c.week_start_date, c.week_end_date, s.file_name, s.affiliate_id,
         s.affiliate_name, s.spend
  FROM sd_rows s JOIN calendar c ON c.campaign = s.campaign
   AND c.week_start_date = s.week_start_date AND c.week_end_date = s.week_end_date)"""

ROCKERBOX_PLACED_CTE = f"""rb_rows AS (
  SELECT campaign, file_name, substr(file_name, 36, 12) = 'AllCustomers' AS is_all,
         {_iso('substr(file_name, 49, 10)')} AS fs, {_iso('substr(file_name, 60, 10)')} AS fe,
         regexp_replace(tier_3, '(?s)\\D.+', '') AS affiliate_id, conversions, revenue
  FROM rockerbox_rows
  WHERE tier_1 = 'Affiliate' AND (tier_2 IS NULL OR tier_2 <> 'pepperjam')
    AND tier_3 IS NOT NULL AND NOT regexp_matches(tier_3, '^[A-Za-z]')),
rb_placed AS (
  SELECT c.campaign, c.week_name, c.week_start_date, c.week_end_date, r.file_name, r.affiliate_id,
         r.is_all, r.conversions, r.revenue
  FROM rb_rows r JOIN calendar c ON c.campaign = r.campaign AND c.week_start_date = r.fs AND c.week_end_date = r.fe)"""

ROCKERBOX_WEEKLY_CTE = """rb_weekly AS (
  SELECT campaign, week_name, week_start_date, week_end_date, affiliate_id,
         sum(CASE WHEN is_all THEN conversions ELSE 0 END) AS all_conversions,
         sum(CASE WHEN is_all THEN revenue ELSE 0 END) AS all_revenue,
         sum(CASE WHEN NOT is_all THEN conversions ELSE 0 END) AS new_conversions,
         sum(CASE WHEN NOT is_all THEN revenue ELSE 0 END) AS new_revenue
  FROM rb_placed GROUP BY campaign, week_name, week_start_date, week_end_date, affiliate_id)"""

NORTHBEAM_CLASSIFIED_CTE = """nb_base AS (
  SELECT n.*, s.network_platform,
         coalesce(list_contains(s.campaign_numbers, n.campaign_id), false) AS is_number,
         coalesce(n.campaign_id = s.network_platform, false) AS is_network,
         CASE WHEN json_valid(n.platform) THEN json_extract_string(n.platform, '$.medium') END AS medium
  FROM northbeam_rows n LEFT JOIN campaign_settings s ON s.campaign = n.campaign),
nb_classified AS (
  SELECT *,
    CASE WHEN NOT (is_number OR is_network) THEN 'other_campaign'
         WHEN is_number THEN 'campaign_number'
         WHEN medium IS NULL THEN 'bad_platform'
         WHEN medium = network_platform OR medium = '{affiliate_id}' THEN 'placeholder'
         ELSE 'medium' END AS outcome,
    CASE WHEN is_number THEN campaign_id WHEN is_network THEN medium END AS resolved_id
  FROM nb_base)"""

NORTHBEAM_PLACED_CTE = f"""nb_placed AS (
  SELECT c.campaign, c.week_name, c.week_start_date, c.week_end_date, n.file_name,
         n.resolved_id AS affiliate_id, n.transactions, n.transactions_1st_time,
         n.attributed_rev, n.attributed_rev_1st_time
  FROM (SELECT *, {_day('date')} AS day FROM nb_classified
        WHERE resolved_id IS NOT NULL AND resolved_id IS DISTINCT FROM network_platform
          AND resolved_id <> '{{affiliate_id}}') n
  JOIN calendar c ON c.campaign = n.campaign AND n.day BETWEEN c.week_start_date AND c.week_end_date)"""

NORTHBEAM_WEEKLY_CTE = """nb_weekly AS (
  SELECT campaign, week_name, week_start_date, week_end_date, affiliate_id,
         sum(transactions) AS all_conversions, sum(attributed_rev) AS all_revenue,
         sum(transactions_1st_time) AS new_conversions, sum(attributed_rev_1st_time) AS new_revenue
  FROM nb_placed GROUP BY campaign, week_name, week_start_date, week_end_date, affiliate_id)"""

KPI_CTE = f"""spend_rows AS (
  SELECT campaign, week_name, week_start_date, week_end_date, affiliate_id, affiliate_name,
         'Everflow' AS network, spend FROM ef_weekly
  UNION ALL
  SELECT campaign, week_name, week_start_date, week_end_date, affiliate_id,
         regexp_replace(affiliate_name, '\\s*\\(\\d+\\)', '', 'g'), 'Squaredance', spend FROM sd_calendar),
spend_week AS (
  SELECT campaign, week_start_date, week_end_date, affiliate_id, sum(spend) AS total_spend,
         min(affiliate_name) AS affiliate_name
  FROM spend_rows GROUP BY campaign, week_start_date, week_end_date, affiliate_id),
attr_rows AS (SELECT * FROM rb_weekly UNION ALL SELECT * FROM nb_weekly),
attr_week AS (
  SELECT campaign, week_name, week_start_date, week_end_date, affiliate_id,
         sum(all_conversions) AS all_conversions, sum(all_revenue) AS all_revenue,
         sum(new_conversions) AS new_conversions, sum(new_revenue) AS new_revenue
  FROM attr_rows GROUP BY campaign, week_name, week_start_date, week_end_date, affiliate_id),
kpi AS (
  SELECT a.campaign, a.week_name, a.week_start_date, a.week_end_date, a.affiliate_id, s.affiliate_name,
         t.traffic_source, s.total_spend, a.all_conversions, a.all_revenue, a.new_conversions, a.new_revenue,
         {_ratio('a.all_conversions - a.new_conversions', 'a.all_conversions')} AS percent_new_customers_acquired,
         {_ratio('a.new_conversions', 'a.all_conversions')} AS new_customer_share,
         {_ratio('a.all_revenue', 'a.all_conversions')} AS all_aov,
         {_ratio('a.new_revenue', 'a.new_conversions')} AS new_aov,
         {_ratio('s.total_spend', 'a.new_conversions')} AS ncac,
         {_ratio('s.total_spend', 'a.all_conversions')} AS cac
  FROM attr_week a
  LEFT JOIN spend_week s ON s.campaign = a.campaign AND s.week_start_date = a.week_start_date
   AND s.week_end_date = a.week_end_date AND s.affiliate_id = a.affiliate_id
  LEFT JOIN traffic_sources t ON t.affiliate_id = a.affiliate_id)"""

_ALL_WEEKLY = ",\n".join([CALENDAR_CTE, EVERFLOW_PLACED_CTE, EVERFLOW_WEEKLY_CTE, SQUAREDANCE_ROWS_CTE,
                          SQUAREDANCE_CALENDAR_CTE, ROCKERBOX_PLACED_CTE, ROCKERBOX_WEEKLY_CTE,
                          NORTHBEAM_CLASSIFIED_CTE, NORTHBEAM_PLACED_CTE, NORTHBEAM_WEEKLY_CTE])
_WITH_KPI = f"WITH {_ALL_WEEKLY},\n{KPI_CTE}\n"

CAMPAIGN_WEEK_CALENDAR_SQL = f"WITH {CALENDAR_CTE} SELECT * FROM calendar"

EVERFLOW_WEEKLY_SPEND_SQL = f"WITH {CALENDAR_CTE}, {EVERFLOW_PLACED_CTE}, {EVERFLOW_WEEKLY_CTE} SELECT * FROM ef_weekly"

SQUAREDANCE_SPEND_ROWS_SQL = f"WITH {SQUAREDANCE_ROWS_CTE} SELECT * FROM sd_rows"

ROCKERBOX_WEEKLY_ATTRIBUTION_SQL = (f"WITH {CALENDAR_CTE}, {ROCKERBOX_PLACED_CTE}, {ROCKERBOX_WEEKLY_CTE} "
                                    "SELECT * FROM rb_weekly")

NORTHBEAM_WEEKLY_ATTRIBUTION_SQL = (f"WITH {CALENDAR_CTE}, {NORTHBEAM_CLASSIFIED_CTE}, {NORTHBEAM_PLACED_CTE}, "
                                    f"{NORTHBEAM_WEEKLY_CTE} SELECT * FROM nb_weekly")

NORTHBEAM_RESOLUTION_AUDIT_SQL = f"""WITH {NORTHBEAM_CLASSIFIED_CTE}
SELECT campaign, outcome, count(*) AS rows, sum(transactions) AS transactions
FROM nb_classified GROUP BY campaign, outcome"""

CAMPAIGN_KPI_REPORT_SQL = _WITH_KPI + "SELECT * FROM kpi"

ISO_WEEK_SPEND_LEDGER_SQL = f"""WITH d AS (
  SELECT campaign, {_day('date')} AS day, network_affiliate_id AS affiliate_id, affiliate_name, payout
  FROM everflow_payouts
  WHERE (affiliate_name IS NULL OR affiliate_name <> 'test partner') AND payout IS DISTINCT FROM 0)
SELECT campaign, CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(week(day) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', day) AS DATE) AS week_start_date,
       CAST(CAST(date_trunc('week', day) AS DATE) + 6 AS DATE) AS week_end_date,
       affiliate_id, affiliate_name, coalesce(sum(payout), 0) AS spend
FROM d WHERE day IS NOT NULL AND affiliate_id IS NOT NULL AND affiliate_name IS NOT NULL
GROUP BY ALL"""

COMPILED_SPEND_LEDGER_SQL = f"""WITH {SQUAREDANCE_ROWS_CTE}
SELECT campaign, week_start_date, week_end_date, CAST(isoyear(week_start_date) AS INTEGER) AS iso_year,
       CAST(week(week_start_date) AS INTEGER) AS iso_week, affiliate_id,
       regexp_replace(affiliate_name, '\\s*\\(\\d+\\)', '', 'g') AS affiliate_name, spend
FROM sd_rows WHERE spend IS DISTINCT FROM 0"""

CUSTOM_PERIOD_LEDGER_SQL = f"""WITH d AS (
  SELECT campaign, {_day('date')} AS day, network_affiliate_id AS affiliate_id, affiliate_name, payout AS spend
  FROM everflow_payouts WHERE affiliate_name IS NULL OR affiliate_name <> 'test partner'),
p AS (
  SELECT *, date_diff('day', DATE '2024-07-29', day) AS n FROM d)
SELECT campaign, day, affiliate_id, affiliate_name, spend,
       CAST(CASE WHEN n < 0 THEN NULL WHEN n < 4 THEN 1 ELSE 2 + floor((n - 4) / 7) END AS INTEGER) AS period,
       CASE WHEN n < 0 THEN NULL WHEN n < 4 THEN DATE '2024-07-29'
            ELSE CAST(DATE '2024-07-29' + CAST(4 + 7 * floor((n - 4) / 7) AS INTEGER) AS DATE) END AS period_start,
       CASE WHEN n < 0 THEN NULL WHEN n < 4 THEN DATE '2024-08-01'
            ELSE CAST(DATE '2024-07-29' + CAST(10 + 7 * floor((n - 4) / 7) AS INTEGER) AS DATE) END AS period_end
FROM p"""

CUSTOM_PERIOD_SPEND_TOTALS_SQL = f"""WITH ledger AS ({CUSTOM_PERIOD_LEDGER_SQL})
SELECT campaign, period, period_start, period_end, affiliate_id, affiliate_name, count(*) AS rows,
       sum(spend) AS spend
FROM ledger WHERE period IS NOT NULL GROUP BY ALL"""

TRAFFIC_SOURCE_KPIS_SQL = _WITH_KPI + f"""
SELECT campaign, week_name, traffic_source, count(*) AS affiliates, sum(total_spend) AS total_spend,
       sum(all_conversions) AS all_conversions, sum(new_conversions) AS new_conversions,
       sum(all_revenue) AS all_revenue,
       {_ratio('sum(total_spend)', 'sum(new_conversions)')} AS ncac,
       {_ratio('sum(total_spend)', 'sum(all_conversions)')} AS cac
FROM kpi GROUP BY campaign, week_name, traffic_source"""

ATTRIBUTION_CONSISTENCY_CHECK_SQL = _WITH_KPI + """
SELECT campaign, week_name, affiliate_id, all_conversions, new_conversions,
       new_conversions - all_conversions AS conversions_excess, all_revenue, new_revenue,
       new_revenue - all_revenue AS revenue_excess
FROM kpi WHERE new_conversions > all_conversions OR new_revenue > all_revenue"""

UNMAPPED_AFFILIATES_SQL = _WITH_KPI + """,
per AS (
  SELECT affiliate_id, count(DISTINCT campaign) AS campaigns, count(*) AS weeks,
         sum(total_spend) AS total_spend, sum(all_revenue) AS all_revenue
  FROM kpi WHERE affiliate_id IS NOT NULL
    AND affiliate_id NOT IN (SELECT affiliate_id FROM traffic_sources WHERE affiliate_id IS NOT NULL)
  GROUP BY affiliate_id)
SELECT *, CAST(row_number() OVER (ORDER BY total_spend DESC NULLS LAST, affiliate_id) AS INTEGER) AS spend_rank
FROM per"""

AFFILIATE_REVENUE_SHARE_SQL = _WITH_KPI + """
SELECT campaign, week_name, affiliate_id,
       100.0 * CAST(all_revenue AS DOUBLE)
         / NULLIF(CAST(sum(all_revenue) OVER (PARTITION BY campaign, week_name) AS DOUBLE), 0) AS revenue_share_pct,
       100.0 * CAST(total_spend AS DOUBLE)
         / NULLIF(CAST(sum(total_spend) OVER (PARTITION BY campaign, week_name) AS DOUBLE), 0) AS spend_share_pct
FROM kpi"""

AFFILIATE_LIFETIME_SUMMARY_SQL = _WITH_KPI + f"""
SELECT campaign, affiliate_id, count(*) AS weeks, min(week_name) AS first_week, max(week_name) AS last_week,
       sum(total_spend) AS total_spend, sum(all_conversions) AS all_conversions,
       sum(new_conversions) AS new_conversions, sum(all_revenue) AS all_revenue,
       {_ratio('sum(total_spend)', 'sum(new_conversions)')} AS ncac,
       {_ratio('sum(total_spend)', 'sum(all_conversions)')} AS cac
FROM kpi GROUP BY campaign, affiliate_id"""

PORTFOLIO_WEEKLY_TOTALS_SQL = _WITH_KPI + f"""
SELECT week_start_date, count(DISTINCT campaign) AS campaigns, sum(total_spend) AS total_spend,
       sum(all_conversions) AS all_conversions, sum(new_conversions) AS new_conversions,
       sum(all_revenue) AS all_revenue,
       {_ratio('sum(total_spend)', 'sum(new_conversions)')} AS ncac,
       {_ratio('sum(total_spend)', 'sum(all_conversions)')} AS cac,
       {_ratio('sum(all_revenue)', 'sum(all_conversions)')} AS all_aov
FROM kpi GROUP BY week_start_date"""

CAMPAIGN_WEEKLY_ROLLUP_SQL = _WITH_KPI + f""",
roll AS (
  SELECT campaign, week_name, sum(total_spend) AS total_spend, sum(all_conversions) AS all_conversions,
         sum(all_revenue) AS all_revenue, sum(new_conversions) AS new_conversions,
         sum(new_revenue) AS new_revenue,
         {_ratio('sum(total_spend)', 'sum(new_conversions)')} AS ncac,
         {_ratio('sum(total_spend)', 'sum(all_conversions)')} AS cac,
         {_ratio('sum(all_revenue)', 'sum(all_conversions)')} AS all_aov
  FROM kpi GROUP BY campaign, week_name)
SELECT r.*, {_pct_change('r.ncac', 'p.ncac')} AS ncac_change_pct
FROM roll r LEFT JOIN roll p ON p.campaign = r.campaign AND p.week_name = r.week_name - 1"""

AFFILIATE_TREND_REPORT_SQL = _WITH_KPI + f""",
cur AS (
  SELECT k.campaign, k.week_name, k.affiliate_id, k.ncac, k.all_revenue, k.all_conversions,
         k.total_spend, k.new_conversions, p.ncac AS p_ncac, p.all_revenue AS p_rev, p.all_conversions AS p_conv,
         {_pct_change('k.ncac', 'p.ncac')} AS ncac_change_pct,
         {_pct_change('k.all_revenue', 'p.all_revenue')} AS revenue_change_pct,
         {_pct_change('k.all_conversions', 'p.all_conversions')} AS conversions_change_pct
  FROM kpi k LEFT JOIN kpi p ON p.campaign = k.campaign AND p.affiliate_id = k.affiliate_id
   AND p.week_name = k.week_name - 1),
zoned AS (
  SELECT *, CASE WHEN ncac < 310 AND ncac < p_ncac THEN 'top'
                 WHEN ncac > 310 AND ncac > p_ncac THEN 'red' ELSE 'neutral' END AS zone
  FROM cur),
stats AS (
  SELECT campaign, week_name, avg(ncac_change_pct) AS m, stddev_samp(ncac_change_pct) AS sd,
         {_ratio('sum(total_spend)', 'sum(new_conversions)')} AS campaign_ncac,
         {_ratio('sum(total_spend)', 'sum(all_conversions)')} AS campaign_cac
  FROM zoned GROUP BY campaign, week_name)
SELECT z.campaign, z.week_name, z.affiliate_id, z.ncac, z.ncac_change_pct, z.revenue_change_pct,
       z.conversions_change_pct, z.zone,
       coalesce(z.zone = 'red' AND z.all_revenue > z.p_rev AND z.all_conversions > z.p_conv, false)
         AS growth_despite_cost,
       coalesce(abs(z.ncac_change_pct - s.m) > 2 * s.sd AND s.sd <> 0, false) AS ncac_outlier,
       s.campaign_ncac, s.campaign_cac
FROM zoned z JOIN stats s ON s.campaign = z.campaign AND s.week_name = z.week_name"""

ZONE_SUMMARY_SQL = f"""WITH trend AS ({AFFILIATE_TREND_REPORT_SQL})
SELECT campaign, week_name, count(*) FILTER (WHERE zone = 'top') AS top_count,
       count(*) FILTER (WHERE zone = 'red') AS red_count,
       count(*) FILTER (WHERE zone = 'neutral') AS neutral_count,
       count(*) FILTER (WHERE growth_despite_cost) AS growth_despite_cost_count,
       count(*) FILTER (WHERE ncac_outlier) AS outlier_count
FROM trend GROUP BY campaign, week_name"""

AFFILIATE_LEADERBOARD_SQL = _WITH_KPI + """,
r AS (
  SELECT campaign, week_name, affiliate_id, ncac,
         row_number() OVER (PARTITION BY campaign, week_name ORDER BY ncac, affiliate_id) AS rn_top,
         row_number() OVER (PARTITION BY campaign, week_name ORDER BY ncac DESC, affiliate_id) AS rn_worst
  FROM kpi WHERE ncac IS NOT NULL AND affiliate_id IS NOT NULL),
b AS (
  SELECT *, row_number() OVER (PARTITION BY campaign, week_name ORDER BY rn_worst) AS rn_bottom
  FROM r WHERE rn_top > 2)
SELECT campaign, week_name, 'top' AS side, CAST(rn_top AS INTEGER) AS rank, affiliate_id, ncac FROM r WHERE rn_top <= 2
UNION ALL
SELECT campaign, week_name, 'bottom', CAST(rn_bottom AS INTEGER), affiliate_id, ncac FROM b WHERE rn_bottom <= 2"""

AFFILIATE_CONVERSION_RATE_SQL = f"""
SELECT campaign, week, affiliate_id, sum(hits) AS total_hits, sum(conversions) AS total_conversions,
       {_ratio('sum(conversions)', 'sum(hits)')} AS conversion_rate
FROM affiliate_hits GROUP BY campaign, week, affiliate_id"""

COST_PER_HIT_SQL = _WITH_KPI + f""",
h AS ({AFFILIATE_CONVERSION_RATE_SQL})
SELECT k.campaign, k.week_name, k.affiliate_id, h.total_hits, k.total_spend, k.all_conversions,
       {_ratio('k.total_spend', 'h.total_hits')} AS spend_per_hit,
       {_ratio('k.all_conversions', 'h.total_hits')} AS conversions_per_hit
FROM kpi k LEFT JOIN h ON h.campaign = k.campaign AND h.week = k.week_name AND h.affiliate_id = k.affiliate_id
WHERE k.affiliate_id IS NOT NULL"""

CAMPAIGN_SPEND_COVERAGE_SQL = _WITH_KPI + f""",
flagged AS (
  SELECT s.*, EXISTS (SELECT 1 FROM attr_week a WHERE a.campaign = s.campaign
                      AND a.week_start_date = s.week_start_date AND a.week_end_date = s.week_end_date
                      AND a.affiliate_id = s.affiliate_id) AS attributed,
         c.week_name
  FROM spend_week s JOIN calendar c ON c.campaign = s.campaign AND c.week_start_date = s.week_start_date)
SELECT campaign, week_name, count(*) AS affiliates, count(*) FILTER (WHERE attributed) AS attributed_affiliates,
       sum(total_spend) AS total_spend, coalesce(sum(total_spend) FILTER (WHERE attributed), 0) AS attributed_spend,
       coalesce(sum(total_spend), 0) - coalesce(sum(total_spend) FILTER (WHERE attributed), 0) AS unattributed_spend,
       {_ratio('coalesce(sum(total_spend) FILTER (WHERE attributed), 0)', 'sum(total_spend)')} AS attributed_share
FROM flagged GROUP BY campaign, week_name"""

AFFILIATE_SPEND_WEEK_OVER_WEEK_SQL = _WITH_KPI + f""",
w AS (
  SELECT s.campaign, c.week_name, s.affiliate_id, s.total_spend AS spend
  FROM spend_week s JOIN calendar c ON c.campaign = s.campaign AND c.week_start_date = s.week_start_date)
SELECT cur.campaign, cur.week_name, cur.affiliate_id, cur.spend, prev.spend AS spend_prev,
       cur.spend - prev.spend AS spend_change, {_pct_change('cur.spend', 'prev.spend')} AS spend_change_pct
FROM w cur LEFT JOIN w prev ON prev.campaign = cur.campaign AND prev.week_name = cur.week_name - 1
 AND prev.affiliate_id IS NOT DISTINCT FROM cur.affiliate_id"""

NCAC_CHANGE_DRIVERS_SQL = f"""WITH roll AS ({CAMPAIGN_WEEKLY_ROLLUP_SQL}), kpi AS ({CAMPAIGN_KPI_REPORT_SQL}),
weeks AS (
  SELECT r.campaign, r.week_name, r.ncac, r.new_conversions AS n, p.ncac AS p
  FROM roll r JOIN roll p ON p.campaign = r.campaign AND p.week_name = r.week_name - 1
  WHERE r.ncac IS NOT NULL AND p.ncac IS NOT NULL),
pairs AS (
  SELECT w.*, a.affiliate_id FROM weeks w
  JOIN (SELECT DISTINCT campaign, week_name + later AS week_name, affiliate_id
        FROM kpi, (SELECT unnest([0, 1]) AS later)) a USING (campaign, week_name)),
changes AS (
  SELECT x.*, coalesce(c.total_spend, 0) - coalesce(b.total_spend, 0) AS spend_change,
         coalesce(c.new_conversions, 0) - coalesce(b.new_conversions, 0) AS new_conversions_change
  FROM pairs x
  LEFT JOIN kpi c ON c.campaign = x.campaign AND c.week_name = x.week_name AND c.affiliate_id = x.affiliate_id
  LEFT JOIN kpi b ON b.campaign = x.campaign AND b.week_name = x.week_name - 1 AND b.affiliate_id = x.affiliate_id)
SELECT campaign, week_name, affiliate_id, spend_change, new_conversions_change,
       round((spend_change::DOUBLE - p * new_conversions_change::DOUBLE) / n::DOUBLE, 9) AS contribution,
       round(ncac - p, 9) AS campaign_ncac_change
FROM changes"""

# All columns but the report's text.
CAMPAIGN_TRAFFIC_REPORT_SQL = f"""WITH rates AS ({AFFILIATE_CONVERSION_RATE_SQL}),
latest AS (SELECT * FROM rates r WHERE week = (SELECT max(week) FROM rates x WHERE x.campaign = r.campaign)),
totals AS (
  SELECT campaign, week, sum(total_hits) AS total_hits, sum(total_conversions) AS total_conversions,
         {_ratio('sum(total_conversions)', 'sum(total_hits)')} AS conversion_rate
  FROM latest GROUP BY campaign, week),
scored AS (
  SELECT l.campaign, l.affiliate_id, round(l.total_conversions - t.conversion_rate * l.total_hits, 6) AS surplus
  FROM latest l JOIN totals t USING (campaign)),
best AS (SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY surplus DESC, affiliate_id) AS r
         FROM scored WHERE surplus IS NOT NULL),
worst AS (SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY surplus, affiliate_id) AS w FROM best WHERE r > 1)
SELECT t.*, b.affiliate_id AS best_affiliate_id, w.affiliate_id AS worst_affiliate_id
FROM totals t LEFT JOIN best b ON b.campaign = t.campaign AND b.r = 1 LEFT JOIN worst w ON w.campaign = t.campaign AND w.w = 1"""
