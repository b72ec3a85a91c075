"""Reference SQL (DuckDB dialect) for the channel report and the sheet-grid jobs.

Each constant states what one job returns over the raw tables registered
as views under their own names; the tests compare the jobs with them.
"""

from weekpulse.plans.weekly_sql import _pct_change

CHANNEL_REVENUE_SHARE_SQL = """
SELECT week, channel, revenue_from_all_customers AS revenue,
       100.0 * CAST(revenue_from_all_customers AS DOUBLE)
         / NULLIF(CAST(sum(revenue_from_all_customers) OVER (PARTITION BY week) AS DOUBLE), 0) AS share_pct
FROM channel_weeks"""

CHANNEL_METRIC_RECOMPUTE_SQL = """
WITH m AS (
  SELECT week, channel, ncac AS exported,
         CAST(round_even(100.0 * new_customers / NULLIF(all_customers, 0), 0) AS BIGINT) AS percent_new,
         CAST(round_even(all_customers * aov_for_all_customers, 0) AS BIGINT) AS revenue_all,
         CAST(round_even(new_customers * aov_for_new_customers, 0) AS BIGINT) AS revenue_new,
         CAST(round_even(spend / NULLIF(new_customers, 0), 0) AS BIGINT) AS ncac,
         CAST(round_even(spend / NULLIF(all_customers, 0), 0) AS BIGINT) AS cac
  FROM channel_weeks)
SELECT week, channel, percent_new, revenue_all, revenue_new, ncac, cac,
       ncac IS NOT DISTINCT FROM exported AS ncac_matches
FROM m"""

_CW_VALUES = """cw AS (
  SELECT week, channel, CAST(revenue_from_all_customers AS DOUBLE) AS revenue, CAST(ncac AS DOUBLE) AS ncac
  FROM channel_weeks)"""

CHANNEL_WEEK_OVER_WEEK_SQL = f"""
WITH {_CW_VALUES}
SELECT c.week, c.channel, c.revenue, p.revenue AS revenue_prev, c.revenue - p.revenue AS revenue_change,
       {_pct_change('c.revenue', 'p.revenue')} AS revenue_change_pct,
       c.ncac, p.ncac AS ncac_prev, c.ncac - p.ncac AS ncac_change,
       {_pct_change('c.ncac', 'p.ncac')} AS ncac_change_pct
FROM cw c LEFT JOIN cw p ON p.channel = c.channel AND p.week = c.week - 1"""

CHANNEL_TREND_SINCE_START_SQL = f"""
WITH {_CW_VALUES},
f AS (
  SELECT c.*,
    (SELECT arg_min(e.revenue, e.week) FROM cw e
      WHERE e.channel = c.channel AND e.week <= c.week AND e.revenue IS NOT NULL) AS revenue_first,
    (SELECT arg_min(e.ncac, e.week) FROM cw e
      WHERE e.channel = c.channel AND e.week <= c.week AND e.ncac IS NOT NULL) AS ncac_first
  FROM cw c)
SELECT week, channel, revenue_first, revenue - revenue_first AS revenue_change,
       {_pct_change('revenue', 'revenue_first')} AS revenue_change_pct,
       ncac_first, ncac - ncac_first AS ncac_change, {_pct_change('ncac', 'ncac_first')} AS ncac_change_pct
FROM f"""

CHANNEL_BIGGEST_MOVERS_SQL = f"""
WITH wow AS ({CHANNEL_WEEK_OVER_WEEK_SQL}),
last AS (SELECT * FROM wow WHERE week = (SELECT max(week) FROM channel_weeks)),
up AS (SELECT week, 'up' AS direction, row_number() OVER (ORDER BY revenue_change_pct DESC, channel) AS rank,
              channel, revenue_change_pct FROM last WHERE revenue_change_pct > 0),
down AS (SELECT week, 'down' AS direction, row_number() OVER (ORDER BY revenue_change_pct, channel) AS rank,
                channel, revenue_change_pct FROM last WHERE revenue_change_pct < 0)
SELECT week, direction, CAST(rank AS INTEGER) AS rank, channel, revenue_change_pct FROM up WHERE rank <= 3
UNION ALL
SELECT week, direction, CAST(rank AS INTEGER), channel, revenue_change_pct FROM down WHERE rank <= 3"""

CHANNEL_OUTLIERS_SQL = f"""
WITH wow AS ({CHANNEL_WEEK_OVER_WEEK_SQL}),
s AS (
  SELECT week, channel, revenue_change_pct,
         avg(revenue_change_pct) OVER (PARTITION BY week) AS peer_mean,
         stddev_samp(revenue_change_pct) OVER (PARTITION BY week) AS peer_stddev
  FROM wow WHERE revenue_change_pct IS NOT NULL)
SELECT *, CASE WHEN peer_stddev <> 0 THEN (revenue_change_pct - peer_mean) / peer_stddev END AS z,
       coalesce(abs((revenue_change_pct - peer_mean) / NULLIF(peer_stddev, 0)) > 2, false) AS is_outlier
FROM s"""


def _top_bottom_sql(source: str, by: str, entity: str, k: int) -> str:
    """Best and worst k per group from ``source`` (columns ..., score: lower is better)."""
    return f"""r AS (
  SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY score, {entity}) AS rn_top,
            row_number() OVER (PARTITION BY {by} ORDER BY score DESC, {entity}) AS rn_worst
  FROM {source}),
b AS (SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY rn_worst) AS rn_bottom FROM r WHERE rn_top > {k}),
picks AS (
  SELECT *, 'top' AS side, CAST(rn_top AS INTEGER) AS rank FROM r WHERE rn_top <= {k}
  UNION ALL BY NAME
  SELECT * EXCLUDE (rn_bottom), 'bottom' AS side, CAST(rn_bottom AS INTEGER) AS rank FROM b WHERE rn_bottom <= {k})"""


_DIGEST_LONG = """long AS (
  SELECT week, channel, 'wow_revenue_change' AS metric, CAST(wow_revenue_change AS DOUBLE) AS value,
         -CAST(wow_revenue_change AS DOUBLE) AS score FROM channel_weeks WHERE wow_revenue_change IS NOT NULL
  UNION ALL
  SELECT week, channel, 'ncac', CAST(ncac AS DOUBLE), CAST(ncac AS DOUBLE) FROM channel_weeks WHERE ncac IS NOT NULL)"""

CHANNEL_DIGEST_HISTORY_SQL = f"""
WITH {_DIGEST_LONG},
{_top_bottom_sql('long', 'week, metric', 'channel', 2)}
SELECT week, metric, side, rank, channel, value FROM picks"""

CHANNEL_DIGEST_SQL = f"""
WITH h AS ({CHANNEL_DIGEST_HISTORY_SQL})
SELECT * FROM h WHERE week = (SELECT max(week) FROM channel_weeks)"""

CHANNEL_METRIC_RANKS_SQL = """
WITH long AS (
  SELECT week, channel, 'wow_revenue_change' AS metric, CAST(wow_revenue_change AS DOUBLE) AS value, -1 AS sign
  FROM channel_weeks
  UNION ALL SELECT week, channel, 'revenue_from_all_customers', CAST(revenue_from_all_customers AS DOUBLE), -1
  FROM channel_weeks
  UNION ALL SELECT week, channel, 'new_customers', CAST(new_customers AS DOUBLE), -1 FROM channel_weeks
  UNION ALL SELECT week, channel, 'ncac', CAST(ncac AS DOUBLE), 1 FROM channel_weeks
  UNION ALL SELECT week, channel, 'cac', CAST(cac AS DOUBLE), 1 FROM channel_weeks)
SELECT week, metric, channel, value,
       CAST(row_number() OVER (PARTITION BY week, metric ORDER BY sign * value, channel) AS INTEGER) AS rank
FROM long WHERE value IS NOT NULL"""

_SHEET_ROWS = r"""first_sheet AS (SELECT workbook, min(sheet_index) AS sheet_index FROM sheet_cells GROUP BY workbook),
hdr AS (
  SELECT c.workbook, c.sheet_index, any_value(c.cells) AS header
  FROM sheet_cells c JOIN first_sheet f ON f.workbook = c.workbook AND f.sheet_index = c.sheet_index
  WHERE c.row_no = 0 GROUP BY c.workbook, c.sheet_index),
d AS (
  SELECT c.workbook, c.row_no, c.cells, h.header
  FROM sheet_cells c JOIN hdr h ON h.workbook = c.workbook AND h.sheet_index = c.sheet_index
  WHERE c.row_no > 0)"""


def _number(expr: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({expr}), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
            f"THEN CAST(trim({expr}) AS DOUBLE) END")


SHEET_GRID_TO_LONG_SQL = f"""
WITH {_SHEET_ROWS},
p AS (SELECT d.*, unnest(range(1, len(header))) AS period_index FROM d)
SELECT workbook, row_no, cells[1] AS company, CAST(period_index AS INTEGER) AS period_index,
       header[period_index + 1] AS period, cells[period_index + 1] AS value_text,
       {_number('cells[period_index + 1]')} AS value
FROM p"""

SHEET_LAST_TWO_PERIODS_SQL = f"""
WITH {_SHEET_ROWS},
l AS (SELECT d.*, len(header) - 1 AS last FROM d WHERE len(header) >= 2),
v AS (
  SELECT workbook, row_no, cells[1] AS company,
         CASE WHEN last >= 2 THEN header[last] END AS prev_period, header[last + 1] AS last_period,
         CASE WHEN last >= 2 THEN {_number('cells[last]')} END AS prev_value,
         {_number('cells[last + 1]')} AS last_value
  FROM l)
SELECT *, last_value - prev_value AS change, {_pct_change('last_value', 'prev_value')} AS growth_pct FROM v"""

SHEET_TOP_GROWERS_SQL = f"""
WITH t AS ({SHEET_LAST_TWO_PERIODS_SQL}),
g AS (SELECT *, -growth_pct AS score FROM t WHERE growth_pct IS NOT NULL),
{_top_bottom_sql('g', 'workbook', 'row_no', 3)}
SELECT workbook, side, rank, row_no, company, growth_pct FROM picks"""

CHANNEL_SPEND_RESPONSE_SQL = """
WITH w AS (SELECT channel, spend::DOUBLE AS x, new_customers::DOUBLE AS y FROM channel_weeks),
paired AS (SELECT * FROM w WHERE x IS NOT NULL AND y IS NOT NULL),
means AS (SELECT channel, count(*) AS weeks, avg(x) AS mx, avg(y) AS my, sum(x) / nullif(sum(y), 0) AS average_ncac FROM paired GROUP BY channel),
spreads AS (
  SELECT channel, sum((x - mx) * (y - my)) AS xy, sum((x - mx) * (x - mx)) AS xx, sum((y - my) * (y - my)) AS yy
  FROM paired JOIN means USING (channel) GROUP BY channel)
SELECT channel, coalesce(weeks, 0) AS weeks, average_ncac, xy / nullif(xx, 0) AS slope, xy * xy / nullif(xx * yy, 0) AS r_squared,
       CASE WHEN xy > 0 THEN xx / xy END AS marginal_ncac
FROM (SELECT DISTINCT channel FROM w) LEFT JOIN means USING (channel) LEFT JOIN spreads USING (channel)"""

# All columns but the message.
ACCOUNT_GROWTH_UPDATE_SQL = f"""WITH last_two AS ({SHEET_LAST_TWO_PERIODS_SQL})
SELECT workbook, min(prev_period) AS prev_period, min(last_period) AS last_period, count(*) AS companies
FROM last_two WHERE trim(company) <> '' GROUP BY workbook"""
