"""Reference SQL (DuckDB dialect) for the export audits.

Built on the same weekly building blocks as the weekly reference SQL, so a
row counts as "used" exactly when the weekly reference queries use it.
"""

from weekpulse.plans.weekly_sql import (
    CALENDAR_CTE, EVERFLOW_PLACED_CTE, EVERFLOW_WEEKLY_CTE, NORTHBEAM_CLASSIFIED_CTE, NORTHBEAM_PLACED_CTE,
    NORTHBEAM_WEEKLY_CTE, ROCKERBOX_PLACED_CTE, ROCKERBOX_WEEKLY_CTE, SQUAREDANCE_CALENDAR_CTE,
    SQUAREDANCE_ROWS_CTE, _day)

_WEEKLY = ",\n".join([CALENDAR_CTE, EVERFLOW_PLACED_CTE, EVERFLOW_WEEKLY_CTE, SQUAREDANCE_ROWS_CTE,
                      SQUAREDANCE_CALENDAR_CTE, ROCKERBOX_PLACED_CTE, ROCKERBOX_WEEKLY_CTE,
                      NORTHBEAM_CLASSIFIED_CTE, NORTHBEAM_PLACED_CTE, NORTHBEAM_WEEKLY_CTE])

_SPEND_ROWS = """spend_rows AS (
  SELECT campaign, week_name, week_start_date, week_end_date, affiliate_id, 'Everflow' AS network, spend
  FROM ef_weekly
  UNION ALL
  SELECT campaign, week_name, week_start_date, week_end_date, affiliate_id, 'Squaredance', spend FROM sd_calendar)"""

EXPORT_ROW_ACCOUNTING_SQL = f"""WITH {_WEEKLY},
read AS (
  SELECT 'everflow' AS source, campaign, count(*) AS rows_read FROM everflow_payouts GROUP BY campaign
  UNION ALL SELECT 'squaredance', campaign, count(*) FROM squaredance_spend GROUP BY campaign
  UNION ALL SELECT 'rockerbox', campaign, count(*) FROM rockerbox_rows GROUP BY campaign
  UNION ALL SELECT 'northbeam', campaign, count(*) FROM northbeam_rows GROUP BY campaign),
used AS (
  SELECT 'everflow' AS source, campaign, count(*) AS rows_used FROM ef_placed GROUP BY campaign
  UNION ALL SELECT 'squaredance', campaign, count(*) FROM sd_calendar GROUP BY campaign
  UNION ALL SELECT 'rockerbox', campaign, count(*) FROM rb_placed GROUP BY campaign
  UNION ALL SELECT 'northbeam', campaign, count(*) FROM nb_placed GROUP BY campaign)
SELECT r.source, r.campaign, r.rows_read, coalesce(u.rows_used, 0) AS rows_used,
       r.rows_read - coalesce(u.rows_used, 0) AS rows_dropped
FROM read r LEFT JOIN used u ON u.source = r.source AND u.campaign = r.campaign"""

BAD_ROW_QUARANTINE_SQL = f"""WITH {SQUAREDANCE_ROWS_CTE}, {NORTHBEAM_CLASSIFIED_CTE},
bad AS (
  SELECT 'everflow' AS source, campaign, file_name, 'bad_date' AS reason FROM everflow_payouts
  WHERE {_day('date')} IS NULL
  UNION ALL
  SELECT 'squaredance', campaign, file_name, 'bad_file_name' FROM squaredance_spend q
  WHERE NOT EXISTS (SELECT 1 FROM sd_rows s WHERE s.campaign = q.campaign AND s.file_name = q.file_name)
  UNION ALL
  SELECT 'northbeam', campaign, file_name, 'bad_platform' FROM nb_classified WHERE outcome = 'bad_platform')
SELECT source, campaign, file_name, reason, count(*) AS rows FROM bad GROUP BY ALL"""


def _dups(source: str, table: str) -> str:
    return f"""SELECT '{source}' AS source, campaign, file_name, count(*) AS repeated_rows, sum(n - 1) AS extra_copies
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL HAVING count(*) > 1) GROUP BY campaign, file_name"""


DUPLICATE_EXPORT_ROWS_SQL = "\nUNION ALL\n".join([
    _dups("everflow", "everflow_payouts"), _dups("squaredance", "squaredance_spend"),
    _dups("rockerbox", "rockerbox_rows"), _dups("northbeam", "northbeam_rows")])

LATE_PAYOUT_REPORT_SQL = f"""WITH {CALENDAR_CTE}, {EVERFLOW_PLACED_CTE},
l AS (
  SELECT *, coalesce(date_diff('day', week_end_date,
            CAST(try_strptime(regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.csv$', 1), '%Y-%m-%d')
                 AS DATE)) > 1, false) AS late
  FROM ef_placed)
SELECT campaign, week_name, count(*) AS total_rows, count(*) FILTER (WHERE late) AS late_rows,
       coalesce(sum(payout), 0) AS total_spend, coalesce(sum(payout) FILTER (WHERE late), 0) AS late_spend,
       CAST(coalesce(sum(payout) FILTER (WHERE late), 0) AS DOUBLE)
         / NULLIF(CAST(coalesce(sum(payout), 0) AS DOUBLE), 0) AS late_share
FROM l GROUP BY campaign, week_name"""

AFFILIATE_NAME_CONFLICTS_SQL = """WITH n AS (
  SELECT network_affiliate_id AS affiliate_id, affiliate_name FROM everflow_payouts
  UNION ALL
  SELECT affiliate_id, regexp_replace(affiliate_name, '\\s*\\(\\d+\\)', '', 'g') FROM squaredance_spend)
SELECT affiliate_id, count(DISTINCT affiliate_name) AS name_count, list_sort(list(DISTINCT affiliate_name)) AS names
FROM n WHERE affiliate_id IS NOT NULL AND affiliate_name IS NOT NULL
GROUP BY affiliate_id HAVING count(DISTINCT affiliate_name) >= 2"""

MISSING_EXPORT_WEEKS_SQL = f"""WITH {_WEEKLY},
s AS (SELECT campaign, week_name, count(*) AS n FROM (
        SELECT campaign, week_name FROM ef_placed UNION ALL SELECT campaign, week_name FROM sd_calendar)
      GROUP BY ALL),
a AS (SELECT campaign, week_name, count(*) AS n FROM (
        SELECT campaign, week_name FROM rb_placed UNION ALL SELECT campaign, week_name FROM nb_placed)
      GROUP BY ALL)
SELECT c.campaign, c.week_name, c.week_start_date, coalesce(s.n, 0) AS spend_rows,
       coalesce(a.n, 0) AS attribution_rows
FROM calendar c LEFT JOIN s ON s.campaign = c.campaign AND s.week_name = c.week_name
LEFT JOIN a ON a.campaign = c.campaign AND a.week_name = c.week_name
WHERE coalesce(s.n, 0) = 0 OR coalesce(a.n, 0) = 0"""

CROSS_NETWORK_AFFILIATES_SQL = f"""WITH {_WEEKLY}, {_SPEND_ROWS}
SELECT campaign, week_name, affiliate_id,
       sum(spend) FILTER (WHERE network = 'Everflow') AS everflow_spend,
       sum(spend) FILTER (WHERE network = 'Squaredance') AS squaredance_spend
FROM spend_rows WHERE affiliate_id IS NOT NULL
GROUP BY campaign, week_name, affiliate_id
HAVING count(*) FILTER (WHERE network = 'Everflow') > 0 AND count(*) FILTER (WHERE network = 'Squaredance') > 0"""

UNATTRIBUTED_SPEND_SQL = f"""WITH {_WEEKLY}, {_SPEND_ROWS},
attr AS (SELECT * FROM rb_weekly UNION ALL SELECT * FROM nb_weekly)
SELECT campaign, week_name, affiliate_id, sum(spend) AS spend, count(*) AS spend_rows
FROM spend_rows s
WHERE NOT EXISTS (SELECT 1 FROM attr a WHERE a.campaign = s.campaign AND a.week_start_date = s.week_start_date
                  AND a.week_end_date = s.week_end_date AND a.affiliate_id = s.affiliate_id)
GROUP BY campaign, week_name, affiliate_id"""

SPEND_BY_NETWORK_WEEKLY_SQL = f"""WITH {_WEEKLY}, {_SPEND_ROWS}
SELECT campaign, week_name, network, sum(spend) AS spend, count(DISTINCT affiliate_id) AS affiliates,
       count(*) AS rows
FROM spend_rows GROUP BY campaign, week_name, network"""

PAYOUT_DISPUTE_LIST_SQL = f"""WITH {_WEEKLY},
claims AS (SELECT campaign, week AS week_name, affiliate_id, sum(conversions) AS claimed FROM affiliate_hits GROUP BY ALL),
attribution AS (
  SELECT campaign, week_name, affiliate_id, sum(all_conversions) AS attributed
  FROM (SELECT * FROM rb_weekly UNION ALL SELECT * FROM nb_weekly) GROUP BY ALL),
paid AS (
  SELECT campaign, week_name, affiliate_id, sum(spend) AS spend
  FROM (SELECT campaign, week_name, affiliate_id, spend FROM ef_weekly
        UNION ALL SELECT campaign, week_name, affiliate_id, spend FROM sd_calendar) GROUP BY ALL),
joined AS (
  SELECT c.*, coalesce(a.attributed, 0) AS attributed, p.spend
  FROM claims c LEFT JOIN attribution a USING (campaign, week_name, affiliate_id) LEFT JOIN paid p USING (campaign, week_name, affiliate_id)
  WHERE EXISTS (SELECT 1 FROM attribution x WHERE x.campaign = c.campaign AND x.week_name = c.week_name))
SELECT *, claimed - attributed AS unconfirmed, spend::DOUBLE * (claimed - attributed)::DOUBLE / claimed::DOUBLE AS disputed_spend
FROM joined WHERE claimed > 0 AND claimed > attributed"""
