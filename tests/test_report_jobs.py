"""Channel, sheet and audit jobs agree with their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from weekpulse import jobs
from weekpulse.plans import audits_sql, report_sql

from compare import assert_same_rows

CASES = {
    "channel_revenue_share": report_sql.CHANNEL_REVENUE_SHARE_SQL,
    "channel_metric_recompute": report_sql.CHANNEL_METRIC_RECOMPUTE_SQL,
    "channel_week_over_week": report_sql.CHANNEL_WEEK_OVER_WEEK_SQL,
    "channel_trend_since_start": report_sql.CHANNEL_TREND_SINCE_START_SQL,
    "channel_biggest_movers": report_sql.CHANNEL_BIGGEST_MOVERS_SQL,
    "channel_outliers": report_sql.CHANNEL_OUTLIERS_SQL,
    "channel_digest": report_sql.CHANNEL_DIGEST_SQL,
    "channel_digest_history": report_sql.CHANNEL_DIGEST_HISTORY_SQL,
    "channel_metric_ranks": report_sql.CHANNEL_METRIC_RANKS_SQL,
    "sheet_grid_to_long": report_sql.SHEET_GRID_TO_LONG_SQL,
    "sheet_last_two_periods": report_sql.SHEET_LAST_TWO_PERIODS_SQL,
    "sheet_top_growers": report_sql.SHEET_TOP_GROWERS_SQL,
    "export_row_accounting": audits_sql.EXPORT_ROW_ACCOUNTING_SQL,
    "bad_row_quarantine": audits_sql.BAD_ROW_QUARANTINE_SQL,
    "duplicate_export_rows": audits_sql.DUPLICATE_EXPORT_ROWS_SQL,
    "late_payout_report": audits_sql.LATE_PAYOUT_REPORT_SQL,
    "affiliate_name_conflicts": audits_sql.AFFILIATE_NAME_CONFLICTS_SQL,
    "missing_export_weeks": audits_sql.MISSING_EXPORT_WEEKS_SQL,
    "cross_network_affiliates": audits_sql.CROSS_NETWORK_AFFILIATES_SQL,
    "unattributed_spend": audits_sql.UNATTRIBUTED_SPEND_SQL,
    "spend_by_network_weekly": audits_sql.SPEND_BY_NETWORK_WEEKLY_SQL,
    "payout_dispute_list": audits_sql.PAYOUT_DISPUTE_LIST_SQL,
    "channel_spend_response": report_sql.CHANNEL_SPEND_RESPONSE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, duck, CASES[name])
