"""The weekly jobs agree with their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from weekpulse import jobs
from weekpulse.plans import weekly_sql

from compare import assert_same_rows

CASES = {
    "campaign_week_calendar": weekly_sql.CAMPAIGN_WEEK_CALENDAR_SQL,
    "everflow_weekly_spend": weekly_sql.EVERFLOW_WEEKLY_SPEND_SQL,
    "squaredance_spend_rows": weekly_sql.SQUAREDANCE_SPEND_ROWS_SQL,
    "rockerbox_weekly_attribution": weekly_sql.ROCKERBOX_WEEKLY_ATTRIBUTION_SQL,
    "northbeam_weekly_attribution": weekly_sql.NORTHBEAM_WEEKLY_ATTRIBUTION_SQL,
    "northbeam_resolution_audit": weekly_sql.NORTHBEAM_RESOLUTION_AUDIT_SQL,
    "campaign_kpi_report": weekly_sql.CAMPAIGN_KPI_REPORT_SQL,
    "iso_week_spend_ledger": weekly_sql.ISO_WEEK_SPEND_LEDGER_SQL,
    "compiled_spend_ledger": weekly_sql.COMPILED_SPEND_LEDGER_SQL,
    "custom_period_ledger": weekly_sql.CUSTOM_PERIOD_LEDGER_SQL,
    "custom_period_spend_totals": weekly_sql.CUSTOM_PERIOD_SPEND_TOTALS_SQL,
    "traffic_source_kpis": weekly_sql.TRAFFIC_SOURCE_KPIS_SQL,
    "attribution_consistency_check": weekly_sql.ATTRIBUTION_CONSISTENCY_CHECK_SQL,
    "unmapped_affiliates": weekly_sql.UNMAPPED_AFFILIATES_SQL,
    "affiliate_revenue_share": weekly_sql.AFFILIATE_REVENUE_SHARE_SQL,
    "affiliate_lifetime_summary": weekly_sql.AFFILIATE_LIFETIME_SUMMARY_SQL,
    "portfolio_weekly_totals": weekly_sql.PORTFOLIO_WEEKLY_TOTALS_SQL,
    "campaign_weekly_rollup": weekly_sql.CAMPAIGN_WEEKLY_ROLLUP_SQL,
    "affiliate_trend_report": weekly_sql.AFFILIATE_TREND_REPORT_SQL,
    "zone_summary": weekly_sql.ZONE_SUMMARY_SQL,
    "affiliate_leaderboard": weekly_sql.AFFILIATE_LEADERBOARD_SQL,
    "affiliate_conversion_rate": weekly_sql.AFFILIATE_CONVERSION_RATE_SQL,
    "cost_per_hit": weekly_sql.COST_PER_HIT_SQL,
    "campaign_spend_coverage": weekly_sql.CAMPAIGN_SPEND_COVERAGE_SQL,
    "affiliate_spend_week_over_week": weekly_sql.AFFILIATE_SPEND_WEEK_OVER_WEEK_SQL,
    "ncac_change_drivers": weekly_sql.NCAC_CHANGE_DRIVERS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, duck, CASES[name])
