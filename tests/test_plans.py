"""Plan checks: no Python evaluation, no cartesian products, broadcast calendar joins, pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from weekpulse import jobs

# Jobs whose result is a plan over the raw tables (the publishing jobs return saved tables).
PLANNED = ["everflow_weekly_spend", "squaredance_spend_rows", "rockerbox_weekly_attribution",
           "northbeam_weekly_attribution", "northbeam_resolution_audit", "custom_period_spend_totals",
           "traffic_source_kpis", "attribution_consistency_check", "affiliate_revenue_share",
           "affiliate_lifetime_summary", "portfolio_weekly_totals", "campaign_weekly_rollup", "cost_per_hit",
           "ncac_quantiles_approx", "channel_revenue_share", "channel_week_over_week", "channel_outliers",
           "channel_digest_history", "sheet_top_growers", "export_row_accounting", "duplicate_export_rows",
           "late_payout_report", "affiliate_name_conflicts", "missing_export_weeks", "cross_network_affiliates",
           "unattributed_spend", "spend_by_network_weekly", "active_affiliates_approx"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_calendar_join_is_a_broadcast_hash_join_and_filters_reach_the_scan(spark, sf001):
    plan = plan_text(jobs.rockerbox_weekly_attribution(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PushedFilters" in plan


def test_weekly_spend_reads_only_needed_columns(spark, sf001):
    plan = plan_text(jobs.everflow_weekly_spend(spark, sf001))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "payout" in line][0]
    assert "sub1" not in scan


def test_kpi_join_reuses_the_aggregates_partitioning(spark, sf001):
    """Both sides are grouped on exactly the join keys, so no shuffle sits between aggregate and join."""
    from weekpulse.plans import kpi
    from weekpulse.sources.tables import Tables

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        kpi.campaign_kpi_report(Tables(spark, sf001)).explain()
    lines = buf.getvalue().splitlines()
    joins = [(i, line.index("SortMergeJoin")) for i, line in enumerate(lines) if "SortMergeJoin" in line]
    assert joins
    checked = 0
    for i, col in joins:
        for j in range(i + 1, len(lines)):
            if len(lines[j]) <= col or lines[j][col] not in ":+| ":
                break
            child = lines[j][col + 3:]
            if lines[j][col:col + 3] in (":- ", "+- "):
                assert not child.startswith("Exchange"), child
                if child.startswith("Sort ["):
                    assert "Exchange" not in lines[j + 1], lines[j + 1]
                checked += 1
    assert checked >= 2
