"""What drives acquisition cost, which payouts to dispute, and the short reports sent to people, on hand-computed tables."""

from __future__ import annotations

import os
from decimal import Decimal as D

import duckdb
import pytest

from weekpulse import jobs, schemas
from weekpulse.plans import audits, channels, hits, kpi, report_sql, sheets, weekly_sql

from compare import assert_same_rows
from fixtures import FixtureTables
from paths import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_figures_match_reference_sql(spark, scale):
    folder = os.path.join(data_root(), scale)
    con = duckdb.connect()
    for name in ("affiliate_hits", "sheet_cells"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    assert_same_rows(jobs.campaign_traffic_report(spark, folder).drop("report"), con, weekly_sql.CAMPAIGN_TRAFFIC_REPORT_SQL)
    assert_same_rows(jobs.account_growth_update(spark, folder).drop("message"), con, report_sql.ACCOUNT_GROWTH_UPDATE_SQL)


def test_drivers_add_up_to_the_campaigns_change(spark):
    report = kpi.campaign_kpi_report(FixtureTables(spark))
    got = {r.affiliate_id: r for r in kpi.ncac_change_drivers(report).collect()}
    # acme: 1340 spent on 4 new customers (335 each), then 1550 on 5 (310 each).
    assert {a: (r.week_name, r.spend_change, r.new_conversions_change, r.contribution) for a, r in got.items()} == {
        "101": (2, D(-200), D(0), -40.0), "102": (2, D(410), D(1), 15.0), "103": (2, D(0), D(0), 0.0)}
    assert {r.campaign_ncac_change for r in got.values()} == {-25.0}


def test_disputes_need_attribution_in_the_week(spark):
    tables = FixtureTables(spark)
    rows = [("acme", 1, "101", 50, 6), ("acme", 1, "101", 10, 2), ("acme", 1, "102", 9, 4), ("acme", 1, "777", 3, 1),
            ("acme", 2, "102", 9, None), ("acme", 9, "101", 9, 9), ("zenith", 1, "5", 9, 2)]
    tables.affiliate_hits = spark.createDataFrame(rows, schemas.AFFILIATE_HITS)
    got = {(r.campaign, r.week_name, r.affiliate_id): tuple(r)[3:] for r in audits.payout_dispute_list(kpi.KpiInputs(tables)).collect()}
    assert got == {("acme", 1, "101"): (8, D(4), D(4), D(700), 350.0), ("acme", 1, "777"): (1, D(0), D(1), None, None),
                   ("zenith", 1, "5"): (2, D("1.5"), D("0.5"), None, None)}


def test_traffic_report_names_those_that_stand_out(spark):
    rows = [("acme", 1, "a", 1, 1), ("acme", 2, "a_1", 100, 30), ("acme", 2, "b", 100, 10), ("acme", 2, "c", 100, 20), ("acme", 2, "d", None, 4),
            ("solo", 3, "x", 10, 1), ("empty", 1, "y", None, None), ("zero", 1, "z", 0, 5)]
    rates = hits.affiliate_conversion_rate(spark.createDataFrame(rows, schemas.AFFILIATE_HITS))
    got = {r.campaign: r for r in hits.campaign_traffic_report(rates).collect()}
    assert {c: (r.week, r.total_hits, r.total_conversions, r.best_affiliate_id, r.worst_affiliate_id) for c, r in got.items()} == {
        "acme": (2, 300, 64, "a_1", "b"), "solo": (3, 10, 1, "x", None), "empty": (1, None, None, None, None), "zero": (1, 0, 5, None, None)}
    assert got["acme"].report.splitlines() == [
        "# acme, week 2", "", "Hits **300**, conversions **64**, conversion rate **21.33%**", "",
        r"- Most above the campaign's rate: affiliate a\_1, hits 100, conversions 30", "- Most below the others: affiliate b, hits 100, conversions 10"]
    assert got["empty"].report.strip() == "# empty, week 1"


def test_spend_response_of_straight_flat_and_falling_lines(spark):
    weeks = {"up": [(100, 5), (200, 7), (300, 9)], "flat": [(100, 4), (200, 4)], "even": [(1, 1), (2, 2), (3, 1)], "down": [(100, 9), (200, 7)],
             "same spend": [(D("0.1"), 1), (D("0.1"), 3)], "one": [(50, 5)], "none": [(None, 5), (5, None)]}
    rows = [(week, name, *([None] * 2), None if s is None else D(s), None, n, *([None] * 6)) for name, pairs in weeks.items() for week, (s, n) in enumerate(pairs)]
    got = {r.channel: tuple(r)[1:] for r in channels.channel_spend_response(spark.createDataFrame(rows, schemas.CHANNEL_WEEKS)).collect()}
    assert got["up"] == pytest.approx((3, 600 / 21, 0.02, 1.0, 50.0))
    assert got["flat"] == (2, 37.5, 0.0, None, None) and got["even"] == (3, 1.5, 0.0, 0.0, None)
    assert got["down"] == pytest.approx((2, 18.75, -0.02, 1.0, None))
    assert got["same spend"] == (2, 0.05, None, None, None) and got["one"] == (1, 10.0, None, None, None) and got["none"] == (0, None, None, None, None)


def test_account_update_has_a_line_for_each_company(spark):
    rows = [("book", 3, " Acme\nCorp: now 5 ", "Q1", "Q2", 1000.005, -0.004, None), ("book", 1, "Zed", "Q1", "Q2", None, 2.675, None),
            ("book", 2, "  ", "Q1", "Q2", 1.0, 2.0, 100.0), ("book", 4, "Zed", "Q1", "Q2", 8.0, 12.0, 50.0), ("other", 1, None, "Q1", "Q2", 1.0, 1.0, 0.0)]
    last_two = spark.createDataFrame(rows, "workbook string, row_no int, company string, prev_period string, last_period string, "
                                           "prev_value double, last_value double, growth_pct double")
    (row,) = sheets.account_growth_update(last_two).collect()
    assert tuple(row)[:4] == ("book", "Q1", "Q2", 3)
    assert row.message.splitlines() == ["Zed: previously n/a, now 2.68, growth n/a", "Acme Corp: now 5: previously 1000.01, now 0.00, growth n/a",
                                        "Zed: previously 8.00, now 12.00, growth 50.00%"]
