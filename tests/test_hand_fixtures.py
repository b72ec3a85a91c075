"""The weekly jobs on two small hand-computed campaigns."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from weekpulse.plans import attribution, kpi, spend

from fixtures import FixtureTables


@pytest.fixture(scope="module")
def tables(spark):
    return FixtureTables(spark)


@pytest.fixture(scope="module")
def report(tables):
    rows = kpi.campaign_kpi_report(tables).collect()
    return {(r.campaign, r.week_name, r.affiliate_id): r for r in rows}


def test_kpi_rows_of_acme(report):
    acme = {k: v for k, v in report.items() if k[0] == "acme"}
    assert set(acme) == {("acme", 1, "101"), ("acme", 1, "102"), ("acme", 1, "103"),
                         ("acme", 2, "101"), ("acme", 2, "102")}
    r = acme[("acme", 1, "101")]
    assert (r.affiliate_name, r.traffic_source, r.total_spend) == ("Alpha", "Search", D("700"))
    assert (r.all_conversions, r.all_revenue, r.new_conversions, r.new_revenue) == (D(4), D(400), D(2), D(220))
    assert (r.percent_new_customers_acquired, r.new_customer_share, r.all_aov, r.new_aov, r.ncac, r.cac) == \
        (0.5, 0.5, 100.0, 110.0, 350.0, 175.0)
    r = acme[("acme", 1, "102")]
    assert (r.affiliate_name, r.traffic_source, r.total_spend, r.ncac, r.cac) == ("Beta", None, D("640"), 320.0,
                                                                                  160.0)
    r = acme[("acme", 1, "103")]
    assert (r.affiliate_name, r.total_spend, r.all_conversions, r.new_conversions) == (None, None, D(1), D(0))
    assert (r.percent_new_customers_acquired, r.new_customer_share, r.all_aov, r.new_aov, r.ncac) == \
        (1.0, 0.0, 80.0, None, None)
    r = acme[("acme", 2, "101")]
    assert (r.total_spend, r.ncac, r.cac, r.percent_new_customers_acquired) == (D("500"), 250.0, 100.0, 0.6)
    r = acme[("acme", 2, "102")]
    assert (r.total_spend, r.ncac, r.cac, r.new_customer_share) == (D("1050"), 350.0, 210.0, 0.6)


def test_northbeam_rows_of_zenith(report):
    zen = {k: v for k, v in report.items() if k[0] == "zenith"}
    assert set(zen) == {("zenith", 1, "201"), ("zenith", 1, "5")}
    r = zen[("zenith", 1, "201")]
    assert (r.all_conversions, r.all_revenue, r.new_conversions, r.new_revenue, r.total_spend) == \
        (D(3), D(250), D(1), D(95), None)
    r = zen[("zenith", 1, "5")]
    assert (r.all_conversions, r.all_revenue, r.new_conversions, r.new_revenue) == \
        (D("1.5"), D(150), D("0.5"), D(50))


def test_zones_flags_and_rollup(tables):
    report = kpi.campaign_kpi_report(tables)
    trend = {(r.campaign, r.week_name, r.affiliate_id): r for r in kpi.affiliate_trend_report(report).collect()}
    zones = {k: v.zone for k, v in trend.items() if k[0] == "acme"}
    assert zones == {("acme", 1, "101"): "neutral", ("acme", 1, "102"): "neutral", ("acme", 1, "103"): "neutral",
                     ("acme", 2, "101"): "top", ("acme", 2, "102"): "red"}
    assert [k for k, v in trend.items() if v.growth_despite_cost] == [("acme", 2, "102")]
    assert trend[("acme", 1, "101")].campaign_ncac == 335.0
    assert trend[("acme", 2, "101")].campaign_ncac == 310.0
    rollup = {(r.campaign, r.week_name): r for r in kpi.campaign_weekly_rollup(report).collect()}
    assert rollup[("acme", 1)].ncac == 335.0 and rollup[("acme", 2)].ncac == 310.0
    assert rollup[("acme", 2)].ncac_change_pct == pytest.approx(100 * (310 - 335) / 335)


def test_zone_at_threshold_is_neutral(spark):
    rows = [("c", 1, "a", 400.0), ("c", 2, "a", 310.0)]
    df = spark.createDataFrame(rows, "campaign string, week_name int, affiliate_id string, ncac double")
    for col in ("all_revenue", "all_conversions", "total_spend", "new_conversions"):
        df = df.withColumn(col, df.ncac * 0 + 1)
    zones = [r.zone for r in kpi.affiliate_trend_report(df).orderBy("week_name").collect()]
    assert zones == ["neutral", "neutral"]


def test_iso_ledger_of_acme(tables):
    got = sorted((r.iso_week, r.affiliate_id, r.spend) for r in spend.iso_week_spend_ledger(tables.everflow_payouts)
                 .collect())
    assert got == [(27, "101", D("600")), (28, "101", D("500")), (34, "101", D("999"))]


def test_everflow_weekly_spend_keeps_test_partner_and_zero(tables):
    got = {(r.week_name, r.affiliate_id): r.spend
           for r in spend.everflow_weekly_spend(tables.everflow_payouts, tables.campaign_settings).collect()}
    assert got == {(1, "101"): D("600"), (1, "102"): D("0"), (1, "900"): D("50"), (2, "101"): D("500")}


def test_northbeam_audit_outcomes(tables):
    got = {r.outcome: r.rows for r in
           attribution.northbeam_resolution_audit(tables.northbeam_rows, tables.campaign_settings).collect()}
    assert got == {"campaign_number": 1, "medium": 2, "placeholder": 2, "other_campaign": 1, "bad_platform": 1}
