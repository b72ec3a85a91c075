"""Edge cases of the column expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from weekpulse.functions import dates, ids, ratios


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text, day", [
    ("2024-07-01", dt.date(2024, 7, 1)),
    ("2024-07-07 23:59:59", dt.date(2024, 7, 7)),
    (None, None), ("n/a", None), ("07/04/2024", None), ("2024-13-01", None), ("2024-02-30", None),
    ("", None), ("2024-07-01 25:00:00", None), ("2024-7-1", None), ("2024-07-01T10:00:00", None),
])
def test_to_day(spark, text, day):
    assert one(spark, dates.to_day("v"), text) == day


@pytest.mark.parametrize("day, year, week, monday", [
    (dt.date(2024, 12, 30), 2025, 1, dt.date(2024, 12, 30)),
    (dt.date(2024, 7, 7), 2024, 27, dt.date(2024, 7, 1)),
    (dt.date(2021, 1, 3), 2020, 53, dt.date(2020, 12, 28)),
])
def test_iso_week(spark, day, year, week, monday):
    df = spark.createDataFrame([(day,)], "d date")
    r = df.select(dates.iso_year("d"), dates.iso_week("d"), dates.week_monday("d"), dates.week_sunday("d")).first()
    assert tuple(r) == (year, week, monday, monday + dt.timedelta(days=6))


def test_custom_period(spark):
    days = [dt.date(2024, 7, 28), dt.date(2024, 8, 1), dt.date(2024, 8, 2), dt.date(2024, 8, 8),
            dt.date(2024, 8, 9), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    p = dates.custom_period("d", "2024-07-29")
    got = [tuple(r) for r in df.select(p["period"], p["period_start"], p["period_end"]).collect()]
    assert got == [
        (None, None, None),
        (1, dt.date(2024, 7, 29), dt.date(2024, 8, 1)),
        (2, dt.date(2024, 8, 2), dt.date(2024, 8, 8)),
        (2, dt.date(2024, 8, 2), dt.date(2024, 8, 8)),
        (3, dt.date(2024, 8, 9), dt.date(2024, 8, 15)),
        (None, None, None),
    ]


@pytest.mark.parametrize("name, first, expected", [
    ("W3_July15_July21.csv", dt.date(2024, 7, 1), (3, dt.date(2024, 7, 15), dt.date(2024, 7, 21))),
    ("W27_December30_January5.csv", dt.date(2024, 7, 1), (27, dt.date(2024, 12, 30), dt.date(2025, 1, 5))),
    ("W31_January27_February2.csv", dt.date(2024, 7, 1), (31, dt.date(2025, 1, 27), dt.date(2025, 2, 2))),
    ("W5_august12_AUGUST18 (1).csv", dt.date(2024, 7, 1), (5, dt.date(2024, 8, 12), dt.date(2024, 8, 18))),
    ("W2_Jul8_Jul14.csv", dt.date(2024, 7, 1), (2, dt.date(2024, 7, 8), dt.date(2024, 7, 14))),
    ("W35_February29_March6.csv", dt.date(2023, 7, 3), (35, dt.date(2024, 2, 29), dt.date(2024, 3, 6))),
    ("W35_February29_March6.csv", dt.date(2024, 7, 1), (None, None, None)),
    ("W1_February30_March5.csv", dt.date(2024, 7, 1), (None, None, None)),
    ("Wx_July_July.csv", dt.date(2024, 7, 1), (None, None, None)),
    ("spend_export_final.csv", dt.date(2024, 7, 1), (None, None, None)),
    ("W3_Ju15_Ju21.csv", dt.date(2024, 7, 1), (None, None, None)),
    ("W3_July123_July21.csv", dt.date(2024, 7, 1), (None, None, None)),
])
def test_numbered_week_name(spark, name, first, expected):
    df = spark.createDataFrame([(name, first)], "f string, s date")
    r = dates.with_numbered_week_name(df, "f", "s").select("week_name", "week_start_date", "week_end_date").first()
    assert tuple(r) == expected


def test_date_range_name(spark):
    df = spark.createDataFrame([("Feb29_Mar6.csv",), ("Dec30_Jan5.csv",), ("junk.csv",)], "f string")
    p = dates.date_range_name("f", 2024)
    got = [tuple(r) for r in df.select(p["week_start_date"], p["week_end_date"], p["iso_week"]).collect()]
    assert got == [(dt.date(2024, 2, 29), dt.date(2024, 3, 6), 9), (dt.date(2024, 12, 30), dt.date(2025, 1, 5), 1),
                   (None, None, None)]


def test_audience_name(spark):
    prefix = "rbx_conversions_acme_xxxxxxxxxxxxxx"
    assert len(prefix) == 35
    df = spark.createDataFrame([(prefix + "AllCustomers_2024-07-01_2024-07-07.csv",),
                                (prefix + "NewCustomers_2024-07-02_2024-07-08.csv",), ("short.csv",)], "f string")
    a = dates.audience_name("f")
    got = [tuple(r) for r in df.select(a["is_all_audience"], a["file_start_date"], a["file_end_date"]).collect()]
    assert got == [(True, dt.date(2024, 7, 1), dt.date(2024, 7, 7)), (False, dt.date(2024, 7, 2), dt.date(2024, 7, 8)),
                   (False, None, None)]


@pytest.mark.parametrize("name, day", [
    ("everflow_acme_2024-07-08.csv", dt.date(2024, 7, 8)), ("everflow_acme.csv", None),
    ("everflow_acme_2024-02-30.csv", None),
])
def test_export_date(spark, name, day):
    assert one(spark, dates.export_date("v"), name) == day


@pytest.mark.parametrize("name, clean", [
    ("Acme (12) Media (34)", "Acme Media"), ("Alpha (12) Beta (34)", "Alpha Beta"),
    ("Brightpath Rewards (1007) (2)", "Brightpath Rewards"), ("No Id", "No Id"), ("Odd (x1)", "Odd (x1)"),
    (None, None),
])
def test_strip_name_id(spark, name, clean):
    assert one(spark, ids.strip_name_id("v"), name) == clean


@pytest.mark.parametrize("tier3, affiliate", [
    ("123456_abc", "123456"), ("123456-promo", "123456"), ("123456x", "123456x"), ("{id}", ""),
    ("{affiliate_id}", ""), ("123456", "123456"), ("", ""), ("12_a\nb", "12"),
])
def test_tier_affiliate_id(spark, tier3, affiliate):
    assert one(spark, ids.tier_affiliate_id("v"), tier3) == affiliate


@pytest.mark.parametrize("platform, medium", [
    ('{"medium":"1007","source":"aff_net"}', "1007"), ('{"medium": 845516}', "845516"), ("{}", None),
    ("medium=955564", None), (None, None), ('{"source":"x"}', None), ("", None), ("{'medium':'b'}", None),
    # Damaged on purpose: text after the closing brace is not JSON.
    ('{"medium":"b"} }', None), ('{"medium":"b"}{"x":1}', None), ('{"medium":"b"}, null', None), ('{"medium":"b"}]', None),
    ('{"medium":"b"}],{}', None), (' {"medium":"x y"} ', "x y"), ('[{"medium":"b"}]', None),
])
def test_json_medium(spark, platform, medium):
    assert one(spark, ids.json_medium("v"), platform) == medium


def test_ratios_are_null_on_zero_or_null(spark):
    df = spark.createDataFrame([(Decimal("10"), Decimal("0")), (Decimal("10"), None), (Decimal("10"), Decimal("4"))],
                               "a decimal(18,4), b decimal(18,4)")
    got = [r[0] for r in df.select(ratios.ratio("a", "b")).collect()]
    assert got == [None, None, 2.5]
    pct = [r[0] for r in df.select(ratios.pct_change("a", "b")).collect()]
    assert pct == [None, None, 150.0]


def test_pct_change_uses_absolute_previous(spark):
    df = spark.createDataFrame([(5.0, -10.0)], "c double, p double")
    assert df.select(ratios.pct_change("c", "p")).first()[0] == 150.0


def test_channel_metrics_round_half_to_even(spark):
    df = spark.createDataFrame([(Decimal("25"), 20, 10, Decimal("1.25"), Decimal("0.25")),
                                (Decimal("35"), 8, 10, Decimal("0"), Decimal("0")),
                                (Decimal("10"), 0, 0, None, Decimal("1"))],
                               "s decimal(18,4), t bigint, n bigint, a decimal(18,4), b decimal(18,4)")
    m = ratios.channel_metrics("s", "t", "n", "a", "b")
    got = [tuple(r) for r in df.select(*m.values()).collect()]
    # 10/20 = 50%, 20 * 1.25 = 25, 10 * 0.25 = 2.5 -> 2, 25 / 10 = 2.5 -> 2, 25 / 20 = 1.25 -> 1
    assert got[0] == (50, 25, 2, 2, 1)
    # 10/8 = 125%, 35/10 = 3.5 -> 4, 35/8 = 4.375 -> 4
    assert got[1] == (125, 0, 0, 4, 4)
    assert got[2] == (None, None, 0, None, None)


def test_not_equal_null_safe_keeps_nulls(spark):
    df = spark.createDataFrame([("test partner",), ("Test Partner",), (None,)], "n string")
    assert df.filter(ids.not_equal_null_safe("n", "test partner")).count() == 2
