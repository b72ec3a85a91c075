"""Operators against brute-force versions, and the analyses on small built tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from weekpulse import jobs, schemas
from weekpulse.operators.calendar import join_calendar_range, week_calendar, with_calendar_week
from weekpulse.operators.ranking import global_rank, rank_in_groups, rank_within, top_bottom
from weekpulse.operators.stats import peer_outliers
from weekpulse.plans import channels, sheets


def brute_top_bottom(rows, k, higher):
    """Per group: best k, then worst k of the rest, ties by entity."""
    out = {}
    groups = {}
    for g, e, v in rows:
        groups.setdefault(g, []).append((e, v))
    for g, items in groups.items():
        best = sorted(items, key=lambda x: ((-x[1] if higher else x[1]), x[0]))[:k]
        chosen = {e for e, _ in best}
        rest = [x for x in items if x[0] not in chosen]
        worst = sorted(rest, key=lambda x: ((x[1] if higher else -x[1]), x[0]))[:k]
        for i, (e, v) in enumerate(best, 1):
            out[(g, "top", i)] = (e, v)
        for i, (e, v) in enumerate(worst, 1):
            out[(g, "bottom", i)] = (e, v)
    return out


@pytest.mark.parametrize("higher", [True, False])
def test_top_bottom_matches_brute_force(spark, higher):
    rnd = random.Random(7)
    rows = []
    for g in range(12):
        n = rnd.choice([1, 2, 3, 4, 5, 9, 30])
        for e in range(n):
            rows.append((f"g{g}", f"e{e:02d}", float(rnd.randint(0, 5))))  # many ties
    df = spark.createDataFrame(rows, "g string, e string, v double")
    got = {(r.g, r.side, r["rank"]): (r.e, r.v) for r in top_bottom(df, ["g"], "e", "v", 2, higher).collect()}
    assert got == brute_top_bottom(rows, 2, higher)


def test_rank_within_is_gapless_and_ordered(spark):
    rows = [("w", "b", 2.0), ("w", "a", 2.0), ("w", "c", 1.0), ("x", "a", None)]
    df = spark.createDataFrame(rows, "g string, e string, v double").filter(F.col("v").isNotNull())
    got = sorted((r.e, r["rank"]) for r in rank_within(df, ["g"], "e", "v", higher_is_better=True).collect())
    assert got == [("a", 1), ("b", 2), ("c", 3)]


def test_rank_in_groups_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(f"g{rnd.randint(0, 4)}", f"e{i:03d}", float(rnd.randint(0, 9))) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, e string, v double").repartition(5)
    got = {(r.g, r.e): r["rank"] for r in rank_in_groups(df, ["g"], "e", "v", higher_is_better=False).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((x for x in rows if x[0] == g), key=lambda x: (x[2], x[1]))
        want.update({(g, e): i for i, (_, e, _) in enumerate(members, 1)})
    assert got == want


def test_global_rank_matches_sort(spark):
    rnd = random.Random(3)
    rows = [(f"id{i:04d}", rnd.choice([None, 1.0, 2.0, 3.5, 10.0])) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    ranked = global_rank(df, [F.col("v").desc_nulls_last(), F.col("k").asc()], "r")
    got = {r.k: r.r for r in ranked.collect()}
    ordered = sorted(rows, key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
    assert got == {k: i for i, (k, _) in enumerate(ordered, 1)}


def test_week_calendar_is_contiguous(spark):
    settings = spark.createDataFrame([
        ("a", [], "everflow", "rockerbox", dt.date(2024, 12, 23), 3),
        ("b", [], "everflow", "rockerbox", dt.date(2024, 7, 1), 0),
        ("c", [], "everflow", "rockerbox", dt.date(2024, 7, 1), -2),
    ], schemas.CAMPAIGN_SETTINGS)
    cal = sorted(tuple(r) for r in week_calendar(settings).collect())
    assert cal == [("a", 1, dt.date(2024, 12, 23), dt.date(2024, 12, 29)),
                   ("a", 2, dt.date(2024, 12, 30), dt.date(2025, 1, 5)),
                   ("a", 3, dt.date(2025, 1, 6), dt.date(2025, 1, 12))]


def test_calendar_arithmetic_matches_range_join(spark):
    settings = spark.createDataFrame([("a", [], "e", "r", dt.date(2024, 7, 3), 5),
                                      ("b", [], "e", "r", dt.date(2024, 6, 24), 2)], schemas.CAMPAIGN_SETTINGS)
    days = [dt.date(2024, 6, 20) + dt.timedelta(days=i) for i in range(60)]
    rows = spark.createDataFrame([(c, d) for c in ("a", "b", "z") for d in days] + [("a", None)],
                                 "campaign string, day date")
    fast = sorted(tuple(r) for r in with_calendar_week(rows, settings, "day")
                  .select("campaign", "day", "week_name", "week_start_date").collect())
    slow = sorted(tuple(r) for r in join_calendar_range(rows, week_calendar(settings), "day")
                  .select("campaign", "day", "week_name", "week_start_date").collect())
    assert fast == slow and len(fast) == 5 * 7 + 2 * 7


def test_peer_outliers(spark):
    rows = [(1, f"c{i}", v) for i, v in enumerate([0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 100.0])] + [(2, "x", 5.0),
                                                                                          (2, "y", None)]
    df = spark.createDataFrame(rows, "week int, channel string, x double")
    got = {(r.week, r.channel): r for r in peer_outliers(df, ["week"], "x").collect()}
    assert got[(1, "c6")].is_outlier and not got[(1, "c0")].is_outlier
    mean = 100 / 7
    sd = math.sqrt((6 * mean ** 2 + (100 - mean) ** 2) / 6)
    assert got[(1, "c6")].z == pytest.approx((100 - mean) / sd)
    assert got[(2, "x")].z is None and got[(2, "x")].is_outlier is False
    assert (2, "y") not in got


# A small week of channel figures (made up for the test) with the expected picks.
CHANNEL_WEEK = [("Radio", 31, 12), ("Podcast", 24, 15), ("Billboard", -18, 240), ("Leaflet", -33, 205),
                ("Cinema", 5, 77), ("Kiosk", 8, 81)]


def channel_table(spark, rows):
    data = [(w, ch, rv, None, None, None, None, None, None, None, None, None if nc is None else D(nc), None)
            for w, ch, rv, nc in rows]
    return spark.createDataFrame(data, schemas.CHANNEL_WEEKS)


def test_channel_digest_picks(spark):
    cw = channel_table(spark, [(3, "Old", 99, 1)] + [(4, c, r, n) for c, r, n in CHANNEL_WEEK])
    got = {(r.metric, r.side, r["rank"]): r.channel for r in channels.channel_digest(cw).collect()}
    assert got == {("wow_revenue_change", "top", 1): "Radio", ("wow_revenue_change", "top", 2): "Podcast",
                   ("wow_revenue_change", "bottom", 1): "Leaflet", ("wow_revenue_change", "bottom", 2): "Billboard",
                   ("ncac", "top", 1): "Radio", ("ncac", "top", 2): "Podcast",
                   ("ncac", "bottom", 1): "Billboard", ("ncac", "bottom", 2): "Leaflet"}


def test_digest_with_three_channels_has_short_bottom(spark):
    cw = channel_table(spark, [(1, "a", 3, 1), (1, "b", 2, 2), (1, "c", 1, 3)])
    got = sorted((r.metric, r.side, r["rank"], r.channel) for r in channels.channel_digest(cw).collect())
    assert [g for g in got if g[0] == "ncac"] == [("ncac", "bottom", 1, "c"), ("ncac", "top", 1, "a"),
                                                  ("ncac", "top", 2, "b")]


def test_digest_message_is_short_and_names_every_pick(spark):
    cw = channel_table(spark, [(4, c, r, n) for c, r, n in CHANNEL_WEEK])
    picks = channels.channel_digest(cw)
    message = channels.digest_messages(picks, cw).first().message
    assert len(message.split()) < 150
    for name in ("Radio", "Podcast", "Leaflet", "Billboard"):
        assert name in message


def test_week_over_week_needs_adjacent_week(spark):
    cw = channel_table(spark, [(1, "a", 1, 10), (3, "a", 1, 20), (4, "a", 1, 30)])
    got = {r.week: r.ncac_change_pct for r in channels.channel_week_over_week(cw).collect()}
    assert got == {1: None, 3: None, 4: 50.0}


def test_sheet_last_two_periods(spark):
    rows = [("wb", 0, 0, ["Company", "P1", "P2", "P3"]), ("wb", 0, 1, ["A", "10", "20", "25"]),
            ("wb", 0, 2, ["B", "5", "8"]), ("wb", 0, 3, ["C", " 4 ", "n/a", ""]),
            ("wb", 1, 0, ["Company", "X"]), ("wb", 1, 1, ["ignored", "1"])]
    cells = spark.createDataFrame(rows, schemas.SHEET_CELLS)
    got = {r.company: r for r in sheets.sheet_last_two_periods(cells).collect()}
    assert set(got) == {"A", "B", "C"}
    assert (got["A"].prev_value, got["A"].last_value, got["A"].change, got["A"].growth_pct) == (20.0, 25.0, 5.0, 25.0)
    assert (got["B"].prev_value, got["B"].last_value, got["B"].growth_pct) == (8.0, None, None)
    assert (got["A"].prev_period, got["A"].last_period) == ("P2", "P3")
    long = {(r.company, r.period_index): (r.value_text, r.value) for r in sheets.sheet_grid_to_long(cells).collect()}
    assert long[("C", 1)] == (" 4 ", 4.0) and long[("C", 2)] == ("n/a", None) and long[("B", 3)] == (None, None)


def test_active_affiliates_estimate_is_close(spark, sf001):
    est = {(r.campaign, r.week_name): r.active_affiliates for r in jobs.active_affiliates_approx(spark, sf001).collect()}
    from weekpulse.plans import spend
    from weekpulse.sources.tables import Tables
    t = Tables(spark, sf001)
    exact = {(r.campaign, r.week_name): r.n for r in spend.everflow_placed_rows(t.everflow_payouts, t.campaign_settings)
             .groupBy("campaign", "week_name").agg(F.countDistinct("affiliate_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= (2 if n <= 100 else 0.05 * n), key


def test_ncac_quantiles_rank_is_close(spark, sf001):
    from weekpulse.plans import kpi
    from weekpulse.sources.tables import Tables
    report = kpi.campaign_kpi_report(Tables(spark, sf001)).filter(F.col("ncac").isNotNull())
    values = {}
    for r in report.select("campaign", "week_name", "ncac").collect():
        values.setdefault((r.campaign, r.week_name), []).append(r.ncac)
    got = {(r.campaign, r.week_name): r for r in kpi.ncac_quantiles_approx(report).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].n == n
        for q, v in ((0.5, got[key].ncac_p50), (0.9, got[key].ncac_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), key


def test_weekly_message_has_a_line_per_pick(spark):
    cw = channel_table(spark, [(4, c, r, n) for c, r, n in CHANNEL_WEEK] + [(5, "Quiet", None, None)])
    got = {r.week: r.message.split("\n") for r in channels.weekly_digest_lines(cw).collect()}
    assert [line.split(":")[0] for line in got[4][1:]] == ["Radio", "Podcast", "Leaflet", "Billboard"] + \
        ["Radio", "Podcast", "Billboard", "Leaflet"]
    assert got[4][1] == "Radio: 31.00 revenue change, 12.00 cost per new customer" and len(" ".join(got[4]).split()) < 150
    assert len(got[5]) == 1
