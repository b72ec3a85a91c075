"""Spend jobs: affiliate-network exports to weekly spend and cleaned ledgers.

Everflow exports carry one dated payout per row; Squaredance exports carry a
week's spend per affiliate with the week written in the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions import dates, ids
from weekpulse.operators.broadcast import broadcast_if_small
from weekpulse.operators.calendar import with_calendar_week, with_calendar_week_bounds

WEEK_COLUMNS = ["campaign", "week_name", "week_start_date", "week_end_date"]

# Name that marks an affiliate network's own test traffic in Everflow exports.
TEST_PARTNER_NAMES = ["test partner"]


def everflow_rows(payouts: DataFrame) -> DataFrame:
    """Everflow rows in standard names with the day parsed from ``date``."""
    return payouts.select(
        "campaign", "file_name",
        dates.to_day("date").alias("day"),
        F.col("network_affiliate_id").alias("affiliate_id"),
        "affiliate_name",
        F.col("payout").cast("decimal(18,4)").alias("payout"))


def everflow_placed_rows(payouts: DataFrame, settings: DataFrame, how: str = "inner") -> DataFrame:
    """Everflow rows with their campaign week; rows with no day or outside the calendar drop out (or stay with NULL weeks)."""
    return with_calendar_week(everflow_rows(payouts), settings, "day", how=how)


def everflow_weekly_spend(payouts: DataFrame, settings: DataFrame) -> DataFrame:
    """Dated payouts summed per campaign week, affiliate id and name as exported.

    Test partners, zero and negative payouts are kept; NULL payouts are
    skipped and an all-NULL group is NULL.  The hot affiliates are reduced by
    the map-side partial aggregate before the shuffle.
    """
    return (everflow_placed_rows(payouts, settings)
            .groupBy(*WEEK_COLUMNS, "affiliate_id", "affiliate_name")
            .agg(F.sum("payout").alias("spend"))
            .select(*WEEK_COLUMNS, "affiliate_id", "affiliate_name",
                    F.lit("Everflow").alias("affiliate_network_platform"), "spend"))


def squaredance_file_weeks(raw: DataFrame, settings: DataFrame) -> DataFrame:
    """Week number and dates of every distinct parseable Squaredance file.

    File names are parsed once per file rather than once per row.  The result
    has one row per file and is joined back to the rows; adaptive execution
    measures it at run time and broadcasts it while it is small.
    """
    starts = broadcast_if_small(settings.select("campaign", "calendar_start"))
    names = raw.select("campaign", "file_name").distinct().join(starts, "campaign", "inner")
    parsed = dates.with_numbered_week_name(names, "file_name", "calendar_start")
    return parsed.filter(F.col("week_name").isNotNull()).drop("calendar_start")


def squaredance_spend_rows(raw: DataFrame, settings: DataFrame) -> DataFrame:
    """Squaredance rows labelled with the week number and dates of their file name.

    The year comes from the campaign's first calendar day.  One row per input
    row (repeats and second downloads kept); rows whose file name does not
    parse are dropped.
    """
    return (raw.join(squaredance_file_weeks(raw, settings), ["campaign", "file_name"])
            .select("campaign", "file_name", "week_name", "week_start_date", "week_end_date",
                    "affiliate_id", "affiliate_name",
                    F.lit("Squaredance").alias("affiliate_network_platform"),
                    F.col("money").cast("decimal(18,4)").alias("spend")))


def squaredance_calendar_rows(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Squaredance rows whose start and end are exactly a calendar week of the campaign.

    ``week_name`` is replaced by the calendar's number for those bounds.
    """
    return with_calendar_week_bounds(rows.drop("week_name"), settings, "week_start_date", "week_end_date")


def drop_test_partners(df: DataFrame, names=TEST_PARTNER_NAMES, name_col: str = "affiliate_name") -> DataFrame:
    """Drop rows whose name is exactly a test-partner name (case-sensitive); NULL names stay."""
    c = F.col(name_col)
    return df.filter(c.isNull() | ~c.isin(list(names)))


def drop_zero_spend(df: DataFrame, spend_col: str) -> DataFrame:
    """Drop rows whose spend is exactly zero; NULL and negative spend stay."""
    return df.filter(~F.col(spend_col).eqNullSafe(F.lit(0)))


def iso_week_spend_ledger(payouts: DataFrame) -> DataFrame:
    """Everflow spend per ISO week and affiliate, without test partners or zero payouts.

    Rows with no day, a NULL id or a NULL name are left out; an all-NULL
    group sums to 0.  ISO weeks carry their ISO year so that the ledger sorts
    correctly across New Year.
    """
    rows = drop_zero_spend(drop_test_partners(everflow_rows(payouts)), "payout")
    rows = rows.filter(F.col("day").isNotNull() & F.col("affiliate_id").isNotNull()
                       & F.col("affiliate_name").isNotNull())
    weekly = rows.withColumns({"iso_year": dates.iso_year("day"), "iso_week": dates.iso_week("day"),
                               "week_start_date": dates.week_monday("day")})
    out = (weekly.groupBy("campaign", "iso_year", "iso_week", "week_start_date", "affiliate_id", "affiliate_name")
           .agg(F.coalesce(F.sum("payout"), F.lit(0).cast("decimal(28,4)")).alias("spend")))
    return out.select("campaign", "iso_year", "iso_week", "week_start_date",
                      F.date_add("week_start_date", 6).alias("week_end_date"),
                      "affiliate_id", "affiliate_name", "spend")


def compiled_spend_ledger(raw: DataFrame, settings: DataFrame) -> DataFrame:
    """Squaredance rows with cleaned names and ISO weeks of the file's start date, without zero spend."""
    rows = drop_zero_spend(squaredance_spend_rows(raw, settings), "spend")
    return rows.select("campaign", "week_start_date", "week_end_date",
                       dates.iso_year("week_start_date").alias("iso_year"),
                       dates.iso_week("week_start_date").alias("iso_week"),
                       "affiliate_id",
                       ids.strip_name_id("affiliate_name").alias("affiliate_name"),
                       "spend")


CUSTOM_PERIOD_ANCHOR = "2024-07-29"


def custom_period_ledger(payouts: DataFrame, anchor: str = CUSTOM_PERIOD_ANCHOR,
                         first_days: int = 4, days: int = 7) -> DataFrame:
    """Everflow rows labelled with custom reporting periods (test partners dropped, zero spend kept).

    The period depends on each row's own day only, never on row order.
    """
    rows = drop_test_partners(everflow_rows(payouts))
    return rows.select("campaign", "day", "affiliate_id", "affiliate_name",
                       F.col("payout").alias("spend"),
                       *[c.alias(n) for n, c in dates.custom_period("day", anchor, first_days, days).items()])


def custom_period_spend_totals(ledger: DataFrame) -> DataFrame:
    """Spend and row count per custom period and affiliate id and name as exported."""
    return (ledger.filter(F.col("period").isNotNull())
            .groupBy("campaign", "period", "period_start", "period_end", "affiliate_id", "affiliate_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("spend").alias("spend"))
            .select("campaign", "period", "period_start", "period_end", "affiliate_id", "affiliate_name",
                    "rows", "spend"))
