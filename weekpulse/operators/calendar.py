"""Campaign reporting calendars and the joins that place rows in a week.

Week n (1 to ``calendar_weeks``) of a campaign runs from
``calendar_start + 7(n-1)`` to ``calendar_start + 7n - 1``, both inclusive.
Because the weeks are contiguous, a day's week is plain arithmetic on the
campaign's settings row: the range join needs neither a nested loop nor an
exploded day table, only a broadcast of the (small, size-checked) settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.operators.broadcast import broadcast_if_small

_SETTINGS_COLUMNS = ["campaign", "calendar_start", "calendar_weeks"]


def week_calendar(settings: DataFrame) -> DataFrame:
    """One row per campaign and week number with the week's inclusive bounds.

    Campaigns with ``calendar_weeks`` of 0 or less give no rows.
    """
    weeks = (settings
             .filter(F.col("calendar_weeks") >= 1)
             .select("campaign", "calendar_start",
                     F.explode(F.sequence(F.lit(1), F.col("calendar_weeks"))).alias("week_name")))
    start = F.date_add(F.col("calendar_start"), (F.col("week_name") - 1) * 7)
    return weeks.select("campaign", F.col("week_name").cast("int").alias("week_name"),
                        start.alias("week_start_date"),
                        F.date_add(start, 6).alias("week_end_date"))


def calendar_settings(settings: DataFrame) -> DataFrame:
    """The per-campaign calendar settings, checked for size and marked for broadcast."""
    return broadcast_if_small(settings.select(*_SETTINGS_COLUMNS))


def with_calendar_week(df: DataFrame, settings: DataFrame, day_col: str, how: str = "inner") -> DataFrame:
    """Add ``week_name`` and the week bounds of the campaign week containing ``day_col``.

    ``how="inner"`` drops rows whose day falls in no week of their campaign;
    ``how="left"`` keeps them with NULL week columns (for row accounting).
    """
    cal = calendar_settings(settings)
    joined = df.join(cal, "campaign", "left")
    offset = F.datediff(F.col(day_col), F.col("calendar_start"))
    n = F.floor(offset / 7).cast("int") + 1
    inside = (offset >= 0) & (n <= F.col("calendar_weeks"))
    week = F.when(inside, n)
    start = F.date_add(F.col("calendar_start"), (week - 1) * 7)
    out = joined.withColumns({"week_name": week,
                              "week_start_date": start,
                              "week_end_date": F.date_add(start, 6)}).drop("calendar_start", "calendar_weeks")
    if how == "inner":
        out = out.filter(F.col("week_name").isNotNull())
    return out


def with_calendar_week_bounds(df: DataFrame, settings: DataFrame, start_col: str, end_col: str,
                              how: str = "inner") -> DataFrame:
    """Add ``week_name`` when ``[start_col, end_col]`` are exactly a calendar week of the row's campaign."""
    cal = calendar_settings(settings)
    joined = df.join(cal, "campaign", "left")
    offset = F.datediff(F.col(start_col), F.col("calendar_start"))
    n = F.floor(offset / 7).cast("int") + 1
    exact = ((offset >= 0) & (offset % 7 == 0) & (n <= F.col("calendar_weeks"))
             & (F.col(end_col) == F.date_add(F.col(start_col), 6)))
    out = joined.withColumn("week_name", F.when(exact, n)).drop("calendar_start", "calendar_weeks")
    if how == "inner":
        out = out.filter(F.col("week_name").isNotNull())
    return out


def join_calendar_range(df: DataFrame, calendar: DataFrame, date_col: str) -> DataFrame:
    """Inner range join of any calendar (periods may overlap or have gaps) on ``date_col``.

    The calendar is expanded to one row per day and period, then equi-joined
    on (campaign, day), so Spark plans a hash join instead of a nested loop.
    A day in two overlapping periods yields two rows.
    """
    days = calendar.select(
        "campaign", "week_name", "week_start_date", "week_end_date",
        F.explode(F.sequence(F.col("week_start_date"), F.col("week_end_date"))).alias("_day"))
    return (df.join(broadcast_if_small(days), (df["campaign"] == days["campaign"]) & (df[date_col] == days["_day"]))
              .drop(days["campaign"]).drop("_day"))
