"""Date expressions: export dates, ISO weeks, custom periods and file-name dates.

All functions take and return Columns, so they run inside whole-stage
generated code with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter month abbreviations, January first; a month word is matched on
# its first three letters, in any case.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATE_OR_TIME = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(text) -> Column:
    """Day of an ISO ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` text, time dropped.

    NULL for NULL, any other text, or an impossible date or time (Feb 30,
    month 13, hour 25).
    """
    t = _col(text)
    # The pattern fixes the layout; the cast then rejects impossible values.
    return F.when(t.rlike(_ISO_DATE_OR_TIME), t.try_cast("timestamp_ntz").cast("date"))


def iso_date(text) -> Column:
    """Strict ISO ``YYYY-MM-DD`` text to a date, NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(_ISO_DATE), t.try_cast("date"))


def iso_year(day) -> Column:
    """ISO week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(day)).cast("int")


def iso_week(day) -> Column:
    """ISO week number: weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(_col(day)).cast("int")


def week_monday(day) -> Column:
    return F.trunc(_col(day), "week")


def week_sunday(day) -> Column:
    return F.date_add(F.trunc(_col(day), "week"), 6)


def custom_period(day, anchor: str, first_days: int = 4, days: int = 7) -> dict[str, Column]:
    """Reporting period of ``day``: a short first period from ``anchor``, then ``days``-long ones.

    With n = days from the anchor: NULL if n < 0, 1 if n < first_days, else
    2 + floor((n - first_days) / days).  Returns ``period``, ``period_start``
    and ``period_end`` columns; the result depends on the day alone.
    """
    d = _col(day)
    a = F.lit(anchor).cast("date")
    n = F.datediff(d, a)
    period = (F.when(n < 0, F.lit(None).cast("int"))
               .when(n < first_days, F.lit(1))
               .otherwise((F.floor((n - first_days) / days) + 2).cast("int")))
    start = (F.when(period == 1, a)
              .when(period >= 2, F.date_add(a, (first_days + (period - 2) * days).cast("int"))))
    end = (F.when(period == 1, F.date_add(a, first_days - 1))
            .when(period >= 2, F.date_add(start, days - 1)))
    return {"period": period, "period_start": start, "period_end": end}


def month_number(word) -> Column:
    """1-12 from the first three letters of a month word (any case); NULL if none matches."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                           F.lower(F.substring(_col(word), 1, 3)))
    return F.nullif(pos, F.lit(0)).cast("int")


def make_day(year, month, day) -> Column:
    """Date from numeric parts; NULL when a part is NULL or the date is impossible (Feb 29 of a common year)."""
    return F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")


_NUMBERED_WEEK = r"^W(\d+)_([A-Za-z]+)(\d+)_([A-Za-z]+)(\d+)(.*)\.csv$"


def with_numbered_week_name(df, file_col: str, first_day_col: str):
    """Add ``week_name``, ``week_start_date`` and ``week_end_date`` parsed from
    ``W<n>_<Month><day>_<Month><day>[anything].csv`` file names.

    The names carry no year.  The start takes the year of ``first_day_col``
    (the campaign's first calendar day) or the next one if it would fall
    before that day; the end takes the start's year, or the next one if it
    would fall before the start, so December-to-January weeks resolve.  All
    three are NULL when the name does not fit or a date is impossible.
    """
    f = F.col(file_col)
    first = F.col(first_day_col)

    def part(i):
        return F.regexp_extract(f, _NUMBERED_WEEK, i)

    def month_day(m, d):
        day = part(d).try_cast("int")
        return F.when(day < 100, month_number(part(m)) * 100 + day)

    df = df.withColumns({"_w": part(1).try_cast("int"), "_md1": month_day(2, 3), "_md2": month_day(4, 5)})
    md1, md2 = F.col("_md1"), F.col("_md2")
    y1 = F.year(first) + F.when(md1 < F.month(first) * 100 + F.dayofmonth(first), 1).otherwise(0)
    df = df.withColumn("_y1", y1)
    y1 = F.col("_y1")
    df = df.withColumns({
        "_start": make_day(y1, F.floor(md1 / 100), md1 % 100),
        "_end": make_day(y1 + F.when(md2 < md1, 1).otherwise(0), F.floor(md2 / 100), md2 % 100)})
    ok = F.col("_w").isNotNull() & F.col("_start").isNotNull() & F.col("_end").isNotNull()
    df = df.withColumns({"week_name": F.when(ok, F.col("_w")),
                         "week_start_date": F.when(ok, F.col("_start")),
                         "week_end_date": F.when(ok, F.col("_end"))})
    return df.drop("_w", "_md1", "_md2", "_y1", "_start", "_end")


_DATE_RANGE = r"^([A-Za-z]+)(\d+)_([A-Za-z]+)(\d+)(.*)\.csv$"


def date_range_name(file_name, year: int) -> dict[str, Column]:
    """Parse ``<Mon><day>_<Mon><day>.csv`` names with a given year.

    An end before its start moves to the next year.  Returns the start, the
    end and the start's ISO week; NULLs when the name does not fit.
    """
    f = _col(file_name)
    m1 = month_number(F.regexp_extract(f, _DATE_RANGE, 1))
    d1 = F.regexp_extract(f, _DATE_RANGE, 2).try_cast("int")
    m2 = month_number(F.regexp_extract(f, _DATE_RANGE, 3))
    d2 = F.regexp_extract(f, _DATE_RANGE, 4).try_cast("int")
    y = F.lit(year)
    end_year = F.when(m2 * 100 + d2 < m1 * 100 + d1, y + 1).otherwise(y)
    start = F.when(f.rlike(_DATE_RANGE), make_day(y, m1, d1))
    end = F.when(start.isNotNull(), make_day(end_year, m2, d2))
    return {"week_start_date": start, "week_end_date": end, "iso_week": iso_week(start)}


def audience_name(file_name) -> dict[str, Column]:
    """Rockerbox export names: characters 36-47 say the audience, 49-58 and 60-69 the ISO range."""
    f = _col(file_name)
    return {"is_all_audience": F.coalesce(F.substring(f, 36, 12) == F.lit("AllCustomers"), F.lit(False)),
            "file_start_date": iso_date(F.substring(f, 49, 10)),
            "file_end_date": iso_date(F.substring(f, 60, 10))}


def export_date(file_name) -> Column:
    """The ISO date written just before ``.csv`` at the end of a file name, else NULL."""
    f = _col(file_name)
    return F.when(f.rlike(r"\d{4}-\d{2}-\d{2}\.csv$"),
                  F.try_to_date(F.regexp_extract(f, r"(\d{4}-\d{2}-\d{2})\.csv$", 1), "yyyy-MM-dd"))
