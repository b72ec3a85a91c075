"""Spreadsheet grids exported as rows of cells: long form and last-two-period growth.

A workbook's grid is one row per sheet row (``row_no`` 0 is the header:
``Company`` then one label per period) with the cells as an array.  Only the
lowest sheet index of each workbook is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions.ratios import pct_change
from weekpulse.operators.ranking import top_bottom

_PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def cell_number(text) -> F.Column:
    """A cell's text, surrounding blanks removed, as a number; NULL when empty or not a plain number."""
    t = F.trim(text)
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))


def sheet_headers(cells: DataFrame) -> DataFrame:
    """The header row of each workbook's first sheet, one row per workbook.

    Adaptive execution broadcasts it at run time when it is small; otherwise
    the data rows are shuffled by workbook, with skewed workbooks split.
    """
    first = cells.groupBy("workbook").agg(F.min("sheet_index").alias("sheet_index"))
    headers = (cells.filter(F.col("row_no") == 0)
               .join(first, ["workbook", "sheet_index"], "left_semi")
               .groupBy("workbook", "sheet_index").agg(F.first("cells").alias("header")))
    return headers


def _data_rows(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("row_no") > 0).join(sheet_headers(cells), ["workbook", "sheet_index"], "inner")


def sheet_grid_to_long(cells: DataFrame) -> DataFrame:
    """One row per data row and header period: company, period label, the cell text and its number."""
    rows = _data_rows(cells).select("workbook", "row_no", "cells",
                                    F.posexplode("header").alias("period_index", "period"))
    rows = rows.filter(F.col("period_index") >= 1)
    value_text = F.try_element_at("cells", F.col("period_index") + 1)
    return rows.select("workbook", "row_no", F.try_element_at("cells", F.lit(1)).alias("company"),
                       F.col("period_index").cast("int").alias("period_index"), "period",
                       value_text.alias("value_text"), cell_number(value_text).alias("value"))


def sheet_last_two_periods(cells: DataFrame) -> DataFrame:
    """Per data row: the two right-most header periods, both values, the change and the growth.

    Reads the two cells straight from the row, which is the same as taking
    the last two positions of the long form.
    """
    rows = _data_rows(cells).withColumn("_last", F.size("header") - 1).filter(F.col("_last") >= 1)
    prev_pos = F.col("_last") - 1
    prev_text = F.when(prev_pos >= 1, F.try_element_at("cells", prev_pos + 1))
    out = rows.select(
        "workbook", "row_no", F.try_element_at("cells", F.lit(1)).alias("company"),
        F.when(prev_pos >= 1, F.try_element_at("header", prev_pos + 1)).alias("prev_period"),
        F.try_element_at("header", F.col("_last") + 1).alias("last_period"),
        cell_number(prev_text).alias("prev_value"),
        cell_number(F.try_element_at("cells", F.col("_last") + 1)).alias("last_value"))
    return out.withColumns({"change": F.col("last_value") - F.col("prev_value"),
                            "growth_pct": pct_change("last_value", "prev_value")})


def sheet_top_growers(last_two: DataFrame, k: int = 3) -> DataFrame:
    """Per workbook the k rows with the highest and the k with the lowest growth."""
    rows = last_two.filter(F.col("growth_pct").isNotNull())
    picks = top_bottom(rows, ["workbook"], "row_no", "growth_pct", k, higher_is_better=True)
    return picks.select("workbook", "side", "rank", "row_no", "company", "growth_pct")


def _plain(value: str | F.Column) -> F.Column:
    """A number as plain digits with two places, halves away from zero; n/a for NULL."""
    return F.coalesce((F.col(value) if isinstance(value, str) else value).cast("decimal(38,2)").cast("string"), F.lit("n/a"))


def account_growth_update(last_two: DataFrame) -> DataFrame:
    """One chat message per workbook, with a line for each company's last two periods and growth.

    Rows without a company name are left out.  A message is one text, so the
    rows of one workbook meet in one task.  Before release every message is read
    back: it must have one line for each company, in order, that holds the
    sheet's own three figures, or the job fails.
    """
    company = F.trim(F.regexp_replace("company", r"\r\n|[\r\n]", " "))
    figures = F.array(_plain("prev_value"), _plain("last_value"), _plain("growth_pct"))
    rows = last_two.withColumns({"company": company, "figures": figures}).where("company <> ''")
    books = rows.groupBy("workbook").agg(
        F.min("prev_period").alias("prev_period"), F.min("last_period").alias("last_period"), F.count(F.lit(1)).alias("companies"),
        F.array_sort(F.collect_list(F.struct("row_no", "company", "figures"))).alias("rows"))

    def line(row: F.Column) -> F.Column:
        growth = row["figures"][2]
        return F.concat(row["company"], F.lit(": previously "), row["figures"][0], F.lit(", now "), row["figures"][1],
                        F.lit(", growth "), growth, F.when(growth == "n/a", "").otherwise("%"))

    written = books.withColumn("message", F.array_join(F.transform("rows", line), "\n"))

    figure = r"(n/a|-?\d+\.\d\d)"
    read_back = F.transform(F.split("message", "\n"), lambda text: F.array(*(
        F.regexp_extract(text, rf"(?s)^(.*): previously {figure}, now {figure}, growth {figure}%?$", i) for i in range(1, 5))))
    expected = F.transform("rows", lambda r: F.concat(F.array(r["company"]), r["figures"]))
    checked = F.when(read_back == expected, F.col("message")).otherwise(
        F.raise_error(F.concat(F.lit("The update differs from the sheet of workbook "), F.col("workbook"))))
    return written.select("workbook", "prev_period", "last_period", "companies", checked.alias("message"))
