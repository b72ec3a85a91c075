"""Loaders that turn delivered files into queryable tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse import schemas
from weekpulse.sources.catalog import save_table
from weekpulse.sources.csv_files import quoted, read_csv, read_csv_by_header


def load_channel_sheet(spark: SparkSession, path: str, table: str, table_path: str | None = None) -> DataFrame:
    """Load the weekly channel CSV file(s) at ``path`` and save them as table ``table``.

    Columns are matched by header name ignoring case and surrounding blanks,
    converted to the channel table's types (text that does not convert is
    NULL), and the table replaces any earlier one of that name.  Returns the
    saved table.
    """
    fields = schemas.CHANNEL_WEEKS.fields
    headers = {f.name: f.name for f in fields}
    types = {f.name: f.dataType for f in fields}
    rows = read_csv_by_header(spark, path, headers, types, case_insensitive=True).drop("_file_path")
    return save_table(rows, table, table_path)


def load_untyped_csv(spark: SparkSession, file_sets: dict[str, str], out_dir: str) -> DataFrame:
    """Save each set of CSV files (table name to path) as a typed table and describe the tables' columns.

    Nothing is known of the files but that they start with a header row.  Returns
    one row per table and column: its place and type, the table's rows, the
    column's values, and the sum of a numeric column.  A table replaces an
    earlier one of its name.
    """
    return reduce(DataFrame.unionByName, [
        describe_columns(save_table(read_csv(spark, path), name, f"{out_dir.rstrip('/')}/{name}"), name)
        for name, path in file_sets.items()])


def describe_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a table, all from one aggregate."""
    def total(column: str, kind: str) -> Column:
        exact = F.col(quoted(column)).cast("decimal(38,0)") if kind == "bigint" else F.col(quoted(column))
        return F.sum(exact).cast("double") if kind in ("bigint", "double") else F.lit(None).cast("double")

    columns = [F.struct(F.lit(column).alias("column_name"), F.lit(place).alias("position"), F.lit(kind).alias("data_type"),
                        F.count(F.lit(1)).alias("row_count"), F.count(quoted(column)).alias("value_count"), total(column, kind).alias("total"))
               for place, (column, kind) in enumerate(table.dtypes, 1)]
    return (table.agg(F.array(*columns).alias("columns")).select(F.explode("columns").alias("c"))
            .select(F.lit(name).alias("table_name"), "c.*"))
