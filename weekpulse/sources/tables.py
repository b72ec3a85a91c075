"""Parquet tables stored one per name in a folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from weekpulse.schemas import RAW_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan.

    The raw tables are read with their known schema, which spares the
    footer-reading job that infers it.
    """
    reader = spark.read
    if name in RAW_TABLES:
        reader = reader.schema(RAW_TABLES[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the raw tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def campaign_settings(self) -> DataFrame:
        return self.table("campaign_settings")

    @cached_property
    def traffic_sources(self) -> DataFrame:
        return self.table("traffic_sources")

    @cached_property
    def everflow_payouts(self) -> DataFrame:
        return self.table("everflow_payouts")

    @cached_property
    def squaredance_spend(self) -> DataFrame:
        return self.table("squaredance_spend")

    @cached_property
    def rockerbox_rows(self) -> DataFrame:
        return self.table("rockerbox_rows")

    @cached_property
    def northbeam_rows(self) -> DataFrame:
        return self.table("northbeam_rows")

    @cached_property
    def affiliate_hits(self) -> DataFrame:
        return self.table("affiliate_hits")

    @cached_property
    def channel_weeks(self) -> DataFrame:
        return self.table("channel_weeks")

    @cached_property
    def sheet_cells(self) -> DataFrame:
        return self.table("sheet_cells")
