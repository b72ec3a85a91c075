"""Incremental upkeep of a stored KPI table as export files arrive in batches.

Layout under the store folder (which must be on shared storage):

* ``sums/settings=<s>/batch=<n>/`` - the files of batch n, each summed per week
  and affiliate.  The report is computed from these sums, so a row is read when
  its file arrives and not again with every later batch.  They hold for the
  campaign settings that placed the rows; under other settings the stored files
  are summed anew.
* ``touched/batch=<n>/`` - the campaign weeks batch n touches.
* ``kpi/campaign=<c>/week_name=<w>/`` - the KPI rows of one campaign week.
  Only the touched weeks are rewritten; each gets a placeholder row (``_empty``
  true) too, so that a week left without rows is replaced as well.
* ``raw/<table>/campaign=<c>/file_name=<f>/`` - every export file received,
  one partition per file.  A file delivered again under the same name
  overwrites its own partition (dynamic partition overwrite).
* ``applied/batch=<n>/`` - the files of every applied batch, written last.  Of
  a file delivered several times, the sums of the batch applied last count.

Every step overwrites what it writes, and sums of a batch without its
``applied`` record do not count, so rerunning a batch after a stop neither
loses nor double counts a file, and a batch already recorded is skipped.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse import schemas
from weekpulse.operators.broadcast import broadcast_if_small
from weekpulse.plans import kpi
from weekpulse.sources.csv_files import path_exists

EXPORT_TABLES = ("everflow_payouts", "squaredance_spend", "rockerbox_rows", "northbeam_rows")

# The tables' names in the sums of the exports.
_SOURCES = {"everflow_payouts": "everflow", "squaredance_spend": "squaredance", "rockerbox_rows": "rockerbox",
            "northbeam_rows": "northbeam"}
_FILE = ["source", "campaign", "file_name"]
_WEEK = ["campaign", "week_name"]


class _StoredTables:
    """Tables view over given exports and lookups."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], settings: DataFrame, lookup: DataFrame):
        self.spark = spark
        self._raw = raw
        self.campaign_settings = settings
        self.traffic_sources = lookup

    def table(self, name):
        return self._raw[name]

    def __getattr__(self, name):
        if name in EXPORT_TABLES:
            return self._raw[name]
        raise AttributeError(name)


def _last_versions(applied: DataFrame) -> DataFrame:
    """The batch that each file was last applied with, by the sums' source names; columns start with ``_``."""
    last = F.max(F.struct(F.coalesce("place", F.lit(-1)), "batch"))["batch"]
    files = applied.replace(_SOURCES, subset="source").groupBy(*_FILE).agg(last.alias("batch"))
    return broadcast_if_small(files.select(*[F.col(c).alias(f"_{c}") for c in files.columns]))


def _same(columns: list[str]) -> Column:
    return reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])


def _write_parts(rows: DataFrame, path: str, *by: str) -> None:
    """Write rows in one folder per value of ``by``, replacing only the folders of values that occur.

    Rebalancing groups each folder's rows into few writers; adaptive execution
    splits a very large one over several and packs small ones together.
    """
    (rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


class KpiStore:
    """A stored KPI table kept current batch by batch."""

    def __init__(self, spark: SparkSession, folder: str, settings: DataFrame, traffic_sources: DataFrame):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.settings = settings
        self.traffic_sources = traffic_sources

    def _path(self, *parts: str) -> str:
        return "/".join([self.folder, *parts])

    def _raw(self, name: str) -> DataFrame:
        path = self._path("raw", name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schemas.RAW_TABLES[name])
        return self.spark.read.schema(schemas.RAW_TABLES[name]).parquet(path)

    def _applied(self) -> DataFrame:
        schema = "source string, campaign string, file_name string, place int, batch int"
        path = self._path("applied")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def applied_batches(self) -> set[int]:
        """Batch numbers whose files are recorded as applied."""
        return {r[0] for r in self._applied().select("batch").distinct().collect()}

    def applied_files(self) -> DataFrame:
        """(batch, source table, campaign, file_name) of every applied file."""
        return self._applied().drop("place")

    def _file_sums(self, exports: dict[str, DataFrame]) -> DataFrame:
        """The exports summed per file, week and affiliate; a file without usable rows has a row too."""
        tables = _StoredTables(self.spark, exports, self.settings, self.traffic_sources)
        return kpi.export_totals(tables, by=("campaign", "file_name"))

    def _sums_path(self) -> str:
        """Folder of the sums that hold for the present settings."""
        row = F.xxhash64(*sorted(self.settings.columns)).cast("decimal(38,0)")
        return self._path("sums", f"settings={self.settings.agg(F.sum(row)).first()[0]}")

    def _sum_stored_files(self, folder: str, versions: DataFrame) -> None:
        """Sum the stored files of batches that have no sums in ``folder``, as after a change of the settings."""
        missing = [r[0] for r in versions.select("_batch").distinct().collect()
                   if not path_exists(self.spark, f"{folder}/batch={r[0]}")]
        if missing:
            stored = self._file_sums({name: self._raw(name) for name in EXPORT_TABLES})
            _write_parts(stored.join(versions.where(F.col("_batch").isin(missing)), _same(_FILE))
                         .select(*stored.columns, F.col("_batch").alias("batch")), folder, "batch")

    def apply(self, batch: int, exports: dict[str, DataFrame]) -> bool:
        """Apply one batch of whole export files; returns False when it was applied before."""
        batches = self.applied_batches()
        if batch in batches:
            return False
        exports = {name: exports.get(name, self.spark.createDataFrame([], schemas.RAW_TABLES[name]))
                   .select(*schemas.RAW_TABLES[name].fieldNames()) for name in EXPORT_TABLES}
        folder, applied = self._sums_path(), self._applied()
        self._sum_stored_files(folder, _last_versions(applied))
        new = self._file_sums(exports).withColumn("batch", F.lit(batch))
        _write_parts(new, folder, "batch")
        sums = self.spark.read.schema(new.schema).parquet(folder)

        new = sums.where(F.col("batch") == batch)
        files = new.select(*_FILE).distinct().select(*_FILE, F.lit(len(batches)).alias("place"), F.lit(batch).alias("batch"))
        files = files.replace({source: name for name, source in _SOURCES.items()}, subset="source")
        # Weeks touched by the new rows and by the earlier versions of re-delivered files.
        earlier = (sums.join(_last_versions(applied), _same([*_FILE, "batch"]), "left_semi")
                   .join(_last_versions(files), _same(_FILE), "left_semi"))
        touched = new.unionByName(earlier).where("used").select(*_WEEK).distinct()
        recorded = self._path("touched", f"batch={batch}")
        touched.write.mode("overwrite").parquet(recorded)
        touched = self.spark.read.schema(touched.schema).parquet(recorded)

        current = sums.join(_last_versions(applied.unionByName(files)), _same([*_FILE, "batch"]), "left_semi")
        fresh = kpi.report_from_totals(current.join(broadcast_if_small(touched), _WEEK, "left_semi"), self.traffic_sources)
        placeholders = touched.select(
            *[F.col(c) if c in _WEEK else F.lit(None).cast(fresh.schema[c].dataType).alias(c) for c in kpi.KPI_COLUMNS],
            F.lit(True).alias("_empty"))
        self._refresh(fresh.withColumn("_empty", F.lit(False)).unionByName(placeholders))

        for name, df in exports.items():
            _write_parts(df, self._path("raw", name), "campaign", "file_name")
        files.drop("batch").write.mode("overwrite").parquet(self._path("applied", f"batch={batch}"))
        return True

    def _refresh(self, rows: DataFrame) -> None:
        """Replace the stored rows of all campaign weeks that the given rows are of."""
        _write_parts(rows, self._path("kpi"), *_WEEK)

    def table(self) -> DataFrame:
        """The stored KPI table, in the KPI report's columns (empty before the first batch)."""
        none = {name: self.spark.createDataFrame([], schemas.RAW_TABLES[name]) for name in EXPORT_TABLES}
        empty = kpi.report_from_totals(self._file_sums(none), self.traffic_sources)
        if not path_exists(self.spark, self._path("kpi")):
            return empty
        stored = self.spark.read.schema(empty.schema.add("_empty", "boolean")).parquet(self._path("kpi"))
        return stored.filter(~F.col("_empty")).select(*kpi.KPI_COLUMNS)
