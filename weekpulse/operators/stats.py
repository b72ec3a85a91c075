"""Group statistics joined back to rows, and peer outlier flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_group_stats(df: DataFrame, by: list[str], value: str, extra: DataFrame | None = None) -> DataFrame:
    """Add ``_mean`` and ``_stddev`` (sample) of the non-NULL ``value`` within each ``by`` group.

    Computed as a partial/final aggregate and joined back on the group keys,
    rather than as a window: a window would hold a whole group in one task,
    while the aggregate is combined map-side.  The statistics table has one
    row per group; adaptive execution measures it after the aggregate and
    broadcasts it when it is small, so no extra job runs to size it.
    ``extra`` (keyed by ``by``) is merged into the same statistics table.
    """
    stats = df.groupBy(*by).agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_stddev"))
    if extra is not None:
        stats = stats.join(extra, by, "full")
    return df.join(stats, by, "left")


def peer_outliers(df: DataFrame, by: list[str], value: str, z: float = 2.0) -> DataFrame:
    """Rows with non-NULL ``value``, their group's mean, sample deviation, z-score and outlier flag.

    z is NULL when the deviation is 0 or NULL (a single peer); ``is_outlier``
    is true when |z| > ``z`` and false otherwise.
    """
    rows = df.filter(F.col(value).isNotNull())
    rows = with_group_stats(rows, by, value)
    zscore = F.when(F.col("_stddev") != 0, (F.col(value) - F.col("_mean")) / F.col("_stddev"))
    return rows.withColumns({
        "peer_mean": F.col("_mean"),
        "peer_stddev": F.col("_stddev"),
        "z": zscore,
        "is_outlier": F.coalesce(F.abs(zscore) > F.lit(z), F.lit(False)),
    }).drop("_mean", "_stddev")


def share_of_group(df: DataFrame, by: list[str], value: str, out: str) -> DataFrame:
    """Add ``out`` = 100 * value / (sum of value over the ``by`` group), NULL on a zero or NULL total."""
    totals = df.groupBy(*by).agg(F.sum(value).alias("_total"))
    joined = df.join(totals, by, "left")
    share = F.try_divide(F.col(value).cast("double") * F.lit(100.0), F.col("_total").cast("double"))
    return joined.withColumn(out, share).drop("_total")
