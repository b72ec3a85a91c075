"""Ranking operators: per-group best and worst picks, dense per-group ranks, global ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _score(value: str, higher_is_better) -> Column:
    """A double where lower is better: the value itself, or its negation when higher is better."""
    v = F.col(value).cast("double")
    if isinstance(higher_is_better, Column):
        return F.when(higher_is_better, -v).otherwise(v)
    return -v if higher_is_better else v


def top_bottom(df: DataFrame, by: list[str], entity: str, value: str, k: int,
               higher_is_better=True) -> DataFrame:
    """The k best and k worst entities of each group, an entity never in both lists.

    Rows need a non-NULL ``value`` and one row per entity and group.  Ties are
    ordered by ``entity`` ascending in both lists.  ``higher_is_better`` may be
    a boolean or a boolean Column (for a long table of several metrics).

    Each list is a single ``row_number() <= n`` filter, which Spark executes
    as a group limit *before* the shuffle, so at most n rows per group and
    input partition are exchanged however large a group is.  The worst list
    starts from the 2k worst candidates; removing the at most k entities
    already in the best list leaves at least k, so the result is exact.
    """
    score = _score(value, higher_is_better)
    scored = df.withColumn("_score", score)
    best_w = Window.partitionBy(*by).orderBy(F.col("_score").asc(), F.col(entity).asc())
    worst_w = Window.partitionBy(*by).orderBy(F.col("_score").desc(), F.col(entity).asc())
    best = (scored.withColumn("rank", F.row_number().over(best_w)).filter(F.col("rank") <= k)
            .withColumn("side", F.lit("top")))
    worst = (scored.withColumn("_cand", F.row_number().over(worst_w)).filter(F.col("_cand") <= 2 * k)
             .drop("_cand"))
    worst = worst.join(best.select(*by, entity), [*by, entity], "left_anti")
    worst = (worst.withColumn("rank", F.row_number().over(worst_w)).filter(F.col("rank") <= k)
             .withColumn("side", F.lit("bottom")))
    return best.unionByName(worst).drop("_score")


def rank_within(df: DataFrame, by: list[str], entity: str, value: str, higher_is_better=True,
                out: str = "rank") -> DataFrame:
    """1..n rank of each row within its group, best first, ties by ``entity`` ascending."""
    w = Window.partitionBy(*by).orderBy(_score(value, higher_is_better).asc(), F.col(entity).asc())
    return df.withColumn(out, F.row_number().over(w))


def global_rank(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """1..n rank of every row in ``order``, without moving all rows into one task.

    The rows are range-partitioned and sorted, each row is tagged with its
    partition and position, and the sorted copy is checkpointed to the shared
    folder so that both uses below see the same partitioning.  Each row's rank
    is its position plus the number of rows in earlier partitions (a table
    with one row per partition).
    """
    from weekpulse.session import shared_dir

    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumns({"_part": F.shiftright("_mid", 33),
                                 "_pos": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))})
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    # One row per partition of the sorted copy: bounded by the partition count.
    ranked = tagged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return ranked.withColumn(out, (F.col("_offset") + F.col("_pos") + 1).cast("int")).drop(
        "_mid", "_part", "_pos", "_offset")


def rank_in_groups(df: DataFrame, by: list[str], entity: str, value: str, higher_is_better=True,
                   out: str = "rank") -> DataFrame:
    """1..n rank within each ``by`` group (best first, ties by ``entity``) for groups of any size.

    Unlike a window, which sorts each whole group inside one task, the rows
    are range-partitioned on (group, score, entity) across all tasks and
    tagged with their partition and position; the sorted copy is
    checkpointed so that every use sees the same layout.  A group's rank in a
    partition is its position there, plus the group's rows in earlier
    partitions (a table of one row per group and partition).
    """
    from weekpulse.session import shared_dir

    shared_dir(df.sparkSession)
    keyed = df.withColumn("_score", _score(value, higher_is_better))
    tagged = (keyed.orderBy(*[F.col(b) for b in by], F.col("_score").asc(), F.col(entity).asc())
              .withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True))
    tagged = tagged.withColumns({"_part": F.shiftright("_mid", 33),
                                 "_pos": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))})
    spans = tagged.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = tagged.join(spans.select(*by, "_part", "_offset", "_first"), [*by, "_part"])
    return ranked.withColumn(out, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")).drop(
        "_score", "_mid", "_part", "_pos", "_offset", "_first")
