"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.llm.common import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a and b); the component is its smallest id.

    Each turn gives a node the smallest label among its neighbours and then the
    label of that label, which halves the longest path, until nothing changes.
    Both sides of every join on a shared label are written tables, so that
    adaptive execution can split a label that many rows carry.
    """
    both = write_and_read(links.select("a", "b").unionAll(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = write_and_read(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                            .select("id", F.least("id", "near").alias("label")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("label").alias("near")))
        lower = write_and_read(labels.join(near, "id").select("id", F.least("label", "near").alias("label"),
                                                              (F.col("near") < F.col("label")).alias("changed")), "labels")
        if not lower.where("changed").limit(1).count():
            return labels.select("id", F.col("label").alias("component"))
        above = lower.select(F.col("id").alias("label"), F.col("label").alias("top"))
        labels = write_and_read(lower.join(above, "label").select("id", F.col("top").alias("label")), "labels")
