"""Materializing an intermediate result that several branches of one job read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weekpulse.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and return a DataFrame reading it.

    Used where one result (for example the KPI table) feeds several branches
    of a plan - a self-join, best and worst lists, group statistics joined
    back - so it is computed once instead of once per branch.  The write also
    cuts the lineage: a lost executor costs a re-read of the written files,
    not a recomputation from the raw exports.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
