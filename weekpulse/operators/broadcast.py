"""Size-checked broadcast of dimension tables."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped to every executor; a
# campaign calendar or an affiliate lookup is far below it.  Larger ones fall
# back to a shuffle join, which adaptive execution may still turn into a
# broadcast once it has measured the real size.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


# Outcome of earlier checks, by the semantic hash of the checked plan, so a
# dimension table used by several steps of one job is sized once.  An
# outcome is trusted for a limited time only, since the table may grow.
_checked: dict[tuple[int, int], tuple[float, bool]] = {}
CHECK_VALID_SECONDS = 600


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the dimension table, never
    fact data.  Above the bound the table is returned unmarked and the join
    shuffles both sides instead.  The outcome only steers the join strategy,
    never the result, so it is remembered per plan.
    """
    key = (df.semanticHash(), max_rows)
    now = time.monotonic()
    if key not in _checked or now - _checked[key][0] > CHECK_VALID_SECONDS:
        _checked[key] = (now, df.limit(max_rows + 1).count() <= max_rows)
    return F.broadcast(df) if _checked[key][1] else df
