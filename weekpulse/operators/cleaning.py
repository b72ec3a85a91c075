"""Row filters and column conforming shared by the vendor jobs.

Every exclusion filter keeps NULLs unless it says otherwise, the way a
pandas ``!=`` keeps NaN rows: a missing value is never taken as a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_columns(df: DataFrame, mapping: dict[str, str], constants: dict[str, object] | None = None,
                    types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Select ``mapping`` (source name -> standard name), add literal ``constants`` and convert types.

    Text that does not convert to its type becomes NULL.
    """
    types = types or {}
    cols = []
    for source, target in mapping.items():
        c = F.col(f"`{source}`")
        cols.append((c.try_cast(types[target]) if target in types else c).alias(target))
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def affiliate_tier_rows(tier_1: str = "tier_1", tier_2: str = "tier_2", tier_3: str = "tier_3",
                        channel: str = "Affiliate", excluded_network: str = "pepperjam") -> Column:
    """Rockerbox rows that are affiliate traffic with a usable Tier 3.

    Tier 1 equals ``channel`` exactly; Tier 2 is NULL or not ``excluded_network``
    (case-sensitive); Tier 3 is present and does not start with an ASCII
    letter.  Never NULL.
    """
    t3 = F.col(tier_3)
    kept = ((F.col(tier_1) == channel) & (F.col(tier_2).isNull() | (F.col(tier_2) != excluded_network))
            & t3.isNotNull() & ~t3.rlike("^[A-Za-z]"))
    return F.coalesce(kept, F.lit(False))


def campaign_id_matches(campaign_id: str, numbers: str, network: str) -> Column:
    """The campaign id is one of the campaign's numbers or its network name, compared as exact text."""
    cid = F.col(campaign_id)
    return F.coalesce(F.array_contains(F.col(numbers), cid), F.lit(False)) | F.coalesce(cid == F.col(network),
                                                                                       F.lit(False))


def not_placeholder_id(affiliate_id: str, network: str, macro: str = "{affiliate_id}") -> Column:
    """The id is neither the network's own name nor an unexpanded macro; NULL ids pass."""
    a = F.col(affiliate_id)
    return ~a.eqNullSafe(F.col(network)) & ~a.eqNullSafe(F.lit(macro))


def route_measures(is_all: Column, conversions: str, revenue: str) -> dict[str, Column]:
    """Send a row's conversions and revenue to the all- or new-customer pair; the other pair gets 0."""
    zero = F.lit(0).cast("decimal(18,4)")
    return {"all_conversions": F.when(is_all, F.col(conversions)).otherwise(zero),
            "all_revenue": F.when(is_all, F.col(revenue)).otherwise(zero),
            "new_conversions": F.when(~is_all, F.col(conversions)).otherwise(zero),
            "new_revenue": F.when(~is_all, F.col(revenue)).otherwise(zero)}


def latest_week(df: DataFrame, week_col: str = "week", by: list[str] | None = None) -> DataFrame:
    """Every row of the highest week, overall or per ``by`` group (a one-row-per-group semi join)."""
    by = by or []
    top = df.groupBy(*by).agg(F.max(week_col).alias(week_col))
    if not by:
        # A global aggregate is exactly one row: safe to broadcast without a check.
        top = F.broadcast(top)
    return df.join(top, [*by, week_col], "left_semi")
