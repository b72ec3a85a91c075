"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return 0.0 if f == 0 else float(f"{f:.9g}")
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()[:10] if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime) \
            else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(df, con, sql, limit: int = 8):
    """The Spark result and the SQL result hold the same rows as a multiset (columns by name)."""
    cols = df.columns
    got = Counter(spark_rows(df))
    want = Counter(duck_rows(con, sql, cols))
    missing = want - got
    extra = got - want
    if missing or extra:
        lines = [f"columns: {cols}", f"rows: spark={sum(got.values())} sql={sum(want.values())}"]
        lines += [f"  only in SQL:   {r}" for r in list(missing.elements())[:limit]]
        lines += [f"  only in Spark: {r}" for r in list(extra.elements())[:limit]]
        raise AssertionError("\n".join(lines))
