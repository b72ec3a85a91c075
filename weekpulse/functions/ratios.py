"""Ratio and change expressions, computed as doubles and NULL on a zero or NULL divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percent(numerator, denominator) -> Column:
    """``100 * numerator / denominator`` as a double, NULL on a zero or NULL divisor."""
    return F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double"))


def pct_change(current, previous) -> Column:
    """``100 * (current - previous) / |previous|``; NULL when either is NULL or previous is 0."""
    cur = _col(current).cast("double")
    prev = _col(previous).cast("double")
    return F.try_divide((cur - prev) * F.lit(100.0), F.abs(prev))


def kpi_ratios(spend, all_conv, all_rev, new_conv, new_rev) -> dict[str, Column]:
    """The KPI ratios of one row of summed spend, conversions and revenue.

    ``percent_new_customers_acquired`` keeps the historical definition, which
    is really the returning-customer share as a fraction:
    (all - new) / all.  ``new_customer_share`` is new / all.
    """
    spend, all_conv, all_rev, new_conv, new_rev = map(_col, (spend, all_conv, all_rev, new_conv, new_rev))
    return {
        "percent_new_customers_acquired": ratio(all_conv - new_conv, all_conv),
        "new_customer_share": ratio(new_conv, all_conv),
        "all_aov": ratio(all_rev, all_conv),
        "new_aov": ratio(new_rev, new_conv),
        "ncac": ratio(spend, new_conv),
        "cac": ratio(spend, all_conv),
    }


def rounded_whole(value) -> Column:
    """Round half to even to a whole number (2.5 gives 2), as a bigint."""
    return F.bround(_col(value), 0).cast("bigint")


def channel_metrics(spend, all_customers, new_customers, aov_all, aov_new) -> dict[str, Column]:
    """Derived channel metrics from the base columns, each rounded half-to-even."""
    spend, total, new, aov_all, aov_new = map(_col, (spend, all_customers, new_customers, aov_all, aov_new))
    return {
        "percent_new": rounded_whole(F.try_divide(new.cast("decimal(38,18)") * 100, total)),
        "revenue_all": rounded_whole(total * aov_all),
        "revenue_new": rounded_whole(new * aov_new),
        "ncac": rounded_whole(F.try_divide(spend, new.cast("decimal(20,0)"))),
        "cac": rounded_whole(F.try_divide(spend, total.cast("decimal(20,0)"))),
    }
