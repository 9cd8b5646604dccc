"""Exact money means and percentages, rounded half up to two places.

Doubles round 14.375 down to 14.37, so these expressions divide in decimal
arithmetic (at least 18 fractional digits survive Spark's precision
adjustment, far more than a sum of cents over a count of rows can need) and
round half up once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dec(c: Column) -> Column:
    return c.cast("decimal(20,0)")


def mean_2dp(total: Column, n: Column, out_type: str = "decimal(12,2)") -> Column:
    """total / n rounded half up to two places; NULL when n is 0 or NULL."""
    return F.round(F.try_divide(total, _dec(n)), 2).cast(out_type)


def pct_2dp(part: Column, whole: Column, out_type: str = "decimal(5,2)") -> Column:
    """100 * part / whole rounded half up to two places; NULL when whole is 0."""
    return F.round(F.try_divide(_dec(part) * 100, _dec(whole)), 2).cast(out_type)


def ratio_2dp(part: Column, whole: Column, out_type: str = "decimal(5,2)") -> Column:
    """100 * part / whole for decimal money amounts, rounded half up."""
    return F.round(F.try_divide(part * 100, whole), 2).cast(out_type)
