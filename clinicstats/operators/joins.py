"""Joins that treat NULL keys as equal values.

Reports group NULL department or doctor as a value of its own, so joining
a group's statistics back must match NULL to NULL.  Spark plans the
null-safe equality as an ordinary hash or sort-merge equi-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the key columns appear once, from ``left``."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_right_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_right_{k}" for k in keys])
