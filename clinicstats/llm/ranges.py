"""Running totals and joins that no single large group can hold up."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.sources.tables import cut_lineage

# A group with more than one row in this many is joined apart from the others.
LARGE_GROUPS = 1_000


def in_ranges(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows``, stored, with the number of the ``range`` of (group, order) that each lies in.

    Ranges are of similar size, so a large group is spread over several.
    """
    ranged = rows.repartitionByRange(*group, *order).withColumn("range", F.spark_partition_id())
    return cut_lineage(ranged, "ranges")


def running(ranged: DataFrame, group: list[str], order: list[str], value: Column, total: Callable, name: str) -> DataFrame:
    """Rows of ``in_ranges`` with the running ``total`` of ``value`` up to and with each row of its group.

    ``total`` is an aggregate such as ``F.sum`` or ``F.bit_xor`` that can be taken of totals.
    """
    rows = ranged.withColumn("_value", value)
    inside = Window.partitionBy(*group, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*group, "range").agg(total("_value").alias("_value"))
    # A border between two ranges cuts one group at most: there are fewer of these rows than ranges.
    carried = sizes.select(*group, "range", total("_value").over(earlier).alias("_before")).where("_before IS NOT NULL")
    rows = rows.withColumn("_own", total("_value").over(inside)).join(F.broadcast(carried), [*group, "range"], "left")
    both = F.when(F.col("_before").isNull(), F.col("_own")).otherwise(
        F.col("_own").bitwiseXOR(F.col("_before")) if total is F.bit_xor else F.col("_own") + F.col("_before")
    )
    return rows.withColumn(name, both).drop("_value", "_own", "_before")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with one row for each ``key``, of which ``size`` rows have that key.

    The few groups that hold more than a thousandth of all sizes go to every task; the
    rest is joined by key, so no task gets more than a thousandth for one key.  Both sides
    are read twice and should be stored.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    large = F.col(size) * LARGE_GROUPS > total
    # At most LARGE_GROUPS rows.
    few = F.broadcast(groups.where(large))
    rest = rows.join(F.broadcast(groups.where(large).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(groups.where(~large).hint("merge"), key))
