"""Exact nearest-rank percentiles for groups of any size.

Sorting a whole group in one task fails the moment one group holds a large
share of the data.  Selection is done in two passes instead:

1. Count values per (group, bucket) -- a partial-then-final aggregation, so
   a huge group costs no more shuffle than a small one -- and find, from
   cumulative counts per group, the bucket that holds rank ceil(p * n) and
   the rank inside that bucket.
2. Rank only the rows of those target buckets and take the value at the
   rank found.

The cumulative histogram (one row per group and bucket) is stored in
shared storage,
as every later step reads it.

Both passes are exact; only the rows of one bucket per group and
percentile are ever ordered together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.sources.tables import cut_lineage


def nearest_rank_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: dict[str, float],
    bucket_width: int,
    counts: dict[str, Column] | None = None,
) -> DataFrame:
    """Per group of ``keys``: n and, for each name -> p, the smallest value v with at least p of values <= v.

    ``value`` is an integral column (NULLs are ignored); ``bucket_width`` is
    the width of the first-pass buckets in its units.  ``counts`` maps
    output names to conditions over ``_v`` (the value) counted per group in
    the first pass.  The input is read twice; pass a checkpointed or cheap
    DataFrame.
    """
    keys = list(keys)
    counts = counts or {}
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    vals = vals.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))
    hist = vals.groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_c"), *[F.count_if(cond).alias(name) for name, cond in counts.items()]
    )
    group = Window.partitionBy(*keys)
    running = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(
        *keys,
        "_b",
        "_c",
        *counts,
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(group).alias("_n"),
    )
    cum = cut_lineage(cum, "histogram")
    targets = []
    for name, p in percentiles.items():
        k = F.ceil(F.col("_n") * F.lit(p)).cast("bigint")
        hit = cum.where((F.col("_cum") >= k) & (F.col("_cum") - F.col("_c") < k))
        targets.append(
            hit.select(*keys, "_b", "_n", (k - (F.col("_cum") - F.col("_c"))).alias("_rank"), F.lit(name).alias("_p"))
        )
    wanted = targets[0]
    for t in targets[1:]:
        wanted = wanted.unionByName(t)
    buckets = wanted.select(*keys, "_b").distinct()
    in_target = _semi_null_safe(vals, buckets, keys)
    ranked = in_target.select(
        *keys, "_b", "_v", F.row_number().over(Window.partitionBy(*keys, "_b").orderBy("_v")).alias("_rank")
    )
    picked = _join_null_safe(wanted, ranked, [*keys, "_b", "_rank"]).groupBy(*keys).pivot(
        "_p", list(percentiles)
    ).agg(F.first("_v"))
    sizes = cum.groupBy(*keys).agg(
        F.sum("_c").alias("n"), *[F.sum(name).cast("bigint").alias(name) for name in counts]
    )
    return _join_null_safe(sizes, picked, keys)


def _semi_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right
    for k in right.columns:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in [*keys, "_b"]:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_semi")


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])
