"""First-look profiling: row count, numeric profile, NULL counts, preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, malformed ones included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def numeric_profile(df: DataFrame, cols: Sequence[str] = ("age", "registration_fee")) -> DataFrame:
    """count, mean, sample stddev, min and max per numeric column, one row per column.

    All statistics of all columns come out of a single aggregation (one scan,
    partial aggregation per task); the row-per-column shape is made by
    unpivoting that single row.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in cols
        ]
    )
    return wide.select(F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """One row, one bigint per input column: how many rows hold NULL there."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).cast("bigint").alias(c) for c in df.columns])


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = ("record_id", "loaded_at")) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n, planned as TakeOrderedAndProject)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM registrations"

NUMERIC_PROFILE_SQL = """
SELECT 'age' AS column_name, count(age) AS count, avg(age::DOUBLE) AS mean,
       stddev_samp(age::DOUBLE) AS stddev, min(age)::DOUBLE AS min, max(age)::DOUBLE AS max
FROM registrations
UNION ALL
SELECT 'registration_fee', count(registration_fee), avg(registration_fee::DOUBLE),
       stddev_samp(registration_fee::DOUBLE), min(registration_fee)::DOUBLE, max(registration_fee)::DOUBLE
FROM registrations
"""

NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS {c}"
    for c in (
        "record_id",
        "patient_id",
        "patient_name",
        "gender",
        "age",
        "department",
        "doctor",
        "registration_fee",
        "is_first_visit",
        "registration_time",
        "loaded_at",
    )
) + " FROM registrations"

PREVIEW_REGISTRATIONS_SQL = "SELECT * FROM registrations ORDER BY record_id, loaded_at LIMIT 5"
