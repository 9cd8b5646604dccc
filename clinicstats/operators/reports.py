"""The eight registration reports and their ordering.

Every report is one partial-then-final hash aggregation over the columns it
needs, so each task ships about one row per group to the shuffle whatever
the skew of the grouping key (one department may hold a third of the rows).
Grouping keys are compared exactly: ``'内科'`` and ``'内科 '`` are two groups,
and NULL is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.functions import age_group, mean_2dp, pct_2dp, registration_hour, registration_month
from clinicstats.functions import duckdb_sql as D
from clinicstats.functions.bands import BAND_LABELS


def order_report(df: DataFrame, keys: Sequence[str], measure: str | None = None) -> DataFrame:
    """Sort by ``measure`` descending (if given), then by the keys ascending, NULLs first."""
    cols: list[Column] = [F.col(measure).desc()] if measure else []
    cols += [F.col(k).asc_nulls_first() for k in keys]
    return df.orderBy(*cols)


def by_department(df: DataFrame) -> DataFrame:
    """Volume, mean fee and revenue per department text, busiest first."""
    agg = df.groupBy("department").agg(
        F.count(F.lit(1)).alias("registration_count"),
        F.sum("registration_fee").alias("total_revenue"),
        F.count("registration_fee").alias("_fees"),
    )
    out = agg.select(
        "department",
        "registration_count",
        mean_2dp(F.col("total_revenue"), F.col("_fees")).alias("avg_fee"),
        F.col("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
    )
    return order_report(out, ["department"], "registration_count")


def by_hour(df: DataFrame) -> DataFrame:
    """Volume per hour of day of the time text (NULL for invalid text), by hour."""
    out = df.groupBy(registration_hour("registration_time").alias("hour")).agg(F.count(F.lit(1)).alias("count"))
    return order_report(out, ["hour"])


def by_month(df: DataFrame) -> DataFrame:
    """Volume per ``yyyy-MM`` month of the time text (NULL for invalid text), oldest first."""
    out = df.groupBy(registration_month("registration_time").alias("month")).agg(F.count(F.lit(1)).alias("count"))
    return order_report(out, ["month"])


def doctor_workload(df: DataFrame) -> DataFrame:
    """Rows and revenue per (department, doctor) pair, busiest first."""
    out = df.groupBy("department", "doctor").agg(
        F.count(F.lit(1)).alias("patient_count"),
        F.sum("registration_fee").cast("decimal(22,2)").alias("total_revenue"),
    )
    return order_report(out, ["department", "doctor"], "patient_count")


def by_gender(df: DataFrame) -> DataFrame:
    """Volume per gender text as recorded."""
    out = df.groupBy("gender").agg(F.count(F.lit(1)).alias("count"))
    return order_report(out, ["gender"])


def by_age_group(df: DataFrame, null_label: str | None = None) -> DataFrame:
    """Volume per age band; bands sort in age order."""
    out = df.groupBy(age_group("age", null_label).alias("age_group")).agg(F.count(F.lit(1)).alias("count"))
    return order_report(out, ["age_group"])


def first_visit_ratio(df: DataFrame) -> DataFrame:
    """Rows per first-visit flag text and their percentage of all rows.

    The total comes from a window over the grouped rows (one per distinct
    flag text), so the input is scanned once.
    """
    counts = df.groupBy("is_first_visit").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    out = counts.select("is_first_visit", "count", pct_2dp(F.col("count"), total).alias("ratio"))
    return order_report(out, ["is_first_visit"])


def revenue_summary(df: DataFrame) -> DataFrame:
    """One row: total revenue, mean, highest and lowest fee (NULLs when no fee)."""
    agg = df.agg(
        F.sum("registration_fee").alias("total_revenue"),
        F.count("registration_fee").alias("_fees"),
        F.max("registration_fee").alias("max_fee"),
        F.min("registration_fee").alias("min_fee"),
    )
    return agg.select(
        F.col("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
        mean_2dp(F.col("total_revenue"), F.col("_fees")).alias("avg_fee"),
        F.col("max_fee").cast("decimal(12,2)").alias("max_fee"),
        F.col("min_fee").cast("decimal(12,2)").alias("min_fee"),
    )


def top_doctors(df: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of doctor_workload, with their rank.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its k best
    pairs, so only k rows per task reach the final sort.
    """
    head = doctor_workload(df).limit(k)
    w = Window.orderBy(
        F.col("patient_count").desc(), F.col("department").asc_nulls_first(), F.col("doctor").asc_nulls_first()
    )
    out = head.select(F.row_number().over(w).cast("int").alias("rank"), *head.columns)
    return out.orderBy("rank")


def by_hour_all_hours(df: DataFrame) -> DataFrame:
    """by_hour with every hour 0-23 present (0 when empty), plus the NULL hour if any.

    The 24 fill rows are unioned into the input as zero weights before the
    single aggregation, so the input is scanned and shuffled once.
    """
    spark = df.sparkSession
    rows = df.select(registration_hour("registration_time").alias("hour"), F.lit(1).cast("bigint").alias("n"))
    fill = spark.range(24).select(F.col("id").cast("int").alias("hour"), F.lit(0).cast("bigint").alias("n"))
    out = rows.unionByName(fill).groupBy("hour").agg(F.sum("n").alias("count"))
    return order_report(out, ["hour"])


def by_month_all_months(df: DataFrame) -> DataFrame:
    """by_month with every month between the first and the last present (0 when empty).

    One aggregation gives the count per month (calendar-sized); its rows are
    folded into one map from which the full month range is generated.
    """
    counts = df.groupBy(registration_month("registration_time").alias("month")).agg(
        F.count(F.lit(1)).alias("count")
    )
    first_day = F.to_date(F.concat("month", F.lit("-01")))
    folded = counts.agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("month").isNotNull(), F.struct("month", "count")))
        ).alias("by_month"),
        F.min(first_day).alias("lo"),
        F.max(first_day).alias("hi"),
        F.max(F.when(F.col("month").isNull(), F.col("count"))).alias("null_count"),
    )
    month_rows = F.transform(
        F.coalesce(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")), F.array().cast("array<date>")),
        lambda d: F.struct(
            F.date_format(d, "yyyy-MM").alias("month"),
            F.coalesce(F.col("by_month")[F.date_format(d, "yyyy-MM")], F.lit(0).cast("bigint")).alias("count"),
        ),
    )
    null_row = F.when(
        F.col("null_count").isNotNull(),
        F.array(F.struct(F.lit(None).cast("string").alias("month"), F.col("null_count").alias("count"))),
    ).otherwise(F.array().cast("array<struct<month:string,count:bigint>>"))
    out = folded.select(F.inline(F.concat(month_rows, null_row)))
    return order_report(out, ["month"])


AGE_GROUP_LABELS = BAND_LABELS

BY_DEPARTMENT_SQL = f"""
SELECT department, count(*) AS registration_count,
       {D.mean_money('sum(registration_fee)', 'count(registration_fee)')} AS avg_fee,
       CAST(sum(registration_fee) AS DECIMAL(22,2)) AS total_revenue
FROM registrations GROUP BY department
ORDER BY registration_count DESC, department ASC NULLS FIRST
"""

BY_HOUR_SQL = f"""
SELECT {D.hour('registration_time')} AS hour, count(*) AS count
FROM registrations GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

BY_MONTH_SQL = f"""
SELECT {D.month('registration_time')} AS month, count(*) AS count
FROM registrations GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

DOCTOR_WORKLOAD_SQL = """
SELECT department, doctor, count(*) AS patient_count,
       CAST(sum(registration_fee) AS DECIMAL(22,2)) AS total_revenue
FROM registrations GROUP BY department, doctor
ORDER BY patient_count DESC, department NULLS FIRST, doctor NULLS FIRST
"""

BY_GENDER_SQL = "SELECT gender, count(*) AS count FROM registrations GROUP BY gender ORDER BY gender NULLS FIRST"

BY_AGE_GROUP_SQL = f"""
SELECT {D.age_group('age')} AS age_group, count(*) AS count
FROM registrations GROUP BY 1 ORDER BY 1
"""

FIRST_VISIT_RATIO_SQL = f"""
SELECT is_first_visit, count, {D.pct('count', 'sum(count) OVER ()')} AS ratio
FROM (SELECT is_first_visit, count(*) AS count FROM registrations GROUP BY is_first_visit)
ORDER BY is_first_visit NULLS FIRST
"""

REVENUE_SUMMARY_SQL = f"""
SELECT CAST(sum(registration_fee) AS DECIMAL(22,2)) AS total_revenue,
       {D.mean_money('sum(registration_fee)', 'count(registration_fee)')} AS avg_fee,
       CAST(max(registration_fee) AS DECIMAL(12,2)) AS max_fee,
       CAST(min(registration_fee) AS DECIMAL(12,2)) AS min_fee
FROM registrations
"""

TOP_DOCTORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY patient_count DESC, department NULLS FIRST, doctor NULLS FIRST)
            AS INTEGER) AS rank, *
FROM ({DOCTOR_WORKLOAD_SQL}) ORDER BY rank LIMIT 10
"""

BY_HOUR_ALL_HOURS_SQL = f"""
WITH c AS ({BY_HOUR_SQL.replace('ORDER BY 1 NULLS FIRST', '')})
SELECT h.hour, coalesce(c.count, 0) AS count
FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h LEFT JOIN c ON c.hour = h.hour
UNION ALL SELECT hour, count FROM c WHERE hour IS NULL
ORDER BY hour NULLS FIRST
"""

BY_MONTH_ALL_MONTHS_SQL = f"""
WITH c AS ({BY_MONTH_SQL.replace('ORDER BY 1 NULLS FIRST', '')}),
b AS (SELECT min(strptime(month || '-01', '%Y-%m-%d')) lo, max(strptime(month || '-01', '%Y-%m-%d')) hi
      FROM c WHERE month IS NOT NULL),
m AS (SELECT strftime(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)), '%Y-%m') AS month
      FROM b WHERE lo IS NOT NULL)
SELECT m.month, coalesce(c.count, 0) AS count FROM m LEFT JOIN c ON c.month = m.month
UNION ALL SELECT month, count FROM c WHERE month IS NULL
ORDER BY month NULLS FIRST
"""
