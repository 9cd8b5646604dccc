"""A repeatable synthetic registrations table for load tests.

Rows are generated by ``spark.range`` in parallel; every random draw is a
64-bit hash of (seed, draw name, record_id), so the same parameters give
the same rows whatever the partitioning, and no driver-side loop or shared
random state is involved.  Departments, doctors and fee ranges come from the
department catalog and doctor roster tables, joined by index (both are small
dimension tables; Spark picks the join strategy from their size).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Relative weights of the registration hour, hours 0 to 23, times 100.
HOUR_WEIGHTS = (10, 5, 2, 2, 2, 5, 50, 200, 1200, 1500, 1000, 500, 100, 100, 800, 1000, 700, 300, 100, 50, 20, 10, 10, 10)
# Invented name parts for synthetic patients: common family names and given names.
FAMILY_NAMES = ("王", "李", "张", "刘", "陈", "杨", "赵", "黄", "周", "吴", "徐", "孙", "胡", "朱", "高", "林")
GIVEN_NAMES = ("安", "宁", "晨", "悦", "浩然", "子涵", "思远", "雨桐", "俊杰", "欣怡", "明", "华", "一鸣", "佳琪", "文博", "诗雨")


def _draw(seed: int, name: str, n: Column | int) -> Column:
    """Uniform integer in [0, n) from a hash of (seed, name, record_id)."""
    h = F.xxhash64(F.lit(seed), F.lit(name), F.col("record_id"))
    modulus = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(h, modulus.cast("bigint"))


def synthesize_registrations(
    spark: SparkSession,
    departments: DataFrame,
    doctors: DataFrame,
    n: int = 100_000,
    seed: int = 0,
    first_date: dt.date = dt.date(2025, 1, 1),
    last_date: dt.date = dt.date(2025, 12, 31),
) -> DataFrame:
    """``n`` registration records with the ten record columns."""
    dept_dim = departments.select(
        "department",
        (F.col("fee_min") * 100).cast("bigint").alias("_lo"),
        (F.col("fee_max") * 100).cast("bigint").alias("_hi"),
        (F.row_number().over(Window.orderBy("department")) - 1).alias("_dept_idx"),
    )
    n_departments = departments.count()
    doc_dim = doctors.select(
        F.col("department").alias("_doc_dept"),
        "doctor",
        (F.row_number().over(Window.partitionBy("department").orderBy("doctor_id")) - 1).alias("_doc_idx"),
    )
    doc_counts = doctors.groupBy(F.col("department").alias("_cnt_dept")).agg(F.count(F.lit(1)).alias("_doctors"))

    days = (last_date - first_date).days + 1
    cumulative = []
    total = 0
    for w in HOUR_WEIGHTS:
        total += w
        cumulative.append(total)
    cum = F.array(*[F.lit(c) for c in cumulative[:-1]])

    base = spark.range(1, n + 1).select(F.col("id").alias("record_id"))
    base = base.withColumn("_dept_idx", _draw(seed, "department", n_departments))
    rows = base.join(dept_dim, "_dept_idx").join(doc_counts, F.col("department") == F.col("_cnt_dept"), "left")
    rows = rows.withColumn("_doc_idx", F.when(F.col("_doctors") > 0, _draw(seed, "doctor", F.col("_doctors"))))
    rows = rows.join(
        doc_dim.withColumnRenamed("_doc_idx", "_doc_idx_r"),
        (F.col("department") == F.col("_doc_dept")) & (F.col("_doc_idx") == F.col("_doc_idx_r")),
        "left",
    )
    r_hour = _draw(seed, "hour", total)
    hour = F.size(F.filter(cum, lambda c: c <= r_hour))
    day = F.date_add(F.lit(first_date), _draw(seed, "day", days).cast("int"))
    ts = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), hour, _draw(seed, "minute", 60), _draw(seed, "second", 60)
    )
    fee_cents = F.col("_lo") + _draw(seed, "fee", F.col("_hi") - F.col("_lo") + 1)
    family = F.array(*[F.lit(x) for x in FAMILY_NAMES])
    given = F.array(*[F.lit(x) for x in GIVEN_NAMES])
    return rows.select(
        "record_id",
        F.concat(F.lit("P"), (F.lit(100000) + _draw(seed, "patient", 900000)).cast("string")).alias("patient_id"),
        F.concat(
            F.element_at(family, (_draw(seed, "family", len(FAMILY_NAMES)) + 1).cast("int")),
            F.element_at(given, (_draw(seed, "given", len(GIVEN_NAMES)) + 1).cast("int")),
        ).alias("patient_name"),
        F.when(_draw(seed, "gender", 2) == 0, "男").otherwise("女").alias("gender"),
        _draw(seed, "age", 91).cast("int").alias("age"),
        "department",
        "doctor",
        (fee_cents / 100).cast("decimal(12,2)").alias("registration_fee"),
        F.when(_draw(seed, "first_visit", 2) == 0, "True").otherwise("False").alias("is_first_visit"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("registration_time"),
    )
