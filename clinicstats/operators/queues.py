"""Waiting times at doctors' desks, estimated from registration times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.functions import duckdb_sql as D
from clinicstats.functions.timetext import wall_micros

MINUTE = 60_000_000  # microseconds


def doctor_queue_waits(clean: DataFrame, minutes: int = 5) -> DataFrame:
    """Mean and longest wait, in minutes, and closing time of every doctor's queue of a day.

    Each department, doctor and date has a queue of its own, served in order of
    registration with ``minutes`` for everyone.  Rows without time, department or doctor are
    left out.

    After n patients the doctor is free at the latest of (arrival of one of them + the time
    for it and all behind it), so a running maximum replaces serving one by one.  Patients
    who registered in the same moment are one row, which bounds a queue by the seconds of a
    day.
    """
    service = minutes * MINUTE
    queue = ["department", "doctor", "date"]
    rows = clean.where("registration_time IS NOT NULL AND department IS NOT NULL AND doctor IS NOT NULL")
    arrivals = rows.groupBy("department", "doctor", "registration_time").agg(F.count(F.lit(1)).alias("n"))
    arrivals = arrivals.withColumn("date", F.to_date("registration_time")).withColumn("at", wall_micros("registration_time").cast("bigint"))
    so_far = Window.partitionBy(*queue).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = arrivals.withColumn("behind", F.sum("n").over(so_far))
    idle_free = F.max(F.col("at") - service * (F.col("behind") - F.col("n"))).over(so_far)
    served = counted.withColumn("end", idle_free + service * F.col("behind")).withColumn("last_wait", F.col("end") - service - F.col("at"))
    waits = served.groupBy(*queue).agg(
        F.sum("n").alias("registrations"),
        F.sum(F.col("n") * F.col("last_wait") - F.expr(f"{service} * (n * (n - 1) div 2)")).alias("total"),
        F.max("last_wait").alias("longest"),
        F.max("end").alias("end"),
    )
    return waits.select(
        *queue,
        "registrations",
        (F.col("total") / F.col("registrations") / MINUTE).alias("mean_wait"),
        (F.col("longest") / MINUTE).alias("max_wait"),
        F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast(end as decimal(20,0)) / 1000000)").alias("finished_at"),
    )


DOCTOR_QUEUE_WAITS_SQL = f"""
WITH {D.CLEAN_CTES}, q AS (
  SELECT department, doctor, CAST(registration_time AS DATE) AS date, epoch_us(registration_time) AS t,
         5 * {MINUTE} * row_number() OVER (PARTITION BY department, doctor, CAST(registration_time AS DATE) ORDER BY registration_time) AS used
  FROM clean WHERE registration_time IS NOT NULL AND department IS NOT NULL AND doctor IS NOT NULL),
s AS (
  SELECT *, used + max(t - used + 5 * {MINUTE}) OVER (PARTITION BY department, doctor, date ORDER BY used) AS done FROM q)
SELECT department, doctor, date, count(*) AS registrations,
       CAST(sum(done - 5 * {MINUTE} - t) AS DOUBLE) / count(*) / {MINUTE} AS mean_wait,
       CAST(max(done - 5 * {MINUTE} - t) AS DOUBLE) / {MINUTE} AS max_wait,
       make_timestamp(CAST(max(done) AS BIGINT)) AS finished_at
FROM s GROUP BY ALL
"""
