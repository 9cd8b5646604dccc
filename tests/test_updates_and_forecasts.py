"""Small made-up registrations that check late arrival order, merges, forecasts and uploads."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinicstats.operators import models, timeseries
from clinicstats.operators.history import current_registrations
from clinicstats.operators.upload_audit import upload_quality_report


def _row(record: int, loaded: dt.datetime, fee: str = "10.00"):
    return (record, "P0000000001", "王芳", "女", 30, "内科", "李伟", Decimal(fee), "True", "2025-03-01 09:00:00", loaded)


def _fees(table):
    return sorted((r.record_id, str(r.registration_fee)) for r in table.collect())


def test_a_department_that_has_just_opened_is_forecast_in_proportion(spark):
    days = [dt.datetime(2025, 11, 3, 9)] + [dt.datetime(2025, 12, d, 9) for d in range(4, 32) for _ in range(10)]
    clean = spark.createDataFrame([("新科", day) for day in days], "department string, registration_time timestamp_ntz")
    per_day = models.forecast_hourly_load(clean).groupBy("date").agg(F.sum("forecast").alias("n")).collect()
    assert len(per_day) == 7 and all(9 <= r.n <= 11 for r in per_day)


def test_fit_of_large_counts_that_hardly_vary(spark):
    days = spark.range(100).withColumn("n", F.when(F.col("id") == 99, 100_001).otherwise(100_000))
    rows = days.select("id", F.explode(F.sequence(F.lit(1), "n"))).select(
        F.lit("内科").alias("department"), F.timestamp_seconds(1_740_000_000 + F.col("id") * 86_400).cast("timestamp_ntz").alias("registration_time")
    )
    r2 = timeseries.daily_volume_trend_fit(rows).first()["r2"]
    x = range(100)
    assert abs(r2 - 12 * (99 - sum(x) / 100) ** 2 / (100 * 99 * 101) * 100 / 99) < 1e-6
    assert timeseries.daily_volume_trend_fit(rows.where("id < 99")).first()["r2"] is None


def test_growth_over_the_year_continues_in_the_forecast(spark):
    days = spark.range(365).select((10 + F.col("id") * 110 / 364).cast("int").alias("n"), F.date_add(F.lit(dt.date(2025, 1, 1)), F.col("id").cast("int")).alias("day"))
    clean = days.select(F.lit("内科").alias("department"), F.explode(F.sequence(F.lit(1), "n")).alias("i"), "day").select(
        "department", F.timestamp_seconds(F.unix_date("day") * 86400 + 9 * 3600).cast("timestamp_ntz").alias("registration_time")
    )
    january = models.forecast_daily_volume(clean, 28).agg(F.min("forecast"), F.max("forecast")).first()
    assert 100 < january[0] <= january[1] < 150
    hourly = models.forecast_hourly_load(clean, 8, 7)
    assert hourly.count() == 7 * 24 == hourly.select("date", "hour").distinct().count()
    assert hourly.where("forecast > 0").select("hour").distinct().count() == 1


def test_a_line_repeated_in_its_own_file_is_not_uploaded_again(spark):
    header = "record_id,patient_id,patient_name,gender,age,department,doctor,registration_fee,is_first_visit,registration_time"
    line = "1,P0000000001,王芳,女,30,内科,李伟,10.00,True,2025-03-01 09:00:00"
    first, second = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)
    rows = [(1, "a.csv", 1, header, first), (1, "a.csv", 2, line, first), (1, "a.csv", 3, line, first), (2, "b.csv", 1, header, second), (2, "b.csv", 2, line, second)]
    uploads = spark.createDataFrame(rows, "upload_id long, file_name string, line_no int, line string, received_at timestamp_ntz")
    assert {r.upload_id: r.reuploaded_lines for r in upload_quality_report(uploads).collect()} == {1: 0, 2: 1}
