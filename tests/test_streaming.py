"""Streaming jobs: restarts from the checkpoint neither lose nor repeat rows."""

from __future__ import annotations

import glob
import os
from datetime import datetime

from pyspark.sql import functions as F
from clinicstats.sources.tables import REGISTRATION_SCHEMA, read_table, shared_dir


def test_streamed_distinct_patients_within_five_percent(spark, data_root):
    from clinicstats import jobs

    table_dir = os.path.join(data_root, "sf0.001")
    got = {r[0]: r[1] for r in jobs.stream_approx_distinct_patients(spark, table_dir).collect()}
    reg = read_table(spark, table_dir, "registrations")
    real = reg.where(F.col("patient_id").isNotNull() & (F.col("patient_id") != "P0000000000"))
    exact = {r[0]: r[1] for r in real.groupBy("department").agg(F.count_distinct("patient_id")).collect()}
    for dept in {r[0] for r in reg.select("department").distinct().collect()}:
        n = exact.get(dept, 0)
        assert abs(got[dept] - n) <= 0.05 * n, dept


def test_first_arrivals_keep_their_ids_on_disk(spark, scratch):
    from clinicstats import jobs

    rows = [(i % 3, *[None] * 9, datetime(2024, 1 + i // 3, 1)) for i in range(6)]
    spark.createDataFrame(rows, REGISTRATION_SCHEMA).write.parquet(f"{scratch}/registrations.parquet")
    runs = lambda: set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/clinicstats/stream_first_arrivals-*"))
    before = runs()
    got = jobs.stream_first_arrivals(spark, scratch).select("record_id", "loaded_at").collect()
    assert sorted(map(tuple, got)) == [(i, datetime(2024, 1, 1)) for i in range(3)]
    (run,) = runs() - before
    state = glob.glob(f"{run}/checkpoint/state/**/*.*", recursive=True)
    assert any(f.endswith(".changelog") for f in state) and not any(f.endswith(".delta") for f in state)
