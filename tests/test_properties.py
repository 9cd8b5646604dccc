"""Property tests for jobs whose result is not a single SQL statement.

Approximate jobs are checked against their exact counterparts, writing jobs
by reading back what they wrote, and the iterative or random ones against a
brute-force computation or a re-run with different partitioning.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinicstats.functions import registration_date
from clinicstats.operators import cleaning, departments, history, models, patients, reports, return_visits
from clinicstats.plans import exports, report_suite
from clinicstats.sources import csv_io, synth
from clinicstats.sources.tables import read_table, shared_dir


def _clean(spark, table_dir):
    return cleaning.clean_registrations(history.current_registrations(read_table(spark, table_dir, "registrations")))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approx_distinct_patients_within_five_percent(spark, data_root, scale):
    clean = _clean(spark, os.path.join(data_root, scale))
    approx = {r["department"]: r for r in departments.approx_distinct_patients_by_department(clean).collect()}
    exact = {r["department"]: r for r in departments.distinct_patients_by_department(clean).collect()}
    assert approx.keys() == exact.keys()
    for dept, row in exact.items():
        est = approx[dept]["approx_patients"]
        assert approx[dept]["registrations"] == row["registrations"]
        if row["patients"] == 0:
            assert est == 0
        else:
            assert abs(est - row["patients"]) <= 0.05 * row["patients"], dept


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approx_fee_quantiles_rank_error(spark, data_root, scale):
    clean = _clean(spark, os.path.join(data_root, scale))
    fees = {}
    for r in clean.where(F.col("registration_fee").isNotNull()).select("department", "registration_fee").collect():
        fees.setdefault(r[0], []).append(r[1])
    for row in departments.approx_fee_quantiles_by_department(clean).collect():
        values = sorted(fees[row["department"]])
        n = len(values)
        assert row["fees"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            v = row[col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, f"{col} {v} does not occur"
            # Ranks are whole numbers, so below 100 fees a tolerance of 0.01 * n
            # is tighter than one position; one position is the best possible there.
            tolerance = max(0.01 * n, 1.0)
            assert any(abs(p - q * n) <= tolerance + 1e-9 for p in positions), (row["department"], col)


def test_sample_is_repeatable_and_within_bounds(spark, data_root):
    clean = _clean(spark, os.path.join(data_root, "sf0.01"))
    f = 0.05
    a = departments.sample_by_department(clean, f, 11)
    b = departments.sample_by_department(clean.repartition(3), f, 11)
    ids_a = sorted(r[0] for r in a.select("record_id").collect())
    ids_b = sorted(r[0] for r in b.select("record_id").collect())
    assert ids_a == ids_b
    assert len(ids_a) == len(set(ids_a))
    per_dept = {r[0]: r[1] for r in clean.groupBy("department").count().collect()}
    got = {r[0]: r[1] for r in a.groupBy("department").count().collect()}
    for dept, n in per_dept.items():
        bound = 3 * math.sqrt(f * (1 - f) * n) + 1
        assert abs(got.get(dept, 0) - f * n) <= bound, dept
    assert a.exceptAll(clean).count() == 0


def test_synthesized_rows_are_repeatable_and_consistent(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.01")
    depts = read_table(spark, table_dir, "departments")
    docs = read_table(spark, table_dir, "doctors")
    n = 100_000
    rows = synth.synthesize_registrations(spark, depts, docs, n, 3)
    again = synth.synthesize_registrations(spark, depts, docs, n, 3).repartition(5)
    assert rows.exceptAll(again).count() == 0 and again.exceptAll(rows).count() == 0
    assert rows.select("record_id").distinct().count() == n
    roster = docs.select("department", "doctor")
    assert rows.join(roster, ["department", "doctor"], "left_anti").count() == 0
    ranges = depts.select("department", "fee_min", "fee_max")
    out = rows.join(ranges, "department").where(
        (F.col("registration_fee") < F.col("fee_min")) | (F.col("registration_fee") > F.col("fee_max"))
    )
    assert out.count() == 0
    n_depts = depts.count()
    for r in rows.groupBy("department").count().collect():
        assert abs(r[1] / n - 1 / n_depts) <= 0.01
    hours = {r[0]: r[1] for r in rows.groupBy(F.substring("registration_time", 12, 2).cast("int")).count().collect()}
    total = sum(synth.HOUR_WEIGHTS)
    for h, w in enumerate(synth.HOUR_WEIGHTS):
        assert abs(hours.get(h, 0) / n - w / total) <= 0.01, h
    for col, values in (("gender", ("男", "女")), ("is_first_visit", ("True", "False"))):
        counts = {r[0]: r[1] for r in rows.groupBy(col).count().collect()}
        assert set(counts) == set(values)
        assert all(abs(c / n - 0.5) <= 0.01 for c in counts.values())
    ages = rows.agg(F.min("age"), F.max("age")).first()
    assert (ages[0], ages[1]) == (0, 90)


def test_synthesized_csv_round_trip(spark, data_root, scratch):
    table_dir = os.path.join(data_root, "sf0.001")
    rows = synth.synthesize_registrations(
        spark, read_table(spark, table_dir, "departments"), read_table(spark, table_dir, "doctors"), 2_000, 1
    )
    folder = csv_io.write_table(rows, scratch, "input")
    back = csv_io.read_registrations(spark, folder)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in rows.schema]
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_export_csv_bytes_and_replacement(spark, scratch):
    # Made-up report rows: a comma, a quote and a trailing space in names.
    df = spark.createDataFrame(
        [("a,b", 2, Decimal("12.50")), ('say "x"', 1, None), ("内科 ", 1, Decimal("3.00"))],
        "department string, registration_count bigint, total_revenue decimal(22,2)",
    )
    os.makedirs(os.path.join(scratch, "sibling"))
    lines = exports.export_report_csv(df, scratch, "report")
    files = [f for f in os.listdir(os.path.join(scratch, "report")) if f.endswith(".csv")]
    assert len(files) == 1
    data = open(os.path.join(scratch, "report", files[0]), "rb").read()
    assert data.startswith("﻿department,".encode("utf-8"))
    text = data.decode("utf-8")
    assert text.split("\r\n")[1:] == ['"a,b",2,12.50', '"say ""x""",1,', "内科 ,1,3.00", ""]
    assert [r["line"] for r in lines.orderBy("line_no").collect()][1] == '"a,b",2,12.50'
    exports.export_report_csv(df.limit(1), scratch, "report")
    assert os.path.isdir(os.path.join(scratch, "sibling"))
    files = [f for f in os.listdir(os.path.join(scratch, "report")) if f.endswith(".csv")]
    assert len(files) == 1


def test_report_suite_matches_stand_alone_reports(spark, data_root, scratch):
    df = read_table(spark, os.path.join(data_root, "odd"), "registrations")
    os.makedirs(os.path.join(scratch, "keep_me"))
    out = report_suite.run_reports(df, scratch)
    for name, fn in (
        ("by_department", reports.by_department),
        ("by_hour", reports.by_hour),
        ("by_month", reports.by_month),
        ("doctor_workload", reports.doctor_workload),
        ("by_gender", reports.by_gender),
        ("by_age_group", reports.by_age_group),
        ("first_visit_ratio", reports.first_visit_ratio),
        ("revenue_summary", reports.revenue_summary),
    ):
        assert out[name].collect() == fn(df).collect(), name
    saved = {r[0]: r[1] for r in out["saved"].collect()}
    assert saved["top_doctors"] == reports.doctor_workload(df).count()
    assert set(saved) == set(report_suite.SAVED_REPORTS)
    for folder in report_suite.SAVED_REPORTS:
        csvs = [f for f in os.listdir(os.path.join(scratch, folder)) if f.endswith(".csv")]
        assert len(csvs) == 1
        assert open(os.path.join(scratch, folder, csvs[0]), "rb").read(3) == b"\xef\xbb\xbf"
    report_suite.run_reports(df.limit(10), scratch)
    assert os.path.isdir(os.path.join(scratch, "keep_me"))
    again = {r[0]: r[1] for r in csv_io.count_report_rows(spark, scratch, ["revenue_summary"]).collect()}
    assert again == {"revenue_summary": 1}


def test_quarantine_split_is_exact(spark, data_root, scratch):
    from clinicstats.plans.cleaning_jobs import split_quarantine

    d = os.path.join(data_root, "odd")
    reg = read_table(spark, d, "registrations")
    q = split_quarantine(
        reg,
        read_table(spark, d, "departments"),
        read_table(spark, d, "doctors"),
        os.path.join(scratch, "valid"),
        os.path.join(scratch, "quarantine"),
    )
    current = history.current_registrations(reg)
    valid = spark.read.parquet(os.path.join(scratch, "valid"))
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine")).drop("reasons")
    both = valid.unionByName(quarantined)
    assert both.exceptAll(current).count() == 0 and current.exceptAll(both).count() == 0
    assert valid.join(quarantined, "record_id").count() == 0
    assert q.where(F.size("reasons") == 0).count() == 0


def test_current_and_clean_are_idempotent(spark, data_root):
    reg = read_table(spark, os.path.join(data_root, "odd"), "registrations")
    current = history.current_registrations(reg)
    assert history.current_registrations(current).exceptAll(current).count() == 0
    older = current.withColumn("loaded_at", F.col("loaded_at") - F.expr("INTERVAL 1 DAY")).withColumn(
        "age", F.lit(1)
    )
    assert history.current_registrations(current.unionByName(older)).exceptAll(current).count() == 0
    clean = cleaning.clean_registrations(current)
    twice = cleaning.clean_registrations(clean)
    assert twice.exceptAll(clean).count() == 0 and clean.exceptAll(twice).count() == 0
    assert current.count() == reg.select("record_id").distinct().count()


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_sig = {}
    for pid, sig in rows:
        parent.setdefault(pid, pid)
        if sig is not None:
            by_sig.setdefault(sig, []).append(pid)
    for members in by_sig.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), set()).add(p)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


def test_identity_clusters_match_union_find(spark):
    # Made-up patients: a chain A-B-C through two shared signatures, a pair, loners,
    # and rows missing part of the signature.
    t = dt.datetime(2025, 5, 1, 9, 0)
    rows = [
        ("PA", "王一", "男", 40, t),
        ("PB", "王一", "男", 40, t),
        ("PB", "李二", "女", 30, t),
        ("PC", "李二", "女", 30, t),
        ("PD", "张三", "男", 50, t),
        ("PE", "张三", "男", 50, t),
        ("PF", "赵四", "女", None, t),
        ("PG", "赵四", "女", None, t),
        ("PH", "孙五", "男", 20, t),
        ("P0000000000", "王一", "男", 40, t),
    ]
    df = spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(rows)],
        "record_id bigint, patient_id string, patient_name string, gender string, age int, registration_time timestamp_ntz",
    )
    got = {r[0]: (r[1], r[2]) for r in patients.patient_identity_clusters(df).collect()}
    sigs = [(p, (n, g, t.year - a) if a is not None else None) for p, n, g, a, _ in rows if p != "P0000000000"]
    assert got == _union_find_clusters(sigs)


def test_fee_anomalies_flag_absurd_fee(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    clean = _clean(spark, d)
    # A made-up registration with a fee far above its department's range.
    odd_row = clean.limit(1).withColumn("record_id", F.lit(-1).cast("bigint")).withColumn(
        "registration_fee", F.lit(Decimal("9999.00")).cast("decimal(12,2)")
    )
    scored = models.fee_anomaly_scores(clean.unionByName(odd_row), read_table(spark, d, "departments"))
    row = scored.where(F.col("record_id") == -1).first()
    assert row["is_anomaly"] and row["score"] > 10
    share = scored.agg(F.avg(F.col("is_anomaly").cast("double"))).first()[0]
    assert share < 0.2
    assert scored.count() == clean.where(F.col("registration_fee").isNotNull()).count() + 1


def test_segments_cover_every_identified_patient(spark, data_root):
    clean = _clean(spark, os.path.join(data_root, "sf0.01"))
    seg = models.patient_segments(clean, 4, 1)
    summary = patients.patient_visit_summary(clean)
    assert seg.count() == summary.count() == seg.select("patient_id").distinct().count()
    assert seg.select("segment").distinct().count() == 4


def test_daily_forecast_beats_flat_mean_on_held_out_weeks(spark, data_root):
    clean = _clean(spark, os.path.join(data_root, "sf0.1"))
    cut = dt.datetime(2025, 11, 30, 23, 59, 59)
    train = clean.where(F.col("registration_time") <= F.lit(cut))
    test = clean.where(
        (F.col("registration_time") > F.lit(cut)) & (F.col("registration_time") < F.lit(dt.datetime(2025, 12, 28)))
    )
    fc = models.forecast_daily_volume(train, 27)
    actual = test.groupBy("department", F.to_date("registration_time").alias("date")).agg(F.count("*").alias("y"))
    joined = fc.join(actual, ["department", "date"], "left").fillna({"y": 0})
    mean = train.where(F.col("registration_time") > F.lit(dt.datetime(2025, 11, 2))).groupBy("department").agg(
        (F.count("*") / 29.0).alias("flat")
    )
    j = joined.join(mean, "department")
    err = j.agg(
        F.avg(F.abs(F.col("forecast") - F.col("y"))).alias("model"),
        F.avg(F.abs(F.col("flat") - F.col("y"))).alias("flat"),
    ).first()
    assert err["model"] < err["flat"]
    inside = j.agg(F.avg(((F.col("y") >= F.col("lower")) & (F.col("y") <= F.col("upper"))).cast("double"))).first()[0]
    assert inside > 0.7


def test_identity_clusters_long_chain(spark):
    # Made-up chain of 40 patient ids, each sharing one signature with the next,
    # listed in an order that makes plain label propagation slow.
    t = dt.datetime(2025, 5, 1, 9, 0)
    rows = []
    n = 40
    for i in range(n):
        pid = f"P{(i * 17) % n:03d}"
        rows.append((pid, f"名{i}", "男", 30, t))
        rows.append((pid, f"名{i + 1}", "男", 30, t))
    df = spark.createDataFrame(
        [(k + 1, *r) for k, r in enumerate(rows)],
        "record_id bigint, patient_id string, patient_name string, gender string, age int, registration_time timestamp_ntz",
    )
    got = {r[0]: (r[1], r[2]) for r in patients.patient_identity_clusters(df).collect()}
    sigs = [(p, (nm, g, t.year - a)) for p, nm, g, a, _ in rows]
    assert got == _union_find_clusters(sigs)


@pytest.mark.parametrize(
    "job",
    [
        "load_monitor_by_hour",
        "doctor_monthly_workload",
        "care_episodes",
        "revisit_within_30_days",
        "arrival_lag_by_day",
        "by_hour",
        "monthly_department_trend",
    ],
)
def test_results_do_not_depend_on_session_time_zone(spark, data_root, job):
    from clinicstats import jobs

    table_dir = os.path.join(data_root, "odd")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = getattr(jobs, job)(spark, table_dir).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = getattr(jobs, job)(spark, table_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(map(tuple, utc), key=repr) == sorted(map(tuple, ny), key=repr)


def test_time_filters_match_each_text_once(spark):
    texts = spark.range(1).select(F.col("id").cast("string").alias("text"))
    filtered = texts.where(registration_date("text").isNotNull())
    assert filtered._jdf.queryExecution().optimizedPlan().toString().count("regexp") == 1


def _patients(spark, path):
    t = dt.datetime(2025, 5, 1, 9, 0)
    rows = [(1, "PA", "王一", "男", 40, t), (2, "PB", "王一", "男", 40, t), (3, "PC", "李二", "女", 30, t), (4, "PC", None, "女", 30, t)]
    columns = "record_id bigint, patient_id string, patient_name string, gender string, age int, registration_time timestamp_ntz"
    made_up = spark.createDataFrame(rows, columns).select("*", F.lit("内科").alias("department"), F.lit(5).alias("registration_fee"))
    made_up.write.parquet(path)
    return spark.read.parquet(path)


def test_cluster_rounds_see_only_patients_with_links(spark, scratch):
    stages = lambda: set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/clinicstats/stage-labels-*"))
    before = stages()
    got = patients.patient_identity_clusters(_patients(spark, f"{scratch}/clean")).collect()
    assert sorted(map(tuple, got)) == [("PA", "PA", 2), ("PB", "PA", 2), ("PC", "PC", 1)]
    assert {spark.read.parquet(path).count() for path in stages() - before} == {2}


def test_visit_histories_read_their_input_once(spark, scratch):
    visits = return_visits.visits_with_history(_patients(spark, f"{scratch}/clean"))
    assert visits.count() == 4 and not any(scratch in path for path in visits.inputFiles())
