"""Versions, restatements, linked tables, cohorts and return visits on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinicstats import jobs
from clinicstats.operators import cleaning, history, retention, return_visits
from clinicstats.plans import report_suite, star_schema
from clinicstats.sources.tables import REGISTRATION_SCHEMA, read_table
from clinicstats.sources.uploads import load_registration_uploads, load_upload_files, write_upload_files


def _row(record, loaded, fee="10.00", department="内科", time="2025-01-31 23:00:00", patient="P0000000001"):
    fee = None if fee is None else Decimal(fee)
    return (record, patient, "王芳", "女", 30, department, "李伟", fee, "True", time, loaded)


@pytest.fixture(scope="module")
def feed(spark):
    at = dt.datetime
    rows = [
        _row(1, at(2025, 1, 31, 23, 5)),
        _row(1, at(2025, 1, 31, 23, 5)),  # an exact repeat
        _row(1, at(2025, 2, 1), "12.00"),  # corrected at the very midnight
        _row(1, at(2025, 2, 3), "12.00"),  # sent again unchanged
        _row(1, at(2025, 2, 9), None, "外科 "),
        _row(2, at(2025, 1, 31, 23, 59), department=None),
        _row(3, at(2025, 2, 2), "7.00"),  # late
        _row(4, at(2025, 1, 20), "5.00", time="2025-01-20 08:00:00"),
        _row(4, at(2025, 1, 25), "5.00", time="2025-02-20 08:00:00"),  # moved to the next month
        _row(5, at(2025, 1, 5), time="N/A"),
    ]
    return spark.createDataFrame(rows, REGISTRATION_SCHEMA).repartition(3)


def test_versions_have_periods_and_changes(feed):
    versions = history.version_history(feed)
    got = {(r.record_id, r.version_no): (r.valid_to, r.changed_columns) for r in versions.collect()}
    assert got[1, 1] == (dt.datetime(2025, 2, 1), []) and got[1, 2][1] == ["registration_fee"]
    assert got[1, 3][1] == [] and got[1, 4] == (None, ["department", "registration_fee"]) and len(got) == 9


def test_any_past_state_can_be_restored(feed):
    versions = history.version_history(feed)
    for moment in [None, *(r.loaded_at for r in feed.select("loaded_at").distinct().collect())]:
        moment = moment or dt.datetime(2024, 12, 31)
        for at in (moment, moment - dt.timedelta(seconds=1)):
            expected = history.current_registrations(feed.where(F.col("loaded_at") <= F.lit(at).cast("timestamp_ntz")))
            assert sorted(map(str, history.state_at(versions, at).collect())) == sorted(map(str, expected.collect()))


def test_restatement_follows_what_was_known_at_month_end(feed):
    got = {(r.month, r.department): tuple(r)[2:] for r in history.month_end_restatement(feed).collect()}
    money = Decimal
    assert got == {
        ("2025-01", "内科"): (1, 1, money("10.00"), money("7.00"), money("-3.00")),
        ("2025-01", "外科"): (0, 1, money("0.00"), money("0.00"), money("0.00")),
        ("2025-01", None): (1, 1, money("10.00"), money("10.00"), money("0.00")),
        ("2025-02", "内科"): (1, 1, money("5.00"), money("5.00"), money("0.00")),
    }


def test_published_figures_match_a_recomputation(spark, data_root):
    feed = read_table(spark, os.path.join(data_root, "sf0.001"), "registrations")
    restated = history.month_end_restatement(feed)
    clean = cleaning.clean_registrations(history.current_registrations(feed)).where("registration_time IS NOT NULL")
    assert restated.agg(F.sum("final_registrations")).first()[0] == clean.count()
    for month, end in (("2025-03", "2025-04-01"), ("2025-12", "2026-01-01")):
        known = history.current_registrations(feed.where(F.col("loaded_at") < F.lit(end).cast("timestamp_ntz")))
        known = cleaning.clean_registrations(known).where(F.date_format("registration_time", "yyyy-MM") == month)
        expected = {r.department: (r.n, r.fee) for r in known.groupBy("department").agg(F.count("*").alias("n"), F.sum("registration_fee").alias("fee")).collect()}
        got = {r.department: (r.published_registrations, r.published_revenue) for r in restated.where(F.col("month") == month).where("published_registrations > 0").collect()}
        assert got == expected


def test_cohorts_of_hand_worked_patients(spark):
    visits = [("A", "2024-11-30"), ("A", "2024-11-30"), ("A", "2025-02-01"), ("B", "2024-11-02"), ("C", "2025-01-05"), ("P0000000000", "2024-01-01"), (None, "2024-01-01"), ("B", None)]
    clean = spark.createDataFrame(visits, "patient_id string, day string").select("patient_id", F.col("day").cast("timestamp_ntz").alias("registration_time"))
    got = sorted(tuple(r) for r in retention.patient_cohort_retention(clean).collect())
    share = lambda text: Decimal(text)
    assert got == [
        ("2024-11", 0, 2, 2, share("100.00")), ("2024-11", 1, 2, 0, share("0.00")), ("2024-11", 2, 2, 0, share("0.00")), ("2024-11", 3, 2, 1, share("50.00")),
        ("2025-01", 0, 1, 1, share("100.00")), ("2025-01", 1, 1, 0, share("0.00")),
    ]
    assert retention.patient_cohort_retention(clean.limit(0)).count() == 0


def test_every_fact_key_is_held_once(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    clean = cleaning.clean_registrations(history.current_registrations(read_table(spark, folder, "registrations")))
    departments, doctors = (read_table(spark, folder, name) for name in ("departments", "doctors"))
    facts = star_schema.write_star_schema(clean, departments, doctors, scratch)
    assert facts.count() == clean.count() == facts.select("record_id").distinct().count()
    linked = {name: spark.read.parquet(f"{scratch}/{name}") for name in star_schema.LINKED_TABLES}
    assert star_schema.broken_keys(facts, linked).count() == 0 and linked["patients"].count() > 0
    twice = linked | {"doctors": linked["doctors"].union(linked["doctors"].limit(1)), "dates": linked["dates"].where("month != '2025-03'")}
    broken = {(r.table_name, r.times) for r in star_schema.broken_keys(facts, twice).collect()}
    assert ("dates", 0) in broken and broken <= {("dates", 0), ("doctors", 2)}


def test_reports_from_clinic_files_match_parsed_lines(spark, data_root, scratch):
    uploads = read_table(spark, os.path.join(data_root, "odd"), "registration_uploads")
    # Made-up lines: quotes that stay open, a doubled quote, CR LF line ends and blank lines.
    header = "\ufeffrecord_id,patient_id\r"
    lines = [header, '7,P1,"open, 女,30,内科,李伟,5.00,True,2025-03-01 09:00:00\r', '8,P1,"a ""b"", c",女,x,"内\"科",李伟,12.345,True,2025-03-01 09:00:00\r', "\r", "", "9,P1"]
    at = dt.datetime(2025, 3, 1)
    made = spark.createDataFrame([(10**6, "made.csv", i, line, at) for i, line in enumerate(lines, 1)], uploads.schema)
    uploads = uploads.unionByName(made)
    root = os.path.join(scratch, "clinics")
    write_upload_files(uploads, f"{root}/files")
    parsed = load_registration_uploads(uploads).drop("upload_id", "line_no")
    loaded = load_upload_files(spark, f"{root}/files")
    assert loaded.schema == parsed.schema and sorted(map(str, loaded.collect())) == sorted(map(str, parsed.collect()))
    with open(os.path.join(root, "files", "upload_id=1000000", next(n for n in os.listdir(f"{root}/files/upload_id=1000000") if n.startswith("part-"))), newline="") as file:
        assert file.read() == "".join(f"{line}\n" for line in lines)

    os.makedirs(f"{root}/reports/notes")
    first = sorted(map(tuple, report_suite.clinic_files_to_reports(uploads, root).collect()))
    again = sorted(map(tuple, report_suite.clinic_files_to_reports(uploads, root).collect()))
    report_suite.run_reports(parsed, os.path.join(scratch, "direct"))
    direct = sorted(map(tuple, report_suite.saved_report_lines(spark, os.path.join(scratch, "direct")).collect()))
    assert first == again == direct and {r[0] for r in first} == set(report_suite.SAVED_REPORTS)
    assert os.path.isdir(f"{root}/reports/notes")


def test_return_chances_beat_the_base_rate_on_later_visits(spark, data_root):
    got = jobs.predict_return_visit(spark, os.path.join(data_root, "sf0.01")).toPandas()
    assert got.record_id.is_unique and got.return_probability.between(0, 1).all()
    assert (got.returned.isna() == (got.period == "open")).all()
    judged, learned = got[got.period == "judged"], got[got.period == "learned"]
    came, chance = judged.returned.astype(float), judged.return_probability
    base = learned.returned.astype(float).mean()
    assert ((came - chance) ** 2).mean() < ((came - base) ** 2).mean()
    assert abs(chance.mean() - came.mean()) < 0.05
    likely = chance > chance.median()
    assert came[likely].mean() > came[~likely].mean()


def test_return_visits_without_outcomes(spark):
    clean = spark.createDataFrame([(1, "P1", "内科", 30, Decimal("5.00"), dt.datetime(2025, 1, 1, 9))], "record_id long, patient_id string, department string, age int, registration_fee decimal(12,2), registration_time timestamp_ntz")
    assert [(r.return_probability, r.period) for r in return_visits.return_probabilities(clean).collect()] == [(0.0, "open")]
    assert return_visits.return_probabilities(clean.limit(0)).count() == 0
