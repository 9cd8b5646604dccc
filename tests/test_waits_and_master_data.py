"""Queue waits, published counts, repairs, master records and settlements on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from clinicstats.operators import cleaning, open_data, queues, repair
from clinicstats.plans import clinic_settlement, patient_master
from clinicstats.sources.tables import REGISTRATION_SCHEMA

LOADED = dt.datetime(2025, 3, 1)


def _row(record, patient="P0000000001", name="王芳", gender="女", age=30, department="内科", doctor="李伟", fee="10.00", time="2025-01-31 08:00:00", loaded=LOADED):
    return (record, patient, name, gender, age, department, doctor, fee and Decimal(fee), "True", time, loaded)


@pytest.fixture(scope="module")
def table(spark):
    return lambda rows: spark.createDataFrame(rows, REGISTRATION_SCHEMA).repartition(3)


def test_waits_equal_serving_one_by_one(table):
    draw = random.Random(1)
    rows, queue = [], defaultdict(list)
    for record in range(400):
        doctor, at = draw.choice("甲乙"), dt.datetime(2025, 1, draw.choice([3, 4]), draw.choice([8, 9, 23]), draw.randrange(60), draw.choice([0, 30]))
        rows.append(_row(record, doctor=doctor, time=str(at)))
        queue[doctor, at.date()].append(at)
    rows += [_row(900, doctor=None), _row(901, department=" "), _row(902, time="N/A")]
    got = {(r.doctor, r.date): r for r in queues.doctor_queue_waits(cleaning.clean_registrations(table(rows)), 7).collect()}
    assert got.keys() == queue.keys()
    for key, times in queue.items():
        free, waits = dt.datetime.min, []
        for at in sorted(times):
            start = max(free, at)
            waits.append((start - at).total_seconds() / 60)
            free = start + dt.timedelta(minutes=7)
        row = got[key]
        assert (row.registrations, row.finished_at) == (len(times), free)
        assert row.max_wait == pytest.approx(max(waits)) and row.mean_wait == pytest.approx(sum(waits) / len(waits))


def test_no_published_group_is_small(table):
    rows = [_row(i, patient=f"P{i % 3}", gender="男") for i in range(9)]  # three patients
    rows += [_row(10 + i, patient=f"P{i + 5}") for i in range(2)]  # two: lose their gender
    rows += [_row(20, patient="P9", gender=None)]  # joins them, and makes three
    rows += [_row(30 + i, patient=None, department="外科") for i in range(50)]  # one patient as far as anyone knows
    rows += [_row(90, patient="P0000000000", department="外科", time="2025-02-01 08:00:00")]
    clean = cleaning.clean_registrations(table(rows))
    got = {tuple(r) for r in open_data.open_data_counts(clean, 3).collect()}
    assert got == {(0, "2025-01", "内科", "18-30岁", "男", 9, 3), (1, "2025-01", "内科", "18-30岁", None, 3, 3)}
    everything = open_data.open_data_counts(clean, 1).collect()
    assert sum(r.registrations for r in everything) == len(rows) and {r.hidden for r in everything} == {0}
    assert open_data.open_data_counts(clean.limit(0)).count() == 0


def test_gaps_are_filled_only_without_doubt(spark, table):
    rows = [
        _row(1),
        _row(2, gender=None, age=None, department=None, time=None),
        _row(3, age=31),
        _row(4, time="N/A", patient="P0000000000", gender=None, doctor="王强", department=None),
        _row(5, time="2025-02-01 08:00:00", patient=None, gender=None),
        _row(6, time=None),
    ]
    roster = spark.createDataFrame([("李伟", "内科"), ("李伟", "内科"), ("王强", "内科"), ("王强", "外科")], "doctor string, department string")
    got = {r.record_id: tuple(r)[1:] for r in repair.repair_registrations(cleaning.clean_registrations(table(rows)), roster).collect()}
    day = dt.date(2025, 1, 31)
    assert got[1] == ("女", 30, "内科", day, [])
    assert got[2] == ("女", None, "内科", day, ["date", "department", "gender"])  # two ages are known
    assert got[4] == (None, 30, None, None, [])  # no patient, two departments, two dates
    assert got[5] == (None, 30, "内科", dt.date(2025, 2, 1), [])
    assert got[6][3] is None and len(got) == 6  # no record after it


def _uploads(spark, files):
    lines = [(u, name, n + 1, line, at) for u, name, at, content in files for n, line in enumerate(["header", *content])]
    return spark.createDataFrame(lines, "upload_id bigint, file_name string, line_no int, line string, received_at timestamp_ntz")


def test_master_record_keeps_known_values(spark, table):
    late = dt.datetime(2025, 4, 1)
    desk = table([_row(1, name="王芳"), _row(2, name=None, gender=None, loaded=dt.datetime(2025, 3, 2)), _row(3, patient=None)])
    uploads = _uploads(spark, [(1, "a/b.csv", late, ["7, p0000000001 ,王方,,40,内科,李伟,5,True,2025-03-05 10:00:00", "3,P0000000000,,,,,,,,"])])
    assert [tuple(r) for r in patient_master.patient_master(desk, uploads).collect()] == [("P0000000001", "王方", "女", 1985, 2, 1)]


def test_each_registration_is_settled_once(spark):
    first, second = dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 6)
    line = "{},P1,王芳,女,30,内科,李伟,{},True,{}".format
    uploads = _uploads(spark, [
        (1, "uploads/site01/a.csv", first, [line(1, 5, "2025-01-02 08:00:00"), line(2, 7, "2025-01-02 09:00:00"), line("x", 9, "")]),
        (2, "site02/b.csv", second, [line(1, 6, "2025-01-02 08:00:00"), line(3, "", "")]),
        (3, "c.csv", second, [line(4, 1, "2025-02-02 08:00:00")]),
    ])
    money = Decimal
    assert {tuple(r) for r in clinic_settlement.clinic_settlement(uploads).collect()} == {
        ("site01", "2025-01", 1, money("7.00"), 0),
        ("site02", "2025-01", 1, money("6.00"), 0),
        ("site02", None, 1, money("0.00"), 1),
        (None, "2025-02", 1, money("1.00"), 0),
    }
