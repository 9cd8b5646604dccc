"""Hand-worked results on small made-up registration rows.

The rows are invented for the tests (names N1.., doctors D1..).  They hit
every age-band boundary, tied counts, a mean of exactly half a cent, one
patient seen twice, one doctor name in two departments, and a time that
falls in New York's daylight-saving gap.  Expected values were worked out
by hand.  Each case runs with ANSI mode on and off and in a non-UTC session.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from decimal import Decimal

import pytest

from clinicstats.operators import profile, reports
from clinicstats.plans.exports import export_report_csv
from clinicstats.plans.report_suite import run_reports
from clinicstats.sources.csv_io import read_lines, read_registrations
from clinicstats.sources.tables import RECORD_SCHEMA

CLEAN_CSV = """record_id,patient_id,patient_name,gender,age,department,doctor,registration_fee,is_first_visit,registration_time
1,P100001,N1,男,0,内科,D1,10.00,True,2025-01-01 00:00:00
2,P100002,N2,女,17,内科,D1,10.01,False,2025-01-31 23:59:59
3,P100003,N3,女,18,内科,D1,20.00,True,2025-02-01 00:00:00
4,P100004,N4,男,30,内科,D2,20.01,False,2025-02-14 08:30:00
5,P100005,N5,女,31,外科,D1,15.50,False,2025-03-09 02:30:00
6,P100006,N6,男,45,外科,D1,80.00,False,2025-03-20 09:00:00
7,P100007,N7,女,46,外科,D3,42.25,True,2025-03-21 09:59:59
8,P100008,N8,男,60,心血管科,D4,149.99,False,2025-06-15 09:15:00
9,P100008,N8,男,61,心血管科,D4,30.00,False,2025-12-01 15:00:00
10,P100009,N9,女,90,心血管科,D5,75.75,False,2025-12-31 23:59:59
11,P100003,N3,女,18,眼科,D6,25.00,False,2025-06-16 08:00:00
"""

DIRTY_CSV = """record_id,patient_id,patient_name,gender,age,department,doctor,registration_fee,is_first_visit,registration_time
12,P100010,N10,,,内科,D1,,true,not-a-time
13,P100011,N11,男,abc,,,12.00,,
14,P100012,"N""12, jr",女,-1,骨科,D7,x,False,2025-02-30 08:00:00
15,P100013
"""

D = Decimal


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(params=[("true", "UTC"), ("false", "UTC"), ("true", "America/New_York")], ids=["ansi", "legacy", "ny"])
def session(request, spark):
    ansi, zone = request.param
    old = (spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone"))
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old[0])
    spark.conf.set("spark.sql.session.timeZone", old[1])


def _load(spark, scratch, text):
    path = os.path.join(scratch, "input.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return read_registrations(spark, path)


def test_clean_rows(session, scratch):
    df = _load(session, scratch, CLEAN_CSV)
    assert df.schema == RECORD_SCHEMA
    assert _rows(profile.row_count(df)) == [(11,)]
    assert _rows(reports.by_department(df)) == [
        ("内科", 4, D("15.01"), D("60.02")),
        ("外科", 3, D("45.92"), D("137.75")),
        ("心血管科", 3, D("85.25"), D("255.74")),
        ("眼科", 1, D("25.00"), D("25.00")),
    ]
    assert _rows(reports.by_hour(df)) == [(0, 2), (2, 1), (8, 2), (9, 3), (15, 1), (23, 2)]
    assert _rows(reports.by_month(df)) == [
        ("2025-01", 2),
        ("2025-02", 2),
        ("2025-03", 3),
        ("2025-06", 2),
        ("2025-12", 2),
    ]
    assert _rows(reports.doctor_workload(df)) == [
        ("内科", "D1", 3, D("40.01")),
        ("外科", "D1", 2, D("95.50")),
        ("心血管科", "D4", 2, D("179.99")),
        ("内科", "D2", 1, D("20.01")),
        ("外科", "D3", 1, D("42.25")),
        ("心血管科", "D5", 1, D("75.75")),
        ("眼科", "D6", 1, D("25.00")),
    ]
    assert _rows(reports.by_gender(df)) == [("女", 6), ("男", 5)]
    assert _rows(reports.by_age_group(df)) == [
        ("0-17岁", 2),
        ("18-30岁", 3),
        ("31-45岁", 2),
        ("46-60岁", 2),
        ("60岁以上", 2),
    ]
    assert _rows(reports.first_visit_ratio(df)) == [("False", 8, D("72.73")), ("True", 3, D("27.27"))]
    assert _rows(reports.revenue_summary(df)) == [(D("478.51"), D("43.50"), D("149.99"), D("10.00"))]
    assert _rows(reports.top_doctors(df, 2)) == [
        (1, "内科", "D1", 3, D("40.01")),
        (2, "外科", "D1", 2, D("95.50")),
    ]


def test_dirty_rows(session, scratch):
    df = _load(session, scratch, DIRTY_CSV)
    assert _rows(profile.row_count(df)) == [(4,)]
    assert _rows(profile.null_counts(df)) == [(0, 0, 1, 2, 3, 2, 2, 3, 2, 2)]
    assert _rows(reports.by_department(df)) == [
        (None, 2, D("12.00"), D("12.00")),
        ("内科", 1, None, None),
        ("骨科", 1, None, None),
    ]
    assert _rows(reports.by_hour(df)) == [(None, 4)]
    assert _rows(reports.by_month(df)) == [(None, 4)]
    assert _rows(reports.by_age_group(df)) == [("0-17岁", 1), ("60岁以上", 3)]
    assert _rows(reports.first_visit_ratio(df)) == [
        (None, 2, D("50.00")),
        ("False", 1, D("25.00")),
        ("true", 1, D("25.00")),
    ]
    assert _rows(reports.revenue_summary(df)) == [(D("12.00"), D("12.00"), D("12.00"), D("12.00"))]
    names = [r["patient_name"] for r in df.orderBy("record_id").collect()]
    assert names[2] == 'N"12, jr'


def test_empty_input(session, scratch):
    df = _load(session, scratch, CLEAN_CSV.splitlines()[0] + "\n")
    assert _rows(profile.row_count(df)) == [(0,)]
    assert _rows(profile.null_counts(df)) == [tuple([0] * 10)]
    assert _rows(reports.revenue_summary(df)) == [(None, None, None, None)]
    for report in (reports.by_department, reports.by_hour, reports.doctor_workload, reports.first_visit_ratio):
        assert report(df).count() == 0


def test_from_a_file_to_saved_reports(spark, scratch):
    root = os.path.join(scratch, "reports")
    reports_made = run_reports(_load(spark, scratch, CLEAN_CSV), root)
    assert dict(_rows(reports_made["saved"])) == {
        "by_department": 4,
        "by_hour": 6,
        "by_month": 5,
        "top_doctors": 7,
        "by_age_group": 5,
        "first_visit_ratio": 2,
        "revenue_summary": 1,
    }
    assert [r.line for r in read_lines(spark, f"{root}/by_department").orderBy("line_no").collect()] == [
        "\ufeffdepartment,registration_count,avg_fee,total_revenue",
        "内科,4,15.01,60.02",
        "外科,3,45.92,137.75",
        "心血管科,3,85.25,255.74",
        "眼科,1,25.00,25.00",
    ]


def test_names_come_back_unchanged_from_an_exported_file(spark, scratch):
    names = ["a\nb", "c\r\nd", "e\rf", 'g,"h"', " i ", '"', "\r\n", "内科", None]
    report = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, n int").orderBy("n")
    lines = [r.line for r in export_report_csv(report, scratch, "names").orderBy("line_no").collect()]
    assert len(lines) == 1 + len(names)
    parsed = list(csv.reader(io.StringIO("\r\n".join(lines), newline="")))
    assert parsed == [["\ufeffname", "n"], *[[n or "", str(i)] for i, n in enumerate(names)]]
    assert [f.endswith(".csv") for f in os.listdir(f"{scratch}/names") if f.startswith("part-")] == [True]


def test_time_text_edge_cases(session):
    from clinicstats.functions import registration_hour, registration_month, registration_timestamp

    texts = [
        ("2025-03-09 02:30:00", 2, "2025-03", dt.datetime(2025, 3, 9, 2, 30)),
        (" 2024-02-29T23:59:59+08:00 ", 23, "2024-02", dt.datetime(2024, 2, 29, 23, 59, 59)),
        ("2025-01-01 08:00:00Z", 8, "2025-01", dt.datetime(2025, 1, 1, 8)),
        ("　2025-12-31 23:00:00", 23, "2025-12", dt.datetime(2025, 12, 31, 23)),
        ("2025-02-29 08:00:00", None, None, None),
        ("2025-13-01 08:00:00", None, None, None),
        ("2025-01-01 24:00:00", None, None, None),
        ("2025/03/07 09:15", None, None, None),
        ("not-a-time", None, None, None),
        ("", None, None, None),
        (None, None, None, None),
    ]
    df = session.createDataFrame([(t,) for t, *_ in texts], "t string")
    got = df.select(registration_hour("t"), registration_month("t"), registration_timestamp("t")).collect()
    assert [tuple(r) for r in got] == [tuple(x[1:]) for x in texts]
