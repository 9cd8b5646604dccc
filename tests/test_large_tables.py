"""Work of one task on large tables: what it holds in memory and how many files it writes."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

from clinicstats.operators import cleaning, history, models, repair
from clinicstats.sources.tables import REGISTRATION_SCHEMA

NOON = dt.datetime(2025, 3, 1, 12, 0)


def _rows(spark, rows):
    """Made-up registrations from (record, load time, fee)."""
    whole = [(i, "P0000000001", "王芳", "女", 30, "内科", "李伟", Decimal(fee), "True", "2025-03-01 09:00:00", at) for i, at, fee in rows]
    return spark.createDataFrame(whole, REGISTRATION_SCHEMA)


def _plan(table, capsys) -> str:
    capsys.readouterr()
    table.explain()
    return capsys.readouterr().out


def test_current_versions_are_found_without_sorting_what_is_read(spark, capsys):
    versions = _rows(spark, [(1, NOON, 10), (1, NOON + dt.timedelta(days=1), 20), (2, NOON, 30)])
    current = history.current_registrations(versions)
    assert "Sort" not in _plan(current, capsys).split("Exchange")[-1]
    assert sorted((r.record_id, int(r.registration_fee)) for r in current.collect()) == [(1, 20), (2, 30)]


def test_dates_between_records_across_ranges(spark):
    first, second = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    dates = [None, first, None, None, None, first, first, None, second, None]
    rows = [(i, i // 3, d, f"doctor {i}") for i, d in enumerate(dates)]
    table = repair._with_date_between(spark.createDataFrame(rows, "record_id bigint, part int, date date, doctor string"))
    found = sorted((r.record_id, r.date, r.between, r.doctor) for r in table.collect() if r.date is None)
    assert found == [(i, None, first if i in (2, 3, 4) else None, f"doctor {i}") for i in (0, 2, 3, 4, 7, 9)]
    assert sorted((r.record_id, r.date, r.doctor) for r in table.where("date IS NOT NULL").collect()) == [(i, d, x) for i, _, d, x in rows if d]


def test_quality_check_holds_no_table_of_all_versions(spark, capsys):
    rows = _rows(spark, [(1, NOON, 10), (1, NOON, 10), (1, NOON + dt.timedelta(days=1), 999), (2, NOON, 10)])
    departments = spark.createDataFrame([("内科", 5, 50)], "department string, fee_min int, fee_max int")
    doctors = spark.createDataFrame([("内科", "张敏")], "department string, doctor string")
    check = cleaning.registration_quality_check(rows, departments, doctors)
    assert "keys=[record_id" not in _plan(check, capsys)
    broken = {r.rule: r.violations for r in check.collect() if r.violations}
    assert broken == {"fee_out_of_range": 1, "doctor_not_in_department": 4, "duplicate_row": 1, "superseded_version": 1}


def test_medians_see_each_distinct_fee_once(spark, capsys):
    fees = spark.createDataFrame([("内科", f) for f in (10, 10, 10, 20, 50, 90)] + [(None, 7)], "department string, registration_fee int")
    stats = models._robust_stats(fees, ["department"], "d")
    assert "registration_fee" in _plan(stats, capsys).split("keys=[department")[-1].split("]")[0]
    assert sorted(tuple(r)[1:] for r in stats.select("department", "d_median", "d_n", "d_mad").collect()) == [(7.0, 1, 0.0), (15.0, 6, 5.0)]
