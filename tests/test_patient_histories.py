"""Patient-history jobs against a plain Python walk over sorted visits.

The made-up input has one very busy patient (hundreds of visits, several in
the same hour and some at the same second) besides ordinary ones, so the
bucket stitching is exercised at bucket edges, across long gaps and on ties.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from clinicstats.operators import patients


@pytest.fixture(scope="module")
def visits():
    rng = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    rows = []
    rid = 0
    for pid, n in (("PHOT", 600), ("PA", 5), ("PB", 1), ("PC", 12)):
        t = start
        for _ in range(n):
            step = rng.choice([0, 0, 30, 600, 3500, 3601, 86400, 8 * 86400, 31 * 86400])
            t = t + dt.timedelta(seconds=step)
            rid += 1
            dept = rng.choice(["内科", "外科", None])
            flag = rng.choice([True, False, None])
            rows.append((rid, pid, dept, flag, t))
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def clean(spark, visits):
    return spark.createDataFrame(
        visits,
        "record_id bigint, patient_id string, department string, is_first_visit boolean, registration_time timestamp_ntz",
    )


def _histories(visits):
    by = {}
    for rid, pid, dept, flag, t in visits:
        by.setdefault(pid, []).append((t, rid, dept, flag))
    return {p: sorted(v) for p, v in by.items()}


def test_transitions(clean, visits):
    expected = Counter()
    for h in _histories(visits).values():
        for a, b in zip(h, h[1:]):
            expected[(a[2], b[2])] += 1
    got = {(r[0], r[1]): r[2] for r in patients.department_transitions(clean).collect()}
    assert got == dict(expected)


def test_episodes(clean, visits):
    expected = set()
    for pid, h in _histories(visits).items():
        episode, members = 0, []
        for i, v in enumerate(h):
            if i == 0 or v[0] - h[i - 1][0] > dt.timedelta(hours=168):
                if members:
                    expected.add((pid, episode, members[0][0], members[-1][0], len(members), len({m[2] for m in members} - {None})))
                episode, members = episode + 1, []
            members.append(v)
        expected.add((pid, episode, members[0][0], members[-1][0], len(members), len({m[2] for m in members} - {None})))
    got = {tuple(r) for r in patients.care_episodes(clean).collect()}
    assert got == expected


def test_episodes_split_only_after_more_than_a_week(spark):
    # Made-up visits: a gap of exactly a week, then one a microsecond longer, with several departments around both.
    week = dt.timedelta(hours=168)
    first = dt.datetime(2025, 1, 2, 23, 59, 59)
    second = first + week
    third = second + dt.timedelta(minutes=5) + week + dt.timedelta(microseconds=1)
    times = [
        (first, "内科"),
        (first, "外科"),
        (second, None),
        (second + dt.timedelta(minutes=5), "内科"),
        (third, "外科"),
        (third, None),
        (third + dt.timedelta(hours=100), "外科"),
    ]
    rows = [(i, p, d, t) for p in ("PA", "P0000000000", None) for i, (t, d) in enumerate(times)]
    rows += [(8, "PB", None, first), (8, "PB", None, first), (9, "PC", "内科", None)]
    clean = spark.createDataFrame(rows, "record_id bigint, patient_id string, department string, registration_time timestamp_ntz")
    assert sorted(map(tuple, patients.care_episodes(clean).collect())) == [
        ("PA", 1, first, second + dt.timedelta(minutes=5), 4, 2),
        ("PA", 2, third, third + dt.timedelta(hours=100), 3, 1),
        ("PB", 1, first, first, 2, 0),
    ]


def test_episodes_read_the_visits_once(clean, capsys):
    patients.care_episodes(clean).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2 and "Join" not in plan


def test_revisits(clean, visits):
    expected = Counter()
    hits = Counter()
    for h in _histories(visits).values():
        for v in h:
            later = [w[0] for w in h if w[0] > v[0]]
            expected[v[2]] += 1
            if later and min(later) - v[0] <= dt.timedelta(hours=720):
                hits[v[2]] += 1
    got = {r[0]: (r[1], r[2]) for r in patients.revisit_within_30_days(clean).collect()}
    assert got == {d: (n, hits[d]) for d, n in expected.items()}


def test_flag_audit(clean, visits):
    kept = [v for v in visits if v[3] is not None]
    first = {p: h[0][1] for p, h in _histories(kept).items()}
    rows, fnot, eret = Counter(), Counter(), Counter()
    for rid, pid, dept, flag, _ in kept:
        rows[dept] += 1
        earliest = first[pid] == rid
        fnot[dept] += flag and not earliest
        eret[dept] += (not flag) and earliest
    got = {r[0]: (r[1], r[2], r[3]) for r in patients.first_visit_flag_audit(clean).collect()}
    assert got == {d: (rows[d], fnot[d], eret[d]) for d in rows}
