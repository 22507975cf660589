"""Step changes split by (station, month) agree with one ordered pass per station."""

from __future__ import annotations

import random

from quarry.plans.readings import largest_step_change, seasonal_step_changes, step_change_extremes, step_deltas

SCHEMA = "station string, state string, month int, day int, hour int, celsius double"

_DAYS = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def _key(v):
    return (v is not None, v)


def _ordered(rows):
    by_station = {}
    for r in rows:
        by_station.setdefault(r[0], []).append(r)
    for st, rs in by_station.items():
        rs.sort(key=lambda r: (_key(r[2]), _key(r[3]), _key(r[4]), _key(r[5]), _key(r[1])))
    return by_station


def _hoy(m, d, h):
    if None in (m, d, h) or not (1 <= m <= 12 and 0 <= h <= 23 and 1 <= d <= _DAYS[m - 1]):
        return None
    return (sum(_DAYS[: m - 1]) + d - 1) * 24 + h


def _brute_extremes(rows, consecutive):
    groups = {}
    for st, rs in _ordered(rows).items():
        for prev, cur in [(None, rs[0])] + list(zip(rs, rs[1:])):
            key = (cur[1], st)
            groups.setdefault(key, [])
            if prev is None or prev[5] is None or cur[5] is None:
                continue
            if consecutive:
                a, b = _hoy(*prev[2:5]), _hoy(*cur[2:5])
                if a is None or b is None or b - a != 1:
                    continue
            groups[key].append(prev[5] - cur[5])
    out = {}
    for k, ds in groups.items():
        if consecutive and not ds:
            continue
        out[k] = (max(ds), min(ds)) if ds else (None, None)
    return out


def _rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        m = rnd.choice([1, 2, 2, 3, 7, 12])
        rows.append((rnd.choice(["S1", "S2", "S3"]), rnd.choice(["AA", "BB", None]), m,
                     rnd.choice([None, 1, 27, 28, 31]), rnd.choice([None, 0, 22, 23]),
                     rnd.choice([None, 1.5, -2.0, 3.25, 10.0])))
    # exact one-hour steps across a day and a month boundary
    rows += [("S4", "CC", 2, 28, 23, 5.0), ("S4", "CC", 3, 1, 0, 2.0), ("S4", "DD", 3, 1, 1, 4.0),
             ("S4", "DD", 1, 31, 23, 1.0), ("S4", "DD", 2, 1, 0, 0.5)]
    return rows


def _round(v):
    return None if v is None else round(v, 9)


def test_extremes_match_brute_force(spark):
    for seed in (1, 2):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, SCHEMA).repartition(4)
        for consecutive in (False, True):
            got = {(r.state, r.station): (_round(r.max_delta), _round(r.min_delta))
                   for r in step_change_extremes(df, consecutive).collect()}
            want = {k: (_round(a), _round(b)) for k, (a, b) in _brute_extremes(rows, consecutive).items()}
            assert got == want


def test_months_outside_the_year_never_count(spark):
    rows = [("S", "A", 0, 1, 0, 1.0), ("S", "A", 0, 1, 1, 2.0), ("S", "A", 13, 1, 0, 5.0), ("S", "A", 13, 1, 1, 9.0),
            ("S", "A", 4, 31, 0, 1.0), ("S", "A", 5, 1, 0, 3.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert step_change_extremes(df, consecutive_only=True).count() == 0
    assert {(r.max_delta, r.min_delta) for r in step_change_extremes(df).collect()} == {(1.0, -4.0)}
    from quarry.plans.readings import station_coverage
    assert [r.usable_hours for r in station_coverage(df).collect()] == [1]


def test_first_reading_has_no_previous(spark):
    rows = [("S", "A", 5, 1, 0, 1.0), ("S", "A", 3, 1, 0, 4.0), ("T", "B", 1, 1, 0, None)]
    got = {(r.month, r.has_prev, r.prev_celsius) for r in step_deltas(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(3, False, None), (5, True, 4.0), (1, False, None)}


def test_copies_are_folded_before_readings_are_ordered(spark):
    rows = [("S", "A", 7, 1, 0, 3.0)] * 500 + [("S", "A", 7, 1, 1, 5.0), ("S", "A", 7, 1, 2, None), ("S", "A", 7, 1, 2, None)] \
        + [("T", "B", 1, 1, 0, 2.0)] * 2 + [("U", "C", 1, 1, 0, None)] * 2
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert step_deltas(df).count() == 5
    assert {(r.station, r.max_delta, r.min_delta) for r in step_change_extremes(df).collect()} == {
        ("S", 0.0, -2.0), ("T", 0.0, 0.0), ("U", None, None)}
    assert {tuple(r) for r in largest_step_change(df).collect()} == {("A", "S", -2.0, 7, 1, 1), ("B", "T", 0.0, 1, 1, 0)}
    assert {(r.state, r.max_delta, r.min_delta, r.changes) for r in seasonal_step_changes(df).collect()} == {
        ("A", 0.0, -2.0, 500), ("B", 0.0, 0.0, 1)}


def test_largest_step_change_ties_go_to_earliest(spark):
    rows = [("S", "A", 1, 1, 0, 0.0), ("S", "A", 1, 1, 1, 2.0), ("S", "A", 1, 1, 2, 0.0), ("S", "A", 1, 1, 3, 2.0)]
    got = [tuple(r) for r in largest_step_change(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [("A", "S", -2.0, 1, 1, 1)]


def test_monthly_anomalies(spark):
    from quarry.plans.readings import monthly_anomalies
    rows = [("S", "A", 7, d, 12, 20.0) for d in range(1, 21)] + [("S", "A", 7, 21, 12, 60.0)] \
        + [("T", None, 7, d, 12, 10.0 + (d % 2)) for d in range(1, 21)] + [("T", None, 7, 22, 12, 30.0)] \
        + [("U", "B", 1, 1, 0, 5.0)] + [("V", "E", 2, d, 0, 4.0) for d in range(1, 6)]
    got = [(r.station, r.day) for r in monthly_anomalies(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got) == [("S", 21), ("T", 22)]


def test_station_moves(spark):
    from quarry.plans.readings import station_moves
    schema = "station string, latitude double, longitude double, elevation double"
    rows = [("S", 1.0, 2.0, 10.0), ("S", 1.0, 2.0, 10.0), ("T", 1.0, 2.0, None), ("T", 1.5, 2.0, 3.0),
            ("U", None, None, None), ("U", 4.0, 5.0, 6.0)]
    got = [(r.station, r.latitudes, r.elevations) for r in station_moves(spark.createDataFrame(rows, schema)).collect()]
    assert got == [("T", 2, 1)]
