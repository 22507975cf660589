"""Jobs stay exact when one key holds a third of all rows (made-up data)."""

from __future__ import annotations

import random

from quarry.plans.deposits import dedupe_and_number
from quarry.plans.league import league_points
from quarry.plans.readings import step_change_extremes
from tests.test_league import _brute
from tests.test_step_changes import SCHEMA, _brute_extremes


def test_league_points_with_a_flooded_match(spark):
    rnd = random.Random(3)
    rows = [(m, t, rnd.choice([None, 0, 1, 2])) for m in range(1, 60) for t in (rnd.randint(1, 9), rnd.randint(1, 9))]
    rows += [(999, 1, 2)] * 40 + [(999, 2, 1)] * 30 + [(999, 3, 2)] * 2  # one match holds a third of the rows
    df = spark.createDataFrame(rows, "match_id long, team_id long, score int").repartition(7)
    assert {r.team_id: r.points for r in league_points(df).collect()} == _brute(rows)


def test_numbering_with_a_hot_pair(spark):
    rows = [(i, "Hotland", "Gold") for i in range(400)] + [(1000 + i, f"C{i % 37}", f"M{i % 11}") for i in range(800)]
    df = spark.createDataFrame(rows, "dep_id long, country string, commodity string").repartition(9)
    got = dedupe_and_number(df).orderBy("id").collect()
    want = sorted({(c, m) for _, c, m in rows})
    assert [(r.country, r.commodity) for r in got] == want
    assert [r.id for r in got] == list(range(1, len(want) + 1))


def test_step_changes_with_a_busy_station(spark):
    rnd = random.Random(5)
    rows = [("HOT", rnd.choice(["A", "B"]), m, d, h, float(rnd.randint(-50, 50)))
            for m in range(1, 13) for d in (1, 15, 28) for h in (0, 12, 23)]
    rows = rows * 4  # repeats make the station a large share of the rows
    rows += [(f"S{i}", "C", 1 + i % 12, 1, 0, float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for consecutive in (False, True):
        got = {(r.state, r.station): (r.max_delta, r.min_delta) for r in step_change_extremes(df, consecutive).collect()}
        assert got == _brute_extremes(rows, consecutive)


def test_hot_word_counts(spark):
    from quarry.plans.text import word_count
    lines = [(i, f"R {i}\tthe the cat") for i in range(300)] + [(1000 + i, f"R {i}\tdog{i % 7}") for i in range(200)]
    got = {r.word: r["count"] for r in word_count(spark.createDataFrame(lines, "line_no long, line string")).collect()}
    assert got["the"] == 600 and got["cat"] == 300 and sum(got.values()) == 1100
