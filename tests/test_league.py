"""League points from counted scores agree with summing over explicit pairs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from quarry.plans.league import league_points, opponent_pairs


def _brute(rows, win=2, draw=1, loss=0):
    points, paired = Counter(), set()
    for a, b in itertools.permutations(range(len(rows)), 2):
        ra, rb = rows[a], rows[b]
        if ra[0] != rb[0] or ra[1] == rb[1]:
            continue
        paired.add(ra[1])
        if ra[2] is None or rb[2] is None:
            points[ra[1]] += loss
        elif ra[2] > rb[2]:
            points[ra[1]] += win
        elif ra[2] == rb[2]:
            points[ra[1]] += draw
        else:
            points[ra[1]] += loss
    return {t: points[t] for t in paired}


def test_league_points_small_cases(spark):
    rows = [
        (1, 10, 3), (1, 20, 1),            # plain win
        (2, 10, 2), (2, 30, 2),            # draw
        (3, 20, None), (3, 30, 4),         # null score loses for both
        (4, 40, 5),                        # one team only: no pair
        (5, 10, 1), (5, 10, 1), (5, 20, 0),  # repeated row multiplies
        (6, 10, 2), (6, 20, 1), (6, 30, 2),  # three teams in one match
        (7, 10, 1), (7, 10, 3), (7, 20, 2),  # one team twice with different scores
    ]
    df = spark.createDataFrame(rows, "match_id long, team_id long, score int")
    got = {r.team_id: r.points for r in league_points(df).collect()}
    assert got == _brute(rows)
    assert 40 not in got


def test_league_points_random(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 15), rnd.randint(1, 6), rnd.choice([None, 0, 1, 2, 3])) for _ in range(120)]
    df = spark.createDataFrame(rows, "match_id long, team_id long, score int")
    assert {r.team_id: r.points for r in league_points(df).collect()} == _brute(rows)
    assert {r.team_id: r.points for r in league_points(df, 3, 1, -1).collect()} == _brute(rows, 3, 1, -1)


def test_opponent_pairs_count(spark):
    rows = [(1, 10, 3), (1, 20, 1), (1, 20, 1), (2, 30, 0)]
    df = spark.createDataFrame(rows, "match_id long, team_id long, score int")
    got = Counter(tuple(r) for r in opponent_pairs(df).collect())
    assert got == Counter({(1, 10, 3, 20, 1): 2, (1, 20, 1, 10, 3): 2})


def test_league_table_matches_pairs(spark):
    from quarry.plans.league import league_table
    rows = [(1, 10, 3), (1, 20, 1), (2, 10, 2), (2, 30, 2), (3, 20, None), (3, 30, 4), (4, 40, 5),
            (5, 10, 1), (5, 10, 1), (5, 20, 0)]
    df = spark.createDataFrame(rows, "match_id long, team_id long, score int")
    got = {r.team_id: (r.played, r.won, r.drawn, r.lost, r.points) for r in league_table(df).collect()}
    assert got == {10: (3, 3, 1, 0, 7), 20: (3, 0, 0, 4, 0), 30: (2, 0, 1, 1, 1)}
    assert [r.team_id for r in league_table(df).collect()] == [10, 30, 20]
