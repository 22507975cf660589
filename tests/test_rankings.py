"""Rankings keep true ties even when distributed sums round differently."""

from __future__ import annotations

import random

from quarry.plans.readings import period_mean_ranking, top_state_per_month, top_state_per_season

SCHEMA = "station string, state string, month int, day int, hour int, celsius double"


def test_true_ties_survive_float_rounding(spark):
    rnd = random.Random(11)
    values = [rnd.uniform(-30, 40) for _ in range(500)]
    a = [("S1", "AA", 7, 1, h % 24, v) for h, v in enumerate(values)]
    b = [("S2", "BB", 7, 1, h % 24, v) for h, v in enumerate(reversed(values))]
    c = [("S3", "CC", 7, 1, 0, min(values))]
    rows = a + b + c
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(13)
    assert sorted(r.state for r in top_state_per_month(df).collect()) == ["AA", "BB"]
    assert sorted(r.state for r in top_state_per_season(df).collect()) == ["AA", "BB"]
    assert [r.state for r in top_state_per_month(df, ties=False).collect()] == ["AA"]


def test_summer_ranking_order(spark):
    rows = [("S", "B", 7, 1, 0, 10.0), ("S", "A", 7, 1, 0, 10.0), ("S", None, 6, 1, 0, 30.0),
            ("S", "C", 8, 1, 0, None), ("S", "D", 9, 1, 0, 99.0)]
    got = [(r.state, r.avg_temp) for r in period_mean_ranking(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [(None, 30.0), ("A", 10.0), ("B", 10.0), ("C", None)]
