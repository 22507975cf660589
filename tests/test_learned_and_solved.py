"""Team strength against a direct solution, learned taste, schema changes, table
lists and commodity pairs. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from quarry.plans import deposits, strength, sync, taste
from quarry.session import fresh_dir


def test_strength_agrees_with_a_direct_solution(spark):
    rnd = random.Random(4)
    scores = {(m, t): rnd.randint(0, 3) for m in range(150) for t in rnd.sample(range(20), 2)} | {(900, 50): 1, (901, 50): 2, (901, 51): 2}
    rows = [(m, t, s) for (m, t), s in scores.items()] * 2 + [(500, 1, None), (500, 2, 1), (501, 1, 1), (501, 1, 3), (501, 2, 2), (None, 1, 1), (None, 2, 2)]
    met, won = Counter(), Counter()
    for (m, t), s in scores.items():
        for (m2, o), s2 in scores.items():
            if m == m2 and t != o:
                met[t, o] += 1
                won[t] += (s > s2) - (s < s2)
    teams = sorted({t for t, _ in met})
    system = np.array([[-met[t, o] if t != o else 2 + sum(met[t, x] for x in teams) for o in teams] for t in teams], dtype=float)
    want = np.linalg.solve(system, np.array([1 + won[t] / 2 for t in teams]))
    got = {r.team_id: r for r in strength.team_strength(spark.createDataFrame(rows, "match_id long, team_id long, score int")).collect()}
    assert sorted(got) == teams and np.allclose([got[t].strength for t in teams], want, atol=1e-9)
    assert np.mean([r.strength for r in got.values()]) == pytest.approx(0.5)
    assert all(got[t].meetings == sum(met[t, o] for o in teams) and got[t].wins - got[t].losses == won[t] for t in teams)


def test_taste_is_learned_from_the_other_pairs(spark):
    rnd = random.Random(8)
    generous, liked = [rnd.uniform(-1, 1) for _ in range(60)], [rnd.uniform(-1, 1) for _ in range(60)]
    rows = [(r, m, min(5, max(1, round(3 + generous[r] + liked[m] + rnd.gauss(0, 0.4))))) for r in range(60) for m in range(60) if rnd.random() < 0.5]
    pairs = taste.rated_pairs(spark.createDataFrame(rows + rows[:50], "reviewer_id long, movie_id long, stars int"))
    path = fresh_dir(spark, "taste")
    taste.learn_taste(pairs.filter(~taste.is_held_out()), path)
    model = taste.stored_taste(spark, path)
    predicted = taste.predict_stars(pairs.filter(taste.is_held_out()), model)
    errors = taste.prediction_errors(predicted, model).first()
    assert errors.pairs == predicted.count() and errors.error < 0.65 * errors.error_of_mean
    unknown = taste.predict_stars(spark.createDataFrame([(-5, 999)], "reviewer_id long, movie_id long"), model).first()
    assert unknown.predicted == pytest.approx(model.mean.first()["mean"])


def test_every_kind_of_schema_change(spark):
    def column(site, env, table, name, kind="int", length=4):
        return (site, env, table, name, kind, length, None, 1, None)
    data = [column("s", "prd", "T", "same"), column("S", "PRD", "T", "same"), column("s", "dev", "T", "same"),
            column("s", "prd", "T", "new"), column("s", "dev", "T", "old"), column("s", "prd", "T", "longer", length=9), column("s", "dev", "T", "longer"),
            column("s", "prd", "T", "two"), column("s", "prd", "T", "two", "text"), column("s", "dev", "T", "two"),
            column("s", "prd", "Created", "a"), column("s", "dev", "Dropped", "a"), column("no production", "dev", "T", "x")]
    frame = spark.createDataFrame(data, "site string, env string, table_name string, column_name string, data_type string, "
                                        "data_length long, is_pk string, num_precision int, num_scale int")
    got = {(r.action, r.table_name, r.column_name): r.data_length for r in sync.schema_sync_plan(frame).filter("site = 'S' and env = 'DEV'").collect()}
    assert got == {("create_table", "Created", None): None, ("add_column", "Created", "a"): 4, ("drop_table", "Dropped", None): None,
                   ("add_column", "T", "new"): 4, ("drop_column", "T", "old"): None, ("change_column", "T", "longer"): 9,
                   ("review_column", "T", "two"): None}
    assert sync.schema_sync_plan(frame).count() == 7


def test_pairs_of_commodities(spark):
    data = [(1, "Gold, silver ,Gold"), (1, "Gold, silver ,Gold"), (2, "SILVER,gold"), (3, "Tin"), (4, None), (5, ", ,"), (6, "gold,Tin")]
    got = sorted(map(tuple, deposits.commodity_associations(spark.createDataFrame(data, "dep_id long, commodity string")).collect()))
    # four deposits carry something: gold is in three, silver and tin in two each
    assert got == [("gold", "silver", 2, 3, 2, pytest.approx(2 * 4 / 6)), ("gold", "tin", 1, 3, 2, pytest.approx(4 / 6))]
