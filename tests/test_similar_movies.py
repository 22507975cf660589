"""Similar movies against a comparison of all pairs, on made-up ratings."""

from __future__ import annotations

import random
from itertools import combinations

from quarry.plans import similar

RATINGS = "movie_id long, reviewer_id long, stars double"


def compared(fans, k):
    """The k most similar movies of each, by comparing all pairs."""
    found = {m: [] for m in fans}
    for a, b in combinations(fans, 2):
        shared = len(fans[a] & fans[b])
        if shared:
            for one, other in ((a, b), (b, a)):
                found[one].append((-shared / len(fans[a] | fans[b]), other, shared))
    return {(m, i, o, n) for m, rows in found.items() for i, (_, o, n) in enumerate(sorted(rows)[:k], 1)}


def test_similar_movies_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(4)
    fans = {m: {int(60 * rnd.random() ** 3) for _ in range(rnd.choice((1, 2, 3, 5, 30)))} for m in range(150)}
    rows = [(m, r, 4.0) for m, who in fans.items() for r in who]
    for k in (1, 10):
        found = similar.similar_movies(spark.createDataFrame(rows + rows[:50] + [(1, 99, 3.0)], RATINGS), k).collect()
        assert {(r.movie_id, r.position, r.similar_id, r.shared_fans) for r in found} == compared(fans, k)


def test_a_very_active_fan_does_not_pair_all_movies(spark):
    fans = spark.createDataFrame([(m, r) for m in range(400) for r in (-1, m)], "movie_id long, reviewer_id long")
    assert similar._pairs_to_compare(fans, 10).count() < 400 * 399 / 2 / 5


def test_a_very_active_fan_does_not_pair_movies_with_many_fans(spark):
    fans = spark.range(300 * 100).selectExpr("id % 300 AS movie_id", "id AS reviewer_id").union(spark.range(300).selectExpr("id", "-1L"))
    assert similar._pairs_to_compare(fans, 10).count() < 300 * 299 / 2 / 5


def test_ratings_without_reviewer_or_movie(spark):
    rows = [(1, 1, 4.0), (1, 2, 5.0), (1, None, 4.0), (1, None, 5.0), (2, 1, 4.0), (2, 1, 4.0), (2, 2, 4.0), (3, None, 4.0), (None, 1, 4.0), (None, 2, 4.0),
            (4, 1, None)]
    found = similar.similar_movies(spark.createDataFrame(rows, RATINGS)).collect()
    assert {tuple(r) for r in found} == {(1, 1, 2, 2, 2 / 3), (2, 1, 1, 2, 2 / 3)}
    assert similar.similar_movies(spark.createDataFrame([], RATINGS)).count() == 0


def test_pairs_are_dealt_out_to_all_tasks(spark):
    fans = spark.createDataFrame([(m, r) for m in range(40) for r in (-1, m // 2, m // 3)], "movie_id long, reviewer_id long").distinct()
    pairs = similar._pairs_to_compare(fans, 10)
    assert pairs.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
