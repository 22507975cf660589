"""Gapless numbering agrees with a brute-force sort whatever the partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.numbering import number_rows
from quarry.plans.deposits import dedupe_and_number


def _key(v):
    return (v is not None, v)


@pytest.mark.parametrize("partitions", [1, 3, 8, 17])
def test_number_rows_matches_sorted_enumeration(spark, partitions):
    rnd = random.Random(partitions)
    rows = [(rnd.choice(["b", "a", None, "Ä", "a b", ""]), rnd.randint(0, 50)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    got = number_rows(df, [F.asc_nulls_first("k"), F.asc_nulls_first("v")], partitions=partitions).collect()
    want = sorted(rows, key=lambda r: (_key(r[0]), _key(r[1])))
    assert sorted(r.id for r in got) == list(range(1, len(rows) + 1))
    by_id = sorted(got, key=lambda r: r.id)
    assert [(r.k, r.v) for r in by_id] == want


def test_dedupe_and_number_keeps_spaces_and_case(spark):
    rows = [(1, "X", " Gold"), (2, "X", "Gold"), (3, "X", "Gold"), (4, None, "Gold"), (5, "x", None),
            (6, "X", "Copper, Iron"), (7, "X", "Iron, Copper")]
    df = spark.createDataFrame(rows, "dep_id long, country string, commodity string")
    got = [(r.id, r.country, r.commodity) for r in dedupe_and_number(df).orderBy("id").collect()]
    assert got == [(1, None, "Gold"), (2, "X", " Gold"), (3, "X", "Copper, Iron"), (4, "X", "Gold"),
                   (5, "X", "Iron, Copper"), (6, "x", None)]
