"""Mining districts against a comparison of all deposits, and proposed keys
against a trial of all sets of columns. Places and rows are made up or given."""

from __future__ import annotations

import math
import os
import random
from itertools import combinations, product

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.plans import districts, relations


def grouped(places, reach):
    """The smallest id linked with each, by comparing all pairs."""
    group = {i: i for i in places}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for (i, a), (j, b) in combinations(places.items(), 2):
        (la, oa), (lb, ob) = ([math.radians(v) for v in p] for p in (a, b))
        h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
        if 2 * 6371 * math.asin(min(1, math.sqrt(h))) <= reach:
            one, other = sorted((top(i), top(j)))
            group[other] = one
    return {i: top(i) for i in places}


@pytest.mark.parametrize("reach", [25.0, 90.0])
def test_districts_equal_a_comparison_of_all_pairs(spark, reach):
    rnd = random.Random(6)
    places = {}
    for lat, lon in ((10, 20), (0, 180), (90, 0), (-89.9, 50), (47, -120)):
        for _ in range(90):
            o = lon + rnd.gauss(0, 0.9)
            places[len(places)] = (max(-90.0, min(90.0, lat + rnd.gauss(0, 0.9))), (o + 180) % 360 - 180)
    rows = [(i, *p) for i, p in places.items()] + [(3, *places[3]), (900, *places[5]), (901, None, 5.0), (902, 91.0, 5.0), (903, 5.0, 181.0)]
    found = districts.mining_districts(spark.createDataFrame(rows, "dep_id long, latitude double, longitude double"), reach).collect()
    expected = grouped(places | {900: places[5]}, reach)
    assert {r.dep_id: r.district_id for r in found} == expected and len(found) == len(expected)
    sizes = list(expected.values())
    assert all(r.deposit_count == sizes.count(r.district_id) for r in found) and len(set(sizes)) > 5


def test_districts_of_given_deposits(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = duckdb.sql(f"SELECT DISTINCT dep_id, latitude, longitude FROM '{root}/deposits.parquet' "
                      "WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").fetchall()
    found = districts.mining_districts_job(spark, root).collect()
    assert {r.dep_id: r.district_id for r in found} == grouped({i: (a, b) for i, a, b in rows}, 25)


def test_groups_are_found_among_cubes_not_deposits(spark, monkeypatch):
    linked = []
    whole = districts.connected_components
    monkeypatch.setattr(districts, "connected_components", lambda links: linked.append(links.count()) or whole(links))
    close = spark.range(3000).selectExpr("id AS dep_id", "45 + (id % 50) / 500 AS latitude", "7 + (id DIV 50) / 500 AS longitude")
    assert {r.district_id for r in districts.mining_districts(close).collect()} == {0}
    assert sum(linked) < 100


def test_keys_of_tables_without_any(spark):
    one = spark.createDataFrame([(1, 1), (1, 1)], "a int, b int")
    assert relations.smallest_keys(one) == [("a",), ("b",)]
    assert relations.smallest_keys(one.limit(0)) == []
    assert relations.smallest_keys(spark.createDataFrame([(1, None), (1, 2)], "a int, b int")) == []


def test_keys_of_several_columns(spark):
    pairs = spark.createDataFrame([(a, b, (a + b) % 3, 7, None) for a, b in product(range(3), repeat=2)] * 2, "a int, b int, c int, d int, e int")
    assert sorted(relations.smallest_keys(pairs)) == [("a", "b"), ("a", "c"), ("b", "c")]
    triples = spark.createDataFrame([(a, b, c, (a + b + c) % 2) for a, b, c in product(range(2), repeat=3)], "a int, b int, c int, d int")
    assert sorted(relations.smallest_keys(triples)) == [*combinations("abcd", 3)]
    assert relations.smallest_keys(triples.select("a", "b", "c")) == [("a", "b", "c")]
    assert relations.smallest_keys(triples.select("a", "b", F.when(F.col("c") == 1, 1).alias("c"))) == []


def test_a_key_of_one_column_takes_two_readings(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(i):
        read.add(1)
        return i

    rows = spark.range(50).select(F.udf(counted, "long")("id").alias("id"), (F.col("id") % 5).alias("a"), (F.col("id") % 7).alias("b"))
    assert relations.smallest_keys(rows) == [("id",)]
    assert read.value == 100
