"""Relations between tables against a comparison of all columns, estimated
readings against what is typical, and files stored in tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import pytest

from quarry.plans import expected, relations, stored_files
from quarry.plans.readings import read_raw_readings
from quarry.session import fresh_dir


def test_nulls_and_dates_are_no_keys(spark):
    day = datetime.date(2024, 1, 1)
    tables = {"a": spark.createDataFrame([(1, None, day), (2, "x", day)], "id int, code string, day date"),
              "b": spark.createDataFrame([(2, "x", None), (2, "x", None), (5, "1", 1)], "a_id long, code string, n int")}
    found = {tuple(r) for r in relations.find_foreign_keys(tables).collect()}
    assert found == {("a", "id", "b", "a_id", 2, 1, 0.5), ("b", "a_id", "a", "id", 2, 1, 0.5), ("a", "code", "b", "code", 1, 1, 1.0),
                     ("b", "n", "a", "id", 1, 1, 1.0)}


def test_values_are_counted_by_the_columns_that_hold_them(spark, monkeypatch):
    stored, write = [], relations.write_new_parquet
    monkeypatch.setattr(relations, "write_new_parquet", lambda df, path: stored.append(write(df, path)) or stored[-1])
    found = relations.find_foreign_keys({"a": spark.range(1000).toDF("id"), "b": spark.range(900, 1500).toDF("a_id")}).collect()
    assert {tuple(r)[:6] for r in found} == {("a", "id", "b", "a_id", 1000, 100), ("b", "a_id", "a", "id", 600, 100)}
    assert [s.count() for s in stored] == [3]


def test_relations_of_odd_rows(spark):
    tables = {"ids": spark.createDataFrame([(1, "x"), (2, "x"), (2, "x"), (3, None)], "id int, name string"),
              "refs": spark.createDataFrame([(1, None, "X"), (1, None, "x"), (None, None, ""), (9, None, "x")], "id long, gone long, name string"),
              "empty": spark.createDataFrame([], "id long, name string")}
    assert [tuple(r) for r in relations.find_foreign_keys(tables).collect()] == [("refs", "id", "ids", "id", 2, 1, 0.5)]
    assert relations.find_foreign_keys({"empty": tables["empty"]}).count() == 0


def test_estimates_know_warm_stations(spark):
    rows = [(f"s{s}", None if s % 3 else "x", m, d, h, float(10 * m + h + (s - 5) * (3 if d % 2 else 2)))
            for s in range(10) for m in (1, 2) for d in range(1, 8) for h in (0, 12)]
    readings = spark.createDataFrame(rows, "station string, state string, month int, day int, hour int, celsius double")
    path = fresh_dir(spark, "climate")
    expected.learn_climate(readings.filter("day <> 5"), path)
    model = expected.stored_climate(spark, path)
    found = expected.estimate_readings(readings.filter("day = 5").withColumnRenamed("celsius", "actual"), model)
    errors = expected.estimate_errors(found).first()
    assert errors.hours == 40 and errors.error < 0.5 * errors.error_of_typical
    new = spark.createDataFrame([("new", "y", 1, 1, 0)], "station string, state string, month int, day int, hour int")
    assert expected.estimate_readings(new, model).first().expected == pytest.approx(model.mean.first()[0])
    nothing = expected.learn_climate(readings.limit(0), fresh_dir(spark, "climate"))
    assert expected.estimate_readings(new, nothing).count() == 0


def test_estimates_of_held_out_days(spark, data_dir):
    found = expected.estimate_readings_job(spark, f"{data_dir}/sf0.01")
    assert found.columns == ["station", "state", "month", "day", "hour", "actual", "expected"]
    rows = found.collect()
    assert len({tuple(r)[:5] for r in rows}) == len(rows) > 0 and all(r.expected is not None for r in rows)
    assert {r.day for r in rows} == {5, 15, 25}
    readings = expected.usable_readings(read_raw_readings(spark, f"{data_dir}/sf0.01"))
    model = expected.learn_climate(readings.filter("day not in (5, 15, 25)"), fresh_dir(spark, "climate"))
    errors = expected.estimate_errors(expected.estimate_readings(found.withColumnRenamed("expected", "before"), model)).first()
    assert errors.error < 1.05 * errors.error_of_typical


def test_contents_are_stored_once(spark):
    cells = stored_files.binary_cells({"t": spark.createDataFrame([(b"ab",), (b"ab",), (b"",), (None,)], "f binary")})
    path = fresh_dir(spark, "contents")
    stored_files.store_contents(cells, path)
    assert spark.read.parquet(path).count() == 2
    digest = cells.filter("content = X'6162'").first().sha256
    assert [bytes(r.content) for r in stored_files.stored_content(spark, path, digest).collect()] == [b"ab"]
    assert stored_files.binary_cells({"t": spark.range(1)}) is None
