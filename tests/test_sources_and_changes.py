"""Sources, sinks and table changes: CSV and ORC round trips, partition
replacement, stored bytes, and the delete/update/insert jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans.deposits import CSV_SCHEMA
from quarry.plans.ratings import (
    delete_matching_ratings, low_ratings_outside_years, read_movies, read_ratings,
)
from quarry.sources.csv import merge_csv_parts, read_csv, register_external_csv, write_delimited
from quarry.sources.orc import write_orc_partitioned


def test_csv_round_trip_keeps_quotes_commas_and_spaces(spark):
    rows = [(1, "A, B", 'say "hi"'), (2, "", None), (3, " pad ", "Tin-tungsten,bismuth"), (4, None, "x\ty")]
    df = spark.createDataFrame(rows, "dep_id long, country string, commodity string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_delimited(df, path, header=True, line_sep="\r\n")
    back = register_external_csv(spark, "csv_round_trip_test", path, CSV_SCHEMA)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, "A, B", 'say "hi"'), (2, None, None), (3, " pad ", "Tin-tungsten,bismuth"), (4, None, "x\ty")]
    assert not any("\r" in (v or "") for r in back.collect() for v in r[1:])


@pytest.mark.parametrize("line_sep", ["\n", "\r\n"])
def test_csv_values_keep_line_breaks(spark, line_sep):
    rows = [(1, "two\nlines", "Gold"), (2, "A", "x\n\ny")]
    path = tempfile.mkdtemp(prefix="csvb-") + "/out"
    write_delimited(spark.createDataFrame(rows, CSV_SCHEMA), path, header=True, line_sep=line_sep)
    named = register_external_csv(spark, f"csv_line_breaks_{len(line_sep)}", path, CSV_SCHEMA)
    assert sorted(map(tuple, named.collect())) == rows
    assert sorted(map(tuple, merge_csv_parts(spark, [path], CSV_SCHEMA).collect())) == rows


def test_a_second_load_replaces_the_first(spark, data_dir):
    from quarry.plans.readings import load_readings_job
    first = load_readings_job(spark, f"{data_dir}/sf0.01", "loaded_twice").count()
    second = load_readings_job(spark, f"{data_dir}/sf0.001", "loaded_twice").count()
    assert spark.table("loaded_twice").count() == second < first


def test_changes_leave_the_input_as_it_is(spark, data_dir):
    from quarry.plans.ratings import delete_low_ratings_job, raise_year_of_top_movies_job
    root = f"{data_dir}/sf0.001"
    before = read_ratings(spark, root).count()
    assert delete_low_ratings_job(spark, root).count() < before == read_ratings(spark, root).count()
    assert raise_year_of_top_movies_job(spark, root).count() == read_movies(spark, root).count()


def test_csv_header_in_other_order_fails(spark):
    folder = tempfile.mkdtemp(prefix="csvh-")
    good, bad = folder + "/good", folder + "/bad"
    df = spark.createDataFrame([(1, "A", "Gold")], "dep_id long, country string, commodity string")
    write_delimited(df, good, header=True)
    write_delimited(df.select("country", "dep_id", "commodity"), bad, header=True)
    assert merge_csv_parts(spark, [good], CSV_SCHEMA).count() == 1
    with pytest.raises(Exception):
        read_csv(spark, [good, bad], CSV_SCHEMA, header=True).collect()


def test_orc_reload_replaces_only_its_partition(spark):
    path = tempfile.mkdtemp(prefix="orc-") + "/t"
    first = spark.createDataFrame([(1, "Gold", "A"), (2, "Iron", "B"), (3, "Tin", None), (4, "Zinc", "")],
                                  "id long, commodity string, country string")
    table = write_orc_partitioned(first, path, ["country"])
    assert table.columns == ["id", "commodity", "country"]
    assert sorted((r.id, r.country) for r in table.collect()) == [(1, "A"), (2, "B"), (3, None), (4, None)]
    reload = spark.createDataFrame([(9, "Copper", "A")], "id long, commodity string, country string")
    table = write_orc_partitioned(reload, path, ["country"])
    assert sorted((r.id, r.country) for r in table.collect()) == [(2, "B"), (3, None), (4, None), (9, "A")]
    files = [f for _, _, fs in os.walk(path) for f in fs if f.endswith(".orc")]
    assert files and all(".snappy." in f for f in files)


def test_delete_and_low_ratings_partition_known_ratings(spark, data_dir):
    root = f"{data_dir}/odd"
    ratings, movies = read_ratings(spark, root), read_movies(spark, root)
    known = ratings.join(movies.select("movie_id").distinct(), "movie_id", "left_semi").select(*ratings.columns)
    kept = delete_matching_ratings(known, movies)
    removed = low_ratings_outside_years(known, movies).drop("release_year")
    movies_unique = movies.select("movie_id").distinct().count() == movies.count()
    if movies_unique:
        assert kept.count() + removed.count() == known.count()
        assert kept.unionByName(removed).exceptAll(known).count() == 0
    assert kept.filter(F.col("stars") < 4).join(
        movies.filter("release_year < 1970 or release_year > 2000"), "movie_id", "left_semi").count() == 0


def test_stored_table_replace_and_append(spark):
    from quarry.sources.tables import append_to_table, replace_table, store_table
    folder = tempfile.mkdtemp(prefix="tbl-")
    df = spark.createDataFrame([(1, 3), (2, 5), (3, 1)], "movie_id long, stars int")
    store_table(df, "stored_ratings_test", folder + "/v1")
    replaced = replace_table(spark, "stored_ratings_test", lambda cur: cur.filter("stars >= 3"), folder + "/v2")
    assert sorted(r.movie_id for r in replaced.collect()) == [1, 2]
    # the first version is untouched; readers of the table see the new one
    assert spark.read.parquet(folder + "/v1").count() == 3
    appended = append_to_table(spark.createDataFrame([(5, 9)], "stars int, movie_id long"), "stored_ratings_test")
    assert sorted(tuple(r) for r in appended.collect()) == [(1, 3), (2, 5), (9, 5)]


def test_read_keyed_text_file(spark):
    from quarry.sources.text import read_keyed_text
    folder = tempfile.mkdtemp(prefix="txt-")
    with open(folder + "/part.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("Gen 1:1\tIn the beginning\r\nno tab\nGen 1:2\tand\textra\n")
    got = [tuple(r) for r in read_keyed_text(spark, folder).collect()]
    assert got == [("Gen 1:1", "In the beginning"), ("no tab", None), ("Gen 1:2", "and")]


def test_load_parquet_typed(spark):
    from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType
    from quarry.sources.tables import load_parquet_typed
    staging = spark.createDataFrame([(" 07", "715.0", "x"), ("7.5", "M", None), ("", " 1", "y")],
                                    "month string, temp string, name string")
    schema = StructType([StructField("month", IntegerType()), StructField("temp", DoubleType()),
                         StructField("name", StringType())])
    out = load_parquet_typed(staging, schema, tempfile.mkdtemp(prefix="typed-") + "/t")
    assert out.schema == schema
    rows = {r.name: (r.month, r.temp) for r in out.collect()}
    assert rows == {"x": (7, 715.0), None: (None, None), "y": (None, 1.0)}


def test_inferred_csv_types_and_round_trip(spark, data_dir):
    from quarry.plans.readings import readings_csv_inferred_job, readings_csv_roundtrip_job
    from quarry.sources.csv import read_csv_inferred
    folder = tempfile.mkdtemp(prefix="infer-") + "/t"
    df = spark.createDataFrame([("7", "715.0", "A, B"), ("12", " 32", None)], "m string, t string, n string")
    write_delimited(df, folder, header=True)
    back = read_csv_inferred(spark, [folder])
    assert back.dtypes == [("m", "int"), ("t", "double"), ("n", "string")]
    assert sorted(tuple(r) for r in back.collect()) == [(7, 715.0, "A, B"), (12, 32.0, None)]
    # header lines inside the readings keep every column textual; the values
    # then match the declared-schema round trip exactly
    root = f"{data_dir}/sf0.001"
    inferred = readings_csv_inferred_job(spark, root)
    declared = readings_csv_roundtrip_job(spark, root)
    assert inferred.columns == declared.columns
    if all(t == "string" for _, t in inferred.dtypes):
        assert inferred.exceptAll(declared).count() == 0 and declared.exceptAll(inferred).count() == 0


def test_named_orc_table_partition_replacement(spark):
    from quarry.sources.orc import create_orc_table, replace_orc_partitions
    folder = tempfile.mkdtemp(prefix="orct-")
    first = spark.createDataFrame([(1, "Gold", "A"), (2, "Iron", "B")], "id long, commodity string, country string")
    create_orc_table(first, "orc_by_country_test", ["country"], folder + "/t")
    reload = spark.createDataFrame([("A", 7, "Tin")], "country string, id long, commodity string")
    table = replace_orc_partitions(reload, "orc_by_country_test")
    assert sorted(tuple(r) for r in table.collect()) == [(2, "Iron", "B"), (7, "Tin", "A")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_views_stack(spark):
    from quarry.sources.tables import define_view
    define_view(spark.range(5), "numbers_view_test")
    define_view(spark.sql("SELECT id * 2 AS twice FROM numbers_view_test"), "twice_view_test")
    assert [r.twice for r in spark.sql("SELECT twice FROM twice_view_test ORDER BY twice").collect()] == [0, 2, 4, 6, 8]
