"""Invariants between jobs, on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import catalog, text


def test_length_histogram_adds_emptied_tokens(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        verses = text.read_verses(spark, f"{data_dir}/{scale}")
        words = text.word_count(verses).agg(F.sum("count")).first()[0]
        emptied = text.word_tokens(verses, keep_empty=True).filter(F.col("word") == "").count()
        hist = {r.length: r["count"] for r in text.word_length_histogram(verses).collect()}
        assert sum(hist.values()) == words + emptied
        assert hist.get(0, 0) == emptied


def test_primary_key_split_partitions_base_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    tables = spark.read.parquet(f"{root}/catalog_tables.parquet")
    keys = spark.read.parquet(f"{root}/catalog_keys.parquet")
    base = catalog.snapshots(tables).filter(F.col("table_type") == "BASE TABLE") \
        .select("site", "env", "table_name").distinct()
    with_pk = catalog.primary_key_tables(keys).join(base, ["site", "env", "table_name"], "left_semi")
    without_pk = catalog.tables_without_pk(tables, keys)
    assert with_pk.join(without_pk, ["site", "env", "table_name"]).count() == 0
    assert with_pk.count() + without_pk.count() == base.count()


def test_pk_counts_cover_every_listed_table(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    tables = spark.read.parquet(f"{root}/catalog_tables.parquet")
    keys = spark.read.parquet(f"{root}/catalog_keys.parquet")
    counts = catalog.pk_column_counts(tables, keys)
    listed = catalog.snapshots(tables).select("site", "env", "table_name").distinct()
    assert counts.count() == listed.count()
    with_pk = {tuple(r) for r in catalog.primary_key_tables(keys).join(listed, ["site", "env", "table_name"],
                                                                        "left_semi").collect()}
    positive = {(r.site, r.env, r.table_name) for r in counts.filter("pk_columns > 0").collect()}
    assert positive == with_pk
