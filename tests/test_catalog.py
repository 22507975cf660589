"""Catalog jobs: validation of snapshot names and drift invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans.catalog import (
    catalog_key_violations, changed_columns, extra_columns, extra_tables, load_catalog_snapshot,
    schema_drift_report,
)


def _catalog(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/catalog_columns.parquet")


@pytest.mark.parametrize("site,env", [("AB12", "PRD"), ("AB12CD", "PRD"), ("AB_12", "PRD"), ("AB123", "QA"),
                                      ("AB123", "prod"), ("AB123", None)])
def test_bad_snapshot_names_are_rejected(spark, data_dir, site, env):
    with pytest.raises(ValueError):
        load_catalog_snapshot(_catalog(spark, data_dir), site, env)


def test_snapshot_lookup_ignores_case(spark, data_dir):
    cat = _catalog(spark, data_dir)
    site = cat.select(F.upper("site")).first()[0]
    a = load_catalog_snapshot(cat, site.lower(), "prd").count()
    b = load_catalog_snapshot(cat, site, "PRD").count()
    assert a == b


def test_catalog_has_no_drift_from_itself(spark, data_dir):
    prd = _catalog(spark, data_dir).filter(F.upper("env") == "PRD")
    twin = prd.unionByName(prd.withColumn("env", F.lit("DEV")))
    assert extra_tables(twin).count() == 0
    assert extra_columns(twin).count() == 0
    # rows repeated within a snapshot with different values still pair up; only
    # exact copies compare equal, so a catalog without key violations has none
    clean_keys = catalog_key_violations(prd).filter("problem = 'duplicate_key'").select("table_name", "column_name")
    clean = prd.join(clean_keys, ["table_name", "column_name"], "left_anti")
    clean_twin = clean.unionByName(clean.withColumn("env", F.lit("DEV")))
    assert changed_columns(clean_twin).count() == 0
    assert schema_drift_report(clean_twin).count() == 0


def test_drift_report_kinds(spark):
    rows = [("s0001", "PRD", "T", "A", "int", 4), ("s0001", "PRD", "T", "B", "int", 4),
            ("s0001", "PRD", "U", "A", "int", 4), ("S0001", "dev", "T", "A", "bigint", 8)]
    cat = spark.createDataFrame(rows, "site string, env string, table_name string, column_name string, "
                                      "data_type string, data_length long") \
        .select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("column_order", "int"), ("is_pk", "string"), ("num_precision", "int"), ("num_scale", "int"),
            ("model_data_type", "string"), ("table_comment", "string"), ("column_comment", "string"),
            ("char_length", "long"), ("octet_length", "long")]])
    got = sorted(tuple(r) for r in schema_drift_report(cat).collect())
    assert got == [("S0001", "DEV", "changed_column", "T", "A"), ("S0001", "DEV", "extra_column", "T", "B"),
                   ("S0001", "DEV", "extra_table", "U", None)]


def test_key_drift_sides(spark):
    from quarry.plans.catalog import key_drift
    rows = [("s0001", "PRD", "T", "P", "A"), ("s0001", "PRD", "T", "P", "B"), ("s0001", "dev", "T", "PRIMARY KEY", "A"),
            ("s0001", "dev", "T", "P", "C"), ("s0001", "DEV", "U", "P", "X"), ("s0001", "PRD", "V", "R", "Y"),
            ("s0001", "DEV", "V", "P", "Y")]
    keys = spark.createDataFrame(rows, "site string, env string, table_name string, constraint_type string, "
                                       "column_name string")
    got = sorted(tuple(r) for r in key_drift(keys).collect())
    assert got == [("S0001", "DEV", "T", "B", "production_only"), ("S0001", "DEV", "T", "C", "environment_only")]


def test_pk_counts_from_flags(spark, data_dir):
    from quarry.plans.catalog import pk_column_counts_from_flags
    cat = _catalog(spark, data_dir)
    got = pk_column_counts_from_flags(cat)
    flagged = cat.filter("is_pk = 'Y'").select(F.upper("site"), F.upper("env"), "table_name", "column_name").distinct()
    assert got.agg(F.sum("pk_columns")).first()[0] == flagged.count()
