"""Database catalog snapshots: keys, types and schema drift.

Four frames describe the databases: ``catalog_columns`` (one row per column),
``catalog_keys`` (key constraint columns), ``catalog_segments`` (storage
segments) and ``catalog_tables`` (tables with a text space report). Each row
carries the site and environment (DEV, SIT, UAT, PRD) it was taken from; a
*snapshot* is the set of rows with equal upper-cased (site, env). Every job
keeps site and env in front so one run covers all snapshots at once.

Scale notes: catalogs are small next to data tables, but the jobs are plain
aggregates and equi-joins on (site, env, table[, column]), so they scale
with the number of snapshots. Drift pairs production with other
environments by joining on (site, table, column), never by a cross join.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.catalog import (
    effective_length, is_binary, is_character, is_numeric, is_primary_key,
    is_temporal, type_family,
)
from quarry.operators.constraints import constraint_violations
from quarry.session import fresh_dir, fresh_table_name
from quarry.sources.tables import create_table_as, read_table

SNAPSHOT = ["site", "env"]
ENVIRONMENTS = ("DEV", "SIT", "UAT", "PRD")
PRODUCTION = "PRD"
SITE_PATTERN = r"[A-Za-z0-9]{5}"
# Ordinary type names (compared ignoring case); anything else is nonstandard.
ORDINARY_TYPES = ("char", "nchar", "varchar", "nvarchar", "numeric", "date", "datetime")
SIGNATURE = ["data_type", "eff_length", "num_precision", "num_scale"]
COLUMN_FIELDS = ["table_name", "column_name", "data_type", "data_length", "column_order", "is_pk",
                 "num_precision", "num_scale", "model_data_type", "table_comment", "column_comment",
                 "char_length", "octet_length"]
# Fields whose difference between environments counts as a changed column.
COMPARED_FIELDS = ["data_type", "data_length", "is_pk", "num_precision", "num_scale"]


def snapshots(df: DataFrame) -> DataFrame:
    """Rows with site and env upper-cased, so each snapshot is one group."""
    return df.withColumn("site", F.upper("site")).withColumn("env", F.upper("env"))


def distinct_snapshots(df: DataFrame) -> DataFrame:
    """Snapshot rows with identical rows counted once."""
    return snapshots(df).distinct()


def read_catalog(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------- tables and keys

def list_tables(tables: DataFrame, catalog: str | None = None, schema: str | None = None,
                names: list[str] | None = None) -> DataFrame:
    """Base tables of each snapshot, sorted by site, env and name; on request
    only those of one catalog or schema, or on a list of names."""
    scope = F.col("table_type") == "BASE TABLE"
    for column, values in (("table_catalog", catalog and [catalog]), ("table_schema", schema and [schema]), ("table_name", names)):
        if values is not None:
            scope = scope & F.col(column).isin(values)
    return (
        snapshots(tables).filter(scope)
        .select("site", "env", "table_catalog", "table_schema", "table_name").distinct()
        .orderBy("site", "env", "table_name", F.asc_nulls_first("table_catalog"), F.asc_nulls_first("table_schema"))
    )


def catalog_totals(columns: DataFrame) -> DataFrame:
    """Tables and tables with a primary-key column ('Y') per snapshot."""
    return snapshots(columns).groupBy(*SNAPSHOT).agg(
        F.countDistinct("table_name").alias("table_count"),
        F.countDistinct(F.when(F.col("is_pk") == "Y", F.col("table_name"))).alias("pk_table_count"),
    )


def column_counts(columns: DataFrame) -> DataFrame:
    """Distinct non-null column names per table and snapshot."""
    return snapshots(columns).groupBy("site", "env", "table_name").agg(
        F.countDistinct("column_name").alias("column_count"))


def describe_tables(columns: DataFrame, names: list[str] | None = None,
                    prefixes: tuple[str, ...] = ("ACCOUNT", "Account")) -> DataFrame:
    """All catalog rows of the named tables (by default, those whose name
    starts with one of ``prefixes``)."""
    snap = snapshots(columns)
    if names is not None:
        cond = F.col("table_name").isin(*names)
    else:
        cond = F.lit(False)
        for p in prefixes:
            cond = cond | F.col("table_name").startswith(p)
    return snap.filter(cond).select("site", "env", *COLUMN_FIELDS)


def primary_key_tables(keys: DataFrame) -> DataFrame:
    """(site, env, table_name) having a primary-key constraint row."""
    return snapshots(keys).filter(is_primary_key("constraint_type")).select(*SNAPSHOT, "table_name").distinct()


def tables_without_pk(tables: DataFrame, keys: DataFrame) -> DataFrame:
    """Base tables of each snapshot without a primary-key constraint."""
    base = snapshots(tables).filter(F.col("table_type") == "BASE TABLE").select(*SNAPSHOT, "table_name").distinct()
    return base.join(primary_key_tables(keys), ["site", "env", "table_name"], "left_anti")


def pk_column_counts(tables: DataFrame, keys: DataFrame) -> DataFrame:
    """Primary-key columns of every listed table; 0 when it has none."""
    listed = snapshots(tables).select(*SNAPSHOT, "table_name").distinct()
    pk = snapshots(keys).filter(is_primary_key("constraint_type")).groupBy(*SNAPSHOT, "table_name") \
        .agg(F.countDistinct("column_name").alias("pk_columns"))
    return listed.join(pk, ["site", "env", "table_name"], "left") \
        .select(*SNAPSHOT, "table_name", F.coalesce("pk_columns", F.lit(0).cast("bigint")).alias("pk_columns"))


def pk_column_counts_from_flags(columns: DataFrame) -> DataFrame:
    """Primary-key columns per table from the catalog's own key flag (is_pk
    'Y'), for catalogs that come without key constraints; 0 when none."""
    return snapshots(columns).groupBy(*SNAPSHOT, "table_name").agg(
        F.countDistinct(F.when(F.col("is_pk") == "Y", F.col("column_name"))).alias("pk_columns"))


def key_column_counts(columns: DataFrame, tables: DataFrame, keys: DataFrame) -> DataFrame:
    """Columns of each base table that belong to any key constraint."""
    base = snapshots(tables).filter(F.col("table_type") == "BASE TABLE").select(*SNAPSHOT, "table_name").distinct()
    key_cols = snapshots(keys).select(*SNAPSHOT, "table_name", "column_name").distinct()
    in_key = snapshots(columns).select(*SNAPSHOT, "table_name", "column_name") \
        .join(key_cols, ["site", "env", "table_name", "column_name"], "left_semi") \
        .groupBy(*SNAPSHOT, "table_name").agg(F.countDistinct("column_name").alias("key_columns"))
    return base.join(in_key, ["site", "env", "table_name"], "left") \
        .select(*SNAPSHOT, "table_name", F.coalesce("key_columns", F.lit(0).cast("bigint")).alias("key_columns"))


# ---------------------------------------------------------------- types

def with_signature(columns: DataFrame) -> DataFrame:
    return columns.withColumn("eff_length", effective_length("data_type", "char_length", "octet_length"))


def type_histogram(columns: DataFrame) -> DataFrame:
    return distinct_snapshots(columns).groupBy(*SNAPSHOT, "data_type").agg(F.count(F.lit(1)).alias("column_count"))


def type_signatures(columns: DataFrame) -> DataFrame:
    """Columns per (type, effective length, precision, scale)."""
    return with_signature(distinct_snapshots(columns)).groupBy(*SNAPSHOT, *SIGNATURE) \
        .agg(F.count(F.lit(1)).alias("column_count"))


def oversized_types(columns: DataFrame, limit: int = 4000) -> DataFrame:
    """Distinct signatures whose effective length, precision or scale exceeds ``limit``."""
    sig = with_signature(snapshots(columns))
    big = (F.col("eff_length") > limit) | (F.col("num_precision") > limit) | (F.col("num_scale") > limit)
    return sig.filter(big).select(*SNAPSHOT, *SIGNATURE).distinct()


def nonstandard_types(columns: DataFrame, ordinary: tuple[str, ...] = ORDINARY_TYPES) -> DataFrame:
    """Distinct signatures of non-null types outside the ordinary list."""
    sig = with_signature(snapshots(columns))
    odd = F.col("data_type").isNotNull() & ~F.lower("data_type").isin(*ordinary)
    return sig.filter(odd).select(*SNAPSHOT, *SIGNATURE).distinct()


def special_type_counts(columns: DataFrame) -> DataFrame:
    """Per table and type, the columns that are neither numeric, character nor temporal."""
    snap = distinct_snapshots(columns)
    special = type_family("data_type").isin("binary", "long_text", "other")
    return snap.filter(special).groupBy(*SNAPSHOT, "table_name", "data_type") \
        .agg(F.count(F.lit(1)).alias("column_count"))


def precision_scale_label(precision: Column, scale: Column) -> Column:
    """'p.s' with a null part written as nothing: '.', '.0', '10.2'."""
    return F.concat(F.coalesce(precision.cast("string"), F.lit("")), F.lit("."),
                    F.coalesce(scale.cast("string"), F.lit("")))


def precision_scale_histogram(columns: DataFrame) -> DataFrame:
    snap = distinct_snapshots(columns).filter(is_numeric("data_type"))
    return snap.groupBy(*SNAPSHOT, "num_precision", "num_scale").agg(F.count(F.lit(1)).alias("column_count")) \
        .select(*SNAPSHOT, "num_precision", "num_scale",
                precision_scale_label(F.col("num_precision"), F.col("num_scale")).alias("label"), "column_count")


def char_length_histogram(columns: DataFrame) -> DataFrame:
    return distinct_snapshots(columns).filter(is_character("data_type")) \
        .groupBy(*SNAPSHOT, "data_type", "data_length").agg(F.count(F.lit(1)).alias("column_count"))


def char_width_per_table(columns: DataFrame, length_col: str = "data_length") -> DataFrame:
    """Sum of declared character-column lengths per table, widest first."""
    return (
        distinct_snapshots(columns).filter(is_character("data_type"))
        .groupBy(*SNAPSHOT, "table_name").agg(F.sum(length_col).cast("bigint").alias("char_width"))
        .orderBy(F.desc_nulls_last("char_width"), "table_name", "site", "env")
    )


def row_width_per_table(columns: DataFrame) -> DataFrame:
    """Declared row width without binary columns: data_length plus precision."""
    width = F.col("data_length") + F.coalesce(F.col("num_precision"), F.lit(0))
    return (
        distinct_snapshots(columns).filter(~F.coalesce(is_binary("data_type"), F.lit(False)))
        .groupBy(*SNAPSHOT, "table_name").agg(F.sum(width).cast("bigint").alias("row_width"))
        .orderBy(F.desc_nulls_last("row_width"), "table_name", "site", "env")
    )


def binary_columns(columns: DataFrame) -> DataFrame:
    return snapshots(columns).filter(is_binary("data_type")) \
        .select(*SNAPSHOT, "table_name", "column_name", "data_type").distinct()


def temporal_columns(columns: DataFrame) -> DataFrame:
    return snapshots(columns).filter(is_temporal("data_type")) \
        .select(*SNAPSHOT, "table_name", "column_name", "data_type").distinct() \
        .orderBy("column_name", "table_name", "site", "env", "data_type")


def temporal_name_frequency(columns: DataFrame) -> DataFrame:
    return snapshots(columns).filter(is_temporal("data_type")).groupBy(*SNAPSHOT, "column_name") \
        .agg(F.countDistinct("table_name").alias("table_count"))


def temporal_tables(columns: DataFrame) -> DataFrame:
    return snapshots(columns).filter(is_temporal("data_type")).select(*SNAPSHOT, "table_name").distinct()


def temporal_tables_with_pk(columns: DataFrame, keys: DataFrame) -> DataFrame:
    return temporal_tables(columns).join(primary_key_tables(keys), ["site", "env", "table_name"], "left_semi")


def type_variety(columns: DataFrame, having_type: str = "TIMESTAMP(6)") -> DataFrame:
    """Distinct non-null types per table, for tables with a column of ``having_type`` (any case)."""
    snap = snapshots(columns)
    having = snap.filter(F.upper("data_type") == having_type.upper()).select(*SNAPSHOT, "table_name").distinct()
    return snap.join(having, ["site", "env", "table_name"], "left_semi") \
        .groupBy(*SNAPSHOT, "table_name").agg(F.countDistinct("data_type").alias("type_count"))


# ---------------------------------------------------------------- one snapshot

def load_catalog_snapshot(columns: DataFrame, site: str | None = None, env: str = PRODUCTION) -> DataFrame:
    """One environment's column catalog for one site, without site and env.

    ``site`` must be five letters or digits and ``env`` one of DEV, SIT, UAT,
    PRD, in any case; anything else raises ValueError. Without a site, the
    smallest upper-cased site present is used."""
    if env is None or env.upper() not in ENVIRONMENTS:
        raise ValueError(f"environment must be one of {', '.join(ENVIRONMENTS)}, got {env!r}")
    if site is not None and not re.fullmatch(SITE_PATTERN, site):
        raise ValueError(f"site must be five letters or digits, got {site!r}")
    snap = snapshots(columns)
    wanted = F.lit(site.upper()) if site is not None else snap.agg(F.min("site")).scalar()
    return snap.filter((F.col("site") == wanted) & (F.col("env") == env.upper())).select(*COLUMN_FIELDS)


# ---------------------------------------------------------------- drift

def _production_and_others(columns: DataFrame) -> tuple[DataFrame, DataFrame]:
    snap = snapshots(columns)
    return snap.filter(F.col("env") == PRODUCTION), snap.filter(F.col("env") != PRODUCTION)


def extra_tables(columns: DataFrame) -> DataFrame:
    """Per site and non-production env: production tables missing from it."""
    prd, other = _production_and_others(columns)
    prd_tables = prd.filter(F.col("table_name").isNotNull()).select("site", "table_name").distinct()
    envs = other.select("site", "env").distinct()
    other_tables = other.select("site", "env", "table_name").distinct()
    return prd_tables.join(envs, "site").join(other_tables, ["site", "env", "table_name"], "left_anti") \
        .select("site", "env", "table_name")


def _column_pairs(columns: DataFrame) -> DataFrame:
    """Every production row paired with every row of another env of the same
    site with the same table and column (identical rows once)."""
    prd, other = _production_and_others(distinct_snapshots(columns))
    p = prd.select("site", "table_name", "column_name", *[F.col(c).alias(c + "_prd") for c in COMPARED_FIELDS])
    o = other.select("site", "env", "table_name", "column_name",
                     *[F.col(c).alias(c + "_other") for c in COMPARED_FIELDS])
    return p.join(o, ["site", "table_name", "column_name"])


def _differs() -> Column:
    cond = F.lit(False)
    for c in COMPARED_FIELDS:
        cond = cond | ~F.col(c + "_prd").eqNullSafe(F.col(c + "_other"))
    return cond


def changed_columns(columns: DataFrame) -> DataFrame:
    """Pairs of production and other-env rows of one column that differ in
    type, length, key flag, precision or scale (null equals null)."""
    return _column_pairs(columns).filter(_differs()).select(
        "site", "env", "table_name", "column_name",
        *[c + "_prd" for c in COMPARED_FIELDS], *[c + "_other" for c in COMPARED_FIELDS])


def extra_columns(columns: DataFrame) -> DataFrame:
    """Production columns missing from another env, for tables both have."""
    prd, other = _production_and_others(columns)
    prd_cols = prd.select("site", "table_name", "column_name").distinct()
    other_tables = other.select("site", "env", "table_name").distinct()
    other_cols = other.select("site", "env", "table_name", "column_name").distinct()
    return prd_cols.join(other_tables, ["site", "table_name"]) \
        .join(other_cols, ["site", "env", "table_name", "column_name"], "left_anti") \
        .select("site", "env", "table_name", "column_name")


def catalog_key_violations(columns: DataFrame) -> DataFrame:
    """Rows each snapshot's key (table, column) and NOT NULL fields reject."""
    return constraint_violations(snapshots(columns), ["table_name", "column_name"],
                                 ["table_name", "column_name", "data_type", "data_length"],
                                 group=SNAPSHOT, null_problem="null_required")


def schema_drift_report(columns: DataFrame) -> DataFrame:
    """Extra tables, extra columns and changed columns of every site's
    non-production environments against production, in one frame."""
    tables = extra_tables(columns).select(
        "site", "env", F.lit("extra_table").alias("kind"), "table_name", F.lit(None).cast("string").alias("column_name"))
    cols = extra_columns(columns).select("site", "env", F.lit("extra_column").alias("kind"), "table_name", "column_name")
    changed = _column_pairs(columns).filter(_differs()).select(
        "site", "env", F.lit("changed_column").alias("kind"), "table_name", "column_name").distinct()
    return tables.unionByName(cols).unionByName(changed)


# ---------------------------------------------------------------- jobs

def _cols(spark, root):
    return read_catalog(spark, root, "catalog_columns")


def _keys(spark, root):
    return read_catalog(spark, root, "catalog_keys")


def _tables(spark, root):
    return read_catalog(spark, root, "catalog_tables")


def list_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Base tables of each snapshot, sorted."""
    return list_tables(_tables(spark, root))


def catalog_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Tables and tables with a primary-key column per snapshot."""
    return catalog_totals(_cols(spark, root))


def column_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Columns per table and snapshot."""
    return column_counts(_cols(spark, root))


def describe_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows of the tables whose names start with ACCOUNT or Account."""
    return describe_tables(_cols(spark, root))


def type_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Columns per data type and snapshot."""
    return type_histogram(_cols(spark, root))


def type_signatures_job(spark: SparkSession, root: str) -> DataFrame:
    """Columns per type, effective length, precision and scale."""
    return type_signatures(_cols(spark, root))


def oversized_types_job(spark: SparkSession, root: str) -> DataFrame:
    """Type signatures whose length, precision or scale exceeds 4000."""
    return oversized_types(_cols(spark, root), 4000)


def nonstandard_types_job(spark: SparkSession, root: str) -> DataFrame:
    """Type signatures outside the ordinary types."""
    return nonstandard_types(_cols(spark, root))


def special_type_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Columns per table and type that are neither numeric, character nor temporal."""
    return special_type_counts(_cols(spark, root))


def precision_scale_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Numeric columns per precision and scale, with a 'p.s' label."""
    return precision_scale_histogram(_cols(spark, root))


def char_length_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Character columns per type and declared length."""
    return char_length_histogram(_cols(spark, root))


def char_width_per_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Sum of declared character lengths per table, widest first."""
    return char_width_per_table(_cols(spark, root))


def row_width_per_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Declared row width per table without binary columns, widest first."""
    return row_width_per_table(_cols(spark, root))


def binary_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Binary columns of each snapshot."""
    return binary_columns(_cols(spark, root))


def temporal_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Date and time columns, ordered by column name."""
    return temporal_columns(_cols(spark, root))


def temporal_name_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    """How many tables have a date or time column of each name."""
    return temporal_name_frequency(_cols(spark, root))


def temporal_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Tables with a date or time column."""
    return temporal_tables(_cols(spark, root))


def temporal_tables_with_pk_job(spark: SparkSession, root: str) -> DataFrame:
    """Tables with a date or time column and a primary key."""
    return temporal_tables_with_pk(_cols(spark, root), _keys(spark, root))


def type_variety_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct types per table, for tables with a TIMESTAMP(6) column."""
    return type_variety(_cols(spark, root), "TIMESTAMP(6)")


def tables_with_pk_job(spark: SparkSession, root: str) -> DataFrame:
    """Tables with a primary-key constraint, per snapshot."""
    return primary_key_tables(_keys(spark, root))


def tables_without_pk_job(spark: SparkSession, root: str) -> DataFrame:
    """Base tables without a primary-key constraint, per snapshot."""
    return tables_without_pk(_tables(spark, root), _keys(spark, root))


def pk_column_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key columns of every listed table, 0 when none."""
    return pk_column_counts(_tables(spark, root), _keys(spark, root))


def key_column_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Columns of each base table that belong to any key constraint."""
    return key_column_counts(_cols(spark, root), _tables(spark, root), _keys(spark, root))


def load_catalog_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """The production column catalog of the smallest site."""
    return load_catalog_snapshot(_cols(spark, root), None, PRODUCTION)


def extra_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Production tables missing from each other environment of the site."""
    return extra_tables(_cols(spark, root))


def changed_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Production and other-environment rows of one column that differ."""
    return changed_columns(_cols(spark, root))


def extra_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Production columns missing from another environment, for shared tables."""
    return extra_columns(_cols(spark, root))


def catalog_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate keys and missing required fields per snapshot."""
    return catalog_key_violations(_cols(spark, root))


def schema_drift_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Check every snapshot's keys and required fields, keep the findings
    beside the report, and store the drift report as a table."""
    columns = _cols(spark, root)
    out = fresh_dir(spark, "schema_drift")
    catalog_key_violations(columns).write.mode("errorifexists").parquet(out + "/violations")
    return create_table_as(schema_drift_report(columns), fresh_table_name("schema_drift_report"), out + "/report")


def drift_summary(columns: DataFrame) -> DataFrame:
    """Per site, non-production env and kind of drift, the number of findings."""
    return schema_drift_report(columns).groupBy("site", "env", "kind").agg(F.count(F.lit(1)).alias("findings"))


def drift_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Drift findings per site, environment and kind."""
    return drift_summary(_cols(spark, root))


def key_drift(keys: DataFrame) -> DataFrame:
    """Primary-key columns that differ between a site's production and
    another environment, for tables with a primary key on both sides:
    (site, env, table_name, column_name, side) with side 'production_only'
    or 'environment_only'."""
    pk = snapshots(keys).filter(is_primary_key("constraint_type")) \
        .select("site", "env", "table_name", "column_name").distinct()
    prd = pk.filter(F.col("env") == PRODUCTION).drop("env")
    other = pk.filter(F.col("env") != PRODUCTION)
    both = prd.select("site", "table_name").distinct() \
        .join(other.select("site", "env", "table_name").distinct(), ["site", "table_name"])
    prd_cols = prd.join(both, ["site", "table_name"])
    only_prd = prd_cols.join(other, ["site", "env", "table_name", "column_name"], "left_anti") \
        .withColumn("side", F.lit("production_only"))
    only_env = other.join(both, ["site", "env", "table_name"], "left_semi") \
        .join(prd, ["site", "table_name", "column_name"], "left_anti").withColumn("side", F.lit("environment_only"))
    cols = ["site", "env", "table_name", "column_name", "side"]
    return only_prd.select(*cols).unionByName(only_env.select(*cols))


def key_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key columns on one side only between production and another environment."""
    return key_drift(_keys(spark, root))


def env_coverage(columns: DataFrame) -> DataFrame:
    """Per site, which environments have a column catalog snapshot and how
    many, to see where drift against production cannot be measured."""
    snap = snapshots(columns).select("site", "env").distinct()
    flags = [F.max(F.when(F.col("env") == e, True).otherwise(False)).alias(f"has_{e.lower()}") for e in ENVIRONMENTS]
    return snap.groupBy("site").agg(*flags, F.count(F.lit(1)).alias("snapshots"))


def env_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Which environments of each site have a catalog snapshot."""
    return env_coverage(_cols(spark, root))
