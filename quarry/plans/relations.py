"""Relations between the tables of a database that nobody wrote down: which
columns hold the values of which key columns, and which columns tell the rows
of a table apart.

Scale notes: every table is read once. Values are reduced, where they are
read, to one row per column and distinct value, of a fixed width whatever the
text. A value then meets only the columns that hold it, so no group is larger
than the number of columns. Most values are held by the same few lists of
columns; these are counted, and only they are compared. Sets of columns are
tried as keys by sketches of their distinct values, which move no rows; only
those that may be keys are checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType

from quarry.operators.sets import union_all
from quarry.plans.sizing import DATA_TABLES
from quarry.session import fresh_dir
from quarry.sources.tables import read_table, write_new_parquet

KINDS = {StringType: "text", ByteType: "number", ShortType: "number", IntegerType: "number", LongType: "number"}
COLUMN = ["table_name", "column_name"]
# Sketches of 2**12 buckets are off by under two parts in a hundred as a rule. Two are compared; seven times that counts as a no.
SKETCH_BUCKETS = 12
LEAST_SHARE = 0.85
SETS_AT_ONCE = 100


def column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, kind, value, repeated) of every distinct value
    of the text and whole-number columns; ``value`` is a digest, null for null.
    ``repeated`` tells whether it stands in two different rows."""
    parts = []
    for name, df in tables.items():
        row = F.xxhash64(*[part for c in df.columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())])
        cells = [F.struct(F.lit(f.name).alias("column_name"), F.lit(KINDS[type(f.dataType)]).alias("kind"),
                          F.unhex(F.sha2(F.col(f"`{f.name}`").cast("string").cast("binary"), 256)).alias("value"))
                 for f in df.schema.fields if type(f.dataType) in KINDS]
        if cells:
            parts.append(df.select(F.lit(name).alias("table_name"), row.alias("row"), F.inline(F.array(*cells))))
    return union_all(parts).groupBy(*COLUMN, "kind", "value").agg((F.min("row") != F.max("row")).alias("repeated"))


def _columns_together(values: DataFrame) -> DataFrame:
    """(columns, found): each list of columns that values stand in, and how
    many do, not counting null. ``no_key`` marks a column in which they are
    null or stand in two different rows."""
    column = F.struct(*COLUMN, (F.col("value").isNull() | F.col("repeated")).alias("no_key"))
    return values.groupBy("kind", "value").agg(F.sort_array(F.collect_list(column)).alias("columns")) \
        .groupBy("columns").agg(F.count("value").alias("found"))


def find_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, key_table, key_column, distinct_values,
    found_values, coverage) for every column that shares a value with a key
    column of the same kind, text or whole numbers. A key column has no nulls
    and no value in two different rows; exact copies of a row count as one. A
    coverage of 1 means that no reference is broken."""
    first = next(iter(tables.values()))
    together = write_new_parquet(_columns_together(column_values(tables)), fresh_dir(first.sparkSession, "columns_together"))
    columns = together.select("found", F.inline("columns")).groupBy(*COLUMN) \
        .agg(F.sum("found").alias("distinct_values"), F.max("no_key").alias("no_key"))
    keys = columns.filter(~F.col("no_key")).select(F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"))
    other = (F.col("table_name") != F.col("key_table")) | (F.col("column_name") != F.col("key_column"))
    found = together.select("found", "columns", F.inline("columns").alias("key_table", "key_column", "_")) \
        .join(keys, ["key_table", "key_column"]).select("found", "key_table", "key_column", F.inline("columns")).filter(other) \
        .groupBy(*COLUMN, "key_table", "key_column").agg(F.sum("found").alias("found_values"))
    return found.join(columns, COLUMN).select(*COLUMN, "key_table", "key_column", "distinct_values", "found_values",
                                              (F.col("found_values") / F.col("distinct_values")).alias("coverage"))


def _identity(columns: Iterable[str]) -> Column:
    """128 bits that tell combinations of values, nulls included, apart."""
    parts = [part for c in columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit("second"), *parts).alias("b"))


def _about_distinct(df: DataFrame, sets: list[tuple[str, ...]], *more: Column) -> Row:
    """Estimates of the distinct combinations of values in each of ``sets``,
    and ``more`` flags, each true if it is for any row."""
    # hashed first: sketches don't compile what they are given
    hashed = df.select(*[_identity(s)["a"].alias(f"set_{i}") for i, s in enumerate(sets)], *[c.alias(f"flag_{i}") for i, c in enumerate(more)])
    return hashed.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(f"set_{i}", SKETCH_BUCKETS)) for i in range(len(sets))],
                      *[F.max(f"flag_{i}") for i in range(len(more))]).first()


def _telling_apart(df: DataFrame, sets: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Those of ``sets`` of columns in which no two different rows agree."""
    if not sets:
        return []
    each = df.select(_identity(df.columns)["a"].alias("row"), F.posexplode(F.array(*[_identity(s) for s in sets])).alias("i", "values"))
    repeated = each.groupBy("i", "values.a", "values.b").agg(F.min("row").alias("one"), F.max("row").alias("other")).filter("one <> other")
    no_keys = {r.i for r in repeated.select("i").distinct().collect()}
    return [s for i, s in enumerate(sets) if i not in no_keys]


def _likely_keys(df: DataFrame, sets: list[tuple[str, ...]], least: float) -> list[tuple[str, ...]]:
    """Those of ``sets`` with about ``least`` combinations of values or more."""
    return [s for s, n in zip(sets, _about_distinct(df, sets)) if n >= least]


def _keys_among(df: DataFrame, sets: Iterable[tuple[str, ...]], least: float) -> list[tuple[str, ...]]:
    """Those of ``sets`` that tell all rows apart; likely ones are picked first if there are several."""
    found, left = [], iter(sets)
    while some := list(islice(left, SETS_AT_ONCE)):
        found += _telling_apart(df, _likely_keys(df, some, least) if len(some) > 1 else some)
    return found


def smallest_keys(df: DataFrame) -> list[tuple[str, ...]]:
    """The smallest sets of columns without nulls that no two different rows
    agree in. Exact copies of a row count as one.

    One reading tells which columns have nulls and which may be keys alone. If
    none is, a column without which the others are no key belongs to every
    key. Often those columns are a key already, and then it is the only
    smallest one."""
    names = sorted(df.columns)
    rows, *about = _about_distinct(df, [tuple(names), *[(c,) for c in names]], *[F.col(f"`{c}`").isNull() for c in names])
    least, distinct, nulls = rows * LEAST_SHARE, about[:len(names)], about[len(names):]
    columns = tuple(c for c, null in zip(names, nulls) if not null)
    if not least or not columns:
        return []
    if found := _telling_apart(df, [(c,) for c, n in zip(names, distinct) if c in columns and n >= least]):
        return found
    # without nulls, all columns tell different rows apart
    if len(columns) == 1 or len(columns) < len(names) and not _telling_apart(df, _likely_keys(df, [columns], least)):
        return []
    without = {c: tuple(o for o in columns if o != c) for c in columns}
    still_keys = _keys_among(df, without.values(), least) if len(columns) > 2 else []
    spare = [c for c, others in without.items() if others in still_keys]
    needed = [c for c in columns if c not in spare]
    for size in range(max(2, len(needed)), len(columns) - 1):
        sets = (tuple(sorted([*needed, *extra])) for extra in combinations(spare, size - len(needed)))
        if found := _keys_among(df, sets, least):
            return found
    return still_keys or [columns]


def propose_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_columns, column_count): the smallest keys of each table,
    their columns in order and joined by ', '. A table without a key or
    without rows has none."""
    spark = next(iter(tables.values())).sparkSession
    found = [(name, ", ".join(key), len(key)) for name, df in tables.items() for key in smallest_keys(df)]
    return spark.createDataFrame(found, "table_name string, key_columns string, column_count int")


# ---------------------------------------------------------------- jobs

def propose_primary_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """The smallest keys of the twelve data tables."""
    return propose_primary_keys({name: read_table(spark, root, name) for name in DATA_TABLES})


def find_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Undocumented relations between the twelve data tables."""
    return find_foreign_keys({name: read_table(spark, root, name) for name in DATA_TABLES})
