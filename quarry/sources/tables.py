"""Stored tables: one Parquet dataset per table under a root folder, plus the
writers the jobs use to persist their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType, StructType,
)

from quarry.functions.parsing import decimal_number, whole_number


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root``; with a schema, apply it on read
    instead of trusting the file footer."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def write_new_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table to a new folder ``path`` and return it read back.
    An existing folder is an error: nothing already stored is ever deleted,
    so a new version is written and readers are switched to it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_parquet(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a Parquet table and return the whole table."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def create_table_as(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Store a query result as a new named table (arrays included) and
    return it; an existing table of that name is an error."""
    writer = df.write.mode("errorifexists").format(fmt)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Name a frame for later SQL; views may be built on views."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def store_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``df`` as a new named table with its data at ``path``."""
    df.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def replace_table(spark: SparkSession, name: str, change, new_path: str) -> DataFrame:
    """Replace the contents of a stored table with ``change(current)``.

    The new contents are written to a new folder while the current version
    is still being read, and the table is then pointed at it; a reader sees
    either the old or the new version, never a half-written one. The old
    folder is left for the caller to retire."""
    new = change(spark.table(name))
    new.write.mode("errorifexists").parquet(new_path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new_path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_to_table(df: DataFrame, name: str) -> DataFrame:
    """Append rows to a stored table, matching columns by name."""
    df.write.mode("append").format("parquet").saveAsTable(name)
    df.sparkSession.catalog.refreshTable(name)
    return df.sparkSession.table(name)


def typed_frame(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert string staging columns to the types of ``schema`` by name.

    Integers take whole decimal numbers and decimals or doubles take decimal
    numbers (both after trimming white space); anything else becomes null
    instead of failing the load. Other types use a safe cast."""
    cols = []
    for field in schema.fields:
        t = field.dataType
        if isinstance(t, (ByteType, ShortType, IntegerType, LongType)):
            expr = whole_number(field.name, t.simpleString())
        elif isinstance(t, (DoubleType, FloatType, DecimalType)):
            expr = decimal_number(field.name).try_cast(t)
        elif isinstance(t, StringType):
            expr = F.col(field.name)
        else:
            expr = F.col(field.name).try_cast(t)
        cols.append(expr.alias(field.name))
    return df.select(*cols)


def load_parquet_typed(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    """Convert staging strings to ``schema`` and store them as a new Parquet table at ``path``."""
    return write_new_parquet(typed_frame(df, schema), path)
