"""Files kept in the binary columns of a database, pulled out of it.

Scale notes: all binary columns are read in one plan. Contents are compared by
their SHA-256 digest; equal ones are folded where they are read, so a file
stored in very many rows is moved once per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quarry.plans.sizing import session_tables


def binary_cells(tables: dict[str, DataFrame]) -> DataFrame | None:
    """(table_name, column_name, sha256, content) of every value of every
    binary column, nulls left out; None without such a column."""
    parts = [df.select(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.sha2(F.col(f"`{f.name}`"), 256).alias("sha256"),
                       F.col(f"`{f.name}`").alias("content")).filter(F.col("content").isNotNull())
             for name, df in tables.items() for f in df.schema.fields if isinstance(f.dataType, BinaryType)]
    return reduce(DataFrame.unionByName, parts) if parts else None


def store_contents(cells: DataFrame, path: str) -> None:
    """Store each distinct content once in the new folder ``path``, in
    sub-folders by the first two digits of its digest."""
    cells.select("sha256", "content").dropDuplicates(["sha256"]).withColumn("shelf", F.substring("sha256", 1, 2)) \
        .write.mode("errorifexists").partitionBy("shelf").parquet(path)


def stored_content(spark: SparkSession, path: str, sha256: str) -> DataFrame:
    """The content with a given digest (one row, or none); reads one sub-folder."""
    stored = spark.read.schema("sha256 string, content binary, shelf string").parquet(path)
    return stored.filter((F.col("shelf") == sha256[:2]) & (F.col("sha256") == sha256)).drop("shelf")


def extract_stored_files(spark: SparkSession, database: str, path: str) -> DataFrame:
    """Store the contents of all binary columns of a database in ``path`` and
    list them: (table_name, column_name, sha256, byte_count, copies), one row
    per column and distinct content; ``copies`` is the number of rows with it."""
    cells = binary_cells(session_tables(spark, database))
    if cells is None:
        return spark.createDataFrame([], "table_name string, column_name string, sha256 string, byte_count bigint, copies bigint")
    store_contents(cells, path)
    return cells.groupBy("table_name", "column_name", "sha256").agg(
        F.max(F.octet_length("content")).cast("bigint").alias("byte_count"), F.count(F.lit(1)).alias("copies"))
