"""Partitioned ORC tables whose partitions are replaced one at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def write_orc_partitioned(df: DataFrame, path: str, by: list[str], compression: str = "snappy") -> DataFrame:
    """Write ``df`` as ORC partitioned by ``by``, replacing only the
    partitions that occur in ``df`` (dynamic overwrite); the others stay.
    Returns the whole table read back, partition columns last."""
    (
        df.write.mode("overwrite").format("orc")
        .option("compression", compression)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .save(path)
    )
    data_cols = [f for f in df.schema.fields if f.name not in by]
    part_cols = [df.schema[c] for c in by]
    schema = StructType(data_cols + part_cols)
    return df.sparkSession.read.schema(schema).orc(path)


def create_orc_table(df: DataFrame, name: str, by: list[str], path: str, compression: str = "snappy") -> DataFrame:
    """Create a new named ORC table partitioned by ``by`` (partition columns
    last) at ``path``."""
    ordered = df.select(*[c for c in df.columns if c not in by], *by)
    (ordered.write.mode("errorifexists").format("orc").option("compression", compression)
     .partitionBy(*by).option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)


def replace_orc_partitions(df: DataFrame, name: str) -> DataFrame:
    """Replace, in the named partitioned table, exactly the partitions that
    occur in ``df``; every other partition stays. Columns are matched to the
    table by name and written in its order (partition columns last). The
    session's overwrite mode is switched to dynamic for the write only."""
    spark = df.sparkSession
    table_cols = spark.table(name).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*table_cols).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, before)
    spark.catalog.refreshTable(name)
    return spark.table(name)
