"""Gapless row numbers in a global order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: list[Column], id_col: str = "id",
                partitions: int | None = None) -> DataFrame:
    """Add ``id`` = 1, 2, ..., n following ``order``.

    The rows are range-partitioned on the order and sorted within each
    partition, then checkpointed once: range bounds come from a sample, so the
    partitioning must be fixed before it is used twice. Per-partition row
    counts (one row per partition) give each partition its offset; that tiny
    table is broadcast and added to the position inside the partition. Every
    step runs in parallel; nothing but the offsets crosses partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    placed = staged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = placed.join(F.broadcast(offsets), "_pid").select(
        (F.col("_off") + pos + 1).cast("bigint").alias(id_col), *df.columns)
    return numbered
