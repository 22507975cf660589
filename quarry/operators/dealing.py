"""Dealing rows out to tasks before they are folded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_out(df: DataFrame, *by: str) -> DataFrame:
    """``df`` with rows of equal ``by`` together, dealt out to as many tasks as
    the session shuffles to. Spark doesn't merge these into fewer, as it does
    by their stored size, which says little about the memory folding takes."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def distinct_in_shares(df: DataFrame, *by: str) -> DataFrame:
    """The distinct rows of ``df``, those of equal ``by`` in one task.

    Stored rows can be so compact that one task reads tens of millions of
    them, and folding those where they are read takes memory for each that is
    distinct. So they are dealt out first, by the first column of ``by`` and by
    where they stand: copies fold within 65,536 rows each, and no value
    burdens one task. What remains is dealt out by ``by`` and folded again."""
    block = F.shiftright(F.monotonically_increasing_id(), 16)
    folded = deal_out(df.withColumn("_block", block), by[0], "_block").distinct()
    return deal_out(folded.drop("_block"), *by).distinct()
