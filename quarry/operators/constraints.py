"""Checking the rows a key or NOT NULL constraint would reject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def constraint_violations(df: DataFrame, key: list[str], required: list[str],
                          group: list[str] | None = None, dup_problem: str = "duplicate_key",
                          null_problem: str = "null_required") -> DataFrame:
    """One row per key value held by more than one row (``dup_problem``) and
    one per key value with rows lacking a required field (``null_problem``),
    each with its number of rows. Null key parts compare equal. ``group``
    columns (such as a snapshot) are kept in front of the key.

    Both checks come out of a single aggregate over the key, which combines
    map-side, so a hot key costs one row per map task."""
    cols = (group or []) + key
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    counts = df.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(missing, 1)).alias("_missing"),
    )
    problems = F.array(
        F.when(F.col("_rows") > 1, F.struct(F.lit(dup_problem).alias("problem"), F.col("_rows").alias("row_count"))),
        F.when(F.col("_missing") > 0,
               F.struct(F.lit(null_problem).alias("problem"), F.col("_missing").alias("row_count"))),
    )
    return (
        counts.filter((F.col("_rows") > 1) | (F.col("_missing") > 0))
        .select(*cols, F.explode(problems).alias("_p"))
        .filter(F.col("_p").isNotNull())
        .select(*cols, "_p.problem", F.col("_p.row_count").cast("bigint").alias("row_count"))
    )
