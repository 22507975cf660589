"""Set operations on whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each distinct row (of ``cols``) once; nulls compare equal."""
    return (df.select(*cols) if cols else df).distinct()


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by position, keeping duplicates; the first frame names the
    columns. Unions are combined pairwise as a balanced tree so that hundreds
    of inputs keep the plan shallow."""
    if not frames:
        raise ValueError("union_all needs at least one frame")
    level = list(frames)
    while len(level) > 1:
        level = [level[i].union(level[i + 1]) if i + 1 < len(level) else level[i]
                 for i in range(0, len(level), 2)]
    return level[0]


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` that do not occur in ``right`` (SQL EXCEPT)."""
    return left.subtract(right)


def diff_rows(before: DataFrame, after: DataFrame, side_col: str = "side",
              copies_col: str = "copies") -> DataFrame:
    """Multiset difference in both directions: one row per distinct row and
    side ('before' or 'after') that holds it more often, with the surplus.

    Both inputs are tagged +1 / -1 and summed per row value, so the work is a
    single hash aggregate that combines map-side, whatever the duplication."""
    cols = before.columns
    tagged = before.select(*cols, F.lit(1).alias("_w")).union(after.select(*cols, F.lit(-1).alias("_w")))
    summed = tagged.groupBy(*cols).agg(F.sum("_w").cast("bigint").alias("_n")).filter(F.col("_n") != 0)
    return summed.select(
        *cols,
        F.when(F.col("_n") > 0, "before").otherwise("after").alias(side_col),
        F.abs("_n").alias(copies_col),
    )


def stack(frames: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """Union of frames with the same columns, each tagged with its name."""
    return union_all([df.select(F.lit(name).alias(name_col), *df.columns) for name, df in frames.items()])
