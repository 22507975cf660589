"""Plain text files: one row per line, and keyed lines split into label and body."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.parsing import strip_trailing_cr
from quarry.functions.text import keyed_ref, keyed_text


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """Lines of text files as a ``line`` column (LF or CR LF endings)."""
    return spark.read.text(paths).withColumnRenamed("value", "line")


def read_keyed_text(spark: SparkSession, paths) -> DataFrame:
    """(ref, text) of keyed text files: the label before the first tab and
    the body up to a second tab; lines without a tab have a null body."""
    line = strip_trailing_cr("line")
    return read_lines(spark, paths).select(keyed_ref(line).alias("ref"), keyed_text(line).alias("text"))
