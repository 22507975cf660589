"""Delimited text: reading with a declared or inferred schema, writing quoted
CSV and tab-separated reports, and naming a folder as an external table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quoting as RFC 4180: a quote inside a quoted value is doubled.
RFC_QUOTING = {"quote": '"', "escape": '"'}


def read_csv(spark: SparkSession, paths, schema: StructType, sep: str = ",", header: bool = False,
             quote: str = '"', escape: str = '"', check_header: bool = True, line_breaks: bool = True) -> DataFrame:
    """Read CSV with a declared schema. Commas and line breaks inside quotes
    stay in the value; CR LF and LF line ends both work; empty fields read as
    null. A file is then read by one task; without ``line_breaks``, large files
    whose values hold none are split. With
    ``header``, each file's first line is skipped and, with
    ``check_header``, must name the schema's columns in the same order."""
    return (
        spark.read.schema(schema)
        .option("sep", sep).option("header", header)
        .option("quote", quote).option("escape", escape)
        .option("enforceSchema", not (header and check_header))
        .option("mode", "FAILFAST").option("multiLine", line_breaks)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )


def merge_csv_parts(spark: SparkSession, paths: list[str], schema: StructType, **options) -> DataFrame:
    """One table from several CSV files that each carry their own header."""
    return read_csv(spark, paths, schema, header=True, **options)


def read_csv_inferred(spark: SparkSession, paths, sep: str = ",") -> DataFrame:
    """Column names from the header line, types inferred from the values
    (one extra pass over the data)."""
    return (
        spark.read.option("header", True).option("inferSchema", True)
        .option("sep", sep).option("quote", '"').option("escape", '"').option("multiLine", True)
        .csv(paths)
    )


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    line_sep: str = "\n", mode: str = "errorifexists") -> None:
    """Write quoted CSV: values holding the separator, quotes or line breaks
    are quoted with inner quotes doubled; empty strings are written as empty
    fields, so they read back as null like nulls do."""
    (
        df.write.mode(mode)
        .option("sep", sep).option("header", header)
        .option("quote", '"').option("escape", '"')
        .option("emptyValue", "").option("nullValue", "")
        .option("lineSep", line_sep)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def register_external_csv(spark: SparkSession, name: str, path: str, schema: StructType,
                          **options) -> DataFrame:
    """Name a CSV folder as a new table without copying it; the data stays
    at ``path`` and the declared schema is applied on every read. An
    existing table of that name is an error."""
    opts = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", **{k: str(v) for k, v in options.items()}}
    spark.catalog.createTable(name, path=path, source="csv", schema=schema, **opts)
    return spark.table(name)
