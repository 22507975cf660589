"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions import (
    decimal_number, effective_length, keyed_ref, keyed_text, season_of, size_text_to_mb,
    strip_trailing_cr, tenths_f_to_celsius, tokens, type_family, whole_number,
)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whole_number(spark):
    got = _one(spark, ["7", " 07", "07 ", "\t12\r", "7.5", "", None, "MONTH", "-3", "+4", "99999999999"],
               whole_number)
    assert got == [7, 7, 7, 12, None, None, None, None, -3, 4, None]


def test_decimal_number(spark):
    got = _one(spark, ["715.0", " 715", "M", "-", "", None, "-12.5", ".5", "1e5", "NaN"], decimal_number)
    assert got == [715.0, 715.0, None, None, None, None, -12.5, 0.5, None, None]


def test_tenths_f_to_celsius(spark):
    got = _one(spark, [320.0, 2120.0, None], tenths_f_to_celsius, "v double")
    assert got[0] == 0.0 and abs(got[1] - 100.0) < 1e-12 and got[2] is None


def test_season_of(spark):
    got = _one(spark, [1, 3, 6, 9, 12, 0, 13, None], season_of, "v int")
    assert got == ["winter", "spring", "summer", "autumn", "winter", None, None, None]


def test_keyed_lines(spark):
    lines = ["Book 1:1\tsome text", "no tab here", "Book 1:2\t", "Book 1:3\ttext\tnote", "B 1:4\ttext\r",
             "B 1:5\ttext\r\r"]
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    line = strip_trailing_cr("v")
    rows = df.select(keyed_ref(line).alias("r"), keyed_text(line).alias("t")).collect()
    assert [(r.r, r.t) for r in rows] == [
        ("Book 1:1", "some text"), ("no tab here", None), ("Book 1:2", ""), ("Book 1:3", "text"),
        ("B 1:4", "text"), ("B 1:5", "text\r")]


def test_tokens_never_empty(spark):
    got = _one(spark, ["  a  b\tc\u000bd\fe  ", "", None], tokens)
    assert got == [["a", "b", "c", "d", "e"], [], None]


def test_type_family(spark):
    got = _one(spark, ["VARCHAR2", "nvarchar", "NUMBER", "int", "TIMESTAMP(6)", "datetime2", "BLOB", "image",
                       "CLOB", "text", "xml", None], type_family)
    assert got == ["character", "character", "numeric", "numeric", "temporal", "other", "binary", "binary",
                   "long_text", "long_text", "other", "other"]


def test_effective_length(spark):
    df = spark.createDataFrame(
        [("nvarchar", 10, 20), ("NCHAR", None, 8), ("varchar", 30, 30), ("int", None, None), ("nvarchar", 5, None)],
        "t string, c long, o long")
    got = [r[0] for r in df.select(effective_length("t", "c", "o")).collect()]
    assert got == [20, 8, 30, 0, None]


def test_size_text_to_mb(spark):
    got = _one(spark, ["1024 KB", " 2048 KB", "0 KB", "KB", "", None, "abc KB"], size_text_to_mb)
    assert got == [1.0, 2.0, 0.0, None, None, None, None]


def test_type_family_with_dialect_rules(spark):
    got = _one(spark, ["int", "NUMBER", "DATE", "image"], lambda c: type_family(c, {"numeric": ("NUMBER",)}))
    assert got == ["other", "numeric", "temporal", "binary"]


def test_scale_settings():
    from quarry.session import scale_settings
    big = scale_settings(100 * 1024 ** 4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 819200
    small = scale_settings(10 * 1024 ** 2, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"
