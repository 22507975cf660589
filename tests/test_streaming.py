"""Streaming jobs resume after a stop without losing or repeating rows."""

from __future__ import annotations

import os
import tempfile

from quarry.plans.readings import RAW_SCHEMA, typed_readings
from quarry.plans.text import word_count
from quarry.streaming.counts import current_top_states, current_word_counts, start_top_state_per_month, start_word_count
from quarry.streaming.ingest import ingest_readings, read_ingested
from tests.oracle import rows_of_spark


def _batch(spark, rows, folder, name):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _reading(station, month, temp, state="AA"):
    return (station, month, "1", "0", temp, "", "1.0", "2.0", "", state, "SITE, AP")


def test_ingest_resumes_exactly_once(spark):
    work = tempfile.mkdtemp(prefix="ingest-")
    src, table, ckpt = work + "/in", work + "/table", work + "/ckpt"
    os.makedirs(src)
    first = [_reading("S1", "1", "320"), _reading("S1", "1", "320"), _reading("S2", "MONTH", "TEMP")]
    second = [_reading("S3", " 07", "715.0"), _reading("S4", "", "1")]
    _batch(spark, first, src, "b1")
    ingest_readings(spark, src + "/*", table, ckpt, max_files_per_trigger=1).awaitTermination()
    assert read_ingested(spark, table).count() == 2
    # a restart with nothing new adds nothing
    ingest_readings(spark, src + "/*", table, ckpt).awaitTermination()
    assert read_ingested(spark, table).count() == 2
    _batch(spark, second, src, "b2")
    ingest_readings(spark, src + "/*", table, ckpt).awaitTermination()
    got = sorted(rows_of_spark(read_ingested(spark, table)), key=str)
    want = sorted(rows_of_spark(typed_readings(spark.createDataFrame(first + second, RAW_SCHEMA))), key=str)
    assert got == want


def test_word_count_stream_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="words-")
    src, log, ckpt = work + "/in", work + "/log", work + "/ckpt"
    os.makedirs(src)
    parts = [[(1, "A 1:1\tthe men, the"), (2, "A 1:2\tMen!")], [(3, "A 1:3\tthe end"), (4, "no tab")]]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, "line_no long, line string").coalesce(1).write.parquet(f"{src}/b{i}")
        start_word_count(spark, src + "/*", log, ckpt).awaitTermination()
    got = {r.word: r["count"] for r in current_word_counts(spark, log).collect()}
    allrows = spark.createDataFrame(parts[0] + parts[1], "line_no long, line string")
    assert got == {r.word: r["count"] for r in word_count(allrows).collect()}
    assert got["the"] == 3


def test_word_count_snapshots_agree_with_the_log(spark):
    work = tempfile.mkdtemp(prefix="snap-")
    src, log, ckpt = work + "/in", work + "/log", work + "/ckpt"
    os.makedirs(src)
    batches = [[(1, "A\tx y")], [(2, "A\ty z")], [(3, "A\tz z")], [(4, "A\tw")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "line_no long, line string").coalesce(1).write.parquet(f"{src}/b{i}")
        start_word_count(spark, src + "/*", log, ckpt, snapshot_every=2).awaitTermination()
    assert os.path.isdir(log + "_snapshots")
    got = {r.word: r["count"] for r in current_word_counts(spark, log).collect()}
    assert got == {"x": 1, "y": 2, "z": 3, "w": 1}


def test_top_state_stream_updates_late_months(spark):
    work = tempfile.mkdtemp(prefix="hot-")
    src = work + "/in"
    os.makedirs(src)
    _batch(spark, [_reading("S1", "7", "900", "AA"), _reading("S2", "7", "800", "BB")], src, "b1")
    start_top_state_per_month(spark, src + "/*", work + "/answer", work + "/ckpt").awaitTermination()
    assert [r.state for r in current_top_states(spark, work + "/answer").collect()] == ["AA"]
    # late, hotter readings for the same month change the answer
    _batch(spark, [_reading("S2", "7", "1200", "BB"), _reading("S2", "7", "1200", "BB")], src, "b2")
    start_top_state_per_month(spark, src + "/*", work + "/answer", work + "/ckpt").awaitTermination()
    assert [r.state for r in current_top_states(spark, work + "/answer").collect()] == ["BB"]
