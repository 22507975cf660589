"""The streaming jobs run to completion over a table folder: each starts
with a fresh checkpoint, processes every file available now and returns
the published result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import fresh_dir
from quarry.sources.tables import table_path
from quarry.streaming.counts import current_top_states, current_word_counts, start_top_state_per_month, start_word_count
from quarry.streaming.ingest import ingest_readings, read_ingested


def table_glob(root: str, name: str) -> str:
    """A pattern that matches only the path of one table. Streams read the
    files it matches or, where a table is a folder, the files inside."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def readings_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Streams the readings file into the typed table and returns the table."""
    work = fresh_dir(spark, "readings_stream")
    ingest_readings(spark, table_glob(root, "readings"), work + "/table", work + "/checkpoint").awaitTermination()
    return read_ingested(spark, work + "/table")


def word_count_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Streams the verses into running word counts and returns the counts."""
    work = fresh_dir(spark, "word_count_stream")
    start_word_count(spark, table_glob(root, "verses"), work + "/log", work + "/checkpoint").awaitTermination()
    return current_word_counts(spark, work + "/log")


def top_state_per_month_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Streams the readings into running totals and returns the published answer."""
    work = fresh_dir(spark, "top_state_stream")
    start_top_state_per_month(spark, table_glob(root, "readings"), work + "/answer", work + "/checkpoint").awaitTermination()
    return current_top_states(spark, work + "/answer")
