"""Streams and small jobs on tables and rows written for the test."""

from __future__ import annotations

from quarry.plans import deposits, league
from quarry.session import fresh_dir
from quarry.streaming import jobs


def test_streams_read_tables_stored_as_folders(spark, data_dir):
    root = fresh_dir(spark, "folder_tables")
    for name in ("readings", "verses"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    for job in (jobs.readings_stream_ingest_job, jobs.word_count_stream_job, jobs.top_state_per_month_stream_job):
        parts, whole = job(spark, root), job(spark, f"{data_dir}/sf0.001")
        assert parts.count() == whole.count() > 0


def test_head_to_head_counts_matches_once(spark):
    rows = [(1, 7, 3), (1, 8, 1), (1, 8, 1), (2, 8, 2), (2, 7, 2), (3, 7, None), (3, 8, 1), (4, 7, 1), (4, 7, 5), (4, 8, 3), (5, 9, 1)]
    found = league.head_to_head(spark.createDataFrame(rows, "match_id long, team_id long, score int")).collect()
    assert [tuple(r) for r in found] == [(7, 8, 4, 1, 0, 1)]


def test_ore_type_mix_folds_spelling_and_copies(spark):
    rows = [(1, "vein", "Gold, silver"), (1, "vein", "Gold, silver"), (2, "vein", " GOLD,gold,"), (3, None, "Gold"), (4, "vein", None)]
    found = deposits.ore_type_mix(spark.createDataFrame(rows, "dep_id long, ore_type string, commodity string")).collect()
    assert {tuple(r) for r in found} == {("vein", "gold", 2), ("vein", "silver", 1), (None, "gold", 1)}
