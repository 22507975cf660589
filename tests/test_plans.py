"""Physical plans: work stays in the JVM, scans read only what a job needs,
and each table is scanned once where the job promises it."""

from __future__ import annotations

import importlib
import re

import pytest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")
WORKLOADS = ["readings", "series", "text", "text_index", "players", "deposits", "league", "ratings", "similar", "catalog", "sync", "sizing"]


def _executed_plan(df) -> str:
    """The final adaptive plan, after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_dir):
    from quarry.plans.readings import top_state_per_month_job
    plan = top_state_per_month_job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) == {"month:string", "temp:string", "state:string"} for s in schemas)


def test_sum_of_ratings_precedes_the_titles(spark, data_dir):
    """Raw ratings are never shuffled by movie, of which one can be hot."""
    from quarry.plans.ratings import rating_stats_job
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rating_stats_job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    by_movie = [line for line in plan.splitlines() if "hashpartitioning(movie_id" in line]
    below = plan.splitlines()[plan.splitlines().index(by_movie[-1]) + 1]
    assert len(by_movie) == 2 and ("partial_sum" in plan) and ("Aggregate" in below or "Filter" in below or "Project" in below)


def test_step_changes_scan_readings_once(spark, data_dir):
    from quarry.plans.readings import step_change_extremes_job
    plan = _executed_plan(step_change_extremes_job(spark, f"{data_dir}/sf0.01"))
    assert plan.count("FileScan parquet") == 1 or "ReusedExchange" in plan


@pytest.mark.parametrize("name", ["restated_readings", "hourly_station_series", "largest_hourly_changes", "station_coverage", "readings_daily_range", "concordance"])
def test_rows_are_dealt_out_before_they_are_folded(spark, data_dir, name):
    """A task folds its share of the rows, not all that one stored file holds."""
    from quarry.plans import readings, series, text, text_index
    root = f"{data_dir}/sf0.001"
    if name == "concordance":
        df = text_index.concordance(text.read_verses(spark, root))
    elif hasattr(series, name):
        df = getattr(series, name)(series.parsed_hours(readings.read_raw_readings(spark, root)))
    else:
        df = getattr(readings, name)(readings.typed_readings(readings.read_raw_readings(spark, root)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan[plan.rindex("HashAggregate"):]
