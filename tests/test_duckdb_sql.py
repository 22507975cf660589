"""Every job that has DuckDB SQL beside it returns the same rows as DuckDB running
that SQL over the same tables (sf0.01 and the table copy with nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.oracle import assert_same_rows, duckdb_connection

WORKLOADS = ["readings", "series", "text", "text_index", "players", "deposits", "league", "ratings", "similar", "catalog", "sync", "sizing"]
ORDERED = {"snapshot_at", "list_tables", "summer_state_ranking", "temporal_columns", "char_width_per_table",
           "row_width_per_table", "top_words"}


def _cases():
    cases = []
    for workload in WORKLOADS:
        plans = importlib.import_module(f"quarry.plans.{workload}")
        sqls = importlib.import_module(f"quarry.plans.{workload}_sql")
        for const in dir(sqls):
            if not const.endswith("_SQL") or const.startswith("_"):
                continue
            name = const[: -len("_SQL")].lower()
            job = getattr(plans, f"{name}_job", None)
            if job is not None:
                cases.append(pytest.param(name, job, getattr(sqls, const), id=f"{workload}.{name}"))
    return cases


CASES = _cases()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if request.param == "odd" and not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    return root, duckdb_connection(root)


def test_cases_found():
    assert len(CASES) >= 80


@pytest.mark.parametrize("name,job,sql", CASES)
def test_job_matches_duckdb_sql(spark, tables, name, job, sql):
    root, con = tables
    assert_same_rows(job(spark, root), con, sql, ordered=False)
    if name in ORDERED:
        assert_same_rows(job(spark, root), con, sql, ordered=True)
