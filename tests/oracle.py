"""Comparing a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb

ROUND = 6


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table under ``root``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, ROUND)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    got = rows_of_spark(spark_df)
    want = rows_of_duckdb(con, sql)
    if ordered:
        assert got == want, f"order differs: first rows {got[:5]} vs {want[:5]}"
        return
    g, w = Counter(got), Counter(want)
    missing = list((w - g).items())[:5]
    extra = list((g - w).items())[:5]
    assert g == w, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
