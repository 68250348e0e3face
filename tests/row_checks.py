"""Comparison of rows, and a runner for DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["org_lines", "fetch_responses", "repo_messages", "repo_updates", "repo_catalog", "repo_nodes"]


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run reference SQL in DuckDB with each input table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def normalized(rows) -> list[tuple]:
    """Rows as sortable tuples with floats rounded, for order-insensitive comparison."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same_rows(actual, expected) -> None:
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
