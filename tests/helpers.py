"""Helpers shared by the tests: test-data folders, DuckDB statements and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

PING_TABLES = (
    "migration_stable",
    "migration_live",
    "baseline_stable",
    "baseline_live",
    "core_stable",
    "core_live",
    "ping_landings",
)


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in filter(lambda t: os.path.exists(f"{folder}/{t}.parquet"), PING_TABLES):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, float):
        return ("f", round(value, 9)) if not math.isnan(value) else ("f", "nan")
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("i", value)
    return ("v", value)


def same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert two row lists are equal as multisets, ints and floats compared by value."""
    a = Counter(tuple(_norm(v) for v in row) for row in actual)
    e = Counter(tuple(_norm(v) for v in row) for row in expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} vs {len(expected)} rows; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
