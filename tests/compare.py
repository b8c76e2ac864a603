"""Result comparison helpers: Spark rows against DuckDB rows, as bags or in order."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone

import duckdb

TABLES = ("ident_lines", "ident_runs", "containers", "tool_registry")


def _norm(value):
    if isinstance(value, datetime):
        aware = value if value.tzinfo else value.astimezone()
        return aware.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, date):
        return value
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_bag(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
