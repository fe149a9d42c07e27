"""Comparing a job's rows with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("topic_messages", "task_items", "stored_tasks", "progress_reports", "gen_settings")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def normal(value):
    """A value in a form both engines agree on, for multiset comparison."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return ("f", None if math.isnan(value) else round(value, 9))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("b", bytes(value))
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normal(value.asDict())
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("f", float(value))
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in rows)


def compare(spark_df, sql: str, tables_dir: str) -> list[str]:
    """Differences between a DataFrame and SQL over the tables; empty when they agree."""
    columns, expected = duckdb_rows(sql, tables_dir)
    problems = []
    if list(spark_df.columns) != columns:
        problems.append(f"columns differ: {spark_df.columns} vs {columns}")
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(expected)
    if got != want:
        extra = list((got - want).elements())[:3]
        missing = list((want - got).elements())[:3]
        problems.append(f"rows differ: {sum(got.values())} vs {sum(want.values())}; extra {extra}; missing {missing}")
    return problems
