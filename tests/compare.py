"""Comparing Spark results with DuckDB answers as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("traffic_readings", "raw_reading_lines", "poll_envelopes", "archived_stats", "warehouse_facts")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, digits: int = 6):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 6):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, ordered_by: int | None = None, descending: bool = False):
    """Equal as multisets; when ``ordered_by`` is a column index, the Spark rows
    must also be ordered on it."""
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    a, b = sorted(spark_rows, key=_sort_key), sorted(duck_rows, key=_sort_key)
    for x, y in zip(a, b):
        assert x == y, (x, y)
    if ordered_by is not None:
        keys = [r[ordered_by] for r in spark_rows]
        assert keys == sorted(keys, reverse=descending)
