"""Multiset comparison of a Spark result with DuckDB rows, tolerant only in the last bits of doubles."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return ("date", v.toordinal())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        return 0.0 if v == 0 else v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v!r:>40}" if not isinstance(v, float) else f"{v:+030.9f}") for v in row)


def rows_equal(a, b, rel=1e-9):
    if len(a) != len(b):
        return False
    for u, v in zip(a, b):
        if u is None or v is None:
            if u is not v:
                return False
        elif isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return True


def duck(data_folder: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ["raw_weather", "api_responses", "topic_messages"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_folder}/{t}.parquet'")
    return con.sql(sql).fetchall()


def assert_same_rows(spark_df, duck_rows, rel=1e-9):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), (len(left), len(right))
    for x, y in zip(left, right):
        assert rows_equal(x, y, rel), (x, y)
