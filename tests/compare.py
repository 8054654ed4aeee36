"""Helpers to compare Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("request_log", "topic_messages", "sword_purchases", "horse_purchases", "guild_actions")


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(norm_value(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def spark_bag(df) -> Counter:
    return bag([tuple(r) for r in df.collect()])


def duck_bag(con, sql: str) -> Counter:
    return bag(con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).items())[:n]
    only_b = list((b - a).items())[:n]
    return f"only in spark: {only_a}\nonly in duckdb: {only_b}"
