"""Comparing a DataFrame with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ["auth_log", "mail_files", "pixel_rows", "stop_words"]


def _norm(value, digits: int):
    if isinstance(value, Row):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(df, digits: int = 6) -> list[tuple]:
    return sorted((_norm(r, digits) for r in df.collect()), key=repr)


def sql_rows(sql: str, tables_dir: str, digits: int = 6) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql).fetchall()
    return sorted((_norm(r, digits) for r in result), key=repr)


def assert_same_rows(df, sql: str, tables_dir: str, digits: int = 6) -> None:
    got, want = rows_of(df, digits), sql_rows(sql, tables_dir, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g!r} != {w!r}"
