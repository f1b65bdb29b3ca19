"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import Row


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    return value


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def rows_of(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, root: str, sql: str):
    cols, expected = duck(root, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = sorted(rows_of(df), key=repr)
    want = sorted((tuple(norm(v) for v in r) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
