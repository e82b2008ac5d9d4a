"""Comparing Spark results with reference SQL results run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("raw_events", "raw_batches", "country_codes")


def normalize(value):
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def as_multiset(rows) -> list:
    return sorted((normalize(tuple(r)) for r in rows), key=lambda r: repr(r))


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df: DataFrame, folder: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = df.collect()
    if ordered:
        assert [normalize(tuple(r)) for r in actual] == [normalize(tuple(r)) for r in expected]
    else:
        assert as_multiset(actual) == as_multiset(expected)
