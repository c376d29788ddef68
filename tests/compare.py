"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("friend_lists", "profiles", "movies", "raters", "movie_ratings", "movie_vectors", "specimens")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, datetime.datetime):
        return v.timestamp()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_sql(sql: str, data_dir: str, places: int = 9):
    con = duck(data_dir)
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x, places) for x in r) for r in rows), key=_key)


def rows_of_df(df, places: int = 9):
    return sorted((tuple(_norm(x, places) for x in r) for r in df.collect()), key=_key)


def assert_same_rows(df, sql: str, data_dir: str, places: int = 9):
    got = rows_of_df(df, places)
    want = rows_of_sql(sql, data_dir, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i}: {a} != {b}"
