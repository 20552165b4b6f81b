"""Helpers to compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "responses", "requests", "raw_tweets", "raw_submissions", "log_lines", "video_store", "jobs",
    "hubs", "circles", "pages", "documents",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable, comparable form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in df.collect())


def sql_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    order = [names.index(c) for c in columns]
    return Counter(tuple(norm(row[i]) for i in order) for row in rel.fetchall())


def diff(spark_df, con, sql: str) -> tuple[Counter, Counter]:
    """(rows only Spark gives, rows only the SQL gives)."""
    got = spark_rows(spark_df)
    want = sql_rows(con, sql, spark_df.columns)
    return got - want, want - got
