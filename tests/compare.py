"""Comparing Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from ddlkeeper import schemas
from ddlkeeper.sources.tables import table_path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.ALL_TABLES:
        path = table_path(data_dir, name)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, ndigits):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, ndigits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), ndigits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, ndigits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, ndigits=6) -> Counter:
    return Counter(tuple(_norm(v, ndigits) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str, ndigits=6) -> Counter:
    return Counter(tuple(_norm(v, ndigits) for v in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 3) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    n_a = len(list((a - b).elements()))
    n_b = len(list((b - a).elements()))
    return f"spark-only {n_a}: {only_a}\nsql-only {n_b}: {only_b}"
