"""Multiset comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = (
    "delivery_orders",
    "order_updates",
    "delivery_customers",
    "delivery_riders",
    "delivery_restaurants",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        if v != v:
            return "nan"
        return format(decimal.Decimal(repr(v)).normalize(), "f")
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(v) for v in r) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    cols, expected = rows_of_duck(con, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = rows_of_spark(df)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"{sum((expected - got).values())} rows missing, {sum((got - expected).values())} "
            f"unexpected\nmissing: {missing}\nunexpected: {extra}"
        )
