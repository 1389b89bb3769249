"""Run reference SQL in DuckDB over the same Parquet tables and compare."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["txn_feed", "fx_feed", "rate_book", "fact_store", "rollup_store"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df_rows):
    return [tuple(norm(x) for x in r) for r in df_rows]


def _order_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, sql: str, folder: str, ordered: bool = False):
    got = rows_of(spark_df.collect())
    want = rows_of(duck(folder).execute(sql).fetchall())
    if not ordered:
        got, want = sorted(got, key=_order_key), sorted(want, key=_order_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
