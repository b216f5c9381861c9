"""Comparison helpers: run reference SQL in DuckDB and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLE_NAMES = (
    "basket_lines",
    "products",
    "promotions",
    "campaigns",
    "coupons",
    "campaign_targets",
    "redemptions",
    "demographics",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal(10) ** -2) if v == v else v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in row) for row in rows]
    return sorted(out, key=_key)


def sql_rows(base_dir: str, sql: str):
    con = duck(base_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same(spark_df, base_dir: str, sql: str, places: int = 6):
    got = normalise([tuple(r) for r in spark_df.collect()], places)
    want = normalise(sql_rows(base_dir, sql), places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
