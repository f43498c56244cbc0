"""Bag comparison of a Spark result with the same question asked of DuckDB in SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_VIEWS = ("shop_orders", "order_items", "order_payments", "order_reviews", "shop_customers",
                "shop_sellers", "shop_products", "geolocation", "category_translation")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_VIEWS:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, (int, float, decimal.Decimal)) and isinstance(b, (int, float, decimal.Decimal)):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-6, abs_tol=1e-6)
    return False


def assert_same_bag(df, folder: str, sql: str, columns: list[str] | None = None):
    con = duck(folder)
    got = sorted(rows_of_spark(df), key=_key)
    want = sorted(rows_of_duck(con, sql), key=_key)
    if columns is not None:
        assert df.columns == columns
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert all(_close(a, b) for a, b in zip(g, w)), f"\n got {g}\nwant {w}"
