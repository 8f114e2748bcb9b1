"""Comparison helpers: run a reference SQL statement in DuckDB over the same parquet tables and
compare its result with a Spark DataFrame as a multiset of rows."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["shop_customers", "shop_products", "shop_orders", "shop_order_lines", "order_payments",
          "order_docs", "app_users", "app_events", "billing_accounts", "billing_plans",
          "subscription_feed", "billing_invoices"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.000001"))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, data_dir: str, sql: str, ordered: bool = False):
    got = rows_of_spark(df)
    want = rows_of_sql(data_dir, sql)
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra} (got {len(got)}, want {len(want)})"
