"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = ["pre_billing", "billing", "pending", "rejected", "accepted", "payments", "invoices", "resend_rules", "alerts", "export_ledger",
          "inbox_lines", "carriers", "icd_codes", "address_ref", "registry", "lookups"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted(zip(v["key"], [norm(x) for x in v["value"]], strict=True)))
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return tuple(sorted((k, norm(x)) for k, x in v))
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql, name=""):
    a = collections.Counter(rows_of_spark(spark_df))
    b = collections.Counter(rows_of_duck(con, sql))
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{name}: spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
            f"only in spark: {str(only_a)[:1500]}\nonly in duckdb: {str(only_b)[:1500]}")
