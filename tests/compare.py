"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events")


def duck_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("dec", "0" if value == 0 else str(value.normalize()))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.9g}"))
    if isinstance(value, int):
        return ("num", float(value)) if abs(value) < 2**53 else ("int", value)
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None))
    if isinstance(value, dt.date):
        return ("date", value)
    return ("str", str(value))


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, location: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset (or in order)."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck_rows(location, sql)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    if ordered:
        s_seq = [tuple(_norm(v) for v in r) for r in s_rows]
        d_seq = [tuple(_norm(v) for v in r) for r in d_rows]
        assert s_seq == d_seq
    s_set, d_set = normalise(s_rows), normalise(d_rows)
    if s_set != d_set:
        missing = [r for r in d_set if r not in s_set][:5]
        extra = [r for r in s_set if r not in d_set][:5]
        raise AssertionError(
            f"rows differ: spark={len(s_set)} sql={len(d_set)}\nmissing={missing}\nextra={extra}"
        )
    return len(s_set)
