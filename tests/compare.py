"""Helpers to compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def normalize(v):
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 6)
    if isinstance(v, float):
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(normalize(x) for x in r) for r in rows)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, folder: str, sql: str) -> str | None:
    """None when the Spark result equals the SQL result, else a short description."""
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    if list(cols) != list(got_cols):
        return f"columns differ: spark {got_cols} sql {cols}"
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(expected)
    if got == want:
        return None
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return f"rows differ: {sum(got.values())} vs {sum(want.values())}; only spark {extra}; only sql {missing}"
