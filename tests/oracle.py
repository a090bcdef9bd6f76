"""Comparison of a Spark result with the result of a SQL statement run by
DuckDB over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("purchases", "catalog", "users", "developers", "rating_events", "library_adds",
          "signups", "genre_picks", "price_requests", "purchase_times")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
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
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_match(spark_rows, duck_rows, ordered: bool = False, tol: float = 1e-6):
    """True when both row lists hold the same rows (in order if ``ordered``)."""
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if not ordered:
        a = sorted(a, key=lambda r: repr(tuple(_norm(x) for x in r)))
        b = sorted(b, key=lambda r: repr(tuple(_norm(x) for x in r)))
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, tol) for p, q in zip(x, y)):
            return False, f"row {i} differs: spark {x} vs sql {y}"
    return True, ""


def check(df, sql: str, data_dir: str, ordered: bool = False, tol: float = 1e-6):
    got = df.collect()
    want = duck(data_dir).execute(sql).fetchall()
    ok, msg = rows_match(got, want, ordered, tol)
    assert ok, msg
    return got
