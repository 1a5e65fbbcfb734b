"""Compare a Spark result with the rows of a reference SQL query run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["customers", "payments", "payment_events", "customer_events", "customer_snapshots"]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return v
    return v


def normalize(rows, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def diff_multisets(spark_rows, ref_rows, digits: int = 6):
    a, b = Counter(normalize(spark_rows, digits)), Counter(normalize(ref_rows, digits))
    return list((a - b).elements()), list((b - a).elements())
