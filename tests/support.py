"""Helpers shared by the tests: result normalisation and multiset comparison."""

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["well_logs", "log_messages", "las_lines", "well_headers", "header_loads", "curve_catalog", "page_cursors"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return norm(v.tolist(), digits)
    return v


def spark_rows(df, digits: int = 9):
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 9):
    return [tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def diff(a, b, limit: int = 5):
    """Multiset difference summary; empty string when equal."""
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return ""
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (f"rows {len(a)} vs {len(b)}; only in first: {only_a}; only in second: {only_b}")
