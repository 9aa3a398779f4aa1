"""Comparison helpers: Spark results against DuckDB reference SQL or Python."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("data_files", "free_space", "segments", "objects", "databases", "instances",
          "archived_log", "log_history", "backup_jobs", "sessions", "alert_lines",
          "bundle_files", "conversations", "log", "locked_object", "parameter", "log_checks")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    """Comparable form of a value: floats kept (compared with a tolerance later)."""
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    """Sort key with floats rounded coarsely, so near-equal rows line up."""
    def k(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else f"{v:.5g}"
        if isinstance(v, tuple):
            return tuple(k(x) for x in v)
        return repr(v)
    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(spark_df, con, sql, cols=None):
    cols = cols or spark_df.columns
    a = rows_of_spark(spark_df, cols)
    b = rows_of_duck(con, sql, cols)
    if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
        pairs = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
        only_a = [p[0] for p in pairs][:5]
        only_b = [p[1] for p in pairs][:5]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} reference rows\n"
                             f"only spark: {only_a}\nonly reference: {only_b}")
