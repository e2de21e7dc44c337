"""Comparing a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["trip_records", "trip_records_legacy", "taxi_zones", "landing_files"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 9):
    """A sortable, comparable form of a value; numbers rounded to ``digits`` significant digits."""
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.{digits}g}"))
    if isinstance(v, decimal.Decimal):
        return ("num", float(f"{float(v):.{digits}g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(f"{v:.{digits}g}")) if abs(v) > 2**53 else ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("str", str(v))


def _close(x, y) -> bool:
    if x == y:
        return True
    if x[0] == "num" and y[0] == "num":
        return math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9)
    return False


def rows_equal(spark_rows, duck_rows, columns):
    """Equal as multisets of rows; floating values equal within a relative 1e-9 (summation order)."""
    def key(t):
        return tuple(_norm(v, 6) for v in t)

    a = sorted((tuple(r[c] for c in columns) for r in spark_rows), key=key)
    b = sorted((tuple(r) for r in duck_rows), key=key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        nx, ny = [_norm(v, 17) for v in x], [_norm(v, 17) for v in y]
        if not all(_close(p, q) for p, q in zip(nx, ny)):
            return False, f"first difference: spark {x} vs duckdb {y}"
    return True, ""


def check_against_sql(df, sql: str, root: str):
    con = duck(root)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    assert cols == df.columns, f"columns {df.columns} != {cols}"
    ok, msg = rows_equal(df.collect(), duck_rows, df.columns)
    assert ok, msg
