"""Compare a Spark result with rows from DuckDB as multisets, with a tolerance for floating-point sums."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("speed_readings", "dense_readings", "collision_reports", "executor_log")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 4)
    return v


def _key(row) -> tuple:
    rounded = tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)
    exact = tuple((0, "") if v is None else (1, repr(v)) for v in row)
    return rounded + exact


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def differences(spark_rows: list[tuple], duck: list[tuple], ordered: bool = False, limit: int = 5) -> list[str]:
    """Human-readable differences between two row lists; empty when they agree."""
    if len(spark_rows) != len(duck):
        return [f"row counts differ: spark {len(spark_rows)} vs sql {len(duck)}"]
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = duck if ordered else sorted(duck, key=_key)
    out = []
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            out.append(f"spark {ra} != sql {rb}")
            if len(out) >= limit:
                break
    return out
