"""Compares a Spark job's result with a DuckDB reference query.

Both sides are turned into lists of plain Python tuples: timestamps become
naive UTC datetimes, decimals and floats are compared with a small relative
tolerance, and rows are sorted so that order does not matter.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["game_log", "ip_rules", "action_log", "access_docs", "purchases"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:+030.6f}") for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], context: str = "") -> None:
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{context}: row width differs at {i}: {ra} vs {re_}"
        if not all(_close(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"{context}: row {i} differs:\n  got      {ra}\n  expected {re_}")


def assert_matches_sql(df, sql: str, data_dir: str, context: str = "") -> None:
    cols, actual = spark_rows(df)
    ecols, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in ecols], f"{context}: columns {cols} vs {ecols}"
    assert_same_rows(actual, expected, context)
