"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("readings", "reading_changes", "model_log", "status_log", "saved_models",
          "model_centres")


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int | None):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if digits is not None else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(norm(float(x), digits) for x in v.toArray())
    return v


def _sort_key(row) -> str:
    """Sort key that is stable under last-digit float differences."""
    return repr(tuple(float(f"{v:.6g}") if isinstance(v, float) else v for v in row))


def rows_of(rows, digits=None) -> list[tuple]:
    out = [tuple(norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, folder: str, sql: str, digits: int | None = None,
                rel: float = 1e-9) -> int:
    """Equal as multisets of rows; floats equal up to ``rel`` (summation order differs)."""
    cols, expected = duck(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = rows_of(spark_df.collect(), digits)
    want = rows_of(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert close(g, w, rel), (g, w)
    return len(got)
