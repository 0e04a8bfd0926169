"""Helpers shared by the tests: DuckDB over catalog folders and tolerant row matching."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("tool_listings", "price_bands", "quality_rules", "catalog_exports")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, bool):
        return (1, float(v))
    if isinstance(v, (int, float)):
        return (1, round(float(v), 6))
    if isinstance(v, (dt.datetime, dt.date)):
        return (2, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if hasattr(v, "__float__"):
        return (1, round(float(v), 6))
    return (4, str(v))


def _same(a, b, rel: float, tol: float) -> bool:
    """Equal values; only fractions may differ, and by no more than their summation order."""
    na = a is None or (isinstance(a, float) and math.isnan(a))
    nb = b is None or (isinstance(b, float) and math.isnan(b))
    if na or nb:
        return na and nb
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b
    if isinstance(a, int) and isinstance(b, int) or isinstance(a, str) or isinstance(b, str):
        return a == b
    if hasattr(a, "__float__") and hasattr(b, "__float__"):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=tol)
    return a == b


def assert_rows_match(
    got_names,
    got_rows,
    exp_names,
    exp_rows,
    rel: float = 1e-9,
    tol: float = 1e-9,
    ordered=False,
):
    assert list(got_names) == list(exp_names), (got_names, exp_names)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    g = [tuple(r) for r in got_rows]
    e = [tuple(r) for r in exp_rows]
    if not ordered:
        g = sorted(g, key=lambda r: tuple(_norm(v) for v in r))
        e = sorted(e, key=lambda r: tuple(_norm(v) for v in r))
    bad = [
        (i, a, b)
        for i, (a, b) in enumerate(zip(g, e))
        if not all(_same(x, y, rel, tol) for x, y in zip(a, b))
    ]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]
