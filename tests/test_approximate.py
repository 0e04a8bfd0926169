"""Approximate quantiles stay within one percent of rank of the exact ones."""

import math
import os

import duckdb
import pytest

from martkit.plans import queries as Q
from martkit.plans import reference_sql as R
from tests.conftest import data_dir

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


def _bounds(values, p, slack=0.01):
    """Values at ranks floor((p - slack) n) and ceil((p + slack) n), ranks from 1, clamped."""
    v = sorted(values)
    n = len(v)
    lo = min(max(math.floor((p - slack) * n), 1), n)
    hi = min(max(math.ceil((p + slack) * n), 1), n)
    return v[lo - 1], v[hi - 1]


def _raw_values(folder, column, where=""):
    sql = f"WITH raw AS ({R.RAW_LISTINGS}) SELECT category, {column} FROM raw {where}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tool_listings AS SELECT * FROM '{folder}/tool_listings.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_group_median_within_rank(spark, folder):
    src = data_dir(folder)
    groups = {}
    for cat, v in _raw_values(src, "highest_plan_price_usd", "WHERE category IS NOT NULL"):
        groups.setdefault(cat, [])
        if v is not None:
            groups[cat].append(v)
    got = {r["category"]: r["approx_median_highest"] for r in Q.approx_group_median(spark, src).collect()}
    assert set(got) == set(groups)
    for cat, vals in groups.items():
        if not vals:
            assert got[cat] is None
            continue
        lo, hi = _bounds(vals, 0.5)
        assert lo <= got[cat] <= hi, (cat, lo, got[cat], hi)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_describe_quartiles_within_rank(spark, folder):
    src = data_dir(folder)
    exact = {r["column_name"]: r for r in Q.describe_numeric(spark, src).collect()}
    approx = {r["column_name"]: r for r in Q.approx_describe_numeric(spark, src).collect()}
    clean = Q.clean_catalog(spark, src)
    for col, e in exact.items():
        a = approx[col]
        for k in ("count", "mean", "std", "min", "max"):
            assert a[k] == e[k]
        vals = [r[0] for r in clean.select(col).collect() if r[0] is not None]
        for k, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            lo, hi = _bounds(vals, p)
            assert round(lo, 2) - 0.005 <= a[k] <= round(hi, 2) + 0.005, (col, k, lo, a[k], hi)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_tiers_differ_only_between_edges(spark, folder):
    src = data_dir(folder)
    exact = {r["row_id"]: r for r in Q.quantile_tier(spark, src).collect()}
    approx = {r["row_id"]: r for r in Q.approx_quantile_tier(spark, src).collect()}
    raw = {r["row_id"]: r for r in Q._raw(spark, src).select("row_id", "rating", "features_count").collect()}
    assert set(exact) == set(approx)
    for col, tier in (("rating", "rating_tier"), ("features_count", "features_tier")):
        vals = [r[col] for r in raw.values() if r[col] is not None]
        b33 = _bounds(vals, 0.33)
        b67 = _bounds(vals, 0.67)
        for rid, e in exact.items():
            if e[tier] != approx[rid][tier]:
                v = raw[rid][col]
                assert v is not None
                assert b33[0] <= v <= b33[1] or b67[0] <= v <= b67[1], (col, v, e[tier], approx[rid][tier])
