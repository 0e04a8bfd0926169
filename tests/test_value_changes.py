"""Category and price moves against a per-name walk in delivery order."""

import math
import os

import duckdb
import pytest

from martkit.operators.quality import value_changes
from martkit.plans import queries as Q
from tests.conftest import data_dir

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if os.path.isdir(data_dir(f))]
TRACKED = ("category", "starting_price_usd", "highest_plan_price_usd")


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _same(a, b):
    return (_missing(a) and _missing(b)) or (not _missing(a) and not _missing(b) and a == b)


def brute_force(rows):
    """rows: (row_id, tool_name, *TRACKED). Returns {row_id: (prev_row_id, changed names)}."""
    by_name = {}
    for r in rows:
        if r[1] is not None:
            by_name.setdefault(r[1], {})[r[0]] = r
    out = {}
    for per_id in by_name.values():
        prev = None
        for rid in sorted(per_id):
            cur = per_id[rid]
            if prev is not None:
                changed = [c for i, c in enumerate(TRACKED) if not _same(cur[2 + i], prev[2 + i])]
                if changed:
                    out[rid] = (prev[0], changed)
            prev = cur
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_drift_matches_a_walk_per_name(spark, folder):
    src = data_dir(folder)
    rows = duckdb.connect().execute(
        f"SELECT row_id, tool_name, {', '.join(TRACKED)} FROM '{src}/tool_listings.parquet'"
    ).fetchall()
    exp = brute_force(rows)
    got = {r["row_id"]: (r["prev_row_id"], list(r["changed_columns"]))
           for r in Q.category_drift(spark, src).collect()}
    assert got == exp


def test_hot_key_across_ranges_copies_and_nulls(spark):
    rows = [
        # One name on most rows, spread over every range, with copies and NULL values.
        (1, "hot", "a", 1.0), (2, "hot", "a", 1.0), (3, "hot", "b", 1.0),
        (3, "hot", "b", 1.0), (4, "hot", "b", None), (5, "hot", "b", None),
        (6, "hot", None, None), (7, "hot", "a", 2.0), (8, "hot", "a", 2.0),
        (9, "cold", "x", 1.0), (10, None, "y", 1.0), (11, None, "z", 1.0),
        (12, "cold", "x", 1.0), (13, "cold", "y", 1.0), (14, "hot", "a", 2.0),
    ]
    df = spark.createDataFrame(rows, "row_id bigint, name string, cat string, price double")
    exp = {3: (2, ["cat"]), 4: (3, ["price"]), 6: (5, ["cat"]), 7: (6, ["cat", "price"]),
           13: (12, ["cat"])}
    for parts in (1, 3, 7):
        got = value_changes(df, "name", "row_id", ["cat", "price"], partitions=parts).collect()
        assert len(got) == len(exp)
        assert {r["row_id"]: (r["prev_row_id"], list(r["changed_columns"])) for r in got} == exp
