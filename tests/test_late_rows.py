"""Late captures against a plain running maximum in delivery order."""

import datetime as dt
import os

import duckdb
import pytest

from martkit.operators.quality import late_rows
from martkit.plans import queries as Q
from tests.conftest import data_dir

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if os.path.isdir(data_dir(f))]


def brute_force(rows, min_lag_hours=24.0):
    rows = sorted(rows)
    late, best, i = {}, None, 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][0] == rows[i][0]:
            j += 1
        for rid, ts in rows[i:j]:
            if best is not None and (best - ts) / dt.timedelta(hours=1) > min_lag_hours:
                late[rid] = (best, (best - ts) / dt.timedelta(hours=1))
        for _, ts in rows[i:j]:
            best = ts if best is None or ts > best else best
        i = j
    return late


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_captures_match_a_running_maximum(spark, folder):
    src = data_dir(folder)
    rows = duckdb.connect().execute(
        f"SELECT row_id, captured_at FROM '{src}/tool_listings.parquet'").fetchall()
    exp = brute_force(rows)
    got = {}
    for r in Q.late_captures(spark, src).collect():
        got[r["row_id"]] = (r["latest_earlier_capture"], r["lag_hours"])
    assert set(got) == set(exp)
    for rid, (latest, lag) in exp.items():
        assert got[rid][0] == latest
        assert got[rid][1] == pytest.approx(lag, rel=1e-12)


def test_copies_are_not_earlier_than_each_other(spark):
    t = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame(
        [(1, t), (2, t + dt.timedelta(days=5)), (2, t + dt.timedelta(days=5)), (3, t), (4, t + dt.timedelta(days=6))],
        "row_id bigint, captured_at timestamp_ntz",
    )
    got = sorted(r["row_id"] for r in late_rows(df, "row_id", "captured_at", 24.0, partitions=3).collect())
    assert got == [3]
