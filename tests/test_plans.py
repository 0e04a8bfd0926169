"""Physical-plan properties: work stays in the JVM and scans read only what they need."""

import inspect

import pytest

from martkit.plans import queries as Q
from tests.conftest import data_dir

SKIP = {"catalog_job", "catalog_job_fast", "marts_from_clean", "parquet_sink", "clean"}
NAMES = sorted(
    n for n, f in inspect.getmembers(Q, inspect.isfunction)
    if f.__module__ == Q.__name__ and not n.startswith("_") and n not in SKIP
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_in_the_plan(spark, name):
    plan = _plan(getattr(Q, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_price_filter_reaches_the_scan(spark):
    plan = _plan(Q.threshold_filter(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(starting_price_usd), LessThanOrEqual(starting_price_usd,200.0)]" in plan


def test_narrow_reports_read_only_their_columns(spark):
    plan = _plan(Q.group_mean(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<category:string,rating:double>" in plan
    plan = _plan(Q.log_scale(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<row_id:bigint,highest_plan_price_usd:double>" in plan


def test_first_row_per_key_is_limited_before_the_shuffle(spark):
    df = Q.dedup_keep_first(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
