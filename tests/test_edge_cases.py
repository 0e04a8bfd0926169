"""Small hand-built tables for the cases that are easy to get wrong."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.config import DEFAULT_PRICE_BANDS, LISTING_COLUMNS
from martkit.functions.scalar import fixed_bins, round_half_even
from martkit.operators import aggregates as A
from martkit.operators import profiling as P
from martkit.operators import cleaning as C
from martkit.operators import features as FE
from martkit.operators import marts as M
from martkit.operators import quality as Q
from martkit.sources import tables as T
from martkit.sources.csv_exports import csv_scan

RAW = (
    "row_id bigint, tool_name string, category string, vertical string, free_plan boolean, "
    "starting_price_usd double, highest_plan_price_usd double, plan_count bigint, "
    "rating double, features_count bigint, website string"
)


def raw(spark, rows):
    """Listing rows from (name, category, vertical, free, start, highest, plans, rating, features)."""
    full = [(i, *r, f"https://{r[0] or 'x'}.example") for i, r in enumerate(rows)]
    return spark.createDataFrame(full, RAW)


def by_name(df, key="tool_name"):
    return {r[key]: r for r in df.collect()}


def test_cleaning_example(spark):
    df = raw(spark, [
        ("a", "pm", "Business", True, 0.0, 18.0, 4, 4.7, 32),
        ("b", "pm", "Business", True, 5.0, None, 3, None, 20),
        ("c", "pm", "Business", False, 10.0, 25.0, 4, 4.4, 31),
    ])
    out = by_name(C.clean_catalog(df))
    assert out["b"]["highest_plan_price_usd"] == 21.5
    assert out["b"]["rating"] == pytest.approx(4.55)
    assert [out[k]["price_range_usd"] for k in "abc"] == [18.0, 16.5, 15.0]
    assert [out[k]["price_per_feature_usd"] for k in "abc"] == [0.0, 0.25, 0.3226]
    assert [out[k]["is_freemium"] for k in "abc"] == [False, True, False]
    assert [out[k]["rating_tier"] for k in "abc"] == ["High", "Mid", "Low"]
    assert [out[k]["features_tier"] for k in "abc"] == ["High", "Low", "Mid"]
    assert out["a"]["log_highest_price"] == pytest.approx(math.log1p(18.0))


MART_INPUT = [
    ("a", "pm", "Business", True, 0.0, 18.0, 4, 4.7, 32),
    ("b", "pm", "Business", True, 5.0, 12.0, 4, 4.7, 47),
    ("c", "fintech", "Business", False, 0.0, 99.0, 3, 4.5, 15),
    ("d", "fintech", "Business", False, 50.0, 200.0, 2, 4.2, 12),
    ("e", "llm", "AI", False, 20.0, 120.0, 2, 4.8, 20),
]


def _clean_marts_input(spark):
    df = raw(spark, MART_INPUT)
    return df.withColumn("is_freemium", F.col("free_plan") & (F.col("starting_price_usd") > 0))


def test_mart_examples(spark):
    clean = _clean_marts_input(spark)
    m1 = [tuple(r) for r in M.mart_category(clean).collect()]
    assert m1 == [
        ("fintech", 2, 0.0, 4.35, 25.0, 149.5, 13.5, 2.5, 0.0, "Business"),
        ("pm", 2, 100.0, 4.7, 2.5, 15.0, 39.5, 4.0, 50.0, "Business"),
        ("llm", 1, 0.0, 4.8, 20.0, 120.0, 20.0, 2.0, 0.0, "AI"),
    ]
    m2 = [tuple(r) for r in M.mart_pricing(clean).collect()]
    assert m2 == [
        ("AI", "Budget", 1, 4.8, 20.0, 20.0, 100.0),
        ("Business", "Free", 2, 4.6, 23.5, 0.0, 50.0),
        ("Business", "Budget", 1, 4.7, 47.0, 5.0, 25.0),
        ("Business", "Mid-Market", 1, 4.2, 12.0, 50.0, 25.0),
    ]
    m3 = [tuple(r) for r in M.mart_features(clean).collect()]
    assert m3 == [
        ("pm", 2, 39.5, 39.5, 47, 4.7, 0.0, None),
        ("llm", 1, 20.0, 20.0, 20, 4.8, None, None),
        ("fintech", 2, 13.5, 13.5, 15, 4.35, 0.212, None),
    ]


def test_shares_add_up_and_marts_count_everything(spark):
    clean = _clean_marts_input(spark)
    m2 = M.mart_pricing(clean)
    for r in m2.groupBy("vertical").agg(F.sum("share_pct").alias("s")).collect():
        assert abs(r["s"] - 100.0) <= 0.5
    assert m2.agg(F.sum("tool_count")).first()[0] == 5
    assert M.mart_category(clean).agg(F.sum("tool_count")).first()[0] == 5


def test_medians_use_values_present_before_filling(spark):
    df = raw(spark, [
        ("p1", "x", "AI", True, 0.0, 10.0, 1, 4.0, 1),
        ("p2", "x", "AI", True, 0.0, None, 1, 4.0, 1),
        ("p3", "x", "AI", True, 0.0, None, 1, 4.0, 1),
        ("p4", "y", "AI", True, 0.0, 20.0, 1, 4.0, 1),
        ("p5", "y", "AI", True, 0.0, 90.0, 1, 4.0, 1),
        ("p6", "z", "AI", True, 0.0, None, 1, 4.0, 1),
    ])
    out = by_name(C.impute_group_median(df, "highest_plan_price_usd", "category"))
    assert out["p2"]["highest_plan_price_usd"] == 10.0
    assert out["p3"]["highest_plan_price_usd"] == 10.0
    assert out["p6"]["highest_plan_price_usd"] == 20.0


def test_null_category_takes_the_overall_median_and_forms_no_group(spark):
    df = raw(spark, [
        ("p1", "x", "AI", True, 0.0, 10.0, 1, 4.0, 1),
        ("p2", "x", "AI", True, 0.0, 20.0, 1, 4.0, 1),
        ("p3", None, "AI", True, 0.0, 90.0, 1, 4.0, 1),
        ("p4", None, "AI", True, 0.0, None, 1, 4.0, 1),
    ])
    out = by_name(C.impute_group_median(df, "highest_plan_price_usd", "category"))
    assert out["p4"]["highest_plan_price_usd"] == 20.0
    clean = C.clean_catalog(df)
    assert by_name(clean)["p4"]["highest_plan_price_usd"] == 20.0
    assert [r["category"] for r in M.mart_category(clean).collect()] == ["x"]


def test_all_null_prices_fill_with_zero_and_all_null_rating_stays_null(spark):
    df = raw(spark, [
        ("p1", "x", "AI", True, 0.0, None, 1, None, 1),
        ("p2", "y", "AI", True, 0.0, None, 1, None, 1),
    ])
    out = by_name(C.clean_catalog(df))
    assert [out[k]["highest_plan_price_usd"] for k in ("p1", "p2")] == [0.0, 0.0]
    assert out["p1"]["rating"] is None
    assert out["p1"]["rating_tier"] == "Mid"


def _tiers(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row_id bigint, x double")
    out = FE.quantile_tier(df, "x", "tier")
    return {r["row_id"]: (r["x"], r["tier"]) for r in out.collect()}


def test_value_on_a_cut_takes_the_lower_tier(spark):
    t = _tiers(spark, [float(v) for v in range(101)])
    assert t[33] == (33.0, "Low")
    assert t[34] == (34.0, "Mid")
    assert t[67] == (67.0, "Mid")
    assert t[68] == (68.0, "High")


def test_coinciding_edges_make_every_row_mid(spark):
    t = _tiers(spark, [1.0, 1.0, 1.0, 1.0, 2.0, 9.0, None])
    assert {tier for _, tier in t.values()} == {"Mid"}
    t = _tiers(spark, [4.5, 4.5, 4.5])
    assert {tier for _, tier in t.values()} == {"Mid"}


def test_null_value_has_null_tier_when_edges_are_distinct(spark):
    t = _tiers(spark, [1.0, 2.0, 3.0, 4.0, None])
    assert t[4] == (None, None)


def test_price_band_edges(spark):
    df = spark.createDataFrame(
        [(i, v) for i, v in enumerate([None, -1.0, 0.0, 20.0, 20.01, 100.0, 100.01])],
        "i int, p double",
    )
    got = [r[0] for r in df.orderBy("i").select(fixed_bins("p", DEFAULT_PRICE_BANDS)).collect()]
    assert got == ["Free", "Free", "Free", "Budget", "Mid-Market", "Mid-Market", "Premium"]


def test_round_half_even_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = list(rng.uniform(-50, 50, 2000)) + [4.0025, 4.0055, 2.5, 3.5, -2.5, 0.125, -0.0004]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, x double")
    got = df.select("i", *[round_half_even("x", d).alias(f"r{d}") for d in range(5)]).collect()
    for r in got:
        x = values[r["i"]]
        for d in range(5):
            exp = float(np.round(x, d)) + 0.0
            assert r[f"r{d}"] == exp, (x, d, r[f"r{d}"], exp)
            assert math.copysign(1.0, r[f"r{d}"]) == math.copysign(1.0, exp) or exp == 0.0


def test_correlation_is_null_for_tiny_or_constant_groups(spark):
    df = spark.createDataFrame(
        [("two", 1.0, 2.0), ("two", 2.0, 3.0),
         ("flat", 5.0, 1.0), ("flat", 5.0, 2.0), ("flat", 5.0, 3.0),
         ("line", 1.0, 2.0), ("line", 2.0, 4.0), ("line", 3.0, 6.0)],
        "g string, x double, y double",
    )
    got = {r["g"]: r["c"] for r in A.group_corr(df, "g", "x", "y", "c").collect()}
    assert got == {"two": None, "flat": None, "line": 1.0}


def test_constant_columns_have_no_correlation_or_trend(spark):
    # 0.9 has no exact binary form, so sums over several partitions round differently.
    rows = [(f"g{g}", float(i), 0.9) for g in range(30) for i in range(7 + g)] + [("moves", 1.0, 0.9), ("moves", 2.0, 0.9), ("moves", None, 3.0), ("moves", 3.0, 0.9)]
    df = spark.createDataFrame(rows, "g string, x double, y double").repartition(5)
    for x, y in (("x", "y"), ("y", "x")):
        assert {r["c"] for r in A.group_corr(df, "g", x, y, "c").collect()} == {None}
    flat = P.ols_trend(df, "y", "x", "g").collect()
    assert {(r["slope"], r["intercept"], r["r2"]) for r in flat} == {(None, None, None)}
    level = P.ols_trend(df, "x", "y", "g").collect()
    assert {r["r2"] for r in level} == {None} and all(abs(r["slope"]) < 1e-9 for r in level)


def test_tied_mode_takes_the_smallest_value(spark):
    df = spark.createDataFrame([("c", v) for v in "baba"] + [("c", None)], "c string, v string")
    assert A.group_mode(df, "c", "v", "m").first()["m"] == "a"


def test_nan_is_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, float("nan"))], "row_id bigint, rating double")
    out = {r["row_id"]: r["rating"] for r in C.impute_global_median(C.normalize_missing(df), "rating").collect()}
    assert out[3] == 2.0


def test_first_row_wins_and_dedup_is_idempotent(spark):
    df = raw(spark, [
        ("A", "x", "AI", True, 0.0, 1.0, 1, 4.0, 1),
        ("A", "y", "AI", True, 0.0, 1.0, 1, 4.0, 1),
        ("B", "z", "AI", True, 0.0, 1.0, 1, 4.0, 1),
        ("A ", "w", "AI", True, 0.0, 1.0, 1, 4.0, 1),
        (None, "n1", "AI", True, 0.0, 1.0, 1, 4.0, 1),
        (None, "n2", "AI", True, 0.0, 1.0, 1, 4.0, 1),
    ])
    once = C.dedup_keep_first(df, "tool_name", "row_id")
    got = sorted((r["tool_name"] or "", r["category"]) for r in once.collect())
    assert got == [("", "n1"), ("A", "x"), ("A ", "w"), ("B", "z")]
    twice = C.dedup_keep_first(once, "tool_name", "row_id")
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_hot_key_keeps_the_smallest_row_id_across_partitions(spark):
    rows = [(i, "hot" if i % 3 else f"k{i}") for i in range(3000, 0, -1)]
    df = spark.createDataFrame(rows, "row_id bigint, tool_name string").repartition(16)
    out = {r["tool_name"]: r["row_id"] for r in C.dedup_keep_first(df, "tool_name", "row_id").collect()}
    assert out["hot"] == 1
    assert len(out) == 1 + 1000


def _rule_table(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row_id bigint, rating double")
    rule = Q.Rule(1, "between", "rating", 0.0, 5.0, 0.95)
    return Q.validation_report(df, [rule]).first()


def test_mostly_threshold(spark):
    assert _rule_table(spark, [4.0] * 19 + [9.0])["success"] is True
    r = _rule_table(spark, [4.0] * 18 + [9.0, -1.0])
    assert r["success"] is False and r["unexpected_count"] == 2
    r = _rule_table(spark, [None, None, float("nan")])
    assert r["success"] is True and r["missing_count"] == 3 and r["unexpected_percent"] is None


def test_rule_on_absent_column_fails_without_stopping(spark):
    df = spark.createDataFrame([(1, "a")], "row_id bigint, tool_name string")
    rules = [Q.Rule(1, "exists", "rating"), Q.Rule(2, "between", "rating", 0.0, 5.0, 0.95),
             Q.Rule(3, "unique", "tool_name", mostly=1.0)]
    got = {r["rule_id"]: r for r in Q.validation_report(df, rules).collect()}
    assert got[1]["success"] is False and got[2]["success"] is False
    assert got[2]["element_count"] is None
    assert got[3]["success"] is True


def test_require_columns(spark):
    df = raw(spark, [("a", "x", "AI", True, 0.0, 1.0, 1, 4.0, 1)])
    assert Q.require_columns(df.withColumn("extra", F.lit(1))).count() == 1
    with pytest.raises(ValueError, match="^Missing columns"):
        Q.require_columns(df.drop("rating"))


def test_parquet_scan_of_missing_path_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        T.parquet_scan(spark, os.path.join(scratch, "nothing-here"))


def test_failed_write_keeps_the_previous_table(spark, scratch):
    target = os.path.join(scratch, "table")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "a bigint, b string")
    first = T.publish_table(good, target)
    assert first.rows == 2 and first.bytes > 0
    bad = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("a"),
        F.lit("x").alias("b"),
    )
    with pytest.raises(Exception):
        T.publish_table(bad, target)
    back = sorted(tuple(r) for r in T.read_table(spark, target).collect())
    assert back == [(1, "a"), (2, "b")]
    assert [n for n in os.listdir(target) if n.startswith("_staging")] == []
    T.publish_table(good.limit(1), target)
    assert T.read_table(spark, target).count() == 1


def test_parquet_round_trip_keeps_types_and_text(spark, scratch):
    df = spark.createDataFrame([(1, "x"), (2, None)], "a bigint, cat string")
    out = T.parquet_sink(df, os.path.join(scratch, "t")).first()
    assert out["rows_written"] == 2
    back = T.read_table(spark, os.path.join(scratch, "t"))
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_binds_by_header_name_and_reads_tokens(spark, scratch):
    # Made-up export files for the test.
    header = ",".join(LISTING_COLUMNS)
    _write(os.path.join(scratch, "exports/d1/a.csv"),
           header + "\n"
           '"Quote ""Q"" Co",crm,Business,True,NA,20,3.0,4.5,12,https://q.example\n'
           '"Comma, Inc",crm,AI,false,,N/A,2,NaN,null,https://c.example\n')
    reordered = ["tool_name", "website", "rating", "features_count", "plan_count", "free_plan",
                 "starting_price_usd", "highest_plan_price_usd", "vertical", "category", "notes"]
    _write(os.path.join(scratch, "exports/d2/b.csv"),
           ",".join(reordered) + "\n"
           "Zed,https://z.example,4.1,7,1,true,5,9.5,Crypto,dex,first note\n")
    _write(os.path.join(scratch, "exports/d2/empty.csv"), header + "\n")
    got = {r["tool_name"]: r for r in csv_scan(spark, scratch).collect()}
    assert set(got) == {'Quote "Q" Co', "Comma, Inc", "Zed"}
    q = got['Quote "Q" Co']
    assert (q["free_plan"], q["starting_price_usd"], q["plan_count"], q["line_no"]) == (True, None, 3, 1)
    c = got["Comma, Inc"]
    assert c["vertical"] == "AI" and c["highest_plan_price_usd"] is None and c["rating"] is None
    assert c["features_count"] is None and c["line_no"] == 2
    z = got["Zed"]
    assert (z["category"], z["vertical"], z["rating"], z["features_count"]) == ("dex", "Crypto", 4.1, 7)
    assert z["notes"] == "first note" and z["file_name"] == "exports/d2/b.csv"
    assert q["notes"] is None


def test_csv_missing_column_raises(spark, scratch):
    # Made-up export file for the test.
    _write(os.path.join(scratch, "x/a.csv"), "tool_name,category\nA,crm\n")
    with pytest.raises(ValueError, match="^Missing columns"):
        csv_scan(spark, os.path.join(scratch, "x"))


def test_csv_line_numbers_and_first_line_across_splits(spark, scratch):
    # Made-up export file for the test, large enough to span many splits.
    lines = [",".join(LISTING_COLUMNS)]
    for i in range(1, 3001):
        name = "dup" if i in (1500, 2900) else f"t{i}"
        lines.append(f"{name},c{i % 7},AI,true,1,2,1,4,{i},https://x.example")
    _write(os.path.join(scratch, "big/a.csv"), "\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = csv_scan(spark, os.path.join(scratch, "big"))
        assert rows.rdd.getNumPartitions() > 1
        got = {r["line_no"]: r["features_count"] for r in rows.collect()}
        assert got == {i: i for i in range(1, 3001)}
        kept = C.dedup_keep_first(rows, "tool_name", ["file_name", "line_no"])
        assert kept.where("tool_name = 'dup'").first()["line_no"] == 1500
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_clean_catalog_does_not_depend_on_partitioning(spark):
    df = raw(spark, [(f"t{i % 40}", f"c{i % 5}", "AI", i % 2 == 0, float(i % 9), float(i % 13) if i % 4 else None,
                      i % 4, (i % 50) / 10.0 if i % 6 else None, i % 30) for i in range(400)])
    a = sorted(map(tuple, C.clean_catalog(df).collect()))
    b = sorted(map(tuple, C.clean_catalog(df.repartition(7)).collect()))
    assert a == b
