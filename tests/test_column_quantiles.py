"""Quantiles from value ranges against the built-in exact percentile."""

import random

from pyspark.sql import functions as F

from martkit.operators.quantiles import column_quantiles


def test_equal_to_percentile(spark):
    pick = random.Random(2)
    rows = [(pick.gauss(0, 1), float(pick.randint(0, 3)) if pick.random() < 0.9 else None, None, 5.0) for _ in range(3001)]
    df = spark.createDataFrame(rows, "a double, b double, none double, same double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    expected = df.select([F.percentile(c, probs).alias(c) for c in df.columns]).first()
    got = {r["column_name"]: r["q"] for r in column_quantiles(df, df.columns, probs).collect()}
    assert got == {c: expected[c] for c in ("a", "b", "same")}
