"""The value shortlist against a comparison of all pairs, and growth over months without products."""

import datetime as dt
import random

from martkit.operators.market import monthly_growth, shortlist


def beats(a, b):
    return a[1] <= b[1] and a[2] >= b[2] and a[3] >= b[3] and a[1:4] != b[1:4]


def test_shortlist_equals_a_check_of_all_pairs(spark):
    rng = random.Random(3)
    # Two thirds of all rows are in one group, with many ties.
    rows = [("big" if i % 3 else f"g{i % 5}", float(rng.randrange(12)), rng.randrange(50) / 10, rng.randrange(9), i) for i in range(3000)]
    rows += [(None, 0.0, 5.0, 9, -1), ("big", None, 5.0, 9, -2), ("g0", 0.0, float("nan"), 99, -3), ("alone", 9.0, 0.0, 0, -4)]
    df = spark.createDataFrame(rows, "g string, price double, rating double, features int, id int").repartition(6)
    found = shortlist(df, "g", "price", ("rating", "features"))
    whole = [r for r in rows if r[0] and r[1] is not None and r[2] == r[2]]
    expected = [r[4] for r in whole if not any(r[0] == o[0] and beats(o, r) for o in whole)]
    assert sorted(r.id for r in found.collect()) == sorted(expected)
    assert "CartesianProduct" not in found._jdf.queryExecution().toString() and "Join" not in found._jdf.queryExecution().toString()
    assert shortlist(df.limit(0), "g", "price", ("rating", "features")).count() == 0


def test_growth_has_every_month(spark):
    day = lambda m, d: dt.datetime(2025 + m // 12, m % 12 + 1, d)
    rows = [("a", day(10, 30), 1.0), ("a", day(10, 1), 4.0), ("a", day(13, 28), None), ("b", day(12, 1), 7.0), (None, day(14, 1), 1.0)]
    df = spark.createDataFrame(rows, "g string, at timestamp_ntz, price_usd double")
    got = [tuple(r) for r in monthly_growth(df, "g", "at", "price_usd").orderBy("g", "month").collect()]
    months = [day(m, 1).date() for m in range(10, 14)]
    assert got == [
        ("a", months[0], 2, 2, 2.5), ("a", months[1], 0, 2, None), ("a", months[2], 0, 2, None), ("a", months[3], 1, 3, None),
        ("b", months[0], 0, 0, None), ("b", months[1], 0, 0, None), ("b", months[2], 1, 1, 7.0), ("b", months[3], 0, 1, None),
    ]
    assert monthly_growth(df.limit(0), "g", "at", "price_usd").count() == 0
