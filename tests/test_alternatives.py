"""Most similar rows against a comparison of all pairs."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from martkit.operators.alternatives import closest


def test_nearest_rows_equal_a_check_of_all_pairs(spark):
    rng = random.Random(5)
    # Two thirds of the rows are in one group, a tenth of them equal, and one lies far away from all others.
    rows = [(f"p{i}", "big" if i % 3 else f"g{i % 7}", round(rng.expovariate(0.1), 2), rng.randrange(40) / 10, rng.randrange(30)) for i in range(900)]
    rows += [(f"same{i}", "big", 5.0, 4.0, 7) for i in range(90)] + [("far", "big", 1e5, 0.0, 900), ("alone", "one", 1.0, 1.0, 1)]
    rows += [(f"few{i}", "few", float(i), 3.0, i) for i in range(4)]
    df = spark.createDataFrame(rows, "name string, g string, price double, rating double, features long").repartition(5)
    found = {}
    for r in closest(df, "name", "g", [F.log1p("price"), F.col("rating"), F.col("features")], 5).orderBy("name", "position").collect():
        found.setdefault(r.name, []).append(r)

    values = [(math.log1p(price), rating, features) for _, _, price, rating, features in rows]
    spread = [statistics.stdev(column) for column in zip(*values)]
    at = {row[0]: [v / s for v, s in zip(value, spread)] for row, value in zip(rows, values)}
    for name, group, *_ in rows:
        others = sorted(math.dist(at[name], at[o]) for o, g, *_ in rows if g == group and o != name)[:5]
        mine = found.get(name, [])
        assert [r.position for r in mine] == list(range(1, len(others) + 1))
        assert [r.distance for r in mine] == pytest.approx(others, abs=1e-9)
        assert len({r.alternative for r in mine} - {name}) == len(mine)
        assert [math.dist(at[name], at[r.alternative]) for r in mine] == pytest.approx(others, abs=1e-9)


def test_constant_measures_and_empty_tables(spark):
    df = spark.createDataFrame([("a", "g", 0.1), ("b", "g", 0.1), ("c", "h", 0.1)], "name string, g string, x double")
    assert sorted(map(tuple, closest(df, "name", "g", [F.col("x")], 5).collect())) == [("a", 1, "b", 0.0), ("b", 1, "a", 0.0)]
    assert closest(df.limit(0), "name", "g", [F.col("x")], 5).count() == 0


def test_no_table_that_grows_with_the_rows_is_broadcast(spark):
    df = spark.range(50).selectExpr("'p' || id AS name", "'g' AS g", "id * 1.5 AS x")
    assert "Broadcast" not in closest(df, "name", "g", [F.col("x")], 5)._jdf.queryExecution().executedPlan().toString()
