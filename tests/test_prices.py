"""Refilled prices and fair prices against plain Python, and the stored exploration tables."""

import random
from statistics import median

import numpy as np

from martkit.operators.prices import price_factors, refill_errors
from martkit.plans import queries as Q
from martkit.plans.catalog_job import clean_table_path, run_catalog_job
from martkit.plans.exploration import explore_catalog
from martkit.sources.catalog import CatalogSource
from martkit.sources.tables import read_table
from tests.conftest import data_dir


def refilled(rows):
    """The same errors by filling in every value on its own."""
    known = [r for r in rows if r[1] is not None]
    errors = {}
    for i, (group, value) in enumerate(known):
        others = known[:i] + known[i + 1 :]
        every = median([v for _, v in others]) if others else 0.0
        own = [v for g, v in others if g == group]
        if group is not None:
            errors.setdefault(group, []).append((abs((median(own) if own else every) - value), abs(every - value)))
    return {g: (len(e), median([x for x, _ in e]), median([y for _, y in e])) for g, e in errors.items()}


def test_refill_errors_equal_filling_one_by_one(spark):
    rng = random.Random(5)
    rows = [("big" if i % 3 else f"g{i % 7}", rng.choice([None, float(rng.randrange(9)), rng.random() * 50])) for i in range(400)]
    for made in (rows, rows + [(None, 7.0), ("alone", 3.0), ("pair", 1.0), ("pair", 9.0), ("none", None)], [("a", 5.0)], []):
        df = spark.createDataFrame(made, "g string, price double")
        got = {r.g: (r.known_count, r.category_error, r.overall_error) for r in refill_errors(df, "g", "price").collect()}
        expected = refilled(made)
        assert got.keys() == expected.keys()
        assert all(np.allclose(got[g], expected[g], rtol=1e-12) for g in got)


def test_price_factors_equal_a_fit_with_a_column_per_group(spark):
    rng = random.Random(8)
    # "twice" follows from "a", and "fixed" never changes: coefficients are open, expected prices aren't.
    rows = [(i, f"g{i % 5}", rng.random() * 300, a := rng.randrange(9), 2 * a, 4.1, rng.random()) for i in range(300)] + [(300, "alone", 5.0, 1, 2, 4.1, 0.5)]
    df = spark.createDataFrame(rows, "id int, g string, price double, a int, twice int, fixed double, b double").repartition(5)
    got = {r.id: r.price_factor for r in price_factors(df, "g", "price", ["a", "twice", "fixed", "b"]).collect()}
    groups = sorted({r[1] for r in rows})
    inputs = np.array([[*(r[1] == g for g in groups), *r[3:]] for r in rows], float)
    logs = np.log1p([r[2] for r in rows])
    rest = logs - inputs @ np.linalg.lstsq(inputs, logs, rcond=None)[0]
    assert np.allclose([got[r[0]] for r in rows], np.exp(rest), rtol=1e-9)
    assert price_factors(df.limit(0), "g", "price", ["a"]).count() == 0


def test_exploration_tables_equal_the_reports(spark, scratch):
    folder = data_dir("sf0.001")
    src, marts = CatalogSource(spark, folder), f"{scratch}/marts"
    run_catalog_job(spark, src.listings(), marts, [], src.bands_table(), validate=False, summary=False)
    before = read_table(spark, clean_table_path(marts)).inputFiles()
    for _ in range(2):
        written = explore_catalog(spark, marts, f"{scratch}/report")
        assert len(written) == 11
    for name in written:
        stored, report = read_table(spark, f"{scratch}/report/{name}"), getattr(Q, name)(spark, folder)
        assert stored.dtypes == report.dtypes, name
        assert sorted(map(str, stored.collect())) == sorted(map(str, report.collect())), name
    assert read_table(spark, clean_table_path(marts)).inputFiles() == before
