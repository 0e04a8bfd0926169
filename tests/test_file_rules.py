"""Row rules per export file against counts taken row by row in Python."""

import math

import pytest

from martkit.operators.quality import Rule, validation_by_file

ROWS = [
    # file, line, name, rating: repeats within a file, a name shared across files,
    # NULL names and ratings, NaN and out-of-range ratings.
    ("a.csv", 1, "x", 4.0), ("a.csv", 2, "x", 6.0), ("a.csv", 3, "x", None),
    ("a.csv", 4, "y", float("nan")), ("a.csv", 5, None, -1.0), ("a.csv", 6, None, 3.0),
    ("b.csv", 1, "x", 5.0), ("b.csv", 2, "z", 2.5), ("b.csv", 3, "z", 2.5),
    ("c.csv", 1, None, None),
]
FILES = ["a.csv", "b.csv", "c.csv", "empty.csv"]


def _missing_nan(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def expected(unique_columns):
    out = {}
    for f in FILES:
        rows = [tuple(_missing_nan(v) for v in r) for r in ROWS if r[0] == f]
        ratings = [r[3] for r in rows]
        bad = sum(1 for v in ratings if v is not None and not 0 <= v <= 5)
        out[(f, 1)] = (len(rows), ratings.count(None), bad)
        for rule_id, col in unique_columns:
            vals = [r[col] for r in rows if r[col] is not None]
            dups = sum(vals.count(v) for v in set(vals) if vals.count(v) > 1)
            out[(f, rule_id)] = (len(rows), len(rows) - len(vals), dups)
    return out


@pytest.mark.parametrize("second_unique", [False, True])
def test_per_file_counts(spark, second_unique):
    parsed = spark.createDataFrame(
        ROWS, "file_name string, line_no bigint, tool_name string, rating double"
    )
    files = spark.createDataFrame([(f,) for f in FILES], "file_name string")
    rules = [Rule(1, "between", "rating", 0.0, 5.0, 0.95), Rule(2, "unique", "tool_name", mostly=1.0)]
    unique_columns = [(2, 2)]
    if second_unique:
        # A second uniqueness rule takes the per-rule join path instead of the one pass.
        rules.append(Rule(3, "unique", "rating", mostly=1.0))
        unique_columns.append((3, 3))
    got = {
        (r["file_name"], r["rule_id"]): (r["element_count"], r["missing_count"], r["unexpected_count"])
        for r in validation_by_file(parsed, rules, files).collect()
    }
    assert got == expected(unique_columns)
