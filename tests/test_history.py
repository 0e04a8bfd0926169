"""The stored history against one built from all listings at once."""

import datetime as dt
import os
import random

from martkit.operators import history
from martkit.streaming.history import read_history, start_history

SCHEMA = "row_id bigint, tool_name string, captured_at timestamp_ntz, price double, site string"


def periods(rows):
    stated = {}
    for row, name, at, price, site in sorted(rows, key=lambda r: r[0]):
        if name is not None:
            stated.setdefault(name, {})[at] = (None if price != price else price, site)
    found = []
    for name, values in stated.items():
        mine = []
        for at in sorted(values):
            if not mine or mine[-1][2] != values[at]:
                mine.append((name, at, values[at]))
        ends = [at for _, at, _ in mine[1:]] + [None]
        found += [(name, at, end, *value) for (_, at, value), end in zip(mine, ends)]
    return found


def test_late_listings_correct_stored_periods(spark, scratch):
    rng = random.Random(6)
    day = lambda hours: dt.datetime(2026, 3, 1) + dt.timedelta(hours=hours)
    # Half of the rows are of one product; times repeat and come in any order.
    rows = [
        (i, rng.choice(["hot", f"p{rng.randrange(40)}"]), day(rng.randrange(300)), rng.choice([1.0, 2.0, None, float("nan")]), rng.choice(["s", None]))
        for i in range(600)
    ]
    rows += [(600, None, day(1), 1.0, "s"), rows[3], rows[3]]
    schema = spark.createDataFrame([], SCHEMA).schema
    inbox, table, checkpoint = (os.path.join(scratch, p) for p in ("inbox", "history", "checkpoint"))
    for i in range(3):
        part = spark.createDataFrame(rows[i * 201 : (i + 1) * 201], SCHEMA)
        part.repartition(2).write.parquet(os.path.join(inbox, f"p{i}"))
        # Each arrival is taken by a new start of the stream; a second start finds nothing new.
        for _ in range(2):
            start_history(spark, os.path.join(inbox, "*"), table, checkpoint, schema, ["price", "site"]).awaitTermination()
        got = [tuple(r) for r in read_history(spark, table).collect()]
        assert sorted(got, key=str) == sorted(periods(rows[: (i + 1) * 201]), key=str)


def test_periods_of_a_crowded_product_go_on_over_days(spark, scratch, monkeypatch):
    monkeypatch.setattr(history, "CROWDED", 100)
    at = lambda hours: dt.datetime(2026, 3, 1) + dt.timedelta(hours=hours)
    rows = [(i, "hot" if i < 300 else f"p{i % 9}", at(i % 300 * 5), float(i // 20 % 3), None) for i in range(400)]
    path = os.path.join(scratch, "listings")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    found = history.value_periods(spark.read.parquet(path), "tool_name", "captured_at", ["price", "site"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(periods(rows), key=str)
    # Only the crowded product's rows are told apart by day.
    days = history._with_days(spark.read.parquet(path), "tool_name", "captured_at").where("__day IS NOT NULL")
    assert [r.tool_name for r in days.select("tool_name").distinct().collect()] == ["hot"]
