"""Exact quantiles from value counts.

Many statistics of the catalog (group medians, overall medians, tier edges over
filled values) are quantiles of a few columns. Counting each (column, group, value)
once, with map-side combining, turns the table into a small histogram; Spark's
``percentile(value, p, frequency)`` over the histogram gives exactly the quantiles of
the expanded values. One pass over the data then serves all of them, and a large group
is spread over the cluster by value rather than sitting in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.sources.tables import work_table

#: Value ranges that the distinct values of a column are cut into.
VALUE_RANGES = 200


def histogram(df: DataFrame, parts: Sequence[tuple[str, Column | None, Column]]) -> DataFrame:
    """Counts of ``(kind, key, value)`` for each ``(kind, key, value)`` part of every row.

    ``key`` may be ``None`` (one group); NULL values are counted too, so fills can be
    applied to the histogram afterwards.
    """
    items = F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"),
                (key if key is not None else F.lit(None)).cast("string").alias("key"),
                value.cast("double").alias("value"),
            )
            for kind, key, value in parts
        ]
    )
    return (
        df.select(F.inline(items))
        .groupBy("kind", "key", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def weighted_quantiles(value: Column, n: Column, probs: float | Sequence[float]) -> Column:
    """Exact, linearly interpolated quantiles of values repeated ``n`` times."""
    p = probs if isinstance(probs, float) else [float(x) for x in probs]
    return F.percentile(value, p, n)


def values_at_ranks(counted: DataFrame, ranks: Callable[[Column], Column]) -> DataFrame:
    """Values at given positions of the sorted values of each group.

    ``counted`` is a written table of ``kind``, ``value`` (never null) and ``n``, how often the group has the
    value. ``ranks`` turns a group's number of values into an array of positions, from 0; positions
    outside the group are left out. Returns ``kind``, ``total``, ``at`` and ``value``.

    Values are cut into ranges, and running counts over the ranges tell which of them hold the wanted
    positions; only those are sorted, each on its own. So no task holds all values of a group.
    """
    cuts = [i / VALUE_RANGES for i in range(1, VALUE_RANGES)]
    marks = counted.groupBy("kind").agg(
        F.percentile_approx("value", cuts, 10 * VALUE_RANGES).alias("marks"), F.sum("n").alias("total")
    )
    ranged = counted.join(marks.select("kind", "marks"), "kind").select(
        "kind", "value", "n", F.size(F.filter("marks", lambda m: m <= F.col("value"))).alias("range")
    )
    in_order = Window.partitionBy("kind").orderBy("range")
    until = ranged.groupBy("kind", "range").agg(F.sum("n").alias("held")).withColumn(
        "until", F.sum("held").over(in_order)
    )
    wanted = marks.select(F.col("kind").alias("of"), "total", F.explode(F.array_distinct(ranks(F.col("total")))).alias("at"))
    inside = lambda end, count: (F.col("at") < F.col(end)) & (F.col("at") >= F.col(end) - F.col(count))
    found = wanted.join(until, (F.col("of") == F.col("kind")) & inside("until", "held")).select(
        "of", "total", "at", F.col("range").alias("within"), (F.col("until") - F.col("held")).alias("before")
    )
    chosen = found.select(F.col("of").alias("kind"), F.col("within").alias("range"), "before").distinct()
    by_value = Window.partitionBy("kind", "range").orderBy("value")
    sorted_values = ranged.join(chosen, ["kind", "range"]).withColumn("end", F.col("before") + F.sum("n").over(by_value))
    picked = found.drop("before").join(
        sorted_values, (F.col("of") == F.col("kind")) & (F.col("within") == F.col("range")) & inside("end", "n")
    )
    return picked.select("kind", "total", "at", "value")


def medians(counted: DataFrame) -> DataFrame:
    """Exact median of each group of a table as :func:`values_at_ranks` takes it: ``kind``, ``total``, ``median``."""
    middle = values_at_ranks(counted, lambda total: F.array(F.floor((total - 1) / 2), F.floor(total / 2)))
    return middle.groupBy("kind", "total").agg(((F.min("value") + F.max("value")) / 2).alias("median"))


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of whole columns: ``column_name`` and array ``q``.

    For columns with very many distinct values; no task holds all values of a column. A column
    without values has no row.
    """
    parts = [(c, None, F.col(c)) for c in columns]
    counted = work_table(histogram(df, parts).where("value IS NOT NULL").drop("key"), "value-counts")
    places = lambda total: [F.lit(p) * (total - 1) for p in probs]
    picked = values_at_ranks(counted, lambda total: F.array(*[end(p) for p in places(total) for end in (F.floor, F.ceil)]))
    known = picked.groupBy("kind", "total").agg(F.map_from_entries(F.collect_list(F.struct("at", "value"))).alias("values"))

    def between(place: Column) -> Column:
        low, high = F.col("values")[F.floor(place)], F.col("values")[F.ceil(place)]
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return known.select(F.col("kind").alias("column_name"), F.array(*map(between, places(F.col("total")))).alias("q"))
