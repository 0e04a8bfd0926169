"""How far filled-in prices can be trusted, and which products are dearer than their features suggest."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.quantiles import medians, values_at_ranks
from martkit.sources.tables import work_table


def _medians_of_others(counted: DataFrame) -> DataFrame:
    """What :func:`_without_one` needs of each group: its values around the middle, as ``kind`` and ``around``."""
    # Without one of its values a group has ``total - 1``; those in the middle lie at these positions or one further.
    around = values_at_ranks(counted, lambda total: F.array(*[F.floor(total / 2) + i for i in (-1, 0, 1)]))
    known = F.map_from_entries(F.collect_list(F.struct("at", "value")))
    return around.groupBy("kind", "total").agg(known.alias("known")).select("kind", F.struct("total", "known").alias("around"))


def _without_one(around: Column, value: Column) -> Column:
    """Median of a group without one occurrence of ``value``; null if nothing is left."""

    def left_at(place: Column) -> Column:
        here = around["known"][place]
        return F.when(value > here, here).otherwise(around["known"][place + 1])

    others = around["total"] - 1
    return F.when(others > 0, (left_at(F.floor((others - 1) / 2)) + left_at(F.floor(others / 2))) / 2)


def refill_errors(df: DataFrame, by: str, column: str) -> DataFrame:
    """Median error of filling in each known value of ``column`` as if it were missing, per group.

    A value is filled with the median of the other values of its group, or of all others if there are
    none (``category_error``), and with the median of all others (``overall_error``); with 0 if there are no
    others at all. Rows without a group only count among all others. Returns ``by``, ``known_count`` and the
    two errors. Rows are counted per group and value first; equal values share their error.
    """
    value = F.col(column).cast("double")
    counts = df.where(value.isNotNull()).groupBy(F.col(by).alias("group"), value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = work_table(counts, "known-values")
    named = counts.where(F.col("group").isNotNull())
    own = _medians_of_others(named.withColumnRenamed("group", "kind"))
    every = work_table(counts.groupBy("value").agg(F.sum("n").alias("n")).withColumn("kind", F.lit("all")), "all-known-values")
    overall = _medians_of_others(every).select("around").scalar()

    overall_fill = F.coalesce(_without_one(F.col("all_around"), F.col("value")), F.lit(0.0))
    group_fill = F.coalesce(_without_one(F.col("around"), F.col("value")), overall_fill)
    tested = named.join(own, F.col("group") == F.col("kind")).withColumn("all_around", overall)
    errors = F.array(*[F.struct(F.lit(way).alias("way"), F.abs(fill - F.col("value")).alias("error")) for way, fill in enumerate((group_fill, overall_fill))])
    errors = tested.select("group", "n", F.inline(errors)).groupBy(F.struct("group", "way").alias("kind"), F.col("error").alias("value"))
    found = medians(work_table(errors.agg(F.sum("n").alias("n")), "fill-errors"))
    of_way = lambda way: F.max(F.when(F.col("kind.way") == way, F.col("median")))
    return found.groupBy(F.col("kind.group").alias(by)).agg(
        F.max("total").cast("bigint").alias("known_count"), of_way(0).alias("category_error"), of_way(1).alias("overall_error")
    )


def price_factors(df: DataFrame, by: str, price: str, inputs: Sequence[str]) -> DataFrame:
    """How many times dearer each product is than expected, as ``price_factor`` beside the columns of ``df``.

    The logarithm of one plus the price is fitted by least squares on a level for each group and the
    ``inputs``, whose coefficients all groups share. Within a group the levels cancel out, so the coefficients
    follow from sums over differences from the group's means, and only these few sums reach the
    driver. Rows need a group, a price and all inputs; the price isn't negative.
    """
    rows = work_table(df, "priced-products")
    terms = {"__y": F.log1p(price), **{f"__x{i}": F.col(c).cast("double") for i, c in enumerate(inputs)}}
    means = work_table(
        rows.groupBy(F.col(by).alias("__by")).agg(*[F.avg(term).alias(name) for name, term in terms.items()]), "price-levels"
    )
    centred = rows.join(means, F.col(by) == F.col("__by")).withColumns({name: term - F.col(name) for name, term in terms.items()})
    names = list(terms)
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    *sums, count = centred.agg(*products, F.count(F.lit(1))).first()
    coefficients = np.zeros(len(inputs))
    if count:
        sizes = rows.agg(*[F.sqrt(F.avg(term * term)) for term in list(terms.values())[1:]]).first()
        scale = np.array([size or 1.0 for size in sizes])
        table = np.zeros((len(names), len(names)))
        table[np.triu_indices(len(names))] = sums
        table = np.triu(table) + np.triu(table, 1).T
        # Inputs that don't vary within groups, or follow from others, leave only rounding errors here.
        values, vectors = np.linalg.eigh(table[1:, 1:] / np.outer(scale, scale) / count)
        inverse = np.where(values > 1e-12, 1 / np.maximum(values, 1e-12), 0.0)
        coefficients = vectors @ (inverse * (vectors.T @ (table[1:, 0] / scale / count))) / scale
    rest = F.col("__y")
    for name, coefficient in zip(names[1:], coefficients.tolist()):
        rest = rest - F.col(name) * coefficient
    return centred.select(*df.columns, F.exp(rest).alias("price_factor"))
