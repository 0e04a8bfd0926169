"""How the market develops by month, and which products are worth a look."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.aggregates import keyed
from martkit.operators.cleaning import normalize_missing
from martkit.operators.quality import Rule
from martkit.operators.quantiles import weighted_quantiles


def monthly_growth(clean: DataFrame, by: str, when: str, price: str) -> DataFrame:
    """New products, products so far and the median price of new ones, per group and month.

    Every group has a row for every month from the table's first to its last, named by its first
    day. Rows are counted per (group, month, price) first, so no task holds a group's rows, and running
    totals run over one row per month. Months without new products have a null median; rows without
    a group or a date are left out.
    """
    month = F.trunc(F.col(when).cast("date"), "MM").alias("month")
    counted = keyed(clean, [by, when]).groupBy(by, month, F.col(price).alias("price")).agg(F.count(F.lit(1)).alias("n"))
    months = counted.groupBy(by, "month").agg(F.sum("n").alias("new_products"), weighted_quantiles(F.col("price"), F.col("n"), 0.5).alias("median"))
    span = clean.where(F.col(by).isNotNull()).agg(
        F.sequence(F.trunc(F.min(when).cast("date"), "MM"), F.trunc(F.max(when).cast("date"), "MM"), F.expr("INTERVAL 1 MONTH"))
    )
    calendar = months.select(by).distinct().withColumn("month", F.explode(span.scalar()))
    so_far = Window.partitionBy(by).orderBy("month")
    new = F.coalesce("new_products", F.lit(0))
    return calendar.join(months, [by, "month"], "left").select(
        by, "month", new.cast("bigint").alias("new_products"), F.sum(new).over(so_far).cast("bigint").alias("total_products"),
        F.col("median").alias(f"median_{price.removesuffix('_usd')}"),
    )


def within_rules(df: DataFrame, rules: Sequence[Rule], columns: Sequence[str]) -> DataFrame:
    """Rows that keep every ``between`` rule on one of ``columns``; missing values break none."""
    bounds = [r for r in rules if r.rule == "between" and r.column in columns]
    broken = [F.col(r.column) < r.min_value for r in bounds if r.min_value is not None]
    broken += [F.col(r.column) > r.max_value for r in bounds if r.max_value is not None]
    return df.where(~F.coalesce(reduce(lambda a, b: a | b, [F.coalesce(b, F.lit(False)) for b in broken], F.lit(False)), F.lit(False)))


def _unbeaten(by: str, low: str, high: Sequence[str]):
    """Drop rows that another one beats from rows sorted by group, then from the best value to the worst.

    Whatever beats a row comes before it. Of all rows so far only the best second gain for each
    first gain is kept, so memory does not grow with a group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, last, stays = None, None, False
        gains: list = []
        seconds: list = []
        for batch in batches:
            kept = []
            for point in zip(*[batch.column(c).to_pylist() for c in (by, low, *high)]):
                if point[0] != group:
                    group, last, gains, seconds = point[0], None, [], []
                # Equal rows stand next to each other and stay or go together.
                if point != last:
                    last, (gain, second) = point, point[2:]
                    better = bisect_left(gains, gain)
                    stays = better == len(gains) or seconds[better] < second
                    if stays:
                        end = bisect_right(gains, gain)
                        start = end
                        while start and seconds[start - 1] <= second:
                            start -= 1
                        gains[start:end], seconds[start:end] = [gain], [second]
                kept.append(stays)
            yield batch.filter(pa.array(kept, pa.bool_()))

    return run


def shortlist(df: DataFrame, by: str, low: str, high: tuple[str, str]) -> DataFrame:
    """Rows that no other row of their group beats: none has ``low`` as low and both ``high`` as high,
    and one of the three better.

    Rows that are equal in all three stay together or go together. Rows with a missing value in one of
    the four columns are left out. Each task first clears its own share of the rows, whatever their groups,
    so a very large group is split over the cluster; only what is left of a group meets in one task,
    which streams through it.
    """
    present = keyed(normalize_missing(df, [low, *high]), [by, low, *high])
    order = [F.col(by), F.col(low), *[F.col(c).desc() for c in high]]
    search = _unbeaten(by, low, high)
    local = present.sortWithinPartitions(*order).mapInArrow(search, df.schema)
    return local.repartition(by).sortWithinPartitions(*order).mapInArrow(search, df.schema)
