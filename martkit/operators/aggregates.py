"""Group aggregates, lookups, group statistics repeated on rows, shares and orderings.

Every aggregate skips missing values and leaves out rows whose group key is NULL.
Spark plans each one as a partial aggregate on the map side and a final one after the
shuffle, so a key holding a large share of the rows is combined before it moves.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.scalar import round_half_even


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def keyed(df: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """Rows whose group keys are all present."""
    conds = [F.col(c).isNotNull() for c in _as_list(by)]
    return df.where(reduce(lambda a, b: a & b, conds))


# Aggregate expressions -----------------------------------------------------------


def mean_of(c: str, digits: int | None = None) -> Column:
    """Mean of the present values, optionally rounded half to even."""
    m = F.avg(F.col(c))
    return m if digits is None else round_half_even(m, digits)


def true_pct(flag: str, digits: int | None = 1) -> Column:
    """Percentage of true among the present values of a boolean column."""
    p = F.avg(F.col(flag).cast("int")) * F.lit(100.0)
    return p if digits is None else round_half_even(p, digits)


def median_of(c: str, exact: bool = True, accuracy: int = 10000) -> Column:
    """Exact median (mean of the middle pair) or an approximate one within 1/accuracy of rank."""
    if exact:
        return F.median(F.col(c))
    return F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).cast("double")


def stddev_of(c: str, digits: int | None = 3) -> Column:
    """Sample standard deviation (n - 1); NULL for fewer than two values."""
    s = F.stddev_samp(F.col(c))
    return s if digits is None else round_half_even(s, digits)


def varies(c: str, other: str) -> Column:
    """Whether ``c`` has two different values among rows where ``other`` is present as well.

    Sums of squares do not tell: merging partial averages leaves rounding errors above 0.
    """
    both = F.when(F.col(other).isNotNull(), F.col(c))
    return F.min(both) < F.max(both)


def pearson(x: str, y: str, min_rows: int = 3, digits: int | None = 3) -> Column:
    """Pearson correlation over rows where both values are present.

    NULL when fewer than ``min_rows`` pairs exist or either column is constant. It is
    built from the co-moment sums, so a constant column never raises a division error.
    """
    n = F.regr_count(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    sxy = F.regr_sxy(F.col(y), F.col(x))
    r = F.when(
        (n >= F.lit(min_rows)) & varies(x, y) & varies(y, x), sxy / F.sqrt(sxx * syy)
    )
    return r if digits is None else round_half_even(r, digits)


def mode_of(c: str) -> Column:
    """Most frequent present value; ties go to the smallest value."""
    return F.mode(F.col(c), deterministic=True)


# Aggregate operators --------------------------------------------------------------


def group_count(
    df: DataFrame,
    by: str | Sequence[str],
    column: str | None = None,
    name: str = "tool_count",
    rows_name: str | None = None,
) -> DataFrame:
    """Count of present ``column`` values (or of rows) per group; optionally also all rows."""
    aggs = [F.count(F.col(column) if column else F.lit(1)).alias(name)]
    if rows_name:
        aggs.append(F.count(F.lit(1)).alias(rows_name))
    return keyed(df, by).groupBy(*_as_list(by)).agg(*aggs)


def group_mean(
    df: DataFrame, by: str | Sequence[str], column: str, digits: int | None, name: str
) -> DataFrame:
    return keyed(df, by).groupBy(*_as_list(by)).agg(mean_of(column, digits).alias(name))


def group_true_pct(
    df: DataFrame, by: str | Sequence[str], flag: str, name: str, digits: int = 1
) -> DataFrame:
    return keyed(df, by).groupBy(*_as_list(by)).agg(true_pct(flag, digits).alias(name))


def group_median(
    df: DataFrame,
    by: str | Sequence[str],
    column: str,
    name: str,
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    return (
        keyed(df, by)
        .groupBy(*_as_list(by))
        .agg(median_of(column, exact, accuracy).alias(name))
    )


def group_max(df: DataFrame, by: str | Sequence[str], column: str, name: str) -> DataFrame:
    return keyed(df, by).groupBy(*_as_list(by)).agg(F.max(column).alias(name))


def group_stddev(
    df: DataFrame, by: str | Sequence[str], column: str, name: str, digits: int = 3
) -> DataFrame:
    return keyed(df, by).groupBy(*_as_list(by)).agg(stddev_of(column, digits).alias(name))


def group_corr(
    df: DataFrame,
    by: str | Sequence[str],
    x: str,
    y: str,
    name: str,
    min_rows: int = 3,
    digits: int = 3,
) -> DataFrame:
    return (
        keyed(df, by)
        .groupBy(*_as_list(by))
        .agg(pearson(x, y, min_rows, digits).alias(name))
    )


def group_mode(df: DataFrame, by: str | Sequence[str], column: str, name: str) -> DataFrame:
    return keyed(df, by).groupBy(*_as_list(by)).agg(mode_of(column).alias(name))


def group_sum(df: DataFrame, by: str | Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """Sum an earlier aggregate up to a coarser key."""
    return keyed(df, by).groupBy(*_as_list(by)).agg(F.sum(column).alias(name or column))


def distinct_values(df: DataFrame, column: str, order_by: str) -> DataFrame:
    """Distinct present values with their first ``order_by`` and order of first appearance.

    The ranking window runs over the aggregated result, one row per distinct value.
    """
    firsts = keyed(df, column).groupBy(column).agg(F.min(order_by).alias("first_row_id"))
    return position_by(firsts, [F.col("first_row_id").asc(), F.col(column).asc()])


# Joins and windows -----------------------------------------------------------------


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Many-to-one left join: each row gets its key's lookup columns, or NULL.

    The lookup side is one row per key; Spark's adaptive planner broadcasts it when its
    measured size is small and falls back to a shuffle join otherwise.
    """
    on = _as_list(on)
    extra = [c for c in lookup.columns if c not in on]
    joined = df.join(lookup, on=on, how="left")
    return joined.select(*[F.col(c) for c in df.columns], *[F.col(c) for c in extra])


def attach_group_stat(
    df: DataFrame, by: str | Sequence[str], stats: Mapping[str, Column]
) -> DataFrame:
    """Repeat per-group statistics on every row of the group.

    Computed as an aggregate joined back by key rather than a window, so a large group
    is never buffered in one task; rows with a NULL key get NULL.
    """
    groups = keyed(df, by).groupBy(*_as_list(by)).agg(
        *[expr.alias(name) for name, expr in stats.items()]
    )
    return lookup_join(df, groups, by)


def share_within(
    df: DataFrame,
    by: str | Sequence[str],
    column: str,
    name: str = "share_pct",
    digits: int | None = 1,
) -> DataFrame:
    """Each row's percentage of its partition total; NULL when the total is 0.

    Meant for aggregated inputs (one row per group), where the window partitions are small.
    """
    total = F.sum(F.col(column)).over(Window.partitionBy(*_as_list(by)))
    share = F.try_divide(F.col(column) * F.lit(100.0), total.cast("double"))
    if digits is not None:
        share = round_half_even(share, digits)
    return df.withColumn(name, share)


def order_ranges(
    df: DataFrame, order_col: str | Column, partitions: int | None = None
) -> DataFrame:
    """Add ``__range``: which of about ``partitions`` ranges of ``order_col`` a row lies in.

    Approximate quantiles of ``order_col`` (a numeric column or expression) give the cut
    points, and a row's range is the number of cut points at or below its value: a
    function of the data alone, so a rerun of a lost task puts every row in the same
    range, and ranges follow the order of ``order_col``. Rows with equal ``order_col``
    share a range; a NULL value falls in range 0. The cut points stay a scalar subquery;
    nothing reaches the driver.
    """
    key = F.col(order_col) if isinstance(order_col, str) else order_col
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / n for i in range(1, n)]
    if not probs:
        return df.withColumn("__range", F.lit(0))
    cuts = df.agg(
        F.array_sort(F.array_distinct(F.percentile_approx(key, probs, 10000)))
    ).scalar()
    # Of n cut points about every sqrt(n)-th is compared first, then only those up to the
    # next one, so a row's cost hardly grows with the number of ranges. The cut points are
    # bound to columns first: a subquery may not sit inside a higher-order function.
    step = math.isqrt(n - 1) + 1
    below = lambda points: F.size(F.filter(points, lambda c: c <= key))
    coarse = F.filter("__cuts", lambda _, i: i % step == 0)
    marks = df.sparkSession.range(1).select(cuts.alias("__cuts")).select(coarse).scalar()
    start = (F.col("__mark") - 1) * step
    return (
        df.withColumns({"__cuts": cuts, "__marks": marks})
        .withColumn("__mark", below(F.col("__marks")))
        .withColumn(
            "__range",
            F.when(F.col("__mark") == 0, 0).otherwise(start + below(F.slice("__cuts", start + 1, step))),
        )
        .drop("__cuts", "__marks", "__mark")
    )


def position_by(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (which must be total for a stable numbering).

    For aggregated results over a bounded label set (categories, verticals, price
    tiers, the ``k`` rows of a top-k): one window numbers all rows in one task, and the
    aggregate is computed once. Splitting the numbering over ranges would need the
    aggregate evaluated again for the cut points and range sizes, which costs more
    scans of the base table than it saves.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def sort_by_measure(
    df: DataFrame, measure: str, tiebreak: str | Sequence[str], with_position: bool = True
) -> DataFrame:
    """Order by ``measure`` descending, ties by ``tiebreak`` ascending."""
    order = [F.col(measure).desc()] + [F.col(c).asc() for c in _as_list(tiebreak)]
    out = position_by(df, order) if with_position else df
    return out.orderBy(*order)


def sort_by_label_order(
    df: DataFrame,
    keys: str | Sequence[str],
    column: str,
    labels: Sequence[str],
    with_position: bool = False,
) -> DataFrame:
    """Order by ``keys``, then by the declared order of ``column``'s labels."""
    rank = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(column))
    order = [F.col(c).asc() for c in _as_list(keys)] + [rank.asc(), F.col(column).asc()]
    out = position_by(df, order) if with_position else df
    return out.orderBy(*order)


def top_k(
    df: DataFrame, measure: str, k: int, tiebreak: str | Sequence[str]
) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (ties by ``tiebreak``), numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of k rows each.
    """
    order = [F.col(measure).desc()] + [F.col(c).asc() for c in _as_list(tiebreak)]
    top = df.orderBy(*order).limit(k)
    return position_by(top, order).orderBy("position")
