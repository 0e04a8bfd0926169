"""Profiling tables of the clean catalog: overview, distributions, box plots, trends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.config import MEASURE_COLUMNS, CatalogConfig
from martkit.functions.scalar import map_values, round_half_even
from martkit.operators.aggregates import keyed, position_by, top_k, varies
from martkit.operators.quantiles import column_quantiles


def overview(clean: DataFrame, config: CatalogConfig = CatalogConfig()) -> DataFrame:
    """One row: products, distinct categories and verticals, free-plan share, means.

    Rows are first combined per (category, vertical), so the distinct counts and the
    sorted vertical list run over one row per pair instead of the whole table.
    """
    c = config
    pairs = clean.groupBy(c.category, c.vertical).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(c.free_plan)).alias("n_free"),
        F.count(c.free_plan).alias("n_flag"),
        F.sum(c.rating).alias("s_rating"),
        F.count(c.rating).alias("n_rating"),
        F.sum(c.features).alias("s_features"),
        F.count(c.features).alias("n_features"),
    )
    return pairs.agg(
        F.sum("n").alias("products"),
        F.count_distinct(c.category).alias("categories"),
        F.count_distinct(c.vertical).alias("verticals_count"),
        F.sort_array(F.collect_set(c.vertical)).alias("verticals"),
        round_half_even(
            F.try_divide(F.sum("n_free") * F.lit(100.0), F.sum("n_flag").cast("double")), 1
        ).alias("free_plan_pct"),
        round_half_even(F.try_divide(F.sum("s_rating"), F.sum("n_rating").cast("double")), 3).alias(
            "avg_rating"
        ),
        round_half_even(
            F.try_divide(F.sum("s_features").cast("double"), F.sum("n_features").cast("double")), 1
        ).alias("avg_features"),
    ).select(
        F.coalesce(F.col("products"), F.lit(0)).cast("bigint").alias("products"),
        "categories",
        "verticals_count",
        "verticals",
        "free_plan_pct",
        "avg_rating",
        "avg_features",
    )


def tier_breakdown(mart_pricing_df: DataFrame, bands_df: DataFrame) -> DataFrame:
    """Products per price tier over all verticals, largest first, with a whole percentage.

    ``bands_df`` holds ``label`` and ``band_rank``; a tier with no product shows 0.
    """
    totals = mart_pricing_df.groupBy("pricing_tier").agg(F.sum("tool_count").alias("n"))
    tiers = bands_df.select(F.col("label").alias("pricing_tier"), "band_rank")
    joined = tiers.join(totals, "pricing_tier", "left").withColumn(
        "tool_count", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    grand = F.sum("tool_count").over(Window.partitionBy(F.lit(1)))
    pct = round_half_even(F.try_divide(F.col("tool_count") * F.lit(100.0), grand.cast("double")), 0)
    out = joined.withColumn("pct", pct)
    out = position_by(out, [F.col("tool_count").desc(), F.col("band_rank").asc()])
    return out.select("pricing_tier", "tool_count", "pct", "position").orderBy("position")


def value_counts(clean: DataFrame, column: str) -> DataFrame:
    """Frequency and unrounded percentage share of each present value, largest first."""
    counts = keyed(clean, column).groupBy(column).agg(F.count(F.lit(1)).alias("tool_count"))
    total = F.sum("tool_count").over(Window.partitionBy(F.lit(1)))
    out = counts.withColumn(
        "share_pct", F.col("tool_count") * F.lit(100.0) / total.cast("double")
    )
    out = position_by(out, [F.col("tool_count").desc(), F.col(column).asc()])
    return out.orderBy("position")


def supported_categories(mart_features_df: DataFrame, min_rows: int = 5) -> DataFrame:
    """Categories of the features mart with at least ``min_rows`` products."""
    return mart_features_df.where(F.col("tool_count") >= min_rows).select(
        "category", "tool_count", "avg_features", "avg_rating", "corr_features_rating"
    )


def segment_comparison(
    clean: DataFrame,
    flag: str = "free_plan",
    measures: Mapping[str, str] | None = None,
    labels: Mapping[bool, str] | None = None,
    count_column: str = "tool_name",
) -> DataFrame:
    """Compare the rows of each flag value: count and unrounded means of the measures."""
    if measures is None:
        measures = {"avg_rating": "rating", "avg_features": "features_count", "avg_plan_count": "plan_count"}
    if labels is None:
        labels = {True: "Has free plan", False: "Paid only"}
    agg = keyed(clean, flag).groupBy(flag).agg(
        F.count(count_column).alias("tool_count"),
        *[F.avg(src).alias(name) for name, src in measures.items()],
    )
    return agg.select(
        map_values(flag, labels).alias("plan_label"), "tool_count", *measures.keys()
    )


def median_pivot(
    clean: DataFrame,
    index: str,
    column: str,
    values: Sequence[str],
    measure: str,
    digits: int = 0,
    exact: bool = True,
) -> DataFrame:
    """``index`` x ``column`` grid of the median of ``measure``; an empty cell is 0.

    One aggregate with one conditional median per pivot value.
    """
    cells = []
    for v in values:
        m = F.when(F.col(column) == F.lit(v), F.col(measure))
        med = F.median(m) if exact else F.percentile_approx(m.cast("double"), 0.5, 10000)
        cells.append(round_half_even(F.coalesce(med.cast("double"), F.lit(0.0)), digits).alias(v))
    return keyed(clean, index).groupBy(index).agg(*cells)


def _quartiles(c: Column, exact: bool, accuracy: int) -> Column:
    probs = [0.25, 0.5, 0.75]
    if exact:
        return F.percentile(c, probs)
    return F.percentile_approx(c, probs, accuracy)


def describe_numeric(
    clean: DataFrame,
    columns: Sequence[str] = MEASURE_COLUMNS,
    digits: int = 2,
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of each column.

    A single aggregate computes all statistics but exact quartiles, which come from value
    ranges (see :func:`column_quantiles`); the one-row result is reshaped into one row per
    column. Every value is a double rounded half to even.
    """
    quartiles = [0.25, 0.5, 0.75]
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        approximate = [] if exact else [F.percentile_approx(x, quartiles, accuracy).alias("q")]
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(x).cast("double").alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
                *approximate,
            ).alias(c)
        )
    wide = clean.agg(*aggs)
    long = wide.select(F.inline(F.array(*[F.col(c) for c in columns])))
    if exact:
        long = long.join(column_quantiles(clean, columns, quartiles), "column_name", "left")

    def r(e: Column) -> Column:
        return round_half_even(e, digits)

    return long.select(
        "column_name",
        r(F.col("count")).alias("count"),
        r(F.col("mean")).alias("mean"),
        r(F.col("std")).alias("std"),
        r(F.col("min")).alias("min"),
        r(F.element_at("q", 1)).alias("q25"),
        r(F.element_at("q", 2)).alias("q50"),
        r(F.element_at("q", 3)).alias("q75"),
        r(F.col("max")).alias("max"),
    )


def histogram(
    clean: DataFrame,
    column: str,
    by: str,
    lo: float = 0.0,
    hi: float = 200.0,
    bins: int = 40,
) -> DataFrame:
    """Counts per group on ``bins`` shared equal-width bins over ``[lo, hi]``.

    Bin b holds ``[lo + w(b-1), lo + wb)``; the last bin also holds ``hi``.
    """
    width = (hi - lo) / bins
    x = F.col(column)
    rows = keyed(clean, by).where(x.isNotNull() & (x >= F.lit(lo)) & (x <= F.lit(hi)))
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = rows.groupBy(by, b.alias("bin")).agg(F.count(F.lit(1)).alias("tool_count"))
    return counts.select(
        by,
        "bin",
        (F.lit(lo) + F.lit(width) * (F.col("bin") - 1)).cast("double").alias("bin_lo"),
        (F.lit(lo) + F.lit(width) * F.col("bin")).cast("double").alias("bin_hi"),
        "tool_count",
    )


def box_stats(
    clean: DataFrame, column: str, by: str, whisker: float = 1.5, exact: bool = True
) -> DataFrame:
    """Quartiles, whiskers at the furthest values inside the fences, and outlier count.

    Two aggregates: quartiles per group, then, after joining them back by key, the
    whiskers and outliers; each group stays spread over many tasks.
    """
    x = F.col(column)
    groups = keyed(clean, by)
    quart = groups.groupBy(by).agg(
        F.count(F.lit(1)).alias("tool_count"),
        _quartiles(x.cast("double"), exact, 10000).alias("q"),
    ).select(
        by,
        "tool_count",
        F.element_at("q", 1).alias("q1"),
        F.element_at("q", 2).alias("median"),
        F.element_at("q", 3).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lower = F.col("q1") - F.lit(whisker) * iqr
    upper = F.col("q3") + F.lit(whisker) * iqr
    fences = quart.select(by, lower.alias("lf"), upper.alias("uf"))
    spread = groups.select(by, x.alias("x")).join(fences, by).groupBy(by).agg(
        F.min(F.when(F.col("x") >= F.col("lf"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("uf"), F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < F.col("lf")) | (F.col("x") > F.col("uf"))).alias("outlier_count"),
    )
    return quart.join(spread, by, "left").select(
        by,
        "tool_count",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.coalesce(F.col("outlier_count"), F.lit(0)).cast("bigint").alias("outlier_count"),
    )


def ols_trend(clean: DataFrame, x: str, y: str, by: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per group, with R squared.

    Slope and intercept are NULL when ``x`` is constant; R squared also when ``y`` is.
    """
    X, Y = F.col(x).cast("double"), F.col(y).cast("double")
    agg = keyed(clean, by).groupBy(by).agg(
        F.regr_count(Y, X).alias("n"),
        F.regr_sxx(Y, X).alias("sxx"),
        F.regr_syy(Y, X).alias("syy"),
        F.regr_sxy(Y, X).alias("sxy"),
        F.regr_avgx(Y, X).alias("ax"),
        F.regr_avgy(Y, X).alias("ay"),
        varies(x, y).alias("sloped"),
        varies(y, x).alias("moving"),
    )
    slope = F.when(F.col("sloped"), F.col("sxy") / F.col("sxx"))
    return agg.select(
        by,
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        (F.col("ay") - slope * F.col("ax")).alias("intercept"),
        F.when(
            F.col("sloped") & F.col("moving"),
            F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")),
        ).alias("r2"),
    )


def top_categories(mart_category_df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest categories of the category mart, numbered 1..k."""
    return top_k(mart_category_df, "tool_count", k, "category").select(
        "position", "category", "tool_count", "avg_rating"
    )


def top_categories_ascending(mart_category_df: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest categories, numbered from the smallest count upward (bar chart)."""
    top = mart_category_df.orderBy(F.col("tool_count").desc(), F.col("category").asc()).limit(k)
    return position_by(
        top, [F.col("tool_count").asc(), F.col("category").desc()]
    ).select("category", "tool_count", "avg_rating", "position").orderBy("position")
