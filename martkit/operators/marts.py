"""The three aggregate marts of the clean catalog.

Each mart is one ``groupBy().agg()`` over the clean table, so each costs one shuffle of
partially aggregated rows; orderings run on the aggregated result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.config import DEFAULT_PRICE_BANDS, CatalogConfig
from martkit.functions.scalar import fixed_bins
from martkit.operators.aggregates import (
    keyed,
    mean_of,
    median_of,
    mode_of,
    pearson,
    share_within,
    sort_by_label_order,
    sort_by_measure,
    stddev_of,
    true_pct,
)

Bands = Sequence[tuple[str, float | None]]


def mart_category(clean: DataFrame, config: CatalogConfig = CatalogConfig()) -> DataFrame:
    """One row per category: size, plan shares, rating, median prices and dominant vertical."""
    c = config
    agg = (
        keyed(clean, c.category)
        .groupBy(c.category)
        .agg(
            F.count(c.key).alias("tool_count"),
            true_pct(c.free_plan, 1).alias("free_plan_pct"),
            mean_of(c.rating, 3).alias("avg_rating"),
            median_of(c.starting_price, c.exact, c.accuracy).alias("median_starting_price"),
            median_of(c.highest_price, c.exact, c.accuracy).alias("median_highest_price"),
            mean_of(c.features, 1).alias("avg_features"),
            mean_of(c.plan_count, 1).alias("avg_plan_count"),
            true_pct("is_freemium", 1).alias("freemium_pct"),
            mode_of(c.vertical).alias("dominant_vertical"),
        )
    )
    return sort_by_measure(agg, "tool_count", c.category, with_position=False)


def with_pricing_tier(
    df: DataFrame, bands: Bands = DEFAULT_PRICE_BANDS, config: CatalogConfig = CatalogConfig()
) -> DataFrame:
    """Append ``pricing_tier``, the price band of the starting price."""
    return df.withColumn("pricing_tier", fixed_bins(config.starting_price, bands))


def mart_pricing(
    clean: DataFrame,
    bands: Bands = DEFAULT_PRICE_BANDS,
    config: CatalogConfig = CatalogConfig(),
) -> DataFrame:
    """One row per occurring (vertical, price tier), with its share of the vertical."""
    c = config
    agg = (
        keyed(with_pricing_tier(clean, bands, c), c.vertical)
        .groupBy(c.vertical, "pricing_tier")
        .agg(
            F.count(c.key).alias("tool_count"),
            mean_of(c.rating, 3).alias("avg_rating"),
            mean_of(c.features, 1).alias("avg_features"),
            median_of(c.starting_price, c.exact, c.accuracy).alias("median_price"),
        )
    )
    shared = share_within(agg, c.vertical, "tool_count", "share_pct", 1)
    return sort_by_label_order(shared, c.vertical, "pricing_tier", [b[0] for b in bands])


def mart_features(clean: DataFrame, config: CatalogConfig = CatalogConfig()) -> DataFrame:
    """One row per category: feature statistics, rating spread and their correlation."""
    c = config
    agg = (
        keyed(clean, c.category)
        .groupBy(c.category)
        .agg(
            F.count(c.key).alias("tool_count"),
            mean_of(c.features, 2).alias("avg_features"),
            median_of(c.features, c.exact, c.accuracy).alias("median_features"),
            F.max(c.features).alias("max_features"),
            mean_of(c.rating, 3).alias("avg_rating"),
            stddev_of(c.rating, 3).alias("std_rating"),
            pearson(c.features, c.rating, 3, 3).alias("corr_features_rating"),
        )
    )
    return sort_by_measure(agg, "avg_features", c.category, with_position=False)


MART_NAMES: tuple[str, ...] = ("mart_category", "mart_pricing", "mart_features")


def all_marts(
    clean: DataFrame,
    bands: Bands = DEFAULT_PRICE_BANDS,
    config: CatalogConfig = CatalogConfig(),
) -> dict[str, DataFrame]:
    """The three marts by name, all lazy over the same clean input."""
    return {
        "mart_category": mart_category(clean, config),
        "mart_pricing": mart_pricing(clean, bands, config),
        "mart_features": mart_features(clean, config),
    }


def mart_sizes(marts: dict[str, DataFrame], name_column: str = "mart_name") -> DataFrame:
    """One row per mart: its name and row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_column), "row_count"
        )
        for name, df in marts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
