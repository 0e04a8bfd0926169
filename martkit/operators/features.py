"""Derived columns of the clean catalog, including whole-table quantile tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.config import CatalogConfig
from martkit.functions.scalar import (
    clipped_spread,
    freemium_flag,
    log_scale,
    safe_ratio,
    tier_from_edges,
)


def quantile_edges(
    df: DataFrame,
    column: str,
    probs: Sequence[float],
    exact: bool = True,
    accuracy: int = 10000,
) -> Column:
    """Whole-table quantiles of ``column`` as one array-valued scalar subquery.

    Exact edges interpolate linearly (the p-quantile of n sorted values sits at position
    1 + p(n - 1)); Spark merges per-task value counts, so the buffer grows with distinct
    values rather than rows. The approximate form keeps the exact minimum and maximum and
    puts the inner edges within ``1 / accuracy`` of rank.
    """
    x = F.col(column).cast("double")
    if exact:
        edges = F.percentile(x, [float(p) for p in probs])
    else:
        inner = [float(p) for p in probs if 0.0 < p < 1.0]
        approx = F.percentile_approx(x, inner, accuracy)
        parts = []
        i = 1
        for p in probs:
            if p <= 0.0:
                parts.append(F.min(x))
            elif p >= 1.0:
                parts.append(F.max(x))
            else:
                parts.append(F.element_at(approx, i))
                i += 1
        edges = F.when(F.count(x) > 0, F.array(*parts))
    return df.agg(edges).scalar()


def quantile_tier(
    df: DataFrame,
    column: str,
    name: str,
    probs: Sequence[float] = (0.0, 0.33, 0.67, 1.0),
    labels: Sequence[str] = ("Low", "Mid", "High"),
    fallback: str = "Mid",
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """Append ``name``: the tier of ``column`` between whole-table quantile edges."""
    edges = quantile_edges(df, column, probs, exact, accuracy)
    return df.withColumn(name, tier_from_edges(column, edges, labels, fallback))


def derive_features(
    df: DataFrame,
    config: CatalogConfig = CatalogConfig(),
    rating_edges: Column | None = None,
    feature_edges: Column | None = None,
) -> DataFrame:
    """Append the six derived columns, in order, in one projection.

    Tier edges of rating and feature count are scalar subqueries over the input unless
    given (as when cleaning computes them with its other statistics); no row leaves the
    executors.
    """
    cfg = config
    if rating_edges is None:
        rating_edges = quantile_edges(df, cfg.rating, cfg.tier_probs, cfg.exact, cfg.accuracy)
    if feature_edges is None:
        feature_edges = quantile_edges(df, cfg.features, cfg.tier_probs, cfg.exact, cfg.accuracy)
    return df.select(
        "*",
        clipped_spread(cfg.highest_price, cfg.starting_price).alias("price_range_usd"),
        safe_ratio(cfg.starting_price, cfg.features, cfg.ratio_digits).alias(
            "price_per_feature_usd"
        ),
        freemium_flag(cfg.free_plan, cfg.starting_price).alias("is_freemium"),
        tier_from_edges(cfg.rating, rating_edges, cfg.tier_labels, cfg.tier_fallback).alias(
            "rating_tier"
        ),
        tier_from_edges(cfg.features, feature_edges, cfg.tier_labels, cfg.tier_fallback).alias(
            "features_tier"
        ),
        log_scale(cfg.highest_price).alias("log_highest_price"),
    )
