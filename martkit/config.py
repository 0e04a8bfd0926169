"""Column names, types and defaults of the product-catalog job."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The ten columns every raw listing source must provide, in their usual order.
LISTING_COLUMNS: tuple[str, ...] = (
    "tool_name",
    "category",
    "vertical",
    "free_plan",
    "starting_price_usd",
    "highest_plan_price_usd",
    "plan_count",
    "rating",
    "features_count",
    "website",
)

# Declared Spark type of each listing column, and of the delivery number that some sources add.
LISTING_TYPES: dict[str, T.DataType] = {
    "row_id": T.LongType(),
    "tool_name": T.StringType(),
    "category": T.StringType(),
    "vertical": T.StringType(),
    "free_plan": T.BooleanType(),
    "starting_price_usd": T.DoubleType(),
    "highest_plan_price_usd": T.DoubleType(),
    "plan_count": T.LongType(),
    "rating": T.DoubleType(),
    "features_count": T.LongType(),
    "website": T.StringType(),
}

# Columns appended by feature derivation, in output order.
DERIVED_COLUMNS: tuple[str, ...] = (
    "price_range_usd",
    "price_per_feature_usd",
    "is_freemium",
    "rating_tier",
    "features_tier",
    "log_highest_price",
)

# Numeric columns of the clean catalog that profiling summarises.
MEASURE_COLUMNS: tuple[str, ...] = (
    "starting_price_usd",
    "highest_plan_price_usd",
    "plan_count",
    "rating",
    "features_count",
    "price_range_usd",
    "price_per_feature_usd",
    "log_highest_price",
)

# Text tokens that mean "missing" in CSV exports.
NULL_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "null", "NULL", "None", "nan", "NaN")

# Default price tiers of the starting price: (label, inclusive upper edge); None = no edge.
DEFAULT_PRICE_BANDS: tuple[tuple[str, float | None], ...] = (
    ("Free", 0.0),
    ("Budget", 20.0),
    ("Mid-Market", 100.0),
    ("Premium", None),
)


@dataclass(frozen=True)
class CatalogConfig:
    """Names and parameters of the catalog job; operators take them as arguments."""

    key: str = "tool_name"
    category: str = "category"
    vertical: str = "vertical"
    free_plan: str = "free_plan"
    starting_price: str = "starting_price_usd"
    highest_price: str = "highest_plan_price_usd"
    plan_count: str = "plan_count"
    rating: str = "rating"
    features: str = "features_count"
    # Quantile cut points and labels of the rating and feature tiers.
    tier_probs: tuple[float, ...] = (0.0, 0.33, 0.67, 1.0)
    tier_labels: tuple[str, ...] = ("Low", "Mid", "High")
    tier_fallback: str = "Mid"
    # Places kept by the price-per-feature ratio.
    ratio_digits: int = 4
    # Defaults used when a value is missing.
    fill_values: dict = field(
        default_factory=lambda: {
            "starting_price_usd": 0.0,
            "free_plan": False,
            "plan_count": 0,
            "features_count": 0,
        }
    )
    # Exact medians and quantiles by default; approximate ones for very large groups.
    exact: bool = True
    accuracy: int = 10000
