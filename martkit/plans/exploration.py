"""The tables behind the market exploration, written from the stored catalog."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from martkit.config import CatalogConfig
from martkit.operators import profiling as P
from martkit.plans.catalog_job import clean_table_path
from martkit.sources.tables import Published, publish_table, read_table


def exploration_tables(clean: DataFrame, mart_category: DataFrame, mart_features: DataFrame, order_by: str = "row_id", config: CatalogConfig = CatalogConfig()) -> dict[str, DataFrame]:
    """All summary and chart tables, by name; ``order_by`` is the column of the delivery order."""
    return {
        "clean_preview": clean.orderBy(order_by).limit(3),
        "overview": P.overview(clean, config),
        "describe_numeric": P.describe_numeric(clean),
        "value_counts": P.value_counts(clean, "vertical"),
        "top15_categories": P.top_categories_ascending(mart_category, 15),
        "histogram": P.histogram(clean, "starting_price_usd", "vertical", 0.0, 200.0, 40),
        "box_stats": P.box_stats(clean, "rating", "vertical"),
        "ols_trend": P.ols_trend(clean, "features_count", "rating", "vertical"),
        "supported_categories": P.supported_categories(mart_features, 5),
        "segment_comparison": P.segment_comparison(clean),
        "median_pivot": P.median_pivot(clean, "category", "vertical", ["Business", "AI", "Crypto"], "highest_plan_price_usd", 0),
    }


def explore_catalog(spark: SparkSession, mart_dir: str, report_dir: str, order_by: str = "row_id", config: CatalogConfig = CatalogConfig()) -> dict[str, Published]:
    """Read the clean table and marts stored around ``mart_dir`` and publish each table of the exploration
    in a folder of its name under ``report_dir``.

    The stored catalog is only read. Each table's earlier version stays readable until the new one is complete,
    so a stopped run can simply be run again.
    """
    clean = read_table(spark, clean_table_path(mart_dir))
    marts = [read_table(spark, posixpath.join(mart_dir, name)) for name in ("mart_category", "mart_features")]
    tables = exploration_tables(clean, *marts, order_by, config)
    return {name: publish_table(table, posixpath.join(report_dir, name)) for name, table in tables.items()}
