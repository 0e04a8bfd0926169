"""The catalog job: validate raw listings, write the clean table and the three marts.

Every table is written as a new complete version (see :mod:`martkit.sources.tables`),
so readers see the earlier version until the new one is complete, and a job stopped
part-way can simply be run again: the rerun publishes complete versions of all four
tables and returns what an uninterrupted run returns. The clean table is read back
from storage before the marts are built, which cuts the lineage and lets the marts
survive the loss of executors without recomputing the cleaning.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from martkit.config import LISTING_COLUMNS, CatalogConfig
from martkit.operators.cleaning import catalog_counts, clean_catalog, clean_first_rows, dedup_keep_first, normalize_missing
from martkit.operators.marts import MART_NAMES, all_marts
from martkit.operators.profiling import overview, tier_breakdown, top_categories
from martkit.operators.quality import Rule, require_columns, validation_report, warn_failures
from martkit.sources.catalog import price_bands
from martkit.sources.tables import Published, next_version, publish_table, work_table

log = logging.getLogger("martkit.job")

CLEAN_TABLE = "clean"
# Delivery order of rows read from CSV exports: file name, then line number.
EXPORT_ORDER = ("file_name", "line_no")


@dataclass
class JobResult:
    """What a run wrote and reported."""

    tables: dict[str, Published] = field(default_factory=dict)
    report: list[Row] | None = None
    failed_rules: int = 0
    overview: Row | None = None
    top_categories: list[Row] = field(default_factory=list)
    tier_breakdown: list[Row] = field(default_factory=list)


def clean_table_path(mart_dir: str) -> str:
    """The clean table lives in the parent folder of the mart folder."""
    return posixpath.join(posixpath.dirname(mart_dir.rstrip("/")), CLEAN_TABLE)


def write_clean(
    listings: DataFrame,
    mart_dir: str,
    config: CatalogConfig = CatalogConfig(),
    order_by: str | Sequence[str] = "row_id",
) -> Published:
    """Clean the raw listings and publish the clean table next to the mart folder."""
    return publish_table(clean_catalog(listings, config, order_by), clean_table_path(mart_dir))


def write_marts(
    spark: SparkSession,
    clean_version: str,
    mart_dir: str,
    bands_df: DataFrame,
    config: CatalogConfig = CatalogConfig(),
) -> dict[str, Published]:
    """Build the three marts from a written clean table and publish each one."""
    clean = spark.read.parquet(clean_version)
    marts = all_marts(clean, price_bands(bands_df), config)
    return {
        name: publish_table(marts[name], posixpath.join(mart_dir, name)) for name in MART_NAMES
    }


def summarize(spark: SparkSession, result: JobResult, bands_df: DataFrame) -> None:
    """Overview, five largest categories and the price-tier breakdown of a finished run."""
    clean = spark.read.parquet(result.tables[CLEAN_TABLE].version_path)
    cat = spark.read.parquet(result.tables["mart_category"].version_path)
    pricing = spark.read.parquet(result.tables["mart_pricing"].version_path)
    result.overview = overview(clean).first()
    result.top_categories = top_categories(cat, 5).collect()
    result.tier_breakdown = tier_breakdown(pricing, bands_df).collect()
    o = result.overview
    log.info(
        "catalog: %s products, %s categories, verticals %s, free plan %s%%, "
        "mean rating %s, mean features %s",
        o["products"], o["categories"], o["verticals"], o["free_plan_pct"],
        o["avg_rating"], o["avg_features"],
    )
    for r in result.top_categories:
        log.info("top category %s: %s (%s products, mean rating %s)",
                 r["position"], r["category"], r["tool_count"], r["avg_rating"])
    for r in result.tier_breakdown:
        log.info("price tier %s: %s products (%s%%)", r["pricing_tier"], r["tool_count"], r["pct"])


def run_catalog_job(
    spark: SparkSession,
    listings: DataFrame,
    mart_dir: str,
    rules: Sequence[Rule],
    bands_df: DataFrame,
    validate: bool = True,
    order_by: str | Sequence[str] = "row_id",
    config: CatalogConfig = CatalogConfig(),
    summary: bool = True,
) -> JobResult:
    """Check, validate, clean, write the clean table and the marts, and summarise.

    With ``validate`` a missing listing column stops the run before anything is written,
    and the rule suite runs on the raw rows; failed rules are logged as warnings and no
    row is removed. Without it both steps are skipped.
    """
    result = JobResult()
    if validate:
        require_columns(listings, LISTING_COLUMNS)
        result.report = validation_report(listings, rules).collect()
        result.failed_rules = warn_failures(result.report)
    result.tables[CLEAN_TABLE] = write_clean(listings, mart_dir, config, order_by)
    result.tables.update(
        write_marts(spark, result.tables[CLEAN_TABLE].version_path, mart_dir, bands_df, config)
    )
    if summary:
        summarize(spark, result, bands_df)
    return result


def written_tables(spark: SparkSession, tables: dict[str, Published]) -> DataFrame:
    """One row per written table: its name and the row count read back from storage."""
    parts = [
        spark.read.parquet(pub.version_path)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, pub in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validated_load(
    spark: SparkSession, folder: str, rules: Sequence[Rule]
) -> tuple[DataFrame, list[Row]]:
    """Read a folder of CSV exports, check the listing columns and run the rule suite.

    A file lacking a listing column raises ``ValueError('Missing columns ...')``. Failed
    rules are logged as warnings; the loaded rows are returned unchanged with the report.
    The parsed rows are written to the shared working folder, so the text is parsed once
    for the report and for whoever uses the rows.
    """
    from martkit.sources.csv_exports import csv_scan

    rows = work_table(csv_scan(spark, folder, check=True), "parsed-exports")
    report = validation_report(rows, rules).collect()
    warn_failures(report, source=folder)
    return rows, report


def run_catalog_job_from_exports(
    spark: SparkSession,
    folder: str,
    mart_dir: str,
    rules: Sequence[Rule],
    bands_df: DataFrame,
    validate: bool = True,
    config: CatalogConfig = CatalogConfig(),
) -> JobResult:
    """The catalog job over a folder of CSV export files.

    Every file's header is checked before anything else (a missing listing column stops
    the run before any write). The parsed rows are then written to the shared
    working folder, so the text is parsed once for the rule suite and the cleaning, and a
    lost executor recovers from there rather than by re-parsing. File
    order (file name, then line number) decides which row of a product is first. These first rows are
    stored as well, so that :func:`~martkit.plans.refresh.refresh_catalog` can add later files.
    """
    from martkit.sources.csv_exports import csv_scan

    rows = work_table(csv_scan(spark, folder, check=validate), "parsed-exports")
    result = JobResult()
    if validate:
        result.report = validation_report(rows, rules).collect()
        result.failed_rules = warn_failures(result.report)
    kept = dedup_keep_first(normalize_missing(rows), config.key, list(EXPORT_ORDER))
    return write_catalog(spark, result, *store_first_rows(kept, mart_dir, config), mart_dir, bands_df, config)


def first_row_tables(mart_dir: str) -> tuple[str, str]:
    """Where the first rows of all products and their value counts lie, beside the clean table."""
    parent = posixpath.dirname(clean_table_path(mart_dir))
    return posixpath.join(parent, "first_rows"), posixpath.join(parent, "value_counts")


def store_first_rows(
    new: DataFrame, mart_dir: str, config: CatalogConfig = CatalogConfig(), stored: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Publish the first rows of products as delivered, and how often each value occurs in them.

    ``stored`` is an earlier version of them that ``new`` adds to. Returns both tables as read back.
    Counts get the version name of their rows and are written first, so every version of the rows has its
    counts, also if a run stops in between.
    """
    spark, (first_rows, value_counts) = new.sparkSession, first_row_tables(mart_dir)
    new = work_table(new, "new-products")
    counts = catalog_counts(new, config)
    if stored:
        known = spark.read.parquet(posixpath.join(value_counts, posixpath.basename(stored)))
        counts = known.unionByName(counts).groupBy("kind", "key", "value").agg(F.sum("n").alias("n"))
        new = spark.read.parquet(stored).unionByName(new)
    version = next_version(spark, first_rows)
    counts = spark.read.parquet(publish_table(counts, value_counts, version=version).version_path)
    return spark.read.parquet(publish_table(new, first_rows, version=version).version_path), counts


def write_catalog(
    spark: SparkSession,
    result: JobResult,
    first_rows: DataFrame,
    counts: DataFrame,
    mart_dir: str,
    bands_df: DataFrame,
    config: CatalogConfig = CatalogConfig(),
) -> JobResult:
    """Publish the clean table and the marts from stored first rows, and summarise them."""
    result.tables[CLEAN_TABLE] = publish_table(clean_first_rows(first_rows, config, counts), clean_table_path(mart_dir))
    result.tables.update(write_marts(spark, result.tables[CLEAN_TABLE].version_path, mart_dir, bands_df, config))
    summarize(spark, result, bands_df)
    return result


def clean_exports(
    spark: SparkSession, folder: str, config: CatalogConfig = CatalogConfig()
) -> DataFrame:
    """The clean catalog of a folder of CSV export files, without writing any table.

    The same cleaning as the catalog job, with file order deciding which row of a
    product is first. Rows keep ``file_name`` and ``line_no`` (and any ``notes``), so
    each clean row points back to its export line; this lets the catalog cleaned from
    exports be compared with the one cleaned from the typed listing table. As in the
    job, the parsed rows are written to the shared working folder, so the text is parsed
    once for all cleaning statistics and the final pass.
    """
    from martkit.sources.csv_exports import csv_scan

    rows = work_table(csv_scan(spark, folder), "parsed-exports")
    return clean_catalog(rows, config, list(EXPORT_ORDER))
