"""Bring a stored catalog up to date with newly arrived export files.

Beside the clean table lie the first rows of all products as they were delivered, before any missing
value was filled, and how often each value occurs in them. A refresh reads only the new files: it adds
the products not seen before and their value counts, takes the medians and tier limits from the counts,
and writes the clean table and marts anew. Earlier exports are neither read nor deduplicated again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.config import CatalogConfig
from martkit.operators.cleaning import dedup_keep_first, normalize_missing
from martkit.operators.quality import Rule, validation_report, warn_failures
from martkit.plans.catalog_job import (
    CLEAN_TABLE, EXPORT_ORDER, JobResult, clean_table_path, first_row_tables, store_first_rows, write_catalog,
)
from martkit.sources.csv_exports import csv_scan
from martkit.sources.tables import latest_version, work_table


@dataclass(frozen=True)
class Refresh:
    """What a refresh wrote, and the products that it added or changed."""

    job: JobResult
    changes: DataFrame


def _differs(old: Column, new: Column, kind: str) -> Column:
    """Whether a value changed; numbers count as equal within a billionth."""
    if kind in ("double", "float"):
        far = F.abs(old - new) > 1e-9 * F.greatest(F.abs(old), F.abs(new))
        return F.coalesce(far, ~old.eqNullSafe(new))
    return ~old.eqNullSafe(new)


def product_changes(old: DataFrame | None, new: DataFrame, key: str = "tool_name") -> DataFrame:
    """Rows of ``new`` that ``old`` lacks (``added``) or holds with other values (``changed``).

    Returns the key, ``change`` and ``changed_columns``, in alphabetical order. Keys match exactly, null matches
    null, and each occurs once in a table. A column that ``old`` lacks counts as null there.
    """
    if old is None:
        old = new.limit(0)
    columns = sorted(c for c in new.columns if c != key)
    before = old.select(F.col(key).alias("__key"), F.struct(*[F.col(c) if c in old.columns else F.lit(None).alias(c) for c in columns]).alias("__old"))
    kinds = dict(new.dtypes)
    changed = [F.when(_differs(F.col("__old")[c], F.col(c), kinds[c]), F.lit(c)) for c in columns]
    known = F.col("__old").isNotNull()
    compared = new.join(before, F.col(key).eqNullSafe(F.col("__key")), "left").select(
        key, F.when(known, "changed").otherwise("added").alias("change"),
        F.when(known, F.array_compact(F.array(*changed))).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return compared.where((F.col("change") == "added") | (F.size("changed_columns") > 0))


def refresh_catalog(
    spark: SparkSession,
    folder: str,
    arrived: str,
    mart_dir: str,
    rules: Sequence[Rule],
    bands_df: DataFrame,
    config: CatalogConfig = CatalogConfig(),
) -> Refresh:
    """Add the export files under ``folder/arrived`` to the catalog stored around ``mart_dir``.

    ``arrived`` is a subfolder whose names sort after those of all files taken before (a day's folder, say),
    so that stored products keep their first rows. Without a stored catalog this builds one. A header
    without a listing column stops the refresh before any write; failed rules of the new rows are
    logged. All tables equal those of :func:`~martkit.plans.catalog_job.run_catalog_job_from_exports`
    over all files. Each is replaced only when its new version is complete, and a refresh that was stopped can be
    run again: files taken twice add nothing.
    """
    rows = work_table(csv_scan(spark, folder, within=arrived), "parsed-exports")
    job = JobResult(report=validation_report(rows, rules).collect())
    job.failed_rules = warn_failures(job.report, source=arrived)
    old = latest_version(spark, clean_table_path(mart_dir))
    stored = latest_version(spark, first_row_tables(mart_dir)[0])
    new = dedup_keep_first(normalize_missing(rows), config.key, list(EXPORT_ORDER))
    if stored:
        seen = spark.read.parquet(stored).select(F.col(config.key).alias("__seen"))
        new = new.join(seen, F.col(config.key).eqNullSafe(F.col("__seen")), "left_anti")
    write_catalog(spark, job, *store_first_rows(new, mart_dir, config, stored), mart_dir, bands_df, config)
    clean = spark.read.parquet(job.tables[CLEAN_TABLE].version_path)
    return Refresh(job, product_changes(spark.read.parquet(old) if old else None, clean, config.key))
