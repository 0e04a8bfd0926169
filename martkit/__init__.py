"""martkit: Spark jobs that turn raw software-product listings into a clean catalog,
quality reports, aggregate marts and profiling tables.

Every operator is a lazy ``DataFrame -> DataFrame`` step built from Spark's built-in
expressions, so Catalyst plans the whole job and the work runs on the executors.
"""

from martkit.config import CatalogConfig, LISTING_COLUMNS

__all__ = ["CatalogConfig", "LISTING_COLUMNS"]
