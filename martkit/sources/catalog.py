"""The tables of a catalog folder: raw listings, CSV export lines, rules and price bands."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.quality import Rule, rules_from_table
from martkit.sources.tables import parquet_scan

MAX_BANDS = 1_000


@dataclass(frozen=True)
class CatalogSource:
    """A folder holding ``<name>.parquet`` tables of the catalog."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return parquet_scan(self.spark, f"{self.root.rstrip('/')}/{name}.parquet")

    def listings(self) -> DataFrame:
        return self.table("tool_listings")

    def export_lines(self) -> DataFrame:
        return self.table("catalog_exports")

    def rules_table(self) -> DataFrame:
        return self.table("quality_rules")

    def rules(self) -> list[Rule]:
        return rules_from_table(self.rules_table())

    def bands_table(self) -> DataFrame:
        return self.table("price_bands")

    def bands(self) -> list[tuple[str, float | None]]:
        return price_bands(self.bands_table())


def price_bands(df: DataFrame) -> list[tuple[str, float | None]]:
    """Ordered (label, inclusive upper edge) pairs of a price band table.

    The table is a handful of configuration rows, collected once with a size check.
    """
    rows = (
        df.select("band_rank", "label", F.nanvl("upper_usd", F.lit(None).cast("double")).alias("u"))
        .orderBy("band_rank")
        .limit(MAX_BANDS + 1)
        .collect()
    )
    if len(rows) > MAX_BANDS:
        raise ValueError(f"price band table holds more than {MAX_BANDS} bands")
    if not rows:
        raise ValueError("the price band table is empty")
    return [(str(r["label"]), None if r["u"] is None else float(r["u"])) for r in rows]


def band_ranks(df: DataFrame) -> dict[str, int]:
    """Label to sort rank of a price band table."""
    rows = df.select("label", "band_rank").limit(MAX_BANDS + 1).collect()
    if len(rows) > MAX_BANDS:
        raise ValueError(f"price band table holds more than {MAX_BANDS} bands")
    return {str(r["label"]): int(r["band_rank"]) for r in rows}
