"""Find listings that describe the same product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.components import connected_components
from martkit.sources.tables import work_table


def name_key(name: str) -> Column:
    """A product name in small letters, without outer spaces and with single inner ones."""
    return F.regexp_replace(F.trim(F.lower(name)), " +", " ")


def site_key(website: str) -> Column:
    """A web address in small letters, without ``http(s)://``, ``www.`` and trailing slashes."""
    bare = F.regexp_replace(F.regexp_replace(F.lower(website), "^https?://", ""), r"^www\.", "")
    return F.regexp_replace(bare, r"/+\z", "")


def link_listings(df: DataFrame, row_id: str, keys: Sequence[Column]) -> DataFrame:
    """The product of every listing: ``row_id`` and ``product_id``, the smallest ``row_id`` of its product.

    Listings that agree in one of ``keys`` are one product, also through other listings; null and empty keys
    link nothing. Rows that are equal in ``row_id`` are copies. A key stands for its first listing, and
    links run between these, so very many listings of one name or address add a single link, and keys that no
    two listings share add none.
    """
    row = F.col(row_id).alias("row_id")
    tagged = [F.concat(F.lit(f"{i}:"), F.when(key != "", key)) for i, key in enumerate(keys)]
    keyed = df.select(row, F.explode(F.array_compact(F.array(*tagged))).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("row_id").alias("first"), F.max("row_id").alias("last")).where("first != last")
    shared = work_table(shared.drop("last"), "shared-keys")
    # The first listings of each listing's shared keys, one or more.
    firsts = keyed.join(shared, "key").groupBy("row_id").agg(F.array_sort(F.collect_set("first")).alias("firsts"))
    firsts = work_table(firsts, "listing-links")
    first = F.get("firsts", F.lit(0))
    links = firsts.select(first.alias("a"), F.explode(F.slice("firsts", 2, len(keys))).alias("b"))
    components = connected_components(links)
    placed = firsts.select(F.col("row_id").alias("of"), first.alias("first")).join(components, F.col("first") == F.col("node"), "left")
    placed = placed.select("of", F.coalesce("component", "first").alias("product"))
    return df.select(row).distinct().join(placed, F.col("row_id") == F.col("of"), "left").select(
        "row_id", F.coalesce("product", "row_id").alias("product_id")
    )


def merge_listings(df: DataFrame, members: DataFrame, row_id: str, name: str) -> DataFrame:
    """One row per product: its first listing unchanged, ``listing_count`` and all its names in ``tool_names``.

    ``members`` is a written table as :func:`link_listings` returns it. Only the listings after a product's first are
    gathered; most products have none.
    """
    later = members.where("row_id != product_id")
    names = df.select(F.col(row_id).alias("row_id"), F.col(name).alias("__name")).join(later, "row_id").dropDuplicates(["row_id"])
    # Counted per name first, so a product with very many listings is combined from few rows.
    named = names.groupBy("product_id", "__name").agg(F.count(F.lit(1)).alias("n"))
    products = named.groupBy("product_id").agg(F.sum("n").alias("__more"), F.collect_set("__name").alias("__names"))
    firsts = df.dropDuplicates([row_id]).join(later.select(F.col("row_id").alias("__later")), F.col(row_id) == F.col("__later"), "left_anti")
    own = F.array_compact(F.array(name))
    return firsts.join(products, F.col(row_id) == F.col("product_id"), "left").select(
        *df.columns, (F.coalesce("__more", F.lit(0)) + 1).cast("bigint").alias("listing_count"),
        F.sort_array(F.array_union(own, F.coalesce("__names", F.array().cast("array<string>")))).alias("tool_names"),
    )
