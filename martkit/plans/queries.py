"""Catalog reports over a folder of catalog tables.

Each function takes ``(spark, source_dir)``, reads the tables it needs from
``source_dir`` and returns a lazy DataFrame; nothing is collected to the driver except
the small rule and price-band configuration tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.config import LISTING_COLUMNS, CatalogConfig
from martkit.functions import scalar as S
from martkit.operators import aggregates as A
from martkit.operators import alternatives as AL
from martkit.operators import cleaning as C
from martkit.operators import features as FE
from martkit.operators import market as MK
from martkit.operators import marts as M
from martkit.operators import prices as PR
from martkit.operators import products as PD
from martkit.operators import profiling as P
from martkit.operators import quality as Q
from martkit.sources.catalog import CatalogSource, band_ranks

CFG = CatalogConfig()


def _src(spark: SparkSession, source_dir: str) -> CatalogSource:
    return CatalogSource(spark, source_dir)


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw listings with NaN read as missing."""
    return C.normalize_missing(_src(spark, source_dir).listings())


def clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean catalog of the folder's raw listings."""
    return C.clean_catalog(_src(spark, source_dir).listings(), CFG, "row_id")


# Group aggregates over raw listings ------------------------------------------------


def group_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products (rows with a name) and rows per (category, vertical)."""
    return A.group_count(
        _raw(spark, source_dir), ["category", "vertical"], "tool_name", "tool_count", "row_count"
    )


def group_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating per category, 3 places."""
    return A.group_mean(_raw(spark, source_dir), "category", "rating", 3, "avg_rating")


def group_true_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of listings with a free plan per category, 1 place."""
    return A.group_true_pct(_raw(spark, source_dir), "category", "free_plan", "free_plan_pct", 1)


def group_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median highest plan price per category."""
    return A.group_median(
        _raw(spark, source_dir), "category", "highest_plan_price_usd", "median_highest_price"
    )


def approx_group_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median highest plan price per category, within 1/10000 of rank."""
    return A.group_median(
        _raw(spark, source_dir),
        "category",
        "highest_plan_price_usd",
        "approx_median_highest",
        exact=False,
    )


def group_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest feature count per category."""
    return A.group_max(_raw(spark, source_dir), "category", "features_count", "max_features")


def group_stddev(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample standard deviation of rating per category, 3 places."""
    return A.group_stddev(_raw(spark, source_dir), "category", "rating", "std_rating", 3)


def group_corr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of feature count and rating per category, 3 places."""
    return A.group_corr(
        _raw(spark, source_dir), "category", "features_count", "rating", "corr_features_rating"
    )


def group_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dominant vertical of each category."""
    return A.group_mode(_raw(spark, source_dir), "category", "vertical", "dominant_vertical")


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct categories in order of first delivery."""
    return A.distinct_values(_raw(spark, source_dir), "category", "row_id")


def group_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-vertical totals of the (category, vertical) product counts."""
    return A.group_sum(group_count(spark, source_dir), "vertical", "tool_count")


def lookup_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing with its category's dominant vertical."""
    raw = _raw(spark, source_dir)
    modes = A.group_mode(raw, "category", "vertical", "dominant_vertical")
    return A.lookup_join(raw.select("row_id", "category"), modes, "category")


def attach_group_stat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing with its category's median highest price and row count."""
    raw = _raw(spark, source_dir)
    return A.attach_group_stat(
        raw.select("row_id", "category", "highest_plan_price_usd"),
        "category",
        {
            "category_median_highest": F.median("highest_plan_price_usd"),
            "category_rows": F.count(F.lit(1)),
        },
    ).select("row_id", "category", "category_median_highest", "category_rows")


def share_within(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of its vertical's products, percent to 1 place."""
    counts = A.group_count(_raw(spark, source_dir), ["vertical", "category"], "tool_name")
    return A.share_within(counts, "vertical", "tool_count", "share_pct", 1)


def sort_by_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories by product count, largest first, numbered."""
    counts = A.group_count(_raw(spark, source_dir), "category", "tool_name")
    return A.sort_by_measure(counts, "tool_count", "category")


def sort_by_label_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """(vertical, price tier) product counts ordered by vertical, then tier order."""
    src = _src(spark, source_dir)
    bands = src.bands()
    tiered = M.with_pricing_tier(_raw(spark, source_dir), bands)
    counts = A.group_count(tiered, ["vertical", "pricing_tier"], "tool_name")
    return A.sort_by_label_order(
        counts, "vertical", "pricing_tier", [b[0] for b in bands], with_position=True
    )


# Row-level cleaning steps ------------------------------------------------------------


def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """First delivered row of each product name."""
    return C.dedup_keep_first(_src(spark, source_dir).listings(), "tool_name", "row_id")


def fill_constant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing starting price, flag and counts replaced by fixed defaults."""
    return C.fill_constant(_raw(spark, source_dir), CFG.fill_values)


def impute_group_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing highest prices from the category median, else overall median, else 0."""
    raw = _raw(spark, source_dir).select("row_id", "category", "highest_plan_price_usd")
    return C.impute_group_median(raw, "highest_plan_price_usd", "category")


def impute_global_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing ratings from the overall median rating."""
    return C.impute_global_median(_raw(spark, source_dir).select("row_id", "rating"), "rating")


def impute_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog's missing-value policy on the three price and rating columns."""
    raw = _raw(spark, source_dir).select(
        "row_id", "category", "starting_price_usd", "highest_plan_price_usd", "rating"
    )
    return C.impute_nulls(raw, CFG)


def enforce_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing columns cast to their types with the flag and counts defaulted."""
    return C.enforce_types(_raw(spark, source_dir))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicates dropped and missing values filled by cleaning."""
    out = C.cleaning_audit(
        _raw(spark, source_dir),
        "tool_name",
        "row_id",
        ["starting_price_usd", "highest_plan_price_usd", "rating"],
    )
    return out.select(
        F.col("duplicates_dropped").cast("bigint"),
        F.col("null_starting_price_usd").cast("bigint").alias("null_starting_price"),
        F.col("null_highest_plan_price_usd").cast("bigint").alias("null_highest_price"),
        F.col("null_rating").cast("bigint").alias("null_rating"),
    )


def threshold_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings with a starting price of at most 200."""
    return C.threshold_filter(_src(spark, source_dir).listings(), "starting_price_usd", hi=200.0)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names on more than one raw row."""
    return C.duplicate_keys(_src(spark, source_dir).listings(), "tool_name", "row_id", "category")


def clean_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean catalog: 12 listing columns plus six derived ones."""
    return clean(spark, source_dir)


def clean_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first three clean rows in delivery order."""
    return clean(spark, source_dir).orderBy("row_id").limit(3)


# Derived columns ----------------------------------------------------------------------


def clipped_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest minus starting price, floored at 0."""
    return _raw(spark, source_dir).select(
        "row_id", S.clipped_spread("highest_plan_price_usd", "starting_price_usd").alias("price_range_usd")
    )


def safe_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Starting price per feature, 4 places; 0 without a positive feature count."""
    return _raw(spark, source_dir).select(
        "row_id", S.safe_ratio("starting_price_usd", "features_count", 4).alias("price_per_feature_usd")
    )


def freemium_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Free plan together with a positive starting price."""
    return _raw(spark, source_dir).select(
        "row_id", S.freemium_flag("free_plan", "starting_price_usd").alias("is_freemium")
    )


def log_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """ln(1 + highest plan price)."""
    return _raw(spark, source_dir).select(
        "row_id", S.log_scale("highest_plan_price_usd").alias("log_highest_price")
    )


def round_half_even(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest price per feature rounded half to even at 0 to 4 places."""
    raw = _raw(spark, source_dir)
    x = F.when(F.col("features_count") > 0, F.col("highest_plan_price_usd") / F.col("features_count"))
    return raw.select("row_id", *[S.round_half_even(x, d).alias(f"r{d}") for d in range(5)])


def fixed_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price tier of each listing from its starting price."""
    bands = _src(spark, source_dir).bands()
    return _raw(spark, source_dir).select(
        "row_id", S.fixed_bins("starting_price_usd", bands).alias("pricing_tier")
    )


def map_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display label of the free-plan flag and sort rank of the price tier."""
    src = _src(spark, source_dir)
    bands = src.bands()
    ranks = band_ranks(src.bands_table())
    raw = _raw(spark, source_dir)
    return raw.select(
        "row_id",
        S.map_values("free_plan", {True: "Has free plan", False: "Paid only"}).alias("plan_label"),
        S.map_values(S.fixed_bins("starting_price_usd", bands), ranks).cast("int").alias("tier_rank"),
    )


def quantile_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating and feature tiers cut at exact whole-table quantiles."""
    raw = _raw(spark, source_dir)
    out = FE.quantile_tier(raw, "rating", "rating_tier", CFG.tier_probs, CFG.tier_labels)
    out = FE.quantile_tier(out, "features_count", "features_tier", CFG.tier_probs, CFG.tier_labels)
    return out.select("row_id", "rating_tier", "features_tier")


def approx_quantile_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating and feature tiers cut at approximate quantiles (1/10000 of rank)."""
    raw = _raw(spark, source_dir)
    out = FE.quantile_tier(
        raw, "rating", "rating_tier", CFG.tier_probs, CFG.tier_labels, exact=False
    )
    out = FE.quantile_tier(
        out, "features_count", "features_tier", CFG.tier_probs, CFG.tier_labels, exact=False
    )
    return out.select("row_id", "rating_tier", "features_tier")


def derive_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six derived columns of the clean catalog, by row."""
    return clean(spark, source_dir).select(
        "row_id",
        "price_range_usd",
        "price_per_feature_usd",
        "is_freemium",
        "rating_tier",
        "features_tier",
        "log_highest_price",
    )


# Marts and reports over the clean catalog --------------------------------------------


def mart_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category mart, largest category first."""
    return M.mart_category(clean(spark, source_dir), CFG)


def mart_pricing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pricing mart by vertical and price tier."""
    bands = _src(spark, source_dir).bands()
    return M.mart_pricing(clean(spark, source_dir), bands, CFG)


def mart_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features mart, richest category first."""
    return M.mart_features(clean(spark, source_dir), CFG)


def all_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each of the three marts built from one clean catalog."""
    bands = _src(spark, source_dir).bands()
    return M.mart_sizes(M.all_marts(clean(spark, source_dir), bands, CFG))


def top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five largest categories with their mean rating."""
    return P.top_categories(mart_category(spark, source_dir), 5)


def top15_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen largest categories, numbered from the smallest up."""
    return P.top_categories_ascending(mart_category(spark, source_dir), 15)


def overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row overview of the clean catalog."""
    return P.overview(clean(spark, source_dir), CFG)


def tier_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products per price tier over all verticals."""
    return P.tier_breakdown(mart_pricing(spark, source_dir), _src(spark, source_dir).bands_table())


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency and share of each vertical in the clean catalog."""
    return P.value_counts(clean(spark, source_dir), "vertical")


def supported_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories with at least five products, from the features mart."""
    return P.supported_categories(mart_features(spark, source_dir), 5)


def segment_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Free-plan against paid-only products."""
    return P.segment_comparison(clean(spark, source_dir))


def median_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category by vertical grid of median highest price, whole dollars."""
    return P.median_pivot(
        clean(spark, source_dir),
        "category",
        "vertical",
        ["Business", "AI", "Crypto"],
        "highest_plan_price_usd",
        0,
    )


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of the eight numeric clean columns, exact quartiles."""
    return P.describe_numeric(clean(spark, source_dir))


def approx_describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics with approximate quartiles (1/10000 of rank)."""
    return P.describe_numeric(clean(spark, source_dir), exact=False)


def histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Starting prices up to 200 per vertical on 40 bins of 5 dollars."""
    return P.histogram(clean(spark, source_dir), "starting_price_usd", "vertical", 0.0, 200.0, 40)


def box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating box-plot statistics per vertical."""
    return P.box_stats(clean(spark, source_dir), "rating", "vertical")


def ols_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares trend of rating on feature count per vertical."""
    return P.ols_trend(clean(spark, source_dir), "features_count", "rating", "vertical")


# Sources and quality -------------------------------------------------------------------


def parquet_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw listing table exactly as stored."""
    return _src(spark, source_dir).listings()


def require_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw listings, after checking the ten listing columns exist."""
    return Q.require_columns(_src(spark, source_dir).listings(), LISTING_COLUMNS)


def validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rule suite's result on the raw listings, one row per rule."""
    src = _src(spark, source_dir)
    return Q.validation_report(src.listings(), src.rules())


def validation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passed and failed rule counts of the rule suite."""
    return Q.validation_summary(validation_report(spark, source_dir))


def expect_exists(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return Q.expect_exists(src.listings(), src.rules())


def expect_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return Q.expect_unique(src.listings(), src.rules())


def expect_between(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return Q.expect_between(src.listings(), src.rules())


def expect_in_set(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return Q.expect_in_set(src.listings(), src.rules())


def rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each (rule, row) pair that breaks a row-level rule."""
    src = _src(spark, source_dir)
    return Q.rule_violations(src.listings(), src.rules(), "row_id")


# Jobs that write tables ----------------------------------------------------------------


def parquet_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw listings as a plain Parquet folder; rows and bytes written."""
    from martkit.sources.storage import fresh_dir
    from martkit.sources.tables import parquet_sink as sink

    return sink(_src(spark, source_dir).listings(), f"{fresh_dir(spark, 'parquet_sink')}/listings")


def catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole catalog job into a fresh folder; rows of each written table."""
    from martkit.plans.catalog_job import run_catalog_job, written_tables
    from martkit.sources.storage import fresh_dir

    src = _src(spark, source_dir)
    out = f"{fresh_dir(spark, 'catalog_job')}/marts"
    result = run_catalog_job(spark, src.listings(), out, src.rules(), src.bands_table())
    return written_tables(spark, result.tables)


def catalog_job_fast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog job without the column check and rule suite."""
    from martkit.plans.catalog_job import run_catalog_job, written_tables
    from martkit.sources.storage import fresh_dir

    src = _src(spark, source_dir)
    out = f"{fresh_dir(spark, 'catalog_job_fast')}/marts"
    result = run_catalog_job(spark, src.listings(), out, [], src.bands_table(), validate=False)
    return written_tables(spark, result.tables)


def marts_from_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean table, then rebuild the three marts from the stored clean table."""
    from martkit.plans.catalog_job import write_clean, write_marts, written_tables
    from martkit.sources.storage import fresh_dir
    from martkit.sources.tables import latest_version

    src = _src(spark, source_dir)
    out = f"{fresh_dir(spark, 'marts_from_clean')}/marts"
    clean_pub = write_clean(src.listings(), out, CFG, "row_id")
    stored = latest_version(spark, clean_pub.table)
    marts = write_marts(spark, stored, out, src.bands_table(), CFG)
    return written_tables(spark, marts)


def exploration_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the catalog, then write the eleven exploration tables from it; rows of each."""
    from martkit.plans.catalog_job import run_catalog_job, written_tables
    from martkit.plans.exploration import explore_catalog
    from martkit.sources.storage import fresh_dir

    src = _src(spark, source_dir)
    out = fresh_dir(spark, "exploration_report")
    run_catalog_job(spark, src.listings(), f"{out}/marts", [], src.bands_table(), validate=False, summary=False)
    return written_tables(spark, explore_catalog(spark, f"{out}/marts", f"{out}/report"))


# Review reports ----------------------------------------------------------------------


def vertical_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings whose vertical differs from their category's dominant vertical."""
    return Q.label_conflicts(_raw(spark, source_dir), "category", "vertical", ["row_id", "tool_name"])


def category_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category labels with their loose form, count and canonical label."""
    return C.label_variants(_raw(spark, source_dir), "category")


def price_inconsistencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, listings whose highest plan price lies below the starting price."""
    return Q.inverted_pairs(
        _raw(spark, source_dir), "category", "starting_price_usd", "highest_plan_price_usd"
    )


def late_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings captured more than a day before a listing delivered earlier."""
    raw = _src(spark, source_dir).listings().select("row_id", "tool_name", "category", "captured_at")
    return Q.late_rows(raw, "row_id", "captured_at", 24.0)


def category_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings whose category or prices differ from the previous delivery of the product.

    Shows, per product name, the categories and prices it moved between in delivery order;
    keeping the first row per name hides these moves from the clean catalog.
    """
    raw = _raw(spark, source_dir).select(
        "row_id", "tool_name", "category", "starting_price_usd", "highest_plan_price_usd"
    )
    return Q.value_changes(
        raw, "tool_name", "row_id", ["category", "starting_price_usd", "highest_plan_price_usd"]
    )


# Market reports -----------------------------------------------------------------------


def value_shortlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products of each category that no other one beats on price, rating and features together."""
    measures = ["starting_price_usd", "rating", "features_count"]
    kept = C.dedup_keep_first(_raw(spark, source_dir), CFG.key, "row_id").where(F.col(CFG.key).isNotNull())
    valid = MK.within_rules(kept, _src(spark, source_dir).rules(), measures)
    return MK.shortlist(
        valid.select("tool_name", "category", "vertical", *measures, "website"), "category", measures[0], (measures[1], measures[2])
    )


def market_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """New products, products so far and the price of new ones, per category and month."""
    named = clean(spark, source_dir).where(F.col(CFG.key).isNotNull())
    return MK.monthly_growth(named, CFG.category, "captured_at", CFG.starting_price)


def imputation_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, how far filled-in highest prices lie from known ones."""
    kept = C.dedup_keep_first(_raw(spark, source_dir), CFG.key, "row_id")
    return PR.refill_errors(kept, "category", "highest_plan_price_usd")


def fair_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many times dearer each product is than its category, plans, rating and features suggest."""
    inputs = ["free_plan", "plan_count", "rating", "features_count"]
    price = "highest_plan_price_usd"
    rules = _src(spark, source_dir).rules()
    kept = C.dedup_keep_first(_raw(spark, source_dir), CFG.key, "row_id")
    valid = MK.within_rules(kept, rules, LISTING_COLUMNS).dropna(subset=[CFG.key, "category", price, *inputs]).where(F.col(price) >= 0)
    products = valid.select(CFG.key, "category", price, F.col("free_plan").cast("int").alias("free_plan"), *inputs[1:])
    return PR.price_factors(products, "category", price, inputs).select(CFG.key, "category", price, "price_factor")


def merged_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per real product; which listings it merges is written as a table of its own."""
    from martkit.sources.storage import fresh_dir
    from martkit.sources.tables import publish_table

    listings = _src(spark, source_dir).listings()
    members = PD.link_listings(listings, "row_id", [PD.name_key("tool_name"), PD.site_key("website")])
    written = publish_table(members, f"{fresh_dir(spark, 'merged_products')}/listing_products")
    return PD.merge_listings(listings, spark.read.parquet(written.version_path), "row_id", "tool_name")


def product_alternatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products of its category most like each product in price, rating and number of features."""
    measures = ["starting_price_usd", "rating", "features_count"]
    kept = C.dedup_keep_first(_raw(spark, source_dir), CFG.key, "row_id").dropna(subset=[CFG.key, "category", *measures])
    valid = MK.within_rules(kept, _src(spark, source_dir).rules(), measures).where(F.col(measures[0]) >= 0)
    return AL.closest(valid, CFG.key, "category", [F.log1p(measures[0]), F.col(measures[1]), F.col(measures[2])], 5)
