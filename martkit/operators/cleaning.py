"""Cleaning operators: ordered deduplication, missing-value policies, type enforcement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.config import LISTING_TYPES, CatalogConfig
from martkit.functions.scalar import nan_to_null


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def normalize_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn floating NaN into NULL so that every later step treats it as missing.

    Only float and double columns can hold NaN; ``columns`` narrows the set.
    """
    floating = {
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    wanted = floating if columns is None else floating & set(columns)
    if not wanted:
        return df
    return df.withColumns({c: nan_to_null(c) for c in df.columns if c in wanted})


def dedup_keep_first(
    df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str]
) -> DataFrame:
    """Keep the earliest row of each key by ``order_by``; every column is unchanged.

    Keys match exactly and NULL keys form one group. The filter on ``row_number() = 1``
    lets Spark keep only the first row per key on each map task before the shuffle, so a
    key holding a large share of the rows costs no more than any other key.
    """
    keys = _as_list(keys)
    order = [F.col(c).asc_nulls_last() for c in _as_list(order_by)]
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__first_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a per-column constant."""
    present = {c: v for c, v in values.items() if c in df.columns}
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in present.items()}
    )


def _median(c: str | Column, exact: bool, accuracy: int) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    if exact:
        return F.median(col)
    return F.percentile_approx(col.cast("double"), 0.5, accuracy).cast("double")


def impute_group_median(
    df: DataFrame,
    column: str,
    by: str,
    default: float = 0.0,
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """Fill NULLs of ``column`` from its group median, else the overall median, else ``default``.

    Both medians use only values present before filling. Group medians come from a
    partial-then-final aggregate and are joined back by key, so a large group never sits
    in one task; a NULL group key matches no group and takes the overall median.
    """
    med = "__group_median"
    groups = (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(_median(column, exact, accuracy).alias(med))
    )
    overall = df.agg(_median(column, exact, accuracy)).scalar()
    joined = df.join(groups, on=by, how="left")
    filled = F.coalesce(F.col(column), F.col(med), overall, F.lit(float(default)))
    return joined.select(
        *[filled.alias(c) if c == column else F.col(c) for c in df.columns]
    )


def impute_global_median(
    df: DataFrame, column: str, exact: bool = True, accuracy: int = 10000
) -> DataFrame:
    """Fill NULLs of ``column`` with its overall median; an all-NULL column stays NULL."""
    overall = df.agg(_median(column, exact, accuracy)).scalar()
    return df.withColumn(column, F.coalesce(F.col(column), overall))


def impute_nulls(
    df: DataFrame,
    config: CatalogConfig = CatalogConfig(),
    group_medians: DataFrame | None = None,
    overall: Column | None = None,
) -> DataFrame:
    """Per-column missing-value policy of the catalog.

    The starting price becomes 0, the highest price its category median (then the
    overall median, then 0) and the rating the overall median. Every median is taken on
    the values present before any filling. ``group_medians`` (category, ``__group_median``)
    and ``overall`` (a struct of ``highest`` and ``rating``) may be passed in when they
    were computed together with other statistics.
    """
    cfg = config
    med = "__group_median"
    if overall is None:
        overall = df.agg(
            F.struct(
                _median(cfg.highest_price, cfg.exact, cfg.accuracy).alias("highest"),
                _median(cfg.rating, cfg.exact, cfg.accuracy).alias("rating"),
            )
        ).scalar()
    if group_medians is None:
        group_medians = (
            df.where(F.col(cfg.category).isNotNull())
            .groupBy(cfg.category)
            .agg(_median(cfg.highest_price, cfg.exact, cfg.accuracy).alias(med))
        )
    joined = df.join(group_medians, on=cfg.category, how="left")
    fills = {
        cfg.starting_price: F.coalesce(F.col(cfg.starting_price), F.lit(0.0)),
        cfg.highest_price: F.coalesce(
            F.col(cfg.highest_price), F.col(med), overall.getField("highest"), F.lit(0.0)
        ),
        cfg.rating: F.coalesce(F.col(cfg.rating), overall.getField("rating")),
    }
    return joined.select(*[fills[c].alias(c) if c in fills else F.col(c) for c in df.columns])


def enforce_types(
    df: DataFrame,
    types: Mapping[str, T.DataType] = LISTING_TYPES,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Cast columns to their declared types and default the flag and counts.

    Counts stored as text or fractions keep their integer part (``"3.0"`` is 3).
    Columns not in ``types`` pass through unchanged.
    """
    if defaults is None:
        defaults = {"free_plan": False, "plan_count": 0, "features_count": 0}
    exprs = {}
    for name, target in types.items():
        if name not in df.columns:
            continue
        source = df.schema[name].dataType
        c = F.col(name)
        if isinstance(target, T.LongType) and not isinstance(source, T.IntegralType):
            c = c.cast("double").cast("bigint")
        elif source != target:
            c = c.cast(target)
        if name in defaults:
            c = F.coalesce(c, F.lit(defaults[name]).cast(target))
        exprs[name] = c
    return df.withColumns(exprs)


def cleaning_audit(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: str | Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """One row: duplicate rows dropped by deduplication and NULLs left among kept rows."""
    kept = dedup_keep_first(df, keys, order_by)
    total = df.agg(F.count(F.lit(1))).scalar()
    return kept.agg(
        (total - F.count(F.lit(1))).alias("duplicates_dropped"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns],
    )


def threshold_filter(
    df: DataFrame,
    column: str,
    lo: float | None = None,
    hi: float | None = None,
) -> DataFrame:
    """Rows whose ``column`` lies within the inclusive bounds; NULL and NaN drop out."""
    c = F.col(column)
    conds = [c.isNotNull()]
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        conds.append(~F.isnan(c))
    if lo is not None:
        conds.append(c >= F.lit(lo))
    if hi is not None:
        conds.append(c <= F.lit(hi))
    return df.where(reduce(lambda a, b: a & b, conds))


def duplicate_keys(
    df: DataFrame, key: str, order_by: str, category: str
) -> DataFrame:
    """Each non-NULL key on more than one row: its row count, kept row and categories."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(order_by).alias("kept_row_id"),
            F.count_distinct(category).alias("category_count"),
        )
        .where(F.col("row_count") > 1)
    )


def catalog_counts(kept: DataFrame, config: CatalogConfig = CatalogConfig()) -> DataFrame:
    """How often each value that cleaning takes statistics of occurs among deduplicated listings.

    Counts of disjoint sets of products can be added up.
    """
    from martkit.operators.quantiles import histogram

    c = config
    return histogram(
        kept,
        [
            ("highest", F.col(c.category), F.col(c.highest_price)),
            ("rating", None, F.col(c.rating)),
            ("features", None, F.col(c.features)),
        ],
    )


def catalog_statistics(kept: DataFrame, config: CatalogConfig = CatalogConfig(), counts: DataFrame | None = None):
    """Group medians, overall medians and tier edges of deduplicated listings, from one pass.

    Returns ``(group_medians, overall, rating_edges, feature_edges)``: a small DataFrame
    of category medians of the highest price and three scalar subqueries. Edges are
    quantiles of the filled values: a missing rating counts as the overall median rating
    and a missing feature count as 0, as cleaning fills them. ``counts`` may hold the rows' :func:`catalog_counts`.
    """
    from martkit.operators.quantiles import weighted_quantiles

    c = config
    hist = catalog_counts(kept, c) if counts is None else counts
    kind, key, value, n = F.col("kind"), F.col("key"), F.col("value"), F.col("n")
    # Every consumer reads the whole histogram and selects its part with a condition
    # rather than a filter, so Spark computes the histogram once and reuses it.
    group_medians = hist.groupBy(key.alias(c.category)).agg(
        weighted_quantiles(F.when(kind == "highest", value), n, 0.5).alias("__group_median")
    )
    overall = hist.agg(
        F.struct(
            weighted_quantiles(F.when(kind == "highest", value), n, 0.5).alias("highest"),
            weighted_quantiles(F.when(kind == "rating", value), n, 0.5).alias("rating"),
        )
    ).scalar()
    probs = list(c.tier_probs)
    feature_edges = hist.agg(
        weighted_quantiles(
            F.when(kind == "features", F.coalesce(value, F.lit(0.0))), n, probs
        )
    ).scalar()
    # A missing rating counts as the overall median; the fill is a projection of its
    # own so that the aggregate reads a plain column.
    filled_ratings = hist.select(
        F.when(kind == "rating", F.coalesce(value, overall.getField("rating"))).alias("v"), "n"
    )
    rating_edges = filled_ratings.agg(weighted_quantiles(F.col("v"), n, probs)).scalar()
    return group_medians, overall, rating_edges, feature_edges


def clean_catalog(
    df: DataFrame,
    config: CatalogConfig = CatalogConfig(),
    order_by: str | Sequence[str] = "row_id",
) -> DataFrame:
    """Raw listings to the clean catalog: dedup, impute, enforce types, derive features.

    The order matters: medians see deduplicated rows and tiers see imputed values. All
    statistics come from one histogram pass over the deduplicated rows; the final pass
    joins the small table of category medians and reads the scalars.
    """
    return clean_first_rows(dedup_keep_first(normalize_missing(df), config.key, order_by), config)


def clean_first_rows(
    kept: DataFrame, config: CatalogConfig = CatalogConfig(), counts: DataFrame | None = None
) -> DataFrame:
    """Everything that :func:`clean_catalog` does after deduplication.

    ``counts`` may hold the rows' :func:`catalog_counts`, which saves a pass over them.
    """
    from martkit.operators.features import derive_features

    if config.exact:
        groups, overall, rating_edges, feature_edges = catalog_statistics(kept, config, counts)
        filled = impute_nulls(kept, config, groups, overall)
    else:
        filled = impute_nulls(kept, config)
        rating_edges = feature_edges = None
    typed = enforce_types(filled, defaults=_type_defaults(config))
    return derive_features(typed, config, rating_edges, feature_edges)


def _type_defaults(config: CatalogConfig) -> dict:
    return {
        config.free_plan: config.fill_values.get(config.free_plan, False),
        config.plan_count: config.fill_values.get(config.plan_count, 0),
        config.features: config.fill_values.get(config.features, 0),
    }


def normalized_label(c: str | Column) -> Column:
    """A label compared loosely: trimmed, lower case, spaces and underscores as hyphens."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(F.trim(col)), r"[\s_]+", "-")


def label_variants(df: DataFrame, column: str) -> DataFrame:
    """Each present label with its loose form, row count and the canonical label.

    The canonical label of a loose form is its most frequent variant, ties to the
    smallest by code point. Labels are counted first (one row per distinct label), so
    the ranking runs over the distinct labels only.
    """
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("normalized", normalized_label(column))
    )
    canon = counts.groupBy("normalized").agg(
        F.min_by(F.col(column), F.struct(-F.col("row_count"), F.col(column))).alias("canonical"),
        F.count(F.lit(1)).alias("variants"),
    )
    out = counts.join(canon, "normalized")
    return out.select(
        F.col(column),
        F.col("normalized").alias(f"normalized_{column}"),
        F.col("row_count").cast("bigint"),
        F.col("canonical").alias(f"canonical_{column}"),
        F.col("variants").cast("bigint").alias("variant_count"),
    )
