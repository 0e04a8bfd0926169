"""Reference SQL of the catalog reports, for checking the Spark jobs against DuckDB.

Each constant is one self-contained query over the views ``tool_listings``,
``price_bands`` and ``quality_rules`` and states what the report of the same name in
:mod:`martkit.plans.queries` returns. The statements are written independently of the
Spark code, as plain SQL, so that a second engine can confirm the results.
"""

from __future__ import annotations


def _r(x: str, d: int) -> str:
    """Round half to even on the double value, as rint(x * 10^d) / 10^d."""
    s = 10**d
    return f"(round_even(({x}) * {s}.0, 0) / {s}.0 + 0.0)"


_NAN = "CASE WHEN isnan({0}) THEN NULL ELSE {0} END"

# Raw listings with NaN read as missing.
RAW_LISTINGS = f"""
SELECT row_id, tool_name, category, vertical, free_plan,
       {_NAN.format('starting_price_usd')} AS starting_price_usd,
       {_NAN.format('highest_plan_price_usd')} AS highest_plan_price_usd,
       plan_count,
       {_NAN.format('rating')} AS rating,
       features_count, website, captured_at
FROM tool_listings
"""

# Price tier of the starting price, from the band table.
_TIER_OF = """(SELECT b.label FROM price_bands b
   WHERE {0} IS NULL OR b.upper_usd IS NULL OR isnan(b.upper_usd) OR {0} <= b.upper_usd
   ORDER BY b.band_rank LIMIT 1)"""

_CLEAN_CTES = f"""
raw AS ({RAW_LISTINGS}),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tool_name ORDER BY row_id) AS rn FROM raw)
  WHERE rn = 1),
gmed AS (SELECT median(highest_plan_price_usd) AS g_high, median(rating) AS g_rating FROM kept),
cmed AS (
  SELECT category, median(highest_plan_price_usd) AS c_high
  FROM kept WHERE category IS NOT NULL GROUP BY category),
filled AS (
  SELECT k.row_id, k.tool_name, k.category, k.vertical,
         coalesce(k.free_plan, false) AS free_plan,
         coalesce(k.starting_price_usd, 0.0) AS starting_price_usd,
         coalesce(k.highest_plan_price_usd, c.c_high, g.g_high, 0.0) AS highest_plan_price_usd,
         coalesce(k.plan_count, 0) AS plan_count,
         coalesce(k.rating, g.g_rating) AS rating,
         coalesce(k.features_count, 0) AS features_count,
         k.website, k.captured_at
  FROM kept k LEFT JOIN cmed c ON k.category = c.category CROSS JOIN gmed g),
edges AS (
  SELECT quantile_cont(rating, [0, 0.33, 0.67, 1]) AS re,
         quantile_cont(features_count, [0, 0.33, 0.67, 1]) AS fe
  FROM filled),
clean AS (
  SELECT f.*,
    CASE WHEN f.highest_plan_price_usd - f.starting_price_usd < 0 THEN 0.0
         ELSE f.highest_plan_price_usd - f.starting_price_usd END AS price_range_usd,
    CASE WHEN f.features_count > 0
         THEN {_r('f.starting_price_usd / f.features_count', 4)} ELSE 0.0 END AS price_per_feature_usd,
    coalesce(f.free_plan AND f.starting_price_usd > 0, false) AS is_freemium,
    CASE WHEN e.re IS NULL OR len(list_distinct(e.re)) < 4 THEN 'Mid'
         WHEN f.rating IS NULL THEN NULL WHEN f.rating <= e.re[2] THEN 'Low'
         WHEN f.rating <= e.re[3] THEN 'Mid' ELSE 'High' END AS rating_tier,
    CASE WHEN e.fe IS NULL OR len(list_distinct(e.fe)) < 4 THEN 'Mid'
         WHEN f.features_count IS NULL THEN NULL WHEN f.features_count <= e.fe[2] THEN 'Low'
         WHEN f.features_count <= e.fe[3] THEN 'Mid' ELSE 'High' END AS features_tier,
    CASE WHEN f.highest_plan_price_usd > -1 THEN ln(1 + f.highest_plan_price_usd) END
      AS log_highest_price
  FROM filled f CROSS JOIN edges e)
"""

# The clean catalog: first row per product, filled, typed, six derived columns.
CLEAN_CATALOG = f"WITH {_CLEAN_CTES} SELECT * FROM clean"

# Six derived columns by row.
DERIVED_FEATURES = f"""WITH {_CLEAN_CTES}
SELECT row_id, price_range_usd, price_per_feature_usd, is_freemium, rating_tier,
       features_tier, log_highest_price FROM clean"""

# First three clean rows in delivery order.
CLEAN_PREVIEW = f"WITH {_CLEAN_CTES} SELECT * FROM clean ORDER BY row_id LIMIT 3"

# Products and rows per (category, vertical).
COUNTS_BY_CATEGORY_VERTICAL = f"""WITH raw AS ({RAW_LISTINGS})
SELECT category, vertical, CAST(count(tool_name) AS BIGINT) AS tool_count,
       CAST(count(*) AS BIGINT) AS row_count
FROM raw WHERE category IS NOT NULL AND vertical IS NOT NULL GROUP BY ALL"""

# Mean rating per category.
MEAN_RATING_BY_CATEGORY = f"""WITH raw AS ({RAW_LISTINGS})
SELECT category, {_r('avg(rating)', 3)} AS avg_rating
FROM raw WHERE category IS NOT NULL GROUP BY category"""

# Free-plan percentage per category.
FREE_PLAN_PCT_BY_CATEGORY = f"""WITH raw AS ({RAW_LISTINGS})
SELECT category, {_r('avg(CAST(free_plan AS INT)) * 100', 1)} AS free_plan_pct
FROM raw WHERE category IS NOT NULL GROUP BY category"""

# Exact median highest price per category.
MEDIAN_HIGHEST_PRICE_BY_CATEGORY = f"""WITH raw AS ({RAW_LISTINGS})
SELECT category, median(highest_plan_price_usd) AS median_highest_price
FROM raw WHERE category IS NOT NULL GROUP BY category"""

# Largest feature count per category.
MAX_FEATURES_BY_CATEGORY = f"""WITH raw AS ({RAW_LISTINGS})
SELECT category, max(features_count) AS max_features
FROM raw WHERE category IS NOT NULL GROUP BY category"""

# Sample deviation of rating per category.
RATING_STDDEV_BY_CATEGORY = f"""WITH raw AS ({RAW_LISTINGS})
SELECT category, {_r('stddev_samp(rating)', 3)} AS std_rating
FROM raw WHERE category IS NOT NULL GROUP BY category"""

_CORR = """CASE WHEN regr_count({y}, {x}) >= 3
    AND min({x}) FILTER (WHERE {y} IS NOT NULL) < max({x}) FILTER (WHERE {y} IS NOT NULL)
    AND min({y}) FILTER (WHERE {x} IS NOT NULL) < max({y}) FILTER (WHERE {x} IS NOT NULL)
  THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"""


def _corr(x: str, y: str) -> str:
    return _r(_CORR.format(x=x, y=y), 3)


# Correlation of feature count and rating per category.
FEATURE_RATING_CORR_BY_CATEGORY = f"""WITH raw AS ({RAW_LISTINGS})
SELECT category, {_corr('features_count', 'rating')} AS corr_features_rating
FROM raw WHERE category IS NOT NULL GROUP BY category"""

_DOMINANT = """
vc AS (SELECT category, vertical, count(*) AS n FROM {src}
       WHERE category IS NOT NULL AND vertical IS NOT NULL GROUP BY ALL),
dom AS (SELECT category, vertical AS dominant_vertical FROM (
          SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, vertical) AS rn
          FROM vc) WHERE rn = 1)"""

# Dominant vertical per category.
DOMINANT_VERTICAL_BY_CATEGORY = f"""WITH raw AS ({RAW_LISTINGS}), {_DOMINANT.format(src='raw')},
cats AS (SELECT DISTINCT category FROM raw WHERE category IS NOT NULL)
SELECT c.category, d.dominant_vertical FROM cats c LEFT JOIN dom d USING (category)"""

# Distinct categories in order of first appearance.
CATEGORIES_IN_FIRST_ORDER = f"""WITH raw AS ({RAW_LISTINGS}),
f AS (SELECT category, min(row_id) AS first_row_id FROM raw
      WHERE category IS NOT NULL GROUP BY category)
SELECT category, first_row_id,
       CAST(row_number() OVER (ORDER BY first_row_id, category) AS BIGINT) AS position FROM f"""

# Product totals per vertical from the (category, vertical) counts.
PRODUCTS_BY_VERTICAL = f"""WITH raw AS ({RAW_LISTINGS})
SELECT vertical, CAST(sum(n) AS BIGINT) AS tool_count FROM (
  SELECT category, vertical, count(tool_name) AS n FROM raw
  WHERE category IS NOT NULL AND vertical IS NOT NULL GROUP BY ALL) GROUP BY vertical"""

# First delivered row of each product name.
FIRST_ROW_PER_PRODUCT = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY tool_name ORDER BY row_id) AS rn FROM tool_listings)
WHERE rn = 1"""

# Missing values replaced by constant defaults.
CONSTANT_DEFAULTS = f"""WITH raw AS ({RAW_LISTINGS})
SELECT row_id, tool_name, category, vertical, coalesce(free_plan, false) AS free_plan,
       coalesce(starting_price_usd, 0.0) AS starting_price_usd, highest_plan_price_usd,
       coalesce(plan_count, 0) AS plan_count, rating,
       coalesce(features_count, 0) AS features_count, website, captured_at
FROM raw"""

# Highest prices filled from category, then overall median, then 0.
HIGHEST_PRICE_FILLED_BY_CATEGORY = f"""WITH raw AS ({RAW_LISTINGS}),
g AS (SELECT median(highest_plan_price_usd) AS m FROM raw),
c AS (SELECT category, median(highest_plan_price_usd) AS m FROM raw
      WHERE category IS NOT NULL GROUP BY category)
SELECT r.row_id, r.category, coalesce(r.highest_plan_price_usd, c.m, g.m, 0.0) AS highest_plan_price_usd
FROM raw r LEFT JOIN c ON r.category = c.category CROSS JOIN g"""

# Ratings filled from the overall median.
RATING_FILLED_BY_MEDIAN = f"""WITH raw AS ({RAW_LISTINGS}),
g AS (SELECT median(rating) AS m FROM raw)
SELECT r.row_id, coalesce(r.rating, g.m) AS rating FROM raw r CROSS JOIN g"""

# The three-column missing-value policy.
MISSING_VALUE_POLICY = f"""WITH raw AS ({RAW_LISTINGS}),
g AS (SELECT median(highest_plan_price_usd) AS mh, median(rating) AS mr FROM raw),
c AS (SELECT category, median(highest_plan_price_usd) AS m FROM raw
      WHERE category IS NOT NULL GROUP BY category)
SELECT r.row_id, r.category, coalesce(r.starting_price_usd, 0.0) AS starting_price_usd,
       coalesce(r.highest_plan_price_usd, c.m, g.mh, 0.0) AS highest_plan_price_usd,
       coalesce(r.rating, g.mr) AS rating
FROM raw r LEFT JOIN c ON r.category = c.category CROSS JOIN g"""

# Declared types with the flag and counts defaulted.
DECLARED_TYPES = CONSTANT_DEFAULTS.replace(
    "coalesce(starting_price_usd, 0.0) AS starting_price_usd", "starting_price_usd"
)

# Duplicates dropped and values still missing among the kept rows.
CLEANING_COUNTS = f"""WITH raw AS ({RAW_LISTINGS}),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tool_name ORDER BY row_id) AS rn
                        FROM raw) WHERE rn = 1)
SELECT CAST((SELECT count(*) FROM raw) - count(*) AS BIGINT) AS duplicates_dropped,
       CAST(count_if(starting_price_usd IS NULL) AS BIGINT) AS null_starting_price,
       CAST(count_if(highest_plan_price_usd IS NULL) AS BIGINT) AS null_highest_price,
       CAST(count_if(rating IS NULL) AS BIGINT) AS null_rating
FROM kept"""

# Listings with a starting price of at most 200.
STARTING_PRICE_AT_MOST_200 = """SELECT * FROM tool_listings
WHERE starting_price_usd <= 200 AND NOT isnan(starting_price_usd)"""

# Names on more than one row.
REPEATED_PRODUCT_NAMES = """SELECT tool_name, CAST(count(*) AS BIGINT) AS row_count,
       min(row_id) AS kept_row_id, CAST(count(DISTINCT category) AS BIGINT) AS category_count
FROM tool_listings WHERE tool_name IS NOT NULL GROUP BY tool_name HAVING count(*) > 1"""

# Price spread floored at 0.
PRICE_SPREAD = f"""WITH raw AS ({RAW_LISTINGS})
SELECT row_id, CASE WHEN highest_plan_price_usd - starting_price_usd < 0 THEN 0.0
                    ELSE highest_plan_price_usd - starting_price_usd END AS price_range_usd
FROM raw"""

# Starting price per feature.
PRICE_PER_FEATURE = f"""WITH raw AS ({RAW_LISTINGS})
SELECT row_id, CASE WHEN features_count > 0
  THEN {_r('starting_price_usd / features_count', 4)} ELSE 0.0 END AS price_per_feature_usd
FROM raw"""

# Free plan with a positive starting price.
FREEMIUM_FLAG = f"""WITH raw AS ({RAW_LISTINGS})
SELECT row_id, coalesce(free_plan AND starting_price_usd > 0, false) AS is_freemium FROM raw"""

# ln(1 + highest price).
LOG_HIGHEST_PRICE = f"""WITH raw AS ({RAW_LISTINGS})
SELECT row_id, CASE WHEN highest_plan_price_usd > -1 THEN ln(1 + highest_plan_price_usd) END
  AS log_highest_price FROM raw"""

_X = "CASE WHEN features_count > 0 THEN highest_plan_price_usd / features_count END"

# Highest price per feature rounded at 0 to 4 places.
PRICE_PER_FEATURE_ROUNDED = f"""WITH raw AS ({RAW_LISTINGS})
SELECT row_id, {', '.join(f"{_r(_X, d)} AS r{d}" for d in range(5))} FROM raw"""

# Price tier of each listing.
PRICE_TIER = f"""WITH raw AS ({RAW_LISTINGS})
SELECT row_id, {_TIER_OF.format('raw.starting_price_usd')} AS pricing_tier FROM raw"""

# Display label of the flag and rank of the price tier.
FLAG_LABEL_AND_TIER_RANK = f"""WITH raw AS ({RAW_LISTINGS}),
t AS (SELECT row_id, free_plan, {_TIER_OF.format('raw.starting_price_usd')} AS tier FROM raw)
SELECT t.row_id,
       CASE WHEN t.free_plan THEN 'Has free plan' WHEN NOT t.free_plan THEN 'Paid only' END
         AS plan_label,
       CAST(b.band_rank AS INTEGER) AS tier_rank
FROM t LEFT JOIN price_bands b ON b.label = t.tier"""

# Rating and feature tiers over all raw rows.
QUANTILE_TIERS = f"""WITH raw AS ({RAW_LISTINGS}),
e AS (SELECT quantile_cont(rating, [0, 0.33, 0.67, 1]) AS re,
             quantile_cont(features_count, [0, 0.33, 0.67, 1]) AS fe FROM raw)
SELECT row_id,
  CASE WHEN re IS NULL OR len(list_distinct(re)) < 4 THEN 'Mid' WHEN rating IS NULL THEN NULL
       WHEN rating <= re[2] THEN 'Low' WHEN rating <= re[3] THEN 'Mid' ELSE 'High' END
    AS rating_tier,
  CASE WHEN fe IS NULL OR len(list_distinct(fe)) < 4 THEN 'Mid'
       WHEN features_count IS NULL THEN NULL
       WHEN features_count <= fe[2] THEN 'Low' WHEN features_count <= fe[3] THEN 'Mid'
       ELSE 'High' END AS features_tier
FROM raw CROSS JOIN e"""

# Every listing with its category's dominant vertical.
DOMINANT_VERTICAL_PER_ROW = f"""WITH raw AS ({RAW_LISTINGS}), {_DOMINANT.format(src='raw')}
SELECT r.row_id, r.category, d.dominant_vertical FROM raw r LEFT JOIN dom d USING (category)"""

# Every listing with its category's median highest price and row count.
CATEGORY_STATS_PER_ROW = f"""WITH raw AS ({RAW_LISTINGS}),
c AS (SELECT category, median(highest_plan_price_usd) AS m, count(*) AS n FROM raw
      WHERE category IS NOT NULL GROUP BY category)
SELECT r.row_id, r.category, c.m AS category_median_highest,
       CAST(c.n AS BIGINT) AS category_rows
FROM raw r LEFT JOIN c ON r.category = c.category"""

# Share of each category in its vertical's products.
CATEGORY_SHARE_OF_VERTICAL = f"""WITH raw AS ({RAW_LISTINGS}),
c AS (SELECT vertical, category, count(tool_name) AS n FROM raw
      WHERE category IS NOT NULL AND vertical IS NOT NULL GROUP BY ALL)
SELECT vertical, category, CAST(n AS BIGINT) AS tool_count,
  CASE WHEN sum(n) OVER (PARTITION BY vertical) > 0
       THEN {_r('n * 100.0 / sum(n) OVER (PARTITION BY vertical)', 1)} END AS share_pct
FROM c"""

# Categories by product count, numbered.
CATEGORIES_BY_SIZE = f"""WITH raw AS ({RAW_LISTINGS}),
c AS (SELECT category, count(tool_name) AS n FROM raw WHERE category IS NOT NULL GROUP BY 1)
SELECT category, CAST(n AS BIGINT) AS tool_count,
       CAST(row_number() OVER (ORDER BY n DESC, category) AS BIGINT) AS position FROM c"""

# (vertical, price tier) counts in vertical and tier order.
VERTICAL_TIER_COUNTS_IN_ORDER = f"""WITH raw AS ({RAW_LISTINGS}),
t AS (SELECT vertical, tool_name, {_TIER_OF.format('raw.starting_price_usd')} AS tier
      FROM raw WHERE vertical IS NOT NULL),
c AS (SELECT vertical, tier, count(tool_name) AS n FROM t GROUP BY ALL)
SELECT c.vertical, c.tier AS pricing_tier, CAST(c.n AS BIGINT) AS tool_count,
  CAST(row_number() OVER (ORDER BY c.vertical, b.band_rank) AS BIGINT) AS position
FROM c JOIN price_bands b ON b.label = c.tier"""

_MART_CATEGORY = f"""{_DOMINANT.format(src='clean')},
mc AS (
  SELECT category, CAST(count(tool_name) AS BIGINT) AS tool_count,
    {_r('avg(CAST(free_plan AS INT)) * 100', 1)} AS free_plan_pct,
    {_r('avg(rating)', 3)} AS avg_rating,
    median(starting_price_usd) AS median_starting_price,
    median(highest_plan_price_usd) AS median_highest_price,
    {_r('avg(features_count)', 1)} AS avg_features,
    {_r('avg(plan_count)', 1)} AS avg_plan_count,
    {_r('avg(CAST(is_freemium AS INT)) * 100', 1)} AS freemium_pct
  FROM clean WHERE category IS NOT NULL GROUP BY category),
mart AS (SELECT mc.*, dom.dominant_vertical FROM mc LEFT JOIN dom USING (category))"""

# Category mart.
CATEGORY_MART = f"""WITH {_CLEAN_CTES}, {_MART_CATEGORY}
SELECT * FROM mart ORDER BY tool_count DESC, category"""

# Five largest categories.
TOP_FIVE_CATEGORIES = f"""WITH {_CLEAN_CTES}, {_MART_CATEGORY}
SELECT CAST(row_number() OVER (ORDER BY tool_count DESC, category) AS BIGINT) AS position,
       category, tool_count, avg_rating
FROM mart ORDER BY tool_count DESC, category LIMIT 5"""

_MART_PRICING = f"""
tiered AS (SELECT *, {_TIER_OF.format('clean.starting_price_usd')} AS pricing_tier FROM clean),
mp AS (
  SELECT vertical, pricing_tier, CAST(count(tool_name) AS BIGINT) AS tool_count,
    {_r('avg(rating)', 3)} AS avg_rating, {_r('avg(features_count)', 1)} AS avg_features,
    median(starting_price_usd) AS median_price
  FROM tiered WHERE vertical IS NOT NULL GROUP BY ALL),
mart_p AS (
  SELECT mp.*, CASE WHEN sum(tool_count) OVER (PARTITION BY vertical) > 0 THEN
    {_r('tool_count * 100.0 / sum(tool_count) OVER (PARTITION BY vertical)', 1)} END AS share_pct
  FROM mp)"""

# Pricing mart.
PRICING_MART = f"""WITH {_CLEAN_CTES}, {_MART_PRICING}
SELECT m.* FROM mart_p m JOIN price_bands b ON b.label = m.pricing_tier
ORDER BY m.vertical, b.band_rank"""

# Products per price tier over all verticals.
PRICE_TIER_BREAKDOWN = f"""WITH {_CLEAN_CTES}, {_MART_PRICING},
t AS (SELECT b.label AS pricing_tier, b.band_rank, CAST(coalesce(sum(m.tool_count), 0) AS BIGINT) AS n
      FROM price_bands b LEFT JOIN mart_p m ON m.pricing_tier = b.label GROUP BY ALL)
SELECT pricing_tier, n AS tool_count,
  CASE WHEN sum(n) OVER () > 0 THEN {_r('n * 100.0 / sum(n) OVER ()', 0)} END AS pct,
  CAST(row_number() OVER (ORDER BY n DESC, band_rank) AS BIGINT) AS position
FROM t ORDER BY position"""

_MART_FEATURES = f"""
mf AS (
  SELECT category, CAST(count(tool_name) AS BIGINT) AS tool_count,
    {_r('avg(features_count)', 2)} AS avg_features,
    CAST(median(features_count) AS DOUBLE) AS median_features,
    max(features_count) AS max_features,
    {_r('avg(rating)', 3)} AS avg_rating,
    {_r('stddev_samp(rating)', 3)} AS std_rating,
    {_corr('features_count', 'rating')} AS corr_features_rating
  FROM clean WHERE category IS NOT NULL GROUP BY category)"""

# Features mart.
FEATURES_MART = f"""WITH {_CLEAN_CTES}, {_MART_FEATURES}
SELECT * FROM mf ORDER BY avg_features DESC, category"""

# Categories with at least five products.
SUPPORTED_CATEGORIES = f"""WITH {_CLEAN_CTES}, {_MART_FEATURES}
SELECT category, tool_count, avg_features, avg_rating, corr_features_rating
FROM mf WHERE tool_count >= 5"""

# Row counts of the three marts.
MART_ROW_COUNTS = f"""WITH {_CLEAN_CTES}, {_MART_CATEGORY}, {_MART_PRICING}, {_MART_FEATURES}
SELECT 'mart_category' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM mart
UNION ALL SELECT 'mart_pricing', CAST(count(*) AS BIGINT) FROM mart_p
UNION ALL SELECT 'mart_features', CAST(count(*) AS BIGINT) FROM mf"""

# Fifteen largest categories numbered from the smallest.
TOP_FIFTEEN_CATEGORIES = f"""WITH {_CLEAN_CTES}, {_MART_CATEGORY},
t AS (SELECT * FROM mart ORDER BY tool_count DESC, category LIMIT 15)
SELECT category, tool_count, avg_rating,
       CAST(row_number() OVER (ORDER BY tool_count, category DESC) AS BIGINT) AS position
FROM t"""

# One-row overview.
CATALOG_OVERVIEW = f"""WITH {_CLEAN_CTES}
SELECT CAST(count(*) AS BIGINT) AS products,
       CAST(count(DISTINCT category) AS BIGINT) AS categories,
       CAST(count(DISTINCT vertical) AS BIGINT) AS verticals_count,
       list_sort(list_distinct(list(vertical))) AS verticals,
       {_r('avg(CAST(free_plan AS INT)) * 100', 1)} AS free_plan_pct,
       {_r('avg(rating)', 3)} AS avg_rating,
       {_r('avg(features_count)', 1)} AS avg_features
FROM clean"""

# Frequency and share of each vertical.
VERTICAL_FREQUENCIES = f"""WITH {_CLEAN_CTES},
c AS (SELECT vertical, count(*) AS n FROM clean WHERE vertical IS NOT NULL GROUP BY 1)
SELECT vertical, CAST(n AS BIGINT) AS tool_count, n * 100.0 / sum(n) OVER () AS share_pct,
       CAST(row_number() OVER (ORDER BY n DESC, vertical) AS BIGINT) AS position FROM c"""

# Free-plan against paid-only products.
FREE_VERSUS_PAID = f"""WITH {_CLEAN_CTES}
SELECT CASE WHEN free_plan THEN 'Has free plan' ELSE 'Paid only' END AS plan_label,
       CAST(count(tool_name) AS BIGINT) AS tool_count, avg(rating) AS avg_rating,
       avg(features_count) AS avg_features, avg(plan_count) AS avg_plan_count
FROM clean WHERE free_plan IS NOT NULL GROUP BY free_plan"""

# Category by vertical grid of median highest price.
MEDIAN_PRICE_GRID = f"""WITH {_CLEAN_CTES}
SELECT category,
  {_r("coalesce(median(highest_plan_price_usd) FILTER (WHERE vertical = 'Business'), 0.0)", 0)} AS "Business",
  {_r("coalesce(median(highest_plan_price_usd) FILTER (WHERE vertical = 'AI'), 0.0)", 0)} AS "AI",
  {_r("coalesce(median(highest_plan_price_usd) FILTER (WHERE vertical = 'Crypto'), 0.0)", 0)} AS "Crypto"
FROM clean WHERE category IS NOT NULL GROUP BY category"""


def _describe(col: str) -> str:
    x = f"CAST({col} AS DOUBLE)"
    return f"""SELECT '{col}' AS column_name,
  {_r(f'count({x})', 2)} AS count, {_r(f'avg({x})', 2)} AS mean,
  {_r(f'stddev_samp({x})', 2)} AS std, {_r(f'min({x})', 2)} AS min,
  {_r(f'quantile_cont({x}, 0.25)', 2)} AS q25, {_r(f'quantile_cont({x}, 0.5)', 2)} AS q50,
  {_r(f'quantile_cont({x}, 0.75)', 2)} AS q75, {_r(f'max({x})', 2)} AS max FROM clean"""


_MEASURES = (
    "starting_price_usd",
    "highest_plan_price_usd",
    "plan_count",
    "rating",
    "features_count",
    "price_range_usd",
    "price_per_feature_usd",
    "log_highest_price",
)

# Summary statistics of the numeric clean columns.
NUMERIC_SUMMARY = f"WITH {_CLEAN_CTES} " + " UNION ALL ".join(_describe(c) for c in _MEASURES)

# Starting-price histogram per vertical.
STARTING_PRICE_HISTOGRAM = f"""WITH {_CLEAN_CTES},
b AS (SELECT vertical, CAST(least(floor(starting_price_usd / 5.0) + 1, 40) AS INTEGER) AS bin
      FROM clean WHERE vertical IS NOT NULL AND starting_price_usd BETWEEN 0 AND 200)
SELECT vertical, bin, 5.0 * (bin - 1) AS bin_lo, 5.0 * bin AS bin_hi,
       CAST(count(*) AS BIGINT) AS tool_count FROM b GROUP BY ALL"""

# Rating box statistics per vertical.
RATING_BOX_STATS = f"""WITH {_CLEAN_CTES},
q AS (SELECT vertical, count(*) AS n, quantile_cont(rating, 0.25) AS q1,
             quantile_cont(rating, 0.5) AS med, quantile_cont(rating, 0.75) AS q3
      FROM clean WHERE vertical IS NOT NULL GROUP BY vertical),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.vertical, CAST(f.n AS BIGINT) AS tool_count, f.q1, f.med AS median, f.q3,
       min(c.rating) FILTER (WHERE c.rating >= f.lf) AS lower_whisker,
       max(c.rating) FILTER (WHERE c.rating <= f.uf) AS upper_whisker,
       CAST(count_if(c.rating < f.lf OR c.rating > f.uf) AS BIGINT) AS outlier_count
FROM f JOIN clean c ON c.vertical = f.vertical
GROUP BY f.vertical, f.n, f.q1, f.med, f.q3"""

# Least-squares trend of rating on feature count per vertical.
RATING_TREND_BY_VERTICAL = f"""WITH {_CLEAN_CTES},
a AS (SELECT vertical, regr_count(rating, features_count) AS n,
             regr_sxx(rating, features_count) AS sxx, regr_syy(rating, features_count) AS syy,
             regr_sxy(rating, features_count) AS sxy, regr_avgx(rating, features_count) AS ax,
             regr_avgy(rating, features_count) AS ay,
             min(features_count) FILTER (WHERE rating IS NOT NULL) < max(features_count) FILTER (WHERE rating IS NOT NULL) AS sloped,
             min(rating) FILTER (WHERE features_count IS NOT NULL) < max(rating) FILTER (WHERE features_count IS NOT NULL) AS moving
      FROM clean WHERE vertical IS NOT NULL GROUP BY vertical)
SELECT vertical, CAST(n AS BIGINT) AS n,
       CASE WHEN sloped THEN sxy / sxx END AS slope,
       CASE WHEN sloped THEN ay - sxy / sxx * ax END AS intercept,
       CASE WHEN sloped AND moving THEN sxy * sxy / (sxx * syy) END AS r2
FROM a"""

_RULE_COUNTS = f"""
raw AS ({RAW_LISTINGS}),
n AS (SELECT count(*) AS n FROM raw),
c AS (
  SELECT 11 AS rule_id, count_if(tool_name IS NULL) AS m,
         (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM raw
            WHERE tool_name IS NOT NULL GROUP BY tool_name HAVING count(*) > 1)) AS u FROM raw
  UNION ALL SELECT 12, count_if(rating IS NULL), count_if(rating < 0 OR rating > 5) FROM raw
  UNION ALL SELECT 13, count_if(starting_price_usd IS NULL), count_if(starting_price_usd < 0) FROM raw
  UNION ALL SELECT 14, count_if(highest_plan_price_usd IS NULL),
    count_if(highest_plan_price_usd < 0 OR highest_plan_price_usd > 10000) FROM raw
  UNION ALL SELECT 15, count_if(vertical IS NULL),
    count_if(vertical NOT IN ('Business', 'AI', 'Crypto')) FROM raw
  UNION ALL SELECT 16, count_if(free_plan IS NULL), 0 FROM raw
  UNION ALL SELECT 17, count_if(plan_count IS NULL), count_if(plan_count < 1) FROM raw),
rows AS (
  SELECT q.rule_id, q.rule, q.column_name, q.mostly,
         CASE WHEN q.rule = 'exists' THEN NULL ELSE n.n END AS e, c.m, c.u
  FROM quality_rules q CROSS JOIN n LEFT JOIN c ON c.rule_id = q.rule_id),
report AS (
  SELECT rule_id, rule, column_name, CAST(e AS BIGINT) AS element_count,
         CAST(m AS BIGINT) AS missing_count, CAST(u AS BIGINT) AS unexpected_count,
         CASE WHEN e - m > 0 THEN u * 100.0 / (e - m) END AS unexpected_percent,
         CASE WHEN rule = 'exists' THEN true WHEN e - m = 0 THEN true
              ELSE (e - m - u) / (e - m) >= coalesce(mostly, 1.0) END AS success
  FROM rows)"""

# The rule suite's result on the raw listings (the suite as shipped with the catalog).
RULE_SUITE_REPORT = f"WITH {_RULE_COUNTS} SELECT * FROM report"

# Passed and failed rules.
RULE_SUITE_SUMMARY = f"""WITH {_RULE_COUNTS}
SELECT CAST(count_if(success) AS BIGINT) AS passed, CAST(count_if(NOT success) AS BIGINT) AS failed,
       bool_and(success) AS overall_success FROM report"""

_EXPECT = """SELECT rule_id, column_name, element_count, missing_count, unexpected_count,
       unexpected_percent, success FROM report WHERE rule = '{0}'"""

# Range rules.
RANGE_RULES = f"WITH {_RULE_COUNTS} " + _EXPECT.format("between")
# Allowed-value rules.
VALUE_SET_RULES = f"WITH {_RULE_COUNTS} " + _EXPECT.format("in_set")
# Uniqueness rule.
UNIQUENESS_RULE = f"WITH {_RULE_COUNTS} " + _EXPECT.format("unique")
# Column presence rules.
COLUMN_PRESENCE_RULES = """SELECT rule_id, column_name, column_name IN (
  SELECT column_name FROM (DESCRIBE tool_listings)) AS success
FROM quality_rules WHERE rule = 'exists'"""

# Rows breaking a row-level rule.
RULE_BREAKING_ROWS = f"""WITH raw AS ({RAW_LISTINGS}),
d AS (SELECT tool_name FROM raw WHERE tool_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT DISTINCT * FROM (
  SELECT 11 AS rule_id, r.row_id, 'tool_name' AS column_name, r.tool_name AS value
    FROM raw r JOIN d USING (tool_name)
  UNION ALL SELECT 12, row_id, 'rating', CAST(rating AS VARCHAR) FROM raw WHERE rating < 0 OR rating > 5
  UNION ALL SELECT 13, row_id, 'starting_price_usd', CAST(starting_price_usd AS VARCHAR)
    FROM raw WHERE starting_price_usd < 0
  UNION ALL SELECT 14, row_id, 'highest_plan_price_usd', CAST(highest_plan_price_usd AS VARCHAR)
    FROM raw WHERE highest_plan_price_usd < 0 OR highest_plan_price_usd > 10000
  UNION ALL SELECT 15, row_id, 'vertical', vertical FROM raw
    WHERE vertical NOT IN ('Business', 'AI', 'Crypto')
  UNION ALL SELECT 17, row_id, 'plan_count', CAST(plan_count AS VARCHAR) FROM raw WHERE plan_count < 1)"""

# The raw listing table as stored.
RAW_LISTING_TABLE = "SELECT * FROM tool_listings"

# Listings whose vertical differs from their category's dominant vertical.
VERTICAL_CONFLICTS = f"""WITH raw AS ({RAW_LISTINGS}), {_DOMINANT.format(src='raw')}
SELECT r.row_id, r.tool_name, r.category, r.vertical, d.dominant_vertical
FROM raw r JOIN dom d USING (category)
WHERE r.vertical IS NOT NULL AND r.vertical <> d.dominant_vertical"""

# Category labels, their loose form, count and canonical label.
CATEGORY_LABEL_VARIANTS = f"""WITH raw AS ({RAW_LISTINGS}),
c AS (SELECT category, count(*) AS n,
             regexp_replace(lower(trim(category)), '[\\s_]+', '-', 'g') AS norm
      FROM raw WHERE category IS NOT NULL GROUP BY category),
r AS (SELECT *, row_number() OVER (PARTITION BY norm ORDER BY n DESC, category) AS rn,
             count(*) OVER (PARTITION BY norm) AS v FROM c)
SELECT r.category, r.norm AS normalized_category, CAST(r.n AS BIGINT) AS row_count,
       k.category AS canonical_category, CAST(r.v AS BIGINT) AS variant_count
FROM r JOIN r k ON k.norm = r.norm AND k.rn = 1"""

# Listings with the highest plan price below the starting price, per category.
INVERTED_PRICES_BY_CATEGORY = f"""WITH raw AS ({RAW_LISTINGS}),
a AS (SELECT category,
        count_if(starting_price_usd IS NOT NULL AND highest_plan_price_usd IS NOT NULL) AS p,
        coalesce(count_if(highest_plan_price_usd < starting_price_usd), 0) AS i
      FROM raw WHERE category IS NOT NULL GROUP BY category)
SELECT category, CAST(p AS BIGINT) AS priced_rows, CAST(i AS BIGINT) AS inverted_rows,
       CASE WHEN p > 0 THEN {_r('i * 100.0 / p', 1)} END AS inverted_pct FROM a"""

# Listings captured more than a day before some listing delivered earlier.
LATE_CAPTURES = """WITH t AS (
  SELECT row_id, tool_name, category, captured_at,
         max(captured_at) OVER (ORDER BY row_id
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM tool_listings)
SELECT row_id, tool_name, category, captured_at, latest AS latest_earlier_capture,
       date_diff('microsecond', captured_at, latest) / 3.6e9 AS lag_hours
FROM t WHERE date_diff('microsecond', captured_at, latest) > 24 * 3.6e9"""

# Moves of a product between deliveries: each delivered row (copies once) against the
# previous delivery of the same name.
CATEGORY_DRIFT = f"""WITH raw AS (
  SELECT DISTINCT row_id, tool_name, category, starting_price_usd, highest_plan_price_usd
  FROM ({RAW_LISTINGS}) WHERE tool_name IS NOT NULL),
p AS (
  SELECT *, lag(row_id) OVER w AS prev_row_id, lag(category) OVER w AS prev_category,
         lag(starting_price_usd) OVER w AS prev_starting_price_usd,
         lag(highest_plan_price_usd) OVER w AS prev_highest_plan_price_usd
  FROM raw WINDOW w AS (PARTITION BY tool_name ORDER BY row_id)),
c AS (
  SELECT *, list_filter([
           CASE WHEN category IS DISTINCT FROM prev_category THEN 'category' END,
           CASE WHEN starting_price_usd IS DISTINCT FROM prev_starting_price_usd
                THEN 'starting_price_usd' END,
           CASE WHEN highest_plan_price_usd IS DISTINCT FROM prev_highest_plan_price_usd
                THEN 'highest_plan_price_usd' END], lambda x: x IS NOT NULL) AS changed_columns
  FROM p WHERE prev_row_id IS NOT NULL)
SELECT row_id, tool_name, category, starting_price_usd, highest_plan_price_usd, prev_row_id,
       prev_category, prev_starting_price_usd, prev_highest_plan_price_usd, changed_columns
FROM c WHERE len(changed_columns) > 0"""

# Products that no other product of their category beats on price, rating and features.
BEST_VALUE_PRODUCTS = f"""WITH raw AS ({RAW_LISTINGS}),
kept AS (SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY tool_name ORDER BY row_id) = 1),
fine AS (
  SELECT * FROM kept k
  WHERE tool_name IS NOT NULL AND category IS NOT NULL AND starting_price_usd IS NOT NULL
    AND rating IS NOT NULL AND features_count IS NOT NULL
    AND NOT EXISTS (
      SELECT 1 FROM quality_rules r WHERE r.rule = 'between' AND CASE r.column_name
        WHEN 'starting_price_usd' THEN k.starting_price_usd < r.min_value OR k.starting_price_usd > r.max_value
        WHEN 'rating' THEN k.rating < r.min_value OR k.rating > r.max_value
        WHEN 'features_count' THEN k.features_count < r.min_value OR k.features_count > r.max_value END))
SELECT tool_name, category, vertical, starting_price_usd, rating, features_count, website FROM fine b
WHERE NOT EXISTS (
  SELECT 1 FROM fine a WHERE a.category = b.category AND a.starting_price_usd <= b.starting_price_usd
    AND a.rating >= b.rating AND a.features_count >= b.features_count
    AND (a.starting_price_usd < b.starting_price_usd OR a.rating > b.rating OR a.features_count > b.features_count))"""

# New products, products so far and the median starting price of new ones, by category and month.
CATEGORY_GROWTH_BY_MONTH = f"""WITH {_CLEAN_CTES},
products AS (
  SELECT category, CAST(date_trunc('month', captured_at) AS DATE) AS month, starting_price_usd
  FROM clean WHERE tool_name IS NOT NULL AND category IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM products),
calendar AS (SELECT c.category, m.month FROM (SELECT DISTINCT category FROM products) c, months m),
counted AS (
  SELECT c.category, c.month, count(p.category) AS n, median(p.starting_price_usd) AS price
  FROM calendar c LEFT JOIN products p ON p.category = c.category AND p.month = c.month GROUP BY ALL)
SELECT category, month, n AS new_products,
       CAST(sum(n) OVER (PARTITION BY category ORDER BY month) AS BIGINT) AS total_products,
       price AS median_starting_price FROM counted"""

REFILL_ERRORS_BY_CATEGORY = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tool_name ORDER BY row_id) AS place FROM tool_listings
), known AS (
    SELECT category, highest_plan_price_usd AS price, row_number() OVER () AS id FROM numbered
    WHERE place = 1 AND highest_plan_price_usd IS NOT NULL AND NOT isnan(highest_plan_price_usd)
), own AS (
    SELECT a.id, median(b.price) AS fill FROM known a JOIN known b ON a.category = b.category AND a.id <> b.id GROUP BY a.id
), prices AS (
    SELECT DISTINCT price FROM known
), every AS (
    SELECT p.price, (
        SELECT median(k.price) FROM known k WHERE k.id <> (SELECT min(o.id) FROM known o WHERE o.price = p.price)
    ) AS fill FROM prices p
)
SELECT category, count(*) AS known_count, median(abs(coalesce(own.fill, every.fill, 0) - known.price)) AS category_error,
    median(abs(coalesce(every.fill, 0) - known.price)) AS overall_error
FROM known LEFT JOIN own USING (id) JOIN every ON every.price = known.price
WHERE category IS NOT NULL GROUP BY category
"""
