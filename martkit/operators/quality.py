"""Data-quality rules: schema checks and soft, threshold-based expectations.

A rule suite is a list of :class:`Rule`. Row rules are evaluated in one aggregate over
the table (plus one grouped count per uniqueness rule), so checking costs about one
pass whatever the number of rules. Failed rules are reported, never enforced: no row is
removed.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.config import LISTING_COLUMNS
from martkit.operators.aggregates import order_ranges
from martkit.operators.cleaning import normalize_missing

log = logging.getLogger("martkit.quality")

ROW_RULES = ("unique", "between", "in_set")
MAX_RULES = 10_000


@dataclass(frozen=True)
class Rule:
    """One expectation on one column.

    ``rule`` is ``exists``, ``unique``, ``between`` or ``in_set``. Bounds of ``between``
    are inclusive and ``None`` means open. A row rule passes when at least ``mostly`` of
    the present values comply, or when no value is present.
    """

    rule_id: int
    rule: str
    column: str
    min_value: float | None = None
    max_value: float | None = None
    mostly: float | None = None
    value_set: tuple[str, ...] | None = None


def rules_from_table(df: DataFrame) -> list[Rule]:
    """Read a rule suite table (rule_id, rule, column_name, min_value, max_value, mostly,
    value_set). The suite is configuration, so it is collected, with a size check."""
    rows = df.limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"rule suite holds more than {MAX_RULES} rules")

    def num(v):
        return None if v is None or v != v else float(v)

    rules = [
        Rule(
            rule_id=int(r["rule_id"]),
            rule=str(r["rule"]),
            column=str(r["column_name"]),
            min_value=num(r["min_value"]),
            max_value=num(r["max_value"]),
            mostly=num(r["mostly"]),
            value_set=None if r["value_set"] is None else tuple(r["value_set"]),
        )
        for r in rows
    ]
    return sorted(rules, key=lambda r: r.rule_id)


def require_columns(df: DataFrame, names: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged if it has every column in ``names``; extra columns are fine.

    Raises ``ValueError("Missing columns: ...")`` otherwise. Only the schema is read.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"Missing columns: {missing}")
    return df


def _value_text(c: Column, dtype: T.DataType) -> Column:
    return c.cast("string") if not isinstance(dtype, T.StringType) else c


def violation(rule: Rule, df: DataFrame) -> Column:
    """True where a present value breaks a between or in_set rule."""
    c = F.col(rule.column)
    if rule.rule == "between":
        parts = []
        if rule.min_value is not None:
            parts.append(c < F.lit(rule.min_value))
        if rule.max_value is not None:
            parts.append(c > F.lit(rule.max_value))
        if not parts:
            return c.isNotNull() & F.lit(False)
        cond = parts[0]
        for p in parts[1:]:
            cond = cond | p
        return c.isNotNull() & cond
    if rule.rule == "in_set":
        text = _value_text(c, df.schema[rule.column].dataType)
        return c.isNotNull() & ~text.isin(list(rule.value_set or ()))
    raise ValueError(f"not a per-value rule: {rule.rule}")


def _duplicate_rows(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group (or overall), rows whose present ``column`` value occurs more than once."""
    keys = [*by, column]
    counts = df.where(F.col(column).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("dups")
    )


def _outcome(element: Column, missing: Column, unexpected: Column, mostly: float | None) -> list[Column]:
    non_null = element - missing
    pct = F.when(non_null > 0, unexpected * F.lit(100.0) / non_null.cast("double"))
    need = 1.0 if mostly is None else float(mostly)
    success = F.when(element.isNull(), F.lit(False)).when(non_null == 0, F.lit(True)).otherwise(
        (non_null - unexpected).cast("double") / non_null.cast("double") >= F.lit(need)
    )
    return [pct.alias("unexpected_percent"), success.alias("success")]


def validation_report(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """One row per rule: rule, column, element/missing/unexpected counts, percent, success.

    ``exists`` rules check the schema and carry NULL counts. A row rule on an absent
    column fails with NULL counts and does not stop the evaluation. NaN counts as missing.
    """
    rules = list(rules)
    data = normalize_missing(df)
    present = set(data.columns)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for r in rules:
        if r.rule in ("between", "in_set") and r.column in present:
            aggs.append(F.count_if(F.col(r.column).isNull()).alias(f"__m{r.rule_id}"))
            aggs.append(F.count_if(violation(r, data)).alias(f"__u{r.rule_id}"))
        elif r.rule == "unique" and r.column in present:
            aggs.append(F.count_if(F.col(r.column).isNull()).alias(f"__m{r.rule_id}"))
    totals = data.agg(*aggs)

    structs = []
    null_long = F.lit(None).cast("bigint")
    for r in rules:
        on_table = r.column in present
        if r.rule == "exists" or not on_table:
            element = missing = unexpected = null_long
            pct = F.lit(None).cast("double")
            success = F.lit(r.rule == "exists" and on_table)
        else:
            element = F.col("__n")
            missing = F.col(f"__m{r.rule_id}")
            if r.rule == "unique":
                unexpected = _duplicate_rows(data, r.column).scalar()
            elif r.rule in ROW_RULES:
                unexpected = F.col(f"__u{r.rule_id}")
            else:
                raise ValueError(f"unknown rule type: {r.rule}")
            pct, success = _outcome(element, missing, unexpected, r.mostly)
        structs.append(
            F.struct(
                F.lit(r.rule_id).cast("int").alias("rule_id"),
                F.lit(r.rule).alias("rule"),
                F.lit(r.column).alias("column_name"),
                element.cast("bigint").alias("element_count"),
                missing.cast("bigint").alias("missing_count"),
                unexpected.cast("bigint").alias("unexpected_count"),
                pct.alias("unexpected_percent"),
                success.alias("success"),
            )
        )
    return totals.select(F.inline(F.array(*structs)))


def expect_exists(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Soft schema check: one row per ``exists`` rule, true when the column is present.

    The answer comes from the schema; no row is read.
    """
    found = [(r.rule_id, r.column, r.column in df.columns) for r in rules if r.rule == "exists"]
    return df.sparkSession.createDataFrame(found, "rule_id int, column_name string, success boolean")


def _expect(df: DataFrame, rules: Iterable[Rule], kind: str) -> DataFrame:
    sel = [r for r in rules if r.rule == kind]
    return validation_report(df, sel).select(
        "rule_id",
        "column_name",
        "element_count",
        "missing_count",
        "unexpected_count",
        "unexpected_percent",
        "success",
    )


def expect_unique(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Uniqueness rules: every row of a repeated present value counts as unexpected."""
    return _expect(df, rules, "unique")


def expect_between(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Inclusive range rules on the present values."""
    return _expect(df, rules, "between")


def expect_in_set(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Allowed-value rules; values are compared as exact text."""
    return _expect(df, rules, "in_set")


def validation_summary(report: DataFrame) -> DataFrame:
    """Passed and failed rule counts and the overall verdict of a report."""
    return report.agg(
        F.count_if(F.col("success")).cast("bigint").alias("passed"),
        F.count_if(~F.col("success")).cast("bigint").alias("failed"),
        F.coalesce(F.bool_and(F.col("success")), F.lit(True)).alias("overall_success"),
    )


def warn_failures(report_rows: Sequence, source: str = "listings") -> int:
    """Log one warning per failed rule of a collected report; returns the failure count."""
    failed = [r for r in report_rows if not r["success"]]
    for r in failed:
        log.warning(
            "quality rule %s (%s on %s) failed on %s: %s of %s present values unexpected",
            r["rule_id"],
            r["rule"],
            r["column_name"],
            source,
            r["unexpected_count"],
            None
            if r["element_count"] is None
            else r["element_count"] - (r["missing_count"] or 0),
        )
    return len(failed)


def rule_violations(df: DataFrame, rules: Iterable[Rule], id_column: str = "row_id") -> DataFrame:
    """Every (rule, row) pair where a row breaks a row-level rule, with the offending value.

    One pass: uniqueness comes from a join with the repeated values (Spark broadcasts or
    shuffles it by measured size, and splits skewed keys), then each row emits an array of
    its broken rules, which is exploded. Copies of a row (same id) give one pair.
    """
    rules = [r for r in rules if r.rule in ROW_RULES and r.column in df.columns]
    data = normalize_missing(df)
    flags = {}
    for r in rules:
        if r.rule == "unique":
            repeated = (
                data.where(F.col(r.column).isNotNull())
                .groupBy(r.column)
                .agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1)
                .select(F.col(r.column), F.lit(True).alias(f"__dup{r.rule_id}"))
            )
            data = data.join(repeated, r.column, "left")
            flags[r.rule_id] = F.coalesce(F.col(f"__dup{r.rule_id}"), F.lit(False))
        else:
            flags[r.rule_id] = violation(r, data)
    if not rules:
        schema = "rule_id int, row_id bigint, column_name string, value string"
        return df.sparkSession.createDataFrame([], schema)
    items = F.array(
        *[
            F.struct(
                F.lit(r.rule_id).cast("int").alias("rule_id"),
                F.lit(r.column).alias("column_name"),
                _value_text(F.col(r.column), data.schema[r.column].dataType).alias("value"),
                F.coalesce(flags[r.rule_id], F.lit(False)).alias("broken"),
            )
            for r in rules
        ]
    )
    broken = data.select(
        F.col(id_column).alias("__id"), F.explode(F.filter(items, lambda x: x["broken"])).alias("v")
    )
    return broken.select(
        F.col("v.rule_id").alias("rule_id"),
        F.col("__id").alias(id_column),
        F.col("v.column_name").alias("column_name"),
        F.col("v.value").alias("value"),
    ).distinct()


def validation_by_file(
    parsed: DataFrame,
    rules: Iterable[Rule],
    files: DataFrame,
    file_column: str = "file_name",
) -> DataFrame:
    """Row rules evaluated separately for each file, including files without data rows.

    ``files`` lists every file name; uniqueness looks for repeats within one file. A file
    without rows has zero counts and passes.

    With one uniqueness rule (the usual suite), the rows are read once: they are first
    combined per (file, value of the unique column), which keeps every count of the
    other rules and gives the repeats per file, and then per file. Both steps are
    partial-then-final aggregates, so a value repeated on many rows is combined before
    it moves.
    """
    rules = [r for r in rules if r.rule in ROW_RULES]
    data = normalize_missing(parsed)
    present = set(data.columns)
    counts = {"__n": F.count(F.lit(1))}
    for r in rules:
        if r.column not in present:
            continue
        counts[f"__m{r.rule_id}"] = F.count_if(F.col(r.column).isNull())
        if r.rule != "unique":
            counts[f"__u{r.rule_id}"] = F.count_if(violation(r, data))
    aggs = [expr.alias(name) for name, expr in counts.items()]
    unique = [r for r in rules if r.rule == "unique" and r.column in present]
    combined = unique[0] if len(unique) == 1 else None
    if combined is None:
        per_file = data.groupBy(file_column).agg(*aggs)
    else:
        key = combined.column
        per_value = data.groupBy(file_column, key).agg(*aggs)
        repeats = F.when(F.col(key).isNotNull() & (F.col("__n") > 1), F.col("__n"))
        per_file = per_value.groupBy(file_column).agg(
            *[F.sum(name).alias(name) for name in counts],
            F.sum(repeats).alias(f"__u{combined.rule_id}"),
        )
    out = files.select(file_column).distinct().join(per_file, file_column, "left")
    for r in rules:
        if r.rule == "unique" and r.column in present and r is not combined:
            dups = _duplicate_rows(data, r.column, [file_column]).withColumnRenamed(
                "dups", f"__u{r.rule_id}"
            )
            out = out.join(dups, file_column, "left")
    structs = []
    zero = F.lit(0).cast("bigint")
    for r in rules:
        if r.column in present:
            element = F.coalesce(F.col("__n"), zero)
            missing = F.coalesce(F.col(f"__m{r.rule_id}"), zero)
            unexpected = F.coalesce(F.col(f"__u{r.rule_id}"), zero)
            _, success = _outcome(element, missing, unexpected, r.mostly)
        else:
            element = missing = unexpected = F.lit(None).cast("bigint")
            success = F.lit(False)
        structs.append(
            F.struct(
                F.lit(r.rule_id).cast("int").alias("rule_id"),
                element.cast("bigint").alias("element_count"),
                missing.cast("bigint").alias("missing_count"),
                unexpected.cast("bigint").alias("unexpected_count"),
                success.alias("success"),
            )
        )
    return out.select(F.col(file_column), F.inline(F.array(*structs)))


def label_conflicts(df: DataFrame, by: str, column: str, key_columns: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` differs from the most frequent ``column`` of their ``by`` group.

    The group's dominant value comes from a partial-then-final aggregate and is joined
    back by key (broadcast when small). Rows without a group or a value are not flagged.
    """
    from martkit.operators.aggregates import group_mode, lookup_join

    dominant = group_mode(df, by, column, "__dominant")
    rows = df.select(*key_columns, by, column).where(
        F.col(by).isNotNull() & F.col(column).isNotNull()
    )
    joined = lookup_join(rows, dominant, by)
    return joined.where(F.col(column) != F.col("__dominant")).withColumnRenamed(
        "__dominant", f"dominant_{column}"
    )


def inverted_pairs(
    df: DataFrame, by: str, low: str, high: str, digits: int = 1
) -> DataFrame:
    """Per group: rows with both values present, rows where ``high < low``, and their share."""
    from martkit.functions.scalar import round_half_even
    from martkit.operators.aggregates import keyed

    both = F.col(low).isNotNull() & F.col(high).isNotNull()
    agg = keyed(df, by).groupBy(by).agg(
        F.count_if(both).alias("priced_rows"),
        F.count_if(both & (F.col(high) < F.col(low))).alias("inverted_rows"),
    )
    pct = F.try_divide(F.col("inverted_rows") * F.lit(100.0), F.col("priced_rows").cast("double"))
    return agg.select(
        by,
        F.col("priced_rows").cast("bigint"),
        F.col("inverted_rows").cast("bigint"),
        round_half_even(pct, digits).alias("inverted_pct"),
    )


def late_rows(
    df: DataFrame,
    order_col: str,
    time_col: str,
    min_lag_hours: float = 24.0,
    partitions: int | None = None,
) -> DataFrame:
    """Rows whose ``time_col`` lies more than ``min_lag_hours`` before the latest
    ``time_col`` of any row earlier in ``order_col`` order.

    The running maximum over the whole order is a two-level prefix scan over
    :func:`order_ranges`. Each range takes its own maximum, a table of one row per range
    carries the maxima of earlier ranges, and the window runs only inside a range, so no
    task holds more than one range. Rows with equal ``order_col`` (copies) share a range
    and do not count as earlier than each other.
    """
    ranged = order_ranges(df, order_col, partitions)
    per_range = ranged.groupBy("__range").agg(F.max(time_col).alias("__range_max"))
    before_range = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(
        "__range", F.max("__range_max").over(before_range).alias("__carried")
    )
    within = Window.partitionBy("__range").orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, -1
    )
    scanned = ranged.withColumn("__within", F.max(time_col).over(within)).join(
        carried, "__range"
    )
    latest = F.greatest(F.col("__within"), F.col("__carried"))
    lag = F.timestamp_diff("MICROSECOND", F.col(time_col), latest) / F.lit(3.6e9)
    out = scanned.withColumn("latest_earlier_capture", latest).withColumn("lag_hours", lag)
    return out.where(F.col("lag_hours") > F.lit(float(min_lag_hours))).select(
        *df.columns, "latest_earlier_capture", "lag_hours"
    )


def value_changes(
    df: DataFrame,
    key: str,
    order_col: str,
    tracked: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Rows of a key whose ``tracked`` values differ from the key's previous row.

    For every non-NULL ``key``, rows are taken in ``order_col`` order and each row is
    compared, NULL-safely, with the one before it. A row that changes at least one
    tracked column is returned with ``prev_<order_col>``, ``prev_<column>`` for each
    tracked column and ``changed_columns``, the names that changed. A key's first row
    and rows equal to their predecessor are not returned; copies (equal ``order_col``)
    are identical, so they never count as a change.

    One key may hold a large share of all rows, so the previous row is found in two
    levels instead of one window per key: rows are split into ranges of ``order_col``
    (:func:`order_ranges`), a window per (key, range) finds the previous row inside
    the range, and a table of one row per (key, range) carries the last row of the
    key's earlier ranges to each range's first row. A hot key is spread over all
    ranges, and the carried table has at most one row per key and range.
    """
    tracked = list(tracked)
    ranged = order_ranges(df.where(F.col(key).isNotNull()), order_col, partitions)
    row = F.struct(*[F.col(c) for c in [order_col, *tracked]])
    within = Window.partitionBy(key, "__range").orderBy(order_col)
    with_prev = ranged.withColumn("__prev", F.lag(row).over(within))
    last_rows = ranged.groupBy(key, "__range").agg(
        F.max_by(row, F.col(order_col)).alias("__last")
    )
    carried = last_rows.select(
        key,
        "__range",
        F.lag("__last").over(Window.partitionBy(key).orderBy("__range")).alias("__carried"),
    )
    joined = with_prev.join(carried, [key, "__range"])
    prev = F.coalesce(F.col("__prev"), F.col("__carried"))
    changed = {c: ~F.col(c).eqNullSafe(prev[c]) for c in tracked}
    names = F.array_compact(F.array(*[F.when(flag, F.lit(c)) for c, flag in changed.items()]))
    out = joined.withColumn("__prev_row", prev).withColumn("changed_columns", names)
    return out.where(
        F.col("__prev_row").isNotNull() & (F.size("changed_columns") > 0)
    ).select(
        *df.columns,
        F.col(f"__prev_row.{order_col}").alias(f"prev_{order_col}"),
        *[F.col(f"__prev_row.{c}").alias(f"prev_{c}") for c in tracked],
        "changed_columns",
    )
