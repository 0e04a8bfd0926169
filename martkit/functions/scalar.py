"""Scalar column expressions used by cleaning, features and marts.

All of them are built-in Spark expressions, so they compile into whole-stage code
and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Treat a floating NaN as missing: NaN becomes NULL, other values pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` places the way NumPy does: scale, round half to even, scale back.

    ``rint(x * 10**d) / 10**d`` works on the double value, so a decimal that only looks
    like a tie rounds by its binary value. Negative zero is returned as 0.
    """
    scale = float(10**digits)
    r = F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
    return F.when(r == 0.0, F.lit(0.0)).otherwise(r)


def clipped_spread(hi: str | Column, lo: str | Column) -> Column:
    """``hi - lo`` floored at 0; NULL when either side is NULL."""
    d = _col(hi) - _col(lo)
    return F.when(d < 0, F.lit(0.0)).otherwise(d)


def safe_ratio(num: str | Column, den: str | Column, digits: int) -> Column:
    """``num / den`` rounded half to even; 0 unless ``den`` is positive."""
    den_c = _col(den)
    ratio = _col(num).cast("double") / den_c.cast("double")
    return F.when(den_c > 0, round_half_even(ratio, digits)).otherwise(F.lit(0.0))


def freemium_flag(flag: str | Column, price: str | Column) -> Column:
    """True for a free tier combined with a positive starting price; false otherwise."""
    return F.coalesce(_col(flag) & (_col(price) > 0), F.lit(False))


def log_scale(c: str | Column) -> Column:
    """Natural log of ``1 + x``; NULL for NULL and for ``x <= -1``."""
    x = _col(c)
    return F.when(x > -1, F.log1p(x))


def fixed_bins(
    c: str | Column,
    bands: Sequence[tuple[str, float | None]],
) -> Column:
    """Label of the first band whose inclusive upper edge ``c`` does not exceed.

    ``bands`` is ordered; an edge of ``None`` is open. A missing value takes the first
    band, so a missing price counts as free.
    """
    x = _col(c)
    if not bands:
        raise ValueError("fixed_bins needs at least one band")
    expr = F.when(x.isNull(), F.lit(bands[0][0]))
    open_label = None
    for label, upper in bands:
        if upper is None:
            open_label = label
            break
        expr = expr.when(x <= F.lit(float(upper)), F.lit(label))
    return expr.otherwise(F.lit(open_label))


def map_values(c: str | Column, mapping: Mapping) -> Column:
    """Dictionary recode; a value absent from ``mapping`` (or NULL) gives NULL."""
    x = _col(c)
    expr = None
    for key, value in mapping.items():
        cond = x == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(None)
    return expr


def tier_from_edges(
    c: str | Column,
    edges: Column,
    labels: Sequence[str],
    fallback: str,
) -> Column:
    """Right-closed bins between quantile edges ``e0 <= e1 <= ... <= ek``.

    A value at most ``e1`` takes ``labels[0]``, at most ``e2`` the next label, and so on;
    a NULL value has a NULL tier. When any two edges coincide (or there are none, as for
    an all-NULL column) the bins no longer fit the labels and every row, NULL included,
    takes ``fallback``.
    """
    x = _col(c)
    k = len(labels)
    collapsed = edges.isNull() | (F.size(F.array_distinct(edges)) < F.lit(k + 1))
    expr = F.when(collapsed, F.lit(fallback)).when(x.isNull(), F.lit(None))
    for i, label in enumerate(labels[:-1], start=1):
        expr = expr.when(x <= F.element_at(edges, i + 1), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
