"""Dated periods from single statements of a key's values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: A key with more rows than this is spread over the cluster by day.
CROWDED = 100_000


def _with_days(df: DataFrame, key: str, at: str) -> DataFrame:
    """Add ``__day``: the day of each row whose key is crowded, else null."""
    crowded = df.groupBy(F.col(key).alias("__crowded")).count().where(F.col("count") > CROWDED).select("__crowded")
    # At most one row in so many is the name of a crowded key.
    marked = df.join(F.broadcast(crowded), F.col(key) == F.col("__crowded"), "left")
    return marked.withColumn("__day", F.when(F.col("__crowded").isNotNull(), F.to_date(at))).drop("__crowded")


def _with_neighbour(dated: DataFrame, key: str, at: str, value: Column, name: str, later: bool) -> DataFrame:
    """Add ``value`` of the key's row before each row, or after it if ``later``; null where there is none.

    Rows of a crowded key are compared within a day first, and one row per day carries values on to other days.
    """
    order = (lambda c: F.col(c).desc()) if later else F.col
    edge = F.min_by if later else F.max_by
    edges = dated.where("__day IS NOT NULL").groupBy(key, "__day").agg(edge(value, F.col(at)).alias("__edge"))
    carried = edges.select(key, "__day", F.lag("__edge").over(Window.partitionBy(key).orderBy(order("__day"))).alias("__carried"))
    near = F.lag(value).over(Window.partitionBy(key, "__day").orderBy(order(at)))
    joined = dated.withColumn("__near", near).join(carried, [key, "__day"], "left")
    return joined.withColumn(name, F.coalesce("__near", "__carried")).drop("__near", "__carried")


def value_periods(df: DataFrame, key: str, at: str, tracked: Sequence[str]) -> DataFrame:
    """Periods in which a key's ``tracked`` values stayed the same, nulls included.

    ``df`` has one row per ``key`` and time ``at``, both present; its values hold from then on. It is read more than
    once, so it should be a written table. Returns ``key``, ``valid_from``, ``valid_to`` (null for the period that is
    still open) and the values.
    """
    stated = _with_days(df, key, at).select(key, at, "__day", F.struct(*tracked).alias("__values"))
    before = _with_neighbour(stated, key, at, F.col("__values"), "__before", later=False)
    same = F.col("__before").isNotNull()
    for column in tracked:
        same &= F.col("__values")[column].eqNullSafe(F.col("__before")[column])
    starts = before.where(~same).drop("__before")
    ended = _with_neighbour(starts, key, at, F.col(at), "valid_to", later=True)
    return ended.select(key, F.col(at).alias("valid_from"), "valid_to", *[F.col("__values")[c].alias(c) for c in tracked])
