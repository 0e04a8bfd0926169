"""What each text filter adds to the others, for every order in which they could run.

A document is only described by the filters it fails. Its removal step in an order is the smallest
place that any of these filters has there: the min-plus product of the failures with the places of
the filters. Documents are counted by what they fail first, so the work on orders is the same for a
thousand documents and for a billion.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.mixing import WORD
from martkit.llm.scratch import materialise

#: Six filters have 720 orders and 64 combinations of failures.
MOST_FILTERS = 6
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters() -> dict[str, Column]:
    """Failure conditions on ``text`` by name: A too short, B repetitive, C many capitals, D odd symbols."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every order, the filter at each step; each filter's step; and the step that removes a document.

    The last array has a column for each combination of failures, as the bits of its number. Steps count
    from 0, and ``filters`` means that the document stays.
    """
    orders = np.array(list(permutations(range(filters))))
    places = np.argsort(orders, axis=1)
    fails = np.arange(2**filters)[:, None] >> np.arange(filters) & 1 == 1
    return orders, places, np.where(fails, places[:, None, :], filters).min(axis=2)


def _audit(names: str, found: pd.DataFrame) -> pd.DataFrame:
    """Counts of one part for every order and step; ``found`` has a row for each combination of failures."""
    orders, places, steps = removal_steps(len(names))
    counts = np.zeros((2 ** len(names), 3), np.int64)
    counts[found["failed"]] = found[["docs", "good", "toxic"]]
    removed = np.zeros((len(orders), len(names) + 1, 3), np.int64)
    np.add.at(removed, (np.arange(len(orders))[:, None], steps), counts)
    removed = removed[:, :-1]
    fails = np.arange(len(counts))[:, None] >> np.arange(len(names)) & 1
    by_filter = np.take_along_axis(removed[:, :, 0], places, axis=1).sum(axis=0)
    figures = (
        counts[:, 0].sum() - removed[:, :, 0].cumsum(axis=1),
        removed[:, :, 0],
        # A failing document that its filter does not remove was gone before.
        (counts[:, 0] @ fails)[orders] - removed[:, :, 0],
        counts[1 << np.arange(len(names)), 0][orders],
        removed[:, :, 1],
        removed[:, :, 2],
        by_filter[orders],
    )
    return pd.DataFrame({
        "part": found["part"].iloc[0],
        "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], len(names)),
        "step": np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders)),
        **{name: values.ravel() for name, values in zip(COUNTS, figures)},
    })


def compare_orders(checked: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Apply filters in every order to the rows of each ``part``.

    ``checked`` has the columns ``part``, ``good`` and ``toxic`` (both true, false or null), and those that
    ``filters`` uses: failure conditions by one-letter name, six at most. A condition that is null counts
    as passed. Returns a row for each part, ``filter_order`` and ``step`` (from 1) with numbers of rows:
    ``kept`` after the step, ``removed`` in it, ``redundant`` (failing its filter, but gone before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed in it), and
    ``shapley``, what its filter removes in all orders together. A part without rows does not appear.
    """
    names = "".join(filters)
    if len(names) != len(filters) or not 0 < len(names) <= MOST_FILTERS:
        raise ValueError(f"one to {MOST_FILTERS} filters with names of one letter are needed")
    failed = sum((F.coalesce(c, F.lit(False)).cast("int") * 2**i for i, c in enumerate(filters.values())), F.lit(0))
    counted = checked.groupBy("part", failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)

    return counted.groupBy("part").applyInPandas(lambda found: _audit(names, found), schema)


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare all orders of the four :func:`text_filters` and E, a copy of a text with a smaller id.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, which is the part; a null source counts as an
    empty one, a null text as an empty text. ``labels`` holds ``doc_id``, ``quality`` and ``toxic``, 1 or 0.
    Copies are looked for in the whole table. Rows with equal text and id are no copies of each other,
    nor is a row without an id of any. Returns what :func:`compare_orders` does; an empty table gives
    an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialise(
        docs.select(
            "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("content"),
            *[failed.alias(f"fails_{name}") for name, failed in text_filters().items()],
        ),
        "filter-failures",
    )
    # Spark combines equal texts before they move, and only texts with several ids are joined back.
    copied = rows.groupBy("content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copied = materialise(copied.where("last > first").select("content", "first"), "copied-texts")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    checked = rows.join(copied, "content", "left").join(marks, "doc_id", "left")
    filters = {name: F.col(f"fails_{name}") for name in text_filters()}
    return compare_orders(checked, filters | {"E": F.col("doc_id") > F.col("first")})
