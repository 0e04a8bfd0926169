"""Labelled rows to learn from, and logistic regression on collected rows or on a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_labels(labels: DataFrame, most: int) -> DataFrame:
    """Rows of ``labels`` (``doc_id``, ``label`` 0 or 1) to learn from, about ``most`` at most.

    Rows without an id or a label are left out. Up to ``most`` rows all are used; of a larger
    table, an even share by a hash of the id, so reruns use the same rows. The bound keeps
    the table small enough to broadcast.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).select("doc_id", "label")
    total = known.count()
    if total <= most:
        return known
    share = int(most / total * 1_000_000)
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)


def fit_logistic(features: np.ndarray, targets: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights that minimise the logistic loss plus a ridge penalty, by Newton's method.

    Add a column of ones to ``features`` for an intercept; it is penalised like the others.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (chance - targets) + penalty * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _sums(differences: Callable[[pa.RecordBatch], Iterator[np.ndarray]], weights: np.ndarray):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number of comparisons of a task, and their summed first and second derivatives."""
        count, slope, curve = 0, np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
        for batch in batches:
            for rows in differences(batch):
                chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
                count += len(rows)
                slope += rows.T @ (chance - 1)
                curve += (rows * (chance * (1 - chance))[:, None]).T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([[float(count), *slope, *curve.ravel()]])], ["sums"])

    return add_up


def fit_preferences(
    table: DataFrame, differences: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int, penalty: float, steps: int = 50
) -> np.ndarray:
    """Weights under which the preferred side of each comparison is the likelier one.

    ``differences`` turns a batch of ``table`` into arrays of ``size`` columns, a row for each comparison: the measures
    of the preferred side less those of the other. Minimises the mean logistic loss plus a ridge penalty by
    Newton's method. Each step reads the whole table; a task returns only its sums. Weights are rounded, so the order
    in which sums are added doesn't show.
    """
    weights = np.zeros(size)
    for _ in range(steps):
        parts = table.mapInArrow(_sums(differences, weights), "sums array<double>").collect()
        total = np.sum([part.sums for part in parts], axis=0)
        slope = total[1 : size + 1] / total[0] + penalty * weights
        curve = total[size + 1 :].reshape(size, size) / total[0] + penalty * np.eye(size)
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return np.round(weights, 6)
