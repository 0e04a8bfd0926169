"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut into two halves and each half is quantised on its own, so a few centroids per
half give a fine grid of cells, one for each pair of centroids. A query visits the cells in order
of summed distance, taken from a heap, until they hold enough vectors, and ranks those by their
exact inner products. How many are enough is measured: a sample of queries is compared with all
vectors, and the number is set so that the visited cells hold the wanted share of true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.scratch import materialise

FIT_ROWS = 20_000
TUNING_QUERIES = 100
BLOCK_ROWS = 4_000
QUERY_ROWS = 5_000
FOUND = "query_id long, vec_id long, score double"


@dataclass
class MultiIndex:
    """Centroids of both halves, vectors per cell, and how many vectors a query looks at.

    Cell ``i * k + j`` belongs to centroid i of the first and j of the second half. ``blocks``
    numbers the cells' groups of about ``BLOCK_ROWS`` vectors; a larger cell has several.
    """

    halves: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    enough: int = 0

    def __post_init__(self):
        ends = np.cumsum(self.sizes)
        self.first_block = (ends - self.sizes) // BLOCK_ROWS
        self.last_block = np.maximum(ends - 1, 0) // BLOCK_ROWS

    def distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far each centroid's inner product lies below the best one, for both halves."""
        half = queries.shape[1] // 2
        products = (queries[:, :half] @ self.halves[0].T, queries[:, half:] @ self.halves[1].T)
        return tuple(p.max(axis=1, keepdims=True) - p for p in products)

    def visit(self, first: np.ndarray, second: np.ndarray) -> Iterator[int]:
        """Cells by summed distance, nearest first."""
        order = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        a, b = first[order[0]].tolist(), second[order[1]].tolist()
        heap = [(a[0] + b[0], 0, 0)]
        while heap:
            _, i, j = heappop(heap)
            yield int(order[0][i]) * len(b) + int(order[1][j])
            # Each pair is entered once: from its left neighbour, or from above in the first column.
            if j + 1 < len(b):
                heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heappush(heap, (a[i + 1] + b[0], i + 1, 0))

    def cells(self, query_first: np.ndarray, query_second: np.ndarray) -> list[int]:
        seen, found = 0, []
        for cell in self.visit(query_first, query_second):
            if self.sizes[cell]:
                found.append(cell)
                seen += int(self.sizes[cell])
            if seen >= self.enough:
                break
        return found


def _kmeans(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    random = np.random.default_rng(0)
    centres = points[random.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _matrix(column) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _best(queries: np.ndarray, query_ids, entries: np.ndarray, entry_ids, k: int, allowed=None) -> pd.DataFrame:
    """The ``k`` best entries of each query by exact inner product; equal scores by smaller id."""
    out = []
    for at in range(0, len(queries), 256):
        part, ids = queries[at : at + 256], query_ids[at : at + 256]
        scores = part @ entries.T
        scores[ids[:, None] == entry_ids[None, :]] = -np.inf
        if allowed is not None:
            scores[~allowed[at : at + 256]] = -np.inf
        keep = min(k, len(entries))
        bound = np.partition(scores, -keep, axis=1)[:, -keep]
        # A fast product may round equal vectors apart, so near ties go on to the exact score.
        rows, cols = np.nonzero((scores >= bound[:, None] - 1e-9 * (1 + np.abs(bound[:, None]))) & (scores > -np.inf))
        exact = (part[rows] * entries[cols]).sum(axis=1)
        order = np.lexsort((entry_ids[cols], -exact, rows))
        rows, cols, exact = rows[order], cols[order], exact[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top = rank < k
        out.append(pd.DataFrame({"query_id": ids[rows[top]], "vec_id": entry_ids[cols[top]], "score": exact[top]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows whose vector can be compared.

    Null, empty and zero vectors and those with null or non-finite components are left out.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    embedding = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & ~F.exists(embedding, bad) & F.exists(embedding, lambda x: x != 0)
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding"))


def build_index(entries: DataFrame, k: int, recall: float) -> tuple[DataFrame, MultiIndex]:
    """Fit centroids on at most ``FIT_ROWS`` vectors, put every vector in its cell, and measure
    how many vectors a query must look at for the wanted recall."""
    total = entries.count()
    share = min(1.0, FIT_ROWS / total)
    by_hash = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
    sample = _matrix(entries.where(by_hash < int(share * 1_000_000) + 1).toPandas()["embedding"])
    half = sample.shape[1] // 2
    centroids = int(np.clip(np.sqrt(total) / 8, 1, min(512, len(sample))))
    halves = tuple(_kmeans(part, centroids) for part in (sample[:, :half], sample[:, half:]))
    spark = entries.sparkSession
    shared = spark.sparkContext.broadcast(halves)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points, cell = _matrix(batch["embedding"]), 0
                for part, centres in zip((points[:, :half], points[:, half:]), shared.value):
                    cell = cell * len(centres) + np.argmin((centres**2).sum(1) - 2 * part @ centres.T, axis=1)
                yield batch.assign(cell=cell)

    placed = materialise(
        entries.mapInPandas(assign, "vec_id long, embedding array<double>, cell int"), "vector-cells"
    )
    sizes = np.zeros(centroids**2, np.int64)
    for cell, count in placed.groupBy("cell").count().collect():  # at most 512 * 512 cells
        sizes[cell] = count
    index = MultiIndex(halves, sizes)

    tuning = placed.orderBy(F.xxhash64(F.lit("tune"), "vec_id")).limit(TUNING_QUERIES).toPandas()
    queries, ids = _matrix(tuning["embedding"]), tuning["vec_id"].to_numpy()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _best(queries, ids, _matrix(batch["embedding"]), batch["vec_id"].to_numpy(), k)

    true = _top(placed.mapInPandas(compare, FOUND), k).join(placed.select("vec_id", "cell"), "vec_id")
    cells = true.select("query_id", "cell").toPandas().groupby("query_id")["cell"].apply(list)
    needed = []
    for query, first, second in zip(ids, *index.distances(queries)):
        order = np.fromiter(index.visit(first, second), np.int64, len(sizes))
        before = np.empty(len(sizes), np.int64)
        before[order] = np.cumsum(sizes[order])
        needed += before[cells.get(query, [])].tolist()
    index.enough = int(np.quantile(needed, recall)) if needed else total
    return placed, index


def _probes(shared: Broadcast, query_groups: int):
    """Send each query to the blocks that hold its cells."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            if not len(batch):
                continue
            rows = []
            distances = index.distances(_matrix(batch["embedding"]))
            for query, vector, first, second in zip(batch["vec_id"], batch["embedding"], *distances):
                cells = np.array(index.cells(first, second))
                by_block: dict[int, list[int]] = {}
                for cell, start, end in zip(cells, index.first_block[cells], index.last_block[cells]):
                    for block in range(start, end + 1):
                        by_block.setdefault(int(block), []).append(int(cell))
                rows += [(query, vector, b, query % query_groups, c) for b, c in by_block.items()]
            yield pd.DataFrame(rows, columns=["query_id", "embedding", "block", "part", "cells"])

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, other than itself.

    Both tables hold ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, equal scores by smaller ``vec_id``.
    About the share ``recall`` of the true neighbours is found. Vectors that cannot be compared
    (see ``usable_vectors``) take no part on either side. Of rows repeated with the same id and
    vector one counts. An empty table gives an empty result.

    Many equal vectors would fill one cell, and only the ``k + 1`` smallest ids among them can
    ever be returned, so only these enter the index.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors).distinct()
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    entries = materialise(
        usable.withColumn("n", F.row_number().over(equal)).where(F.col("n") <= k + 1).drop("n"), "vectors"
    )
    if entries.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    placed, index = build_index(entries, k, recall)
    asked = usable_vectors(queries).distinct()
    groups = max(1, -(-asked.count() // QUERY_ROWS))
    shared = spark.sparkContext.broadcast(index)
    probes = asked.mapInPandas(
        _probes(shared, groups), "query_id long, embedding array<double>, block long, part long, cells array<int>"
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell = batch["cell"].to_numpy()
            first, last = shared.value.first_block[cell], shared.value.last_block[cell]
            yield batch.assign(block=first + batch["vec_id"].to_numpy() % (last - first + 1))

    blocks = placed.mapInPandas(place, "vec_id long, embedding array<double>, cell int, block long").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>"))
    )

    def rank(_, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        cells, cell = np.unique(held["cell"], return_inverse=True)
        visited = np.stack([np.isin(cells, c) for c in asked["cells"]])
        return _best(
            _matrix(asked["embedding"]), asked["query_id"].to_numpy(), _matrix(held["embedding"]),
            held["vec_id"].to_numpy(), k, visited[:, cell],
        )

    found = probes.groupBy("block", "part").cogroup(blocks.groupBy("block", "part")).applyInPandas(rank, FOUND)
    return _top(found, k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
