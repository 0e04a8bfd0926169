"""Link texts whose sets of five-word shingles have a Jaccard similarity of at least 0.75.

Linked texts agree in most shingles, so they also agree in how many of their shingles fall into each
of ``GROUPS`` hash groups: the overlap of two sets is at most the sum, over groups, of the smaller
count. The counts are points in an R-tree, whose boxes bound the overlap with all texts inside
them. A search descends only into boxes that can still hold a link and verifies the shingles of the
texts it reaches.

Each task searches a tree of its own. Texts that may link are brought to the same task by MinHash
bands, which miss a link with a probability below one in a billion (see ``BANDS``). Texts with equal
sets are one point. A very large pool of similar texts is cut into chunks and every two chunks meet
in a task.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import map_texts, text_slices
from martkit.llm.components import connected_components
from martkit.llm.filters import likely_members
from martkit.llm.pools import find_pools, place_pools
from martkit.llm.scratch import materialise, settle
from martkit.llm.words import SPACED, hash_windows, hash_words, mix

SHINGLE = 5
GROUPS = 128
FANOUT = 16
#: Two texts meet if all minima of a band agree. At similarity 0.75 a band agrees with probability
#: 0.75^5 = 0.24, and all 80 bands differ with probability (1 - 0.24)^80 = 4e-10.
BANDS, ROWS = 80, 5
CHUNK_SHINGLES = 1_000_000

_random = np.random.default_rng(75)
_FACTORS = _random.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)

#: Bytes of words, capital ASCII letters like small ones.
LOWERED = SPACED.copy()
LOWERED[65:91] = LOWERED[97:123]


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin and end.

    A text of one to four words has one shingle, all its words; one without words has none.
    """
    words, bounds = hash_words(texts, LOWERED)
    counts = np.diff(bounds)
    hashes, starts = hash_windows(words, bounds, SHINGLE)
    found, owners = [hashes], [np.searchsorted(bounds, starts, side="right") - 1]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        if len(short):
            hashes, starts = hash_windows(words, bounds, size)
            found.append(hashes[np.searchsorted(starts, bounds[short])])
            owners.append(short)
    hashes, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Number of shingles, a hash of the whole set, and the bands of each text."""
    hashes, bounds = shingle_sets(batch.column("text"))
    sizes = np.diff(bounds)
    some = np.flatnonzero(sizes)
    starts = bounds[some]
    whole = np.zeros(len(sizes), np.uint64)
    bands = np.zeros((len(some), BANDS), np.uint64)
    if len(some):
        whole[some] = mix(np.add.reduceat(mix(hashes ^ _MASKS[0]), starts) + sizes[some].astype(np.uint64))
        for i, (factor, mask) in enumerate(zip(_FACTORS, _MASKS)):
            least = np.minimum.reduceat((hashes ^ mask) * factor, starts)
            bands[:, i // ROWS] = mix(bands[:, i // ROWS] + least + np.uint64(i))
    lists = pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(np.where(sizes > 0, BANDS, 0))].astype(np.int32)), pa.array(bands.ravel().view(np.int64))
    )
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(sizes), pa.array(whole.view(np.int64)), lists],
        ["doc_id", "n_shingles", "content", "bands"],
    )


class CountTree:
    """R-tree over the group counts of shingle sets, from which texts can be removed.

    Every box keeps the largest count of each group and the smallest set size of what is left in it.
    Texts are packed in the given order, so neighbours should be alike.
    """

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        self.hashes, self.bounds, self.sizes = hashes, bounds, np.diff(bounds)
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        cell = owner * GROUPS + (hashes % np.uint64(GROUPS)).astype(np.int64)
        counts = np.bincount(cell, minlength=len(self.sizes) * GROUPS).reshape(-1, GROUPS).astype(np.int32)
        self.levels = [(counts, self.sizes.copy(), np.ones(len(self.sizes), np.int64))]
        while len(self.levels[-1][0]) > FANOUT:
            counts, sizes, left = self.levels[-1]
            cuts = np.arange(0, len(counts), FANOUT)
            self.levels.append(
                (np.maximum.reduceat(counts, cuts), np.minimum.reduceat(sizes, cuts), np.add.reduceat(left, cuts))
            )

    def remove(self, texts: np.ndarray) -> None:
        for _, _, left in self.levels:
            np.subtract.at(left, texts, 1)
            texts = texts // FANOUT

    def linked(self, text: int) -> np.ndarray:
        """Texts still in the tree that link with ``text``."""
        point, size = self.levels[0][0][text], self.sizes[text]
        at = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            counts, sizes, left = self.levels[level]
            at = at[left[at] > 0]
            # 100 * overlap >= 75 * union is the same as 175 * overlap >= 75 * both sizes.
            overlap = np.minimum(counts[at], point).sum(axis=1)
            at = at[175 * overlap >= 75 * (size + sizes[at])]
            if level:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[level - 1][0])]
        own = self.hashes[self.bounds[text] : self.bounds[text + 1]]
        return np.array([t for t in at.tolist() if self._verify(own, t)], np.int64)

    def _verify(self, own: np.ndarray, text: int) -> bool:
        other = self.hashes[self.bounds[text] : self.bounds[text + 1]]
        place = np.minimum(np.searchsorted(other, own), len(other) - 1)
        return 175 * int((other[place] == own).sum()) >= 75 * (len(own) + len(other))


def link_texts(hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all texts of each component: every text is searched once, among those
    that no search has reached yet."""
    tree = CountTree(hashes, bounds)
    reached, links = np.zeros(len(bounds) - 1, bool), []
    for first in range(len(reached)):
        waiting = [] if reached[first] else [first]
        if waiting:
            reached[first] = True
            tree.remove(np.array([first]))
        while waiting:
            text = waiting.pop()
            found = tree.linked(text)
            reached[found] = True
            tree.remove(found)
            links += [(text, other) for other in found.tolist()]
            waiting += found.tolist()
    return links


def _links(table: pa.Table) -> pa.Table:
    """Links among the texts of one task."""
    table = table.sort_by([("pool", "ascending"), ("weight", "ascending")]).combine_chunks()
    sets, bounds = [], [np.zeros(1, np.int64)]
    for batch in table.to_batches():
        for part in text_slices(batch):
            hashes, ends = shingle_sets(part.column("text"))
            sets.append(hashes)
            bounds.append(ends[1:] + bounds[-1][-1])
    pairs = link_texts(np.concatenate(sets), np.concatenate(bounds)) if sets else []
    ids = table.column("doc_id").to_numpy()
    ends = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.table({"a": pa.array(ids[ends[:, 0]], pa.int64()), "b": pa.array(ids[ends[:, 1]], pa.int64())})


def similar_texts(docs: DataFrame) -> DataFrame:
    """Group texts that are connected by links.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are ignored. Words end at
    ASCII white space, and capital ASCII letters count as small ones. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to, or the document's
    own. Null and blank texts have no shingles and no links. Repeated rows are returned as often as
    they occur, and an empty table gives an empty result. Rows without an id link with nothing.
    """
    sketches = materialise(
        map_texts(
            docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), _sketch,
            "doc_id long, n_shingles long, content long, bands array<long>",
        ),
        "shingle-sketches",
    )
    contents = materialise(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("text_id")),
        "shingle-contents",
    )
    texts = sketches.join(contents, (F.col("doc_id") == F.col("text_id")) & (sketches["content"] == contents["content"]))
    texts = texts.select("doc_id", "n_shingles", "bands")
    keys = texts.select(F.col("doc_id").alias("item"), F.explode("bands").alias("key"))
    weights = texts.select(F.col("doc_id").alias("item"), F.col("n_shingles").alias("weight"))
    pools = settle(lambda: find_pools(keys).join(weights, "item"), "shingle-pools").withColumnRenamed("item", "doc_id")
    placed = place_pools(pools.withColumnRenamed("doc_id", "item"), CHUNK_SHINGLES).withColumnRenamed("item", "doc_id")
    held = likely_members(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), pools).join(placed, "doc_id")
    links = held.groupBy("task").applyInArrow(_links, "a long, b long")
    components = settle(lambda: connected_components(links), "shingle-components")
    return (
        sketches.drop("bands")
        .join(contents, "content", "left")
        .join(components, F.col("text_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "text_id", "doc_id").alias("component_id"))
    )
