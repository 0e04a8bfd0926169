"""Statistics of the tree that conversations form by their shared first turns.

Conversations are sorted by the ids of their turns and dealt to shards in that order, so all that pass
through a node are neighbours. A block of them is a matrix with one row each, padded at the end. A node
of depth d starts where any of the columns up to d differs from the row above, so one accumulated OR
marks all nodes, and sums over the rows between two marks give their figures at every depth at once.

A node may go on in the next block. Each block therefore names the nodes on the paths of its first and
last row; their parts are added up, less what both blocks counted at the cut between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.scratch import materialise
from martkit.llm.words import mix

#: Cells of one matrix. A longer conversation has a block of its own.
CELLS = 2_000_000
PAD = np.iinfo(np.int64).min
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PATH = "array<struct<node:long,reach:long>>"
BLOCK = {
    "depth": "int", "conv_id": "long", "parent_conv_id": "long", **dict.fromkeys(SUMS, "long"), "ends": "string",
    "first_end": "long", "node": "long", "parent": "long", "path": PATH, "last_path": PATH, "ids": "array<long>",
}


def _path(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A hash of every prefix of one conversation, and the same with the bytes of its texts so far."""
    powers = np.cumprod(np.full(len(ids), 0x9E3779B97F4A7C1B, np.uint64))
    keys = mix(np.cumsum(mix(ids.view(np.uint64)) * powers) + np.arange(len(ids), dtype=np.uint64)).view(np.int64)
    steps = pa.StructArray.from_arrays([pa.array(keys), pa.array(np.cumsum(sizes))], ["node", "reach"])
    return keys, pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), steps)


def _tree(convs: np.ndarray, lengths: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """All nodes of a block of conversations, and a last row for the cut before the next one."""
    rows, depth = len(convs), int(lengths.max())
    filled = np.arange(depth) < lengths[:, None]
    turns, texts = np.full((rows, depth), PAD), np.zeros((rows, depth), np.int64)
    turns[filled], texts[filled] = ids, sizes
    order = np.lexsort((convs, *turns.T[::-1]))
    convs, lengths, filled, turns, texts = convs[order], lengths[order], filled[order], turns[order], texts[order]

    changed = np.ones((rows, depth), bool)
    changed[1:] = np.logical_or.accumulate(turns[1:] != turns[:-1], axis=1)
    starts = changed & filled
    # Column after column, every run of rows below a mark is one node, or padding.
    runs = np.flatnonzero(changed.T.ravel())
    total = lambda cells: np.add.reduceat(np.broadcast_to(cells, (rows, depth)).T.ravel(), runs, dtype=np.int64)
    deeper = lambda cells: cells[:, ::-1].cumsum(axis=1)[:, ::-1]
    level, first = np.divmod(runs, rows)
    members = np.diff(np.r_[runs, rows * depth])
    children = total(np.c_[starts[:, 1:], np.zeros((rows, 1), bool)])
    smallest = np.minimum.reduceat(np.broadcast_to(convs, (depth, rows)).ravel(), runs)
    ending = total(lengths[:, None] == np.arange(1, depth + 1))
    real = filled[first, level]
    leaf = np.zeros((rows, 1), np.int64)
    leaf[first[real & (children == 0)]] = 1
    saved = total(deeper(texts)) - total(deeper(texts * starts))

    above = np.searchsorted(runs, np.maximum(level - 1, 0) * rows + first, side="right") - 1
    head, head_path = _path(turns[0, : lengths[0]], texts[0, : lengths[0]])
    tail, tail_path = _path(turns[-1, : lengths[-1]], texts[-1, : lengths[-1]])
    at_edge = real & ((first == 0) | (first + members == rows))
    node = np.zeros(len(runs), np.int64)
    node[at_edge] = [head[d] if r == 0 else tail[d] for r, d in zip(first[at_edge], level[at_edge])]
    # Conversations that end at a node come before those that go on.
    ends = [",".join(map(str, convs[r : r + n].tolist())) if n else "" for r, n in zip(first[real], ending[real])]

    pick = lambda values, valid=None: pa.array(values[real], mask=None if valid is None else ~valid[real])
    columns = [
        pick(level.astype(np.int32)), pick(smallest), pick(smallest[above], (level > 0) & ~at_edge[above]), pick(members),
        pick(children), pick(total(leaf)), pick(saved), pa.array(ends, pa.string()), pick(convs[first], ending > 0),
        pick(node, at_edge), pick(node[above], (level > 0) & at_edge[above]),
    ]
    sequence = pa.ListArray.from_arrays(pa.array([0, lengths[0]], pa.int32()), pa.array(turns[0, : lengths[0]]))
    cut = [pa.nulls(1, c.type) for c in columns] + [head_path, tail_path, sequence]
    cut[1] = pa.array(convs[:1])
    nodes = columns + [pa.nulls(len(ends), c.type) for c in cut[len(columns) :]]
    return pa.RecordBatch.from_arrays([pa.concat_arrays(pair) for pair in zip(nodes, cut)], list(BLOCK))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        waiting = [batch] if batch.num_rows else []
        while waiting:
            part = waiting.pop()
            lengths = np.diff(part.column("ids").offsets.to_numpy())
            if part.num_rows > 1 and part.num_rows * int(lengths.max()) > CELLS:
                half = part.num_rows // 2
                waiting += [part.slice(half), part.slice(0, half)]
                continue
            values = [part.column(c).flatten().to_numpy().astype(np.int64) for c in ("ids", "sizes")]
            yield _tree(part.column("conv_id").to_numpy(), lengths, *values)


def _counted_twice(cuts: DataFrame) -> DataFrame:
    """What the nodes on both sides of each cut between two blocks counted twice, as negative sums."""
    before = F.lag("last_path").over(Window.orderBy("ids", "conv_id"))
    both = cuts.select("path", before.alias("before")).where("before IS NOT NULL")
    shared = F.size(F.array_intersect("path.node", "before.node"))
    both = both.select("path", shared.alias("shared"), (F.size("before") == shared).alias("ended"))
    ends = F.get("path.reach", F.col("shared") - 1)
    nodes = both.select("shared", "ended", ends.alias("reach"), "path", F.posexplode(F.slice("path", 1, F.col("shared"))))
    earlier = F.when(F.col("pos") > 0, F.get("path.reach", F.col("pos") - 1)).otherwise(0)
    return nodes.select(
        F.col("col.node").alias("node"), F.lit(None).cast("int").alias("depth"), F.lit(None).cast("long").alias("conv_id"),
        F.lit(None).cast("long").alias("parent"), F.lit(0).cast("long").alias("n_convs"),
        (-(F.col("pos") < F.col("shared") - 1).cast("long")).alias("n_children"), (-F.col("ended").cast("long")).alias("n_leaves"),
        (F.col("reach") - earlier).alias("saved_tokens"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which arrive in order; only the running hash is kept."""
    current, running = None, None
    made = lambda: pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([running.hexdigest()])], ["ended", "digest"])
    for batch in batches:
        for node, piece in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if node != current:
                if running:
                    yield made()
                current, running = node, hashlib.sha256()
            else:
                running.update(b",")
            running.update(piece.encode())
    if running:
        yield made()


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (a node), the empty one included.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; ids in ``conversations`` without turns count
    as well. Turns are ordered by ``turn``, null first, ties by a hash of their content; null roles and texts
    count as empty. Rows without ``conv_id`` are left out. Returns

    * ``depth``, ``conv_id`` (smallest of the conversations that start like this) and ``parent_conv_id``,
    * ``n_convs``, ``n_children`` and ``n_leaves`` (nodes below or at this one without children),
    * ``saved_tokens``: bytes of text that need not be stored again, here and below,
    * ``ends_sha256``: digest of the ids of conversations that end here, ascending, joined by commas.

    Turns are compared by 64-bit hashes. The hashes and sizes of one conversation's turns must fit a task;
    a sequence that very many conversations share need not. An empty table has no node.
    """
    turns = turns.where("conv_id IS NOT NULL")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # Zero stands for the root, the smallest number for the padding.
    known = F.greatest(F.xxhash64(role, text), F.lit(PAD + 1))
    turn = F.struct("turn", known.alias("id"), F.octet_length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("item"))
    if conversations is not None:
        others = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(others.distinct(), allowMissingColumns=True)
    items = F.sort_array(F.collect_list("item"))
    whole = rows.groupBy("conv_id").agg(items.alias("items")).select(
        "conv_id", F.concat(F.array(F.lit(0).cast("long")), F.col("items.id")).alias("ids"),
        F.concat(F.array(F.lit(0)), F.col("items.size")).alias("sizes"),
    )
    whole = materialise(whole, "conversation-turns")
    ordered = whole.repartitionByRange("ids", "conv_id").sortWithinPartitions("ids", "conv_id")
    found = materialise(ordered.mapInArrow(_blocks, ", ".join(f"{c} {kind}" for c, kind in BLOCK.items())), "conversation-nodes")

    edges = found.where("node IS NOT NULL")
    parts = edges.select("node", "depth", "conv_id", "parent", *SUMS)
    parts = parts.unionByName(_counted_twice(found.where("path IS NOT NULL").select("path", "last_path", "ids", "conv_id")))
    merged = parts.groupBy("node").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), *[F.sum(c).alias(c) for c in SUMS]
    )
    pieces = edges.where("first_end IS NOT NULL").select("node", "first_end", "ends").repartition("node")
    digests = pieces.sortWithinPartitions("node", "first_end").mapInArrow(_digests, "ended long, digest string")
    empty = F.sha2(F.lit("").cast("binary"), 256)
    merged = merged.join(digests, F.col("node") == F.col("ended"), "left").withColumn("ends_sha256", F.coalesce("digest", empty))
    merged = materialise(merged.drop("ended", "digest"), "conversation-edges")

    inner = found.where("depth IS NOT NULL AND node IS NULL").withColumn("ends_sha256", F.sha2(F.col("ends").cast("binary"), 256))
    columns = ["depth", "conv_id", "parent_conv_id", *SUMS, "ends_sha256", "parent"]
    nodes = inner.select(columns).unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    parents = merged.select(F.col("node").alias("above"), F.col("conv_id").alias("smallest"))
    nodes = nodes.join(parents, F.col("parent") == F.col("above"), "left")
    return nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "smallest")).select(columns[:-1])
