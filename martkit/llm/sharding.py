"""Deal records to weighted shards by rendezvous hashing of their keys.

Every shard draws a number for every key, from a hash of both, and the shard with the smallest draw
for its weight holds the record. A shard's draws depend on no other shard: a new one takes only the
records for which its own draw is the smallest, about its share of all, and no record moves between
the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.scratch import materialise

#: Records of a shard that are numbered in one task, and equal ones that a task writes out.
RUN = 100_000


def shard_of(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a record; each gets its weight's share of all keys.

    Depends on the key, the weights and the seed alone. A shard's number is its place in
    ``weights``: append new ones, and give a closed one weight 0 to spread its records over the others.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("shards need weights of 0 or more, and one above 0")

    def draw(weight: Column, shard: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), shard, key), 11) + 0.5) / F.lit(2.0**53)
        late = F.when(weight > 0, -F.log(chance) / weight).otherwise(float("inf"))
        return F.struct(late.alias("late"), shard.alias("shard"))

    return F.array_min(F.transform(F.lit([float(w) for w in weights]), draw))["shard"]


def record_key(docs: DataFrame) -> Column:
    """Hash of ``doc_id``, or of the text where there is no id, so that such rows spread over all shards."""
    return F.when(docs["doc_id"].isNotNull(), F.xxhash64(docs["doc_id"])).otherwise(F.xxhash64(docs["text"]))


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], seed: int = 0, files: int = 1) -> None:
    """Write all columns of ``docs`` to a new folder ``path``, one subfolder ``shard=N`` for each shard.

    Each shard is written by ``files`` tasks, as about as many files. A column ``shard`` is replaced.
    """
    key = record_key(docs)
    part = F.pmod(F.xxhash64(F.lit("file"), key, docs["text"]), F.lit(files))
    placed = docs.withColumns({"__file": part, "shard": shard_of(key, weights, seed)})
    placed.repartition(len(weights) * files, "shard", "__file").drop("__file").write.partitionBy("shard").parquet(path)


def _slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each ``shard`` from 0 in order of ``key``, as ``slot``.

    Equal rows are counted before they move and written out again at the end, so none of the steps
    gathers them. Each shard is cut into ranges of ``key``; running totals over the ranges tell where
    each one starts.
    """
    counted = materialise(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")), "shard-rows")
    shards = F.count_distinct("shard")
    ranges = counted.agg(F.ceil(F.count(F.lit(1)) / F.greatest(shards, F.lit(1)) / RUN).alias("n")).first()["n"]
    ranged = counted.withColumn("range", F.floor(F.shiftrightunsigned("key", 1) / F.lit(2.0**63) * (ranges or 1)))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("shard", "range").agg(F.sum("copies").alias("held"))
    starts = starts.select("shard", "range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "range").orderBy("key", *[c for c in rows.columns if c not in ("shard", "key")])
    until = F.sum("copies").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    placed = ranged.withColumn("before", until - F.col("copies")).join(starts, ["shard", "range"])
    placed = materialise(placed.select(*rows.columns, "copies", (F.col("start") + F.col("before")).alias("slot")), "shard-slots")
    single = placed.where("copies = 1").drop("copies")
    last = F.col("slot") + F.col("copies") - 1
    runs = placed.where("copies > 1").select(
        *rows.columns, last.alias("last"), F.explode(F.sequence(F.col("slot"), last, F.lit(RUN))).alias("from")
    )
    several = runs.repartition("from").select(
        *rows.columns, F.explode(F.sequence(F.col("from"), F.least("last", F.col("from") + RUN - 1))).alias("slot")
    )
    return single.unionByName(several)


def shard_plan(docs: DataFrame, weights: Sequence[float], seed: int = 0, added: float = 1.0) -> DataFrame:
    """Where each document goes: ``shard``, and its place ``slot`` there, from 0 without gaps.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Also returns ``doc_id``, ``size``
    (bytes of the text, and eight for the id), ``text_crc32``, and ``grown_shard``, the document's
    shard if one of weight ``added`` were appended. A null text counts as empty. Rows without an id are
    placed by their text. Repeated rows share a shard and get slots of their own. Reruns agree, also on
    another cluster. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        record_key(docs).alias("key"),
    )
    placed = rows.withColumns({
        "shard": shard_of(F.col("key"), weights, seed), "grown_shard": shard_of(F.col("key"), [*weights, added], seed),
    })
    return _slots(placed).select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
