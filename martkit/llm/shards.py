"""Documents packed into compressed shards of about one megabyte of text.

Steps that look at all texts several times, and exchange facts about them in between, move and
keep shards instead of single rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import BATCH_BYTES, text_slices
from martkit.llm.scratch import ensure_root
from martkit.sources.storage import fresh_dir


def _shard(parts: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(parts)
    table = table.take(pc.sort_indices(table, [("doc_id", "ascending")], null_placement="at_start"))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()]), pa.array([size])], ["rows", "bytes"])


def pack_shards(docs: DataFrame, name: str) -> DataFrame:
    """Write ``docs`` as shards: ``shard`` (its number), ``rows`` and ``bytes`` of text.

    The rows of a shard are in order of ``doc_id``, null first. The table is bucketed by shard, so
    joins with facts about shards move the facts only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in text_slices(batch):
                more = pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
                if held and size + more > BATCH_BYTES:
                    yield _shard(held, size)
                    held, size = [], 0
                held.append(part)
                size += more
        if held:
            yield _shard(held, size)

    packed = docs.mapInArrow(run, "rows binary, bytes long")
    packed = packed.withColumn("shard", F.monotonically_increasing_id())
    spark = docs.sparkSession
    ensure_root(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{uuid.uuid4().hex}".replace("-", "_")
    (
        packed.repartition(buckets, "shard")
        .write.bucketBy(buckets, "shard").option("path", fresh_dir(spark, name)).saveAsTable(table)
    )
    shards = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the catalog's entry; the files stay
    return shards


def map_shards(
    shards: DataFrame, function: Callable[[pa.RecordBatch, pa.Table], Iterator[pa.RecordBatch]], schema
) -> DataFrame:
    """Apply ``function`` to each shard: its row and its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                docs = pa.ipc.open_stream(row.column("rows")[0].as_buffer()).read_all().combine_chunks()
                yield from function(row, docs)

    return shards.mapInArrow(run, schema)
