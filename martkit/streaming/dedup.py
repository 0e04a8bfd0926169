"""Keep the first row of each key across the micro-batches of a stream.

Rows arrive in order of ``order_col``: every batch holds larger values than all earlier
ones. A streaming aggregate keeps each key's first row as its state and hands on the keys
that a batch touched. A touched key is new exactly when its first row comes after every row
emitted before, so one number, the largest ``order_col`` of the last batch that emitted
anything, tells new keys from known ones, and a batch costs the same however many came
before it. The new rows are published by one rename into a folder named after the batch id,
which makes a replayed batch a no-op; with the checkpoint, a stopped and restarted job
neither repeats nor loses a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.sources.tables import last_emitted, publish_batch


def start_listing_dedup(
    spark: SparkSession,
    inbox: str,
    output: str,
    checkpoint: str,
    schema,
    key: str = "tool_name",
    order_col: str = "row_id",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream Parquet listing files from ``inbox`` into ``output``, first row per key."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(inbox)

    # NULL keys form one key.
    firsts = stream.groupBy(key).agg(F.min_by(F.struct("*"), order_col).alias("row"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("row.*")
        seen = last_emitted(spark, output, order_col, batch_id)
        publish_batch(rows if seen is None else rows.where(F.col(order_col) > seen), output, batch_id)

    writer = firsts.writeStream.outputMode("update").foreachBatch(handle)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
