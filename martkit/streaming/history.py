"""Keep a dated history of every product while listings arrive, late ones included.

Beside the history table ``T`` lies ``T-listings``: what each batch stated, one row per listing.
A batch adds its statements there, then writes all periods of the products it names anew, from all that was ever
stated about them. So a late listing corrects periods already stored, and products that a batch doesn't name
cost nothing but the search for the others. :func:`read_history` takes each product's periods from the
last batch that wrote them. Both tables take a batch in one step and at most once, so a restart neither repeats
nor loses a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.operators.cleaning import normalize_missing
from martkit.operators.history import value_periods
from martkit.sources.tables import BATCH_PREFIX, publish_batch, read_batches, work_table


def _last_stated(statements: DataFrame, key: str, at: str) -> DataFrame:
    """Of several statements for the same time, the one delivered last."""
    return statements.groupBy(key, at).agg(F.max("stated").alias("stated"))


def start_history(
    spark: SparkSession,
    inbox: str,
    table: str,
    checkpoint: str,
    schema,
    tracked: Sequence[str],
    key: str = "tool_name",
    at: str = "captured_at",
    order_col: str = "row_id",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream Parquet listing files from ``inbox`` into the history ``table``; returns the running query.

    A listing states the ``tracked`` values from ``at`` on. Of listings with the same ``key`` and time, the one with
    the largest ``order_col`` counts. Rows without a key or time are left out, and NaN is a null.
    """
    table = table.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        named = normalize_missing(batch).where(F.col(key).isNotNull() & F.col(at).isNotNull())
        stated = named.select(key, at, F.struct(order_col, *tracked).alias("stated"))
        publish_batch(stated, f"{table}-listings", batch_id)
        touched = spark.read.parquet(f"{table}-listings/{BATCH_PREFIX}{batch_id:012d}").select(key).distinct()
        every = read_batches(spark, f"{table}-listings").join(touched, key, "left_semi")
        rows = _last_stated(every, key, at).select(key, at, *[F.col("stated")[c].alias(c) for c in tracked])
        rows = work_table(rows, "stated-values")
        publish_batch(value_periods(rows, key, at, tracked).withColumn("batch_id", F.lit(batch_id).cast("bigint")), table, batch_id)

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(inbox).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_history(spark: SparkSession, table: str, key: str = "tool_name") -> DataFrame:
    """All periods as they stand after the last batch."""
    periods = read_batches(spark, table)
    newest = periods.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return periods.join(newest, [key, "batch_id"]).drop("batch_id")
