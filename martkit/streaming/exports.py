"""Load CSV export files into one typed raw listing table as they arrive in a folder.

The file source hands each micro-batch a set of new files, tracked in the checkpoint,
so every file is taken once, also across restarts. Each batch is parsed exactly like a
batch read (header binding by name, line numbers, missing-value tokens) and appended
as one folder through a single rename, so a file's rows become visible together and a
replayed batch is not written twice.

Nothing stops the stream. Beside the listing table ``T`` it keeps three others:

* ``T-files``, a ledger of one row per file: ``loaded`` or ``set_aside``, and its rows in ``T``;
* ``T-set-aside``, all lines of files that lack a listing column, as they stand in the file;
* ``T-rejects``, the lines of loaded files that do not fit their header, with the reason.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.sources.csv_exports import ExportScan, read_fields, relative_name, store_scan
from martkit.sources.storage import qualified
from martkit.sources.tables import publish_batch, work_table

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def many_files_a_task(spark: SparkSession) -> Iterator[None]:
    """Look up arriving files in a few tasks for each core, while streams of the session run inside.

    By default Spark starts a task for each file of a batch, which takes longer than the look-up.
    """
    before = spark.conf.get(LISTING_TASKS, None)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(LISTING_TASKS)
        else:
            spark.conf.set(LISTING_TASKS, before)


def export_lines_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None, pattern: str = "*.csv"
) -> DataFrame:
    """Lines of files arriving under ``inbox`` (recursively), with file and split start.

    ``files_per_batch`` caps the files of one micro-batch; by default a batch takes all
    files that have arrived.
    """
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.load(inbox)
        .select(
            F.col("_metadata.file_path").alias("__path"),
            F.col("_metadata.file_block_start").alias("__block"),
            F.col("value").alias("line"),
        )
    )


def _untouched_lines(scan: ExportScan, files: DataFrame) -> DataFrame:
    """All lines of ``files``, headers included, numbered from 0."""
    number = (F.col("__offset") + F.col("__seq") - F.col("__first")).cast("bigint").alias("line_no")
    lines = scan.records.join(scan.splits, ["__path", "__block"])
    lines = lines.select(relative_name(F.col("__path"), scan.root).alias("file_name"), number, "line")
    return lines.join(files, "file_name", "left_semi")


def start_export_load(
    spark: SparkSession,
    inbox: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the load of ``inbox`` into ``table`` and the tables beside it; returns the running query.

    Each table takes a batch in one step and at most once, the ledger last: a file is in the ledger only
    when its rows or lines are in place. An arriving file without a single line leaves no trace.
    """
    root, table = qualified(spark, inbox), table.rstrip("/")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        scan = store_scan(batch.withColumn("__seq", F.monotonically_increasing_id()), root)
        files = work_table(scan.files().select("file_name", "missing_columns"), "arrived-files")
        aside = files.where(F.size("missing_columns") > 0)
        rows = read_fields(scan).join(aside, "file_name", "left_anti")
        rows = work_table(rows, "arrived-exports")
        good = rows.where("reason IS NULL").drop("line", "reason")
        publish_batch(good, table, batch_id)
        publish_batch(rows.where("reason IS NOT NULL").select("file_name", "line_no", "reason", "line"), f"{table}-rejects", batch_id)
        publish_batch(_untouched_lines(scan, aside), f"{table}-set-aside", batch_id)
        counts = good.groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"))
        status = F.when(F.size("missing_columns") > 0, "set_aside").otherwise("loaded")
        ledger = files.join(counts, "file_name", "left").select(
            "file_name", status.alias("status"), "missing_columns", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
        )
        publish_batch(ledger, f"{table}-files", batch_id)

    writer = (
        export_lines_stream(spark, inbox, files_per_batch)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
