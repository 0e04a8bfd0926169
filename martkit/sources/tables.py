"""Parquet tables that are replaced only once the new version is complete.

A table is a folder of complete versions, ``<table>/v-<stamp>-<id>/``. A write goes to
a hidden staging folder next to them and is published by one rename, which is atomic on
HDFS and POSIX file systems. Readers open the newest version, so they see either the
previous complete table or the new complete one, never a partial write; a stopped or
failed write leaves the previous version readable and unchanged. Earlier versions are
kept; pruning them is left to the table's retention policy.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from martkit.sources import storage

VERSION_PREFIX = "v-"
STAGING_PREFIX = "_staging-"


@dataclass(frozen=True)
class Published:
    """What one publish wrote: the version folder, rows and data bytes."""

    table: str
    version_path: str
    rows: int
    bytes: int


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its own names and types; a missing path raises
    ``FileNotFoundError`` instead of giving no rows."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            raise FileNotFoundError(path) from e
        raise


def work_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared working folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that did it, and
    read only the columns they use. ``path`` names a new folder to take instead of one made up from ``name``.
    """
    spark = df.sparkSession
    path = path or storage.fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def versions(spark: SparkSession, table: str) -> list[str]:
    """Names of the complete versions of ``table``, oldest first."""
    return [n for n in storage.list_names(spark, table) if n.startswith(VERSION_PREFIX)]


def latest_version(spark: SparkSession, table: str) -> str | None:
    names = versions(spark, table)
    return f"{table.rstrip('/')}/{names[-1]}" if names else None


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of a published table.

    A plain Parquet folder (no versions) is read as it is.
    """
    path = latest_version(spark, table)
    if path is None:
        return parquet_scan(spark, table)
    return spark.read.parquet(path)


def next_version(spark: SparkSession, table: str) -> str:
    """A version name that sorts after all others of ``table``."""
    stamp = time.time_ns()
    names = versions(spark, table)
    if names:
        last = int(names[-1][len(VERSION_PREFIX):].split("-")[0])
        stamp = max(stamp, last + 1)
    return f"{VERSION_PREFIX}{stamp:020d}-{uuid.uuid4().hex[:8]}"


def publish_table(
    df: DataFrame, table: str, compression: str = "snappy", version: str | None = None
) -> Published:
    """Write ``df`` as a new complete version of ``table``.

    Parents are created as needed. Rows are counted while writing (no second pass) and
    the data bytes are read from the file system. On failure the staging folder, made by
    this call, is removed and the exception re-raised.
    """
    spark = df.sparkSession
    table = table.rstrip("/")
    storage.mkdirs(spark, table)
    staging = f"{table}/{STAGING_PREFIX}{uuid.uuid4().hex}"
    obs = Observation(f"publish_{uuid.uuid4().hex[:8]}")
    try:
        (
            df.observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("errorifexists")
            .option("compression", compression)
            .parquet(staging)
        )
    except BaseException:
        storage.delete_own(spark, staging)
        raise
    target = f"{table}/{version or next_version(spark, table)}"
    if not storage.rename(spark, staging, target):
        raise OSError(f"could not publish {staging} as {target}")
    rows = int(obs.get.get("rows", 0))
    return Published(table, target, rows, storage.data_bytes(spark, target))


def _beside(path: str, kind: str) -> str:
    """Hidden sibling folder of ``path``."""
    parent, _, name = path.rpartition("/")
    return f"{parent}/.{name}.{kind}"


def restore_folder(spark: SparkSession, path: str) -> None:
    """Put the earlier content of ``path`` back if a swap stopped half-way.

    :func:`parquet_sink` calls this first, so a rerun repairs what a crash left behind.
    """
    path = path.rstrip("/")
    parent, _, name = path.rpartition("/")
    if not storage.exists(spark, path):
        kept = [n for n in storage.list_names(spark, parent) if n.startswith(f".{name}.replaced-")]
        if kept:
            storage.rename(spark, f"{parent}/{kept[-1]}", path)


def parquet_sink(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the folder ``path`` and report rows and bytes written.

    The result is a plain Parquet folder. Rows go to a hidden folder beside it, which takes
    the target's place once it is complete; a failed write leaves the target as it was. The
    earlier content stays in a hidden folder, ``.<name>.replaced-<stamp>``, for its owner to
    remove. Between the two renames of a swap the target is missing for a moment; tables that
    are read all the time are better published with :func:`publish_table`.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    restore_folder(spark, path)
    storage.mkdirs(spark, path.rpartition("/")[0])
    staging, obs = _beside(path, f"new-{uuid.uuid4().hex}"), Observation(f"sink_{uuid.uuid4().hex[:8]}")
    try:
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.option("compression", compression).parquet(staging)
    except BaseException:
        storage.delete_own(spark, staging)
        raise
    if storage.exists(spark, path):
        replaced = _beside(path, f"replaced-{time.time_ns():020d}")
        if not storage.rename(spark, path, replaced):
            raise OSError(f"could not move {path} aside")
    if not storage.rename(spark, staging, path):
        restore_folder(spark, path)
        raise OSError(f"could not put {staging} in place of {path}")
    written = [(int(obs.get.get("rows", 0)), storage.data_bytes(spark, path))]
    return spark.createDataFrame(written, "rows_written bigint, bytes_written bigint")


BATCH_PREFIX = "batch-"


def publish_batch(df: DataFrame, table: str, batch_id: int) -> Published | None:
    """Append one stream micro-batch to ``table`` exactly once.

    The batch lands in ``<table>/batch-<id>/`` through one rename, so all its rows become
    visible together. A batch that was already published (the stream is replaying it
    after a restart) is skipped, which makes the append idempotent.
    """
    spark = df.sparkSession
    table = table.rstrip("/")
    target = f"{table}/{BATCH_PREFIX}{batch_id:012d}"
    if storage.exists(spark, target):
        return None
    storage.mkdirs(spark, table)
    staging = f"{table}/{STAGING_PREFIX}{uuid.uuid4().hex}"
    obs = Observation(f"batch_{uuid.uuid4().hex[:8]}")
    try:
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(staging)
    except BaseException:
        storage.delete_own(spark, staging)
        raise
    if not storage.rename(spark, staging, target):
        raise OSError(f"could not publish {staging} as {target}")
    return Published(table, target, int(obs.get.get("rows", 0)), storage.data_bytes(spark, target))


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All published micro-batches of a stream-appended table, as one table."""
    return spark.read.parquet(f"{table.rstrip('/')}/{BATCH_PREFIX}*")


def written_batches(spark: SparkSession, table: str) -> list[str]:
    """Names of the published micro-batches of a stream-appended table."""
    return [n for n in storage.list_names(spark, table) if n.startswith(BATCH_PREFIX)]


def last_emitted(spark: SparkSession, table: str, column: str, before: int):
    """Largest ``column`` of the last micro-batch before ``before`` that has rows, else None."""
    for name in reversed(written_batches(spark, table)):
        if int(name.removeprefix(BATCH_PREFIX)) < before:
            value = spark.read.parquet(f"{table.rstrip('/')}/{name}").agg(F.max(column)).first()[0]
            if value is not None:
                return value
    return None
