"""File-system helpers on Hadoop's FileSystem API, so paths work on any cluster store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def filesystem(spark: SparkSession, path: str):
    """The Hadoop FileSystem of ``path`` and the path as a Hadoop ``Path``."""
    jvm = _jvm(spark)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme included), as Spark reports file paths."""
    fs, p = filesystem(spark, path)
    return str(fs.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a directory; empty when it does not exist."""
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = filesystem(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to a new name ``dst``; atomic on HDFS and local file systems."""
    fs, s = filesystem(spark, src)
    _, d = filesystem(spark, dst)
    return bool(fs.rename(s, d))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created itself (a failed staging write)."""
    fs, p = filesystem(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def data_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files under ``path`` (hidden and marker files excluded)."""
    fs, p = filesystem(spark, path)
    total = 0
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = str(st.getPath().getName())
        if not name.startswith(("_", ".")):
            total += int(st.getLen())
    return total


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their scratch tables and stream checkpoints there, so that every executor
    sees them and they survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder of the cluster"
        )
    return str(root).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`work_root` for one run of ``name``."""
    return f"{work_root(spark)}/martkit/{name}-{uuid.uuid4().hex[:12]}"
