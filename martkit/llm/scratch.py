"""Working tables of corpus jobs, kept where every executor can reach them."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from martkit.sources.storage import delete_own, fresh_dir
from martkit.sources.tables import work_table

#: Folders written since the innermost :func:`settle` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def ensure_root(spark: SparkSession) -> None:
    """Make sure the session names a shared working folder.

    ``spark.checkpoint.dir`` is used as it is. Only a local session without that setting
    gets a new temporary folder; on a cluster the missing setting is an error.
    """
    context = spark.sparkContext
    if spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir():
        return
    if not context.master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="martkit-"))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared working folder and read it back.

    This cuts the lineage: later steps neither repeat the work nor depend on the executors
    that did it.
    """
    spark = df.sparkSession
    ensure_root(spark)
    path = fresh_dir(spark, name)
    if (written := _written.get()) is not None:
        written.append(path)
    return work_table(df, name, path)


def settle(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Materialise what ``make`` returns, then delete the working tables that ``make`` wrote on the way.

    No DataFrame made inside may be used afterwards, other than the one returned.
    """
    folders: list[str] = []
    token = _written.set(folders)
    try:
        result = make()
    finally:
        _written.reset(token)
    result = materialise(result, name)
    for folder in folders:
        delete_own(result.sparkSession, folder)
    return result
