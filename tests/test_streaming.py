"""Stream jobs on small made-up arrivals, with a stop and restart between arrivals."""

import datetime as dt
import os

from pyspark.sql import functions as F

from martkit.config import LISTING_COLUMNS
from martkit.sources.csv_exports import csv_scan
from martkit.sources.tables import read_batches
from martkit.streaming.dedup import start_listing_dedup
from martkit.streaming.exports import LISTING_TASKS, many_files_a_task, start_export_load

SCHEMA = "row_id bigint, tool_name string, category string, captured_at timestamp_ntz"


def test_first_row_per_key_across_batches_and_restarts(spark, scratch):
    inbox, out, ck = (os.path.join(scratch, p) for p in ("inbox", "out", "ck"))
    t = dt.datetime(2026, 1, 1)
    arrivals = [
        [(1, "a", "x", t), (2, "b", "x", t), (3, "a", "y", t), (4, None, "n1", t)],
        [(5, "a", "z", t), (6, "c", "x", t), (7, None, "n2", t), (8, "c", "w", t)],
        [(9, "b", "q", t), (10, "d", "x", t - dt.timedelta(days=30))],
    ]
    schema = spark.createDataFrame([], SCHEMA).schema
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(inbox, f"p{i}"))
        # Each arrival is processed by a fresh start of the query from its checkpoint.
        start_listing_dedup(spark, os.path.join(inbox, "*"), out, ck, schema).awaitTermination()
        start_listing_dedup(spark, os.path.join(inbox, "*"), out, ck, schema).awaitTermination()
    got = sorted((r["tool_name"] or "", r["row_id"], r["category"]) for r in read_batches(spark, out).collect())
    assert got == [("", 4, "n1"), ("a", 1, "x"), ("b", 2, "x"), ("c", 6, "x"), ("d", 10, "x")]


def test_export_files_are_loaded_once_each(spark, scratch):
    # Made-up export files for the test.
    inbox, table, ck = (os.path.join(scratch, p) for p in ("inbox", "table", "ck"))
    header = ",".join(LISTING_COLUMNS)
    for i in range(5):
        path = os.path.join(inbox, f"exports/d{i % 2}/f{i}.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path + ".tmp", "w") as f:
            f.write(header + "\n" + "\n".join(
                f"t{i}-{j},crm,AI,true,1,2,3,4.5,{j},https://t.example" for j in range(i + 1)) + "\n")
        os.rename(path + ".tmp", path)
        start_export_load(spark, inbox, table, ck, files_per_batch=2).awaitTermination()
    start_export_load(spark, inbox, table, ck).awaitTermination()
    got = read_batches(spark, table)
    assert got.count() == sum(range(1, 6))
    assert got.groupBy("file_name", "line_no").count().where(F.col("count") > 1).count() == 0
    batch = csv_scan(spark, inbox)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_arriving_files_share_listing_tasks(spark, scratch):
    inbox, table, ck = (os.path.join(scratch, p) for p in ("inbox", "table", "ck"))
    os.makedirs(inbox)
    for i in range(60):
        with open(f"{inbox}/f{i}.csv", "w") as f:
            f.write(",".join(LISTING_COLUMNS) + f"\nname {i}" + "," * (len(LISTING_COLUMNS) - 1) + "\n")
    before = spark.conf.get(LISTING_TASKS, None)
    with many_files_a_task(spark):
        query = start_export_load(spark, inbox, table, ck)
        query.awaitTermination()
    assert spark.conf.get(LISTING_TASKS, None) == before
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= 4 * spark.sparkContext.defaultParallelism < 60
    assert read_batches(spark, table).count() == 60
