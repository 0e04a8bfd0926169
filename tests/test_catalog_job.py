"""What the catalog job writes: table contents, faulty inputs and written folders."""

import os

import pytest

from martkit.config import LISTING_COLUMNS
from martkit.plans import queries as Q
from martkit.plans.catalog_job import run_catalog_job, run_catalog_job_from_exports
from martkit.sources import tables as T
from martkit.sources.catalog import CatalogSource, price_bands
from martkit.sources.csv_exports import csv_scan, export_layouts, load_exports
from martkit.streaming.exports import start_export_load
from tests.conftest import data_dir
from tests.support import assert_rows_match, spark_rows

HEADER = ",".join(LISTING_COLUMNS)
ROW = "{},crm,AI,true,1,2,3,4.5,6,https://t.example"


@pytest.mark.parametrize("validate", [True, False])
def test_written_tables_equal_their_reports(spark, scratch, validate):
    folder = data_dir("sf0.001")
    src = CatalogSource(spark, folder)
    marts = os.path.join(scratch, "marts")
    result = run_catalog_job(spark, src.listings(), marts, src.rules(), src.bands_table(), validate=validate)
    assert result.tables["clean"].rows == src.listings().select("tool_name").distinct().count()
    for name, report in (
        ("clean", Q.clean_catalog), ("mart_category", Q.mart_category),
        ("mart_pricing", Q.mart_pricing), ("mart_features", Q.mart_features),
    ):
        names, expected = spark_rows(report(spark, folder))
        written = spark.read.parquet(result.tables[name].version_path).select(names)
        assert_rows_match(*spark_rows(written), names, expected)
    assert bool(result.report) == validate


def test_missing_column_stops_before_any_write(spark, scratch):
    src = CatalogSource(spark, data_dir("sf0.001"))
    with pytest.raises(ValueError, match="Missing columns"):
        run_catalog_job(
            spark, src.listings().drop("rating"), os.path.join(scratch, "out/marts"), src.rules(), src.bands_table()
        )
    assert not os.path.exists(os.path.join(scratch, "out"))


def write(folder, name, *lines):
    """Write a made-up export file."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


def test_job_from_exports_keeps_first_rows(spark, scratch):
    src = CatalogSource(spark, data_dir("sf0.001"))
    inbox = os.path.join(scratch, "in")
    write(inbox, "a.csv", HEADER, ROW.format("x"), ROW.format("y").replace("4.5", "9"))
    write(inbox, "b.csv", HEADER, ROW.format("x").replace("crm", "dex"))
    result = run_catalog_job_from_exports(spark, inbox, os.path.join(scratch, "m/marts"), src.rules(), src.bands_table())
    clean = spark.read.parquet(result.tables["clean"].version_path).select("tool_name", "category", "rating")
    # The rating above 5 fails a rule, which warns and removes no row.
    assert sorted(map(tuple, clean.collect())) == [("x", "crm", 4.5), ("y", "crm", 9.0)]
    assert result.failed_rules or result.report


def test_files_of_any_width(spark, scratch):
    names = [f"extra{i}" for i in range(50)]
    names[44], rest = "website", [c for c in LISTING_COLUMNS if c != "website"]
    names[: len(rest)] = rest
    values = ROW.format("wide").split(",")[:-1] + [f"v{i}" for i in range(len(rest), 50)]
    values[44] = '"https://w.example/?a=1,2"'
    write(scratch, "wide.csv", ",".join(names), ",".join(values))
    row = csv_scan(spark, scratch).first()
    assert (row["tool_name"], row["features_count"], row["website"]) == ("wide", 6, "https://w.example/?a=1,2")
    assert export_layouts(spark, scratch).first()["header_columns"] == names


WIDE = ",".join(["x"] * 40)
# Made-up damage, in the order in which reasons apply.
FAULTS = {
    ROW.format("a") + ",more": "field_count",
    "": "field_count",
    "a,b": "field_count",
    "," * 100_100: "field_count",
    ROW.format("a").replace("https", '"https'): "open_quote",
    f'{ROW.format("a")},{WIDE},"open': "open_quote",
    '"a ""b"" c""': "open_quote",
    f'"Some, name",{WIDE}': "field_count",
    ROW.format("a").replace("4.5", "n/k"): "bad_value",
    ROW.format("a").replace("4.5", "12d"): "bad_value",
    ROW.format("a").replace("4.5", "Infinity"): "bad_value",
    ROW.format("a").replace("true", "yes"): "bad_value",
}


def test_every_line_is_loaded_or_in_quarantine(spark, scratch):
    good = [ROW.format("fine"), ROW.format('"a ""b"", c"'), ROW.format('5" screen'), ROW.format(" x ").replace("true", "False")]
    write(f"{scratch}/in", "bad.csv", HEADER, *good, *FAULTS)
    loaded, rejected = load_exports(spark, f"{scratch}/in", f"{scratch}/listings", f"{scratch}/quarantine")
    assert (loaded.rows, rejected.rows) == (len(good), len(FAULTS))
    rows = T.read_table(spark, f"{scratch}/listings")
    assert {r.tool_name: r.free_plan for r in rows.collect()} == {"fine": True, 'a "b", c': True, '5" screen': True, " x ": False}
    got = {r.line_no: (r.reason, r.line) for r in T.read_table(spark, f"{scratch}/quarantine").collect()}
    assert got == {i: (reason, line) for i, (line, reason) in enumerate(FAULTS.items(), len(good) + 1)}
    with pytest.raises(Exception, match="malformed line .* of bad.csv"):
        csv_scan(spark, f"{scratch}/in").count()


def test_rows_do_not_depend_on_how_files_are_split(spark, scratch):
    for name in range(24):
        write(scratch, f"f{name}.csv", HEADER, *[ROW.format(f"t{name}-{i}") for i in range(name)])
    setting = "spark.sql.files.minPartitionNum"
    spark.conf.set(setting, "3")
    try:
        rows = csv_scan(spark, scratch)
        # As if executors came or went between finding the headers and reading the rows.
        spark.conf.set(setting, "40")
        got = sorted((r.file_name, r.line_no, r.tool_name) for r in rows.collect())
    finally:
        spark.conf.unset(setting)
    assert got == sorted((f"f{name}.csv", i + 1, f"t{name}-{i}") for name in range(24) for i in range(name))


@pytest.mark.parametrize("value", ["a\nb", "a\r\nb", "a\rb\r", '\n"q", ,\n', "  é\n"])
def test_quoted_line_breaks_stay(spark, scratch, value):
    quoted = '"' + value.replace('"', '""') + '"'
    names = ["website", *[c for c in LISTING_COLUMNS if c != "website"], "notes"]
    swapped = ",".join([quoted, ROW.format(quoted).removesuffix(",https://t.example"), "NA"])
    for name, text in {"a.csv": f"{HEADER}\n{ROW.format(quoted)}\n{ROW.format('second')}\n", "b.csv": f"{','.join(names)}\n{swapped}\n"}.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    got = sorted(csv_scan(spark, scratch, multiline=True).collect(), key=lambda r: (r.file_name, r.line_no))
    assert [(r.file_name, r.line_no, r.tool_name, r.features_count) for r in got] == [
        ("a.csv", 1, value, 6), ("a.csv", 2, "second", 6), ("b.csv", 1, value, 6)
    ]
    assert got[2].website == value and got[2].notes is None


def test_stream_keeps_a_ledger_of_files(spark, scratch):
    inbox, table, checkpoint = (os.path.join(scratch, p) for p in ("in", "table", "ck"))
    write(inbox, "a.csv", HEADER, ROW.format("a"))
    write(inbox, "b.csv", HEADER, ROW.format("b"), "cut")
    write(inbox, "c.csv", HEADER.replace("rating", "score"), ROW.format("c"), '"odd')
    start_export_load(spark, inbox, table, checkpoint).awaitTermination()
    write(inbox, "d.csv", HEADER)
    for _ in range(2):
        start_export_load(spark, inbox, table, checkpoint).awaitTermination()
    assert sorted(r["tool_name"] for r in T.read_batches(spark, table).collect()) == ["a", "b"]
    assert [tuple(r) for r in T.read_batches(spark, f"{table}-rejects").collect()] == [("b.csv", 2, "field_count", "cut")]
    aside = T.read_batches(spark, f"{table}-set-aside").orderBy("line_no").collect()
    assert [tuple(r) for r in aside] == [("c.csv", 0, HEADER.replace("rating", "score")), ("c.csv", 1, ROW.format("c")), ("c.csv", 2, '"odd')]
    ledger = T.read_batches(spark, f"{table}-files").orderBy("file_name").collect()
    assert [tuple(r) for r in ledger] == [
        ("a.csv", "loaded", [], 1), ("b.csv", "loaded", [], 1), ("c.csv", "set_aside", ["rating"], 0), ("d.csv", "loaded", [], 0)
    ]


def test_sink_replaces_a_plain_folder(spark, scratch):
    target = os.path.join(scratch, "deep/target")
    for count in (3, 10):
        assert T.parquet_sink(spark.range(count), target).first()["rows_written"] == count
        assert spark.read.parquet(target).count() == count
    with pytest.raises(Exception):
        T.parquet_sink(spark.range(5).selectExpr("raise_error('stop') AS id"), target)
    assert spark.read.parquet(target).count() == 10
    # A crash between the two renames leaves only the replaced folder; the next write starts from it.
    os.rename(target, os.path.join(scratch, "deep/.target.replaced-99999999999999999999"))
    T.restore_folder(spark, target)
    assert spark.read.parquet(target).count() == 10


def test_empty_price_bands_raise(spark):
    bands = CatalogSource(spark, data_dir("sf0.001")).bands_table()
    with pytest.raises(ValueError, match="empty"):
        price_bands(bands.limit(0))
