"""A catalog refreshed day by day against one built from all files at once."""

import os

import pytest

from martkit.config import LISTING_COLUMNS
from martkit.plans.catalog_job import clean_table_path, run_catalog_job_from_exports
from martkit.plans.refresh import refresh_catalog
from martkit.sources.catalog import CatalogSource
from martkit.sources.tables import read_table
from tests.conftest import data_dir

MARTS = ("mart_category", "mart_pricing", "mart_features")


def write_day(folder, day, rows, header=LISTING_COLUMNS):
    """Write made-up products, as (name, category, highest price, rating), as the export of a day."""
    os.makedirs(f"{folder}/{day}", exist_ok=True)
    with open(f"{folder}/{day}/a.csv", "w") as file:
        file.write(",".join(header) + "\n")
        for name, category, price, rating in rows:
            file.write(f"{name},{category},AI,true,5,{price},3,{rating},6,https://t.example\n")


def tables(spark, marts):
    paths = [clean_table_path(marts), *[f"{marts}/{name}" for name in MARTS]]
    return [sorted(map(str, read_table(spark, path).collect())) for path in paths]


def test_refreshed_tables_equal_a_full_run(spark, scratch):
    src = CatalogSource(spark, data_dir("sf0.001"))
    exports, marts = f"{scratch}/exports", f"{scratch}/stored/marts"
    days = {
        "d1": [("a", "crm", 10, 4), ("b", "crm", "", ""), ("", "crm", 50, 3), ("a", "dex", 99, 1)],
        "d2": [("c", "crm", 40, 2), ("a", "crm", 77, 1), ("", "dex", 1, 1), ("c", "crm", 41, 2)],
        "d3": [("a", "crm", 77, 1)],
    }
    changes = []
    for number, (day, rows) in enumerate(days.items()):
        write_day(exports, day, rows)
        if number == 1:
            # A catalog built by the full job can be refreshed as well.
            run_catalog_job_from_exports(spark, exports, f"{scratch}/other/marts", src.rules(), src.bands_table())
        found = refresh_catalog(spark, exports, day, marts, src.rules(), src.bands_table()).changes
        changes.append({r.tool_name: (r.change, r.changed_columns) for r in found.collect()})
    run_catalog_job_from_exports(spark, exports, f"{scratch}/full/marts", src.rules(), src.bands_table())
    assert tables(spark, marts) == tables(spark, f"{scratch}/full/marts")
    refresh_catalog(spark, exports, "d3", f"{scratch}/other/marts", src.rules(), src.bands_table())
    assert tables(spark, marts) == tables(spark, f"{scratch}/other/marts")
    assert changes[0] == {name: ("added", []) for name in ("a", "b", None)}
    assert changes[1].pop("c") == ("added", []) and changes[2] == {}
    # The missing price and rating of b follow the medians, now of 10, 40, 50 and 2, 3, 4.
    kind, columns = changes[1].pop("b")
    assert kind == "changed" and {"highest_plan_price_usd", "log_highest_price", "rating"} <= set(columns)
    assert all(set(c) <= {"rating_tier", "features_tier"} for _, c in changes[1].values())


def test_missing_column_stops_before_any_write(spark, scratch):
    src = CatalogSource(spark, data_dir("sf0.001"))
    write_day(f"{scratch}/exports", "d1", [("a", "crm", 1, 1)], [c.replace("rating", "score") for c in LISTING_COLUMNS])
    with pytest.raises(ValueError, match="Missing columns"):
        refresh_catalog(spark, f"{scratch}/exports", "d1", f"{scratch}/m/marts", src.rules(), src.bands_table())
    assert not os.path.exists(f"{scratch}/m")
