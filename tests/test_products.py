"""Merged listings against a plain search through all shared names and addresses."""

import random
import re

from martkit.operators import products
from martkit.operators.components import connected_components
from martkit.operators.products import link_listings, merge_listings, name_key, site_key


def merged(rows):
    """Products by repeatedly giving all rows that share a key their smallest number."""
    keys = {}
    for row, name, site in rows:
        name = re.sub(" +", " ", (name or "").lower().strip(" "))
        site = re.sub(r"^www\.", "", re.sub("^https?://", "", (site or "").lower())).rstrip("/")
        keys[row] = [k for k in (("n", name), ("s", site)) if k[1]]
    product, changed = {row: row for row in keys}, True
    while changed:
        least = {}
        for row, own in keys.items():
            for key in own:
                least[key] = min(least.get(key, row), product[row])
        new = {row: min([product[row], *(least[k] for k in own)]) for row, own in keys.items()}
        changed, product = new != product, new
    return product


def test_listings_merge_through_names_and_addresses(spark):
    rng = random.Random(4)
    site = lambda i: rng.choice(["http://", "https://www.", "", "WWW."]) + f"Site{i}.example" + "/" * rng.randrange(3)
    # A third of the rows share a name; the others form chains and pairs.
    rows = [(i, "Common  Tool" if i % 3 == 0 else f" tool {rng.randrange(150)}", site(rng.randrange(400)) if i % 3 else None) for i in range(500)]
    rows += [(900, None, None), (901, " ", "https://"), (902, "", "www./"), (903, "common tool ", "http://site1.example"), (5, *rows[5][1:])]
    df = spark.createDataFrame(rows, "row_id long, tool_name string, website string").repartition(4)
    members = link_listings(df, "row_id", [name_key("tool_name"), site_key("website")])
    expected = merged(rows)
    assert {r.row_id: r.product_id for r in members.collect()} == expected and members.count() == len(expected)
    found = {r.row_id: r for r in merge_listings(df, members, "row_id", "tool_name").collect()}
    assert found.keys() == set(expected.values())
    names = {row: name for row, name, _ in rows}
    for product, row in found.items():
        mine = [r for r, p in expected.items() if p == product]
        assert row.listing_count == len(mine) and row.tool_name == names[product]
        assert row.tool_names == sorted({names[r] for r in mine if names[r] is not None})
    assert link_listings(df.limit(0), "row_id", [name_key("tool_name")]).count() == 0


def test_only_shared_names_and_addresses_are_searched_for_links(spark, monkeypatch):
    searched = []
    monkeypatch.setattr(products, "connected_components", lambda links: searched.append(links.count()) or connected_components(links))
    rows = [(i, f"tool {i}", f"site{i}.example") for i in range(50)]
    # One row ties two products together; further listings of a name, at whatever address, need no search.
    rows += [(60, "tool 3", "site7.example"), (61, "tool 9", None), (62, "tool 9", "site9.example"), (63, "tool 9", "new.example")]
    df = spark.createDataFrame(rows, "row_id long, tool_name string, website string")
    members = link_listings(df, "row_id", [name_key("tool_name"), site_key("website")])
    assert {r.row_id: r.product_id for r in members.collect()} == merged(rows)
    assert searched == [1]
