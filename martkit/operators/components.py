"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.sources.tables import work_table


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """Link every ``b`` of a node ``a`` to the smallest node that ``a`` knows, itself included."""
    smallest = links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    least = F.least("a", "least")
    return links.join(smallest, F.col("a") == F.col("of")).select("a", "b", least.alias("least"))


def connected_components(links: DataFrame, write: Callable[[DataFrame, str], DataFrame] = work_table) -> DataFrame:
    """Component of every node that has a link: ``node`` and ``component``, its smallest node.

    ``links`` has two columns of the same orderable type, one row per link, in any direction and
    any number of times. Nodes are moved alternately below the smallest neighbour of their larger
    and of their smaller neighbours, until each hangs directly below the smallest node of its
    component; this takes about log² of the longest path in rounds. A node's neighbours are
    never gathered in one buffer. ``write`` stores the links after each round and reads them back.
    """
    a, b = links.columns
    current = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    current, before = write(current, "links"), None
    while True:
        seen = current.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        before = seen
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _point_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        lower = _point_to_smallest(larger.distinct())
        current = write(
            lower.select("b", "least").union(lower.select("a", "least")).toDF("a", "b").where("a != b").distinct(),
            "links",
        )
