"""The rows of a group that are most like each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.sources.tables import work_table

#: Cell sizes of the search grid; each is half the one before.
LEVELS = 20


def closest(df: DataFrame, name: str, by: str, measures: Sequence[Column], count: int) -> DataFrame:
    """The ``count`` nearest other rows of the same group for every row, or all others if there are fewer.

    Distance is Euclidean over ``measures``, each divided by its sample standard deviation over all
    rows; a constant measure adds nothing. ``name`` tells rows apart; names, groups and measures are present and
    finite. Returns ``name``, ``position`` from 1, ``alternative`` and ``distance``; equally distant rows come by name.

    Rows are found through grids of ever smaller cells, never by comparing a whole group. The smallest
    cell around a row that holds enough others bounds how far its neighbours can be, and only cells within
    that distance are searched. Parts of a cell where the search could have used a smaller one hold few rows, so
    the work grows about as the table does, also if most rows are in one group. Of rows that are equal in
    all measures, as many are candidates as an answer can need. All joined tables grow with ``df``, and more than
    their files' sizes tell, so none is broadcast.
    """
    axes = range(len(measures))
    rows = work_table(df.select(name, by, *[m.cast("double").alias(f"m{i}") for i, m in enumerate(measures)]), "measured-rows")
    spans = rows.agg(*[f(f"m{i}") for i in axes for f in (F.min, F.max, F.stddev_samp)]).first()
    spans = [spans[3 * i : 3 * i + 3] for i in axes]
    width = 1.001 * max([(high - low) / spread for low, high, spread in spans if low != high], default=1.0)
    scaled = [(F.col(f"m{i}") - low) / spread if low != high else F.lit(0.0) for i, (low, high, spread) in enumerate(spans)]
    placed = rows.select(name, by, *[x.alias(f"x{i}") for i, x in enumerate(scaled)])

    point, cell = [by, *[f"x{i}" for i in axes]], [by, "level", *[f"c{i}" for i in axes]]
    side = F.lit(width) / F.pow(F.lit(2.0), F.col("level"))
    of_cell = {f"c{i}": F.floor(F.col(f"x{i}") / side) for i in axes}

    def nearest(pairs: DataFrame) -> DataFrame:
        """The first ``count + 1`` candidates of each point; one of them may be the row itself."""
        order = Window.partitionBy(*point).orderBy("distance", "other")
        return pairs.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= count + 1)

    equal = Window.partitionBy(*point).orderBy(name)
    candidates = work_table(placed.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= count + 1).drop("nth"), "candidates")
    in_cells = candidates.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))).withColumns(of_cell)
    others = in_cells.select(*cell, F.col(name).alias("other"), *[F.col(f"x{i}").alias(f"y{i}") for i in axes]).hint("merge")
    gaps = [F.col(f"x{i}") - F.col(f"y{i}") for i in axes]
    distance = F.sqrt(sum((gap * gap for gap in gaps), F.lit(0.0)))

    full = in_cells.groupBy(*cell).count().where(F.col("count") > count).hint("merge")
    smallest = in_cells.join(full, cell, "left_semi").groupBy(*point).agg(F.max("level").alias("level")).withColumns(of_cell)
    reach = nearest(smallest.join(others, cell).withColumn("distance", distance)).groupBy(*point).agg(F.max("distance").alias("reach")).hint("merge")

    # Groups without enough rows are searched whole. Rounding must not hide the last neighbour.
    far = F.coalesce(F.col("reach") * (1 + 1e-9), F.lit(width * (len(measures) + 1)))
    level = F.when(F.col("reach") > 0, F.floor(F.log2(F.lit(width) / F.col("reach")))).otherwise(LEVELS - 1)
    search = work_table(candidates.select(*point).distinct().join(reach, point, "left").withColumn("reach", far), "search-ranges")
    search = search.withColumn("level", F.greatest(F.lit(0), F.least(F.lit(LEVELS - 1), level)).cast("int"))
    last = F.pow(F.lit(2.0), F.col("level")) - 1
    for i in axes:
        ends = [F.greatest(F.lit(0.0), F.least(last, F.floor((F.col(f"x{i}") + way * F.col("reach")) / side))) for way in (-1, 1)]
        search = search.withColumn(f"c{i}", F.explode(F.sequence(*[end.cast("bigint") for end in ends])))
    found = nearest(search.join(others, cell).withColumn("distance", distance).where("distance <= reach"))
    found = found.groupBy(*point).agg(F.sort_array(F.collect_list(F.struct("distance", "other"))).alias("near")).hint("merge")

    without_itself = F.filter("near", lambda row: row["other"] != F.col(name))
    listed = placed.join(found, point).select(name, F.posexplode(F.slice(without_itself, 1, count)).alias("place", "row"))
    return listed.select(
        name, (F.col("place") + 1).cast("int").alias("position"), F.col("row.other").alias("alternative"), F.col("row.distance").alias("distance")
    )
