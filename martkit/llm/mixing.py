"""Mix document sources to target weights by exact word budgets.

Each document gets a random key from a hash of its id. Within a source the keys are cut
into ranges, the words of each range are summed, and running totals over these sums find
the one range that holds the end of the source's budget. Only that range is sorted
document by document, so no task sorts a whole source and a source that holds a third of
all rows costs no more than the others. A budget larger than its source repeats the source
in whole passes before the last, partial one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.scratch import materialise

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed
#: and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key(doc_id: Column, seed: int) -> Column:
    """A number from 0 to 2^63 - 1 that depends only on the id and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 1)


def source_targets(sources: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn. All words are shared by
    weight; a source never gets more than ``max_repeats`` times its size, and what it cannot
    take goes to the others by weight. With sources ordered by cap over weight, the share per
    unit of weight is the largest of the shares left after each number of capped sources.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    weighted = sources.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))
    ).withColumn("cap", (F.col("source_size") * max_repeats).cast("double"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("source_size").over(everything)
    left = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    shared = weighted.withColumn("left", left)
    return shared.withColumn(
        "target", F.least("cap", F.max("left").over(everything) * F.col("weight"))
    ).drop("left", "cap", "weight")


def plan_mix(
    docs: DataFrame, seed: int = 0, weights=WEIGHTS, max_repeats: int = MAX_REPEATS
) -> tuple[DataFrame, DataFrame]:
    """Measure documents and find where each source's budget ends.

    Returns the measured documents (``doc_id``, ``source``, ``size``, ``key``) and one row per
    source: ``source_size``, ``target``, ``passes`` (whole passes over the source),
    ``cut_key`` (documents with smaller keys are taken once more) and ``cut_share`` (the share
    of the document at the cut that still fits; documents with equal keys share it).
    """
    sized = materialise(
        docs.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"),
            random_key(F.col("doc_id"), seed).alias("key"),
        ),
        "mix-sizes",
    )
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")
    )
    planned = materialise(source_targets(sources, weights, max_repeats), "mix-targets")
    budget = F.round("target").cast("long")
    budgets = planned.withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", budget - F.col("passes") * F.col("source_size"))

    # About as many ranges as documents in each, so both levels stay small.
    ranges = F.ceil(F.sqrt("docs"))
    ranged = _with_source(sized, budgets.select("source", "docs", "rest")).withColumn(
        "range", F.floor(F.col("key") / F.lit(float(2**63)) * ranges)
    )
    steps = Window.partitionBy("source").orderBy("range")
    sums = (
        ranged.groupBy("source", "range")
        .agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("until", F.sum("words").over(steps))
    )
    cut_range = sums.where((F.col("until") > F.col("rest")) & (F.col("until") - F.col("words") <= F.col("rest")))
    inside = ranged.alias("d").join(
        cut_range.select("source", "range", (F.col("until") - F.col("words")).alias("before")).alias("c"),
        F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.range") == F.col("c.range")),
    )
    run = Window.partitionBy("source").orderBy("key")
    cuts = (
        inside.groupBy("d.source", "key")
        .agg(F.sum("size").alias("words"), F.first("rest").alias("rest"), F.first("before").alias("before"))
        .withColumn("until", F.col("before") + F.sum("words").over(run))
        .where((F.col("until") > F.col("rest")) & (F.col("until") - F.col("words") <= F.col("rest")))
        .select(
            "source", F.col("key").alias("cut_key"),
            ((F.col("rest") - F.col("until") + F.col("words")) / F.col("words")).alias("cut_share"),
        )
    )
    plan = _with_source(budgets.drop("docs", "rest"), cuts)
    return sized, materialise(plan, "mix-plan")


def _with_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on ``source``, null matching null."""
    other = right.withColumnRenamed("source", "_source")
    return left.join(other, left["source"].eqNullSafe(other["_source"]), "left").drop("_source")


def _again(whole_documents: bool) -> Column:
    """Share of a document taken by the last, partial pass."""
    share = F.round("cut_share") if whole_documents else F.col("cut_share")
    return (
        F.when(F.col("key") < F.col("cut_key"), 1.0)
        .when(F.col("key") == F.col("cut_key"), share)
        .otherwise(0.0)
    )


def mix_sources(docs: DataFrame, seed: int = 0, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many words the mix takes from each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``. ``taken``
    counts repeats and adds up to the rounded target of each source; the document at the cut
    gives only the words that still fit. Null or blank texts have size 0 and give nothing,
    documents with a null source form one source, repeated rows are documents of their own,
    and an empty table gives an empty result.
    """
    sized, plan = plan_mix(docs, seed, weights, max_repeats)
    return _with_source(sized, plan).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("size") * F.col("passes") + F.round(F.col("size") * _again(False))).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, seed: int = 0, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus itself: the rows of ``docs``, each as often as the mix takes it.

    Documents stay whole, so the one at a source's cut is taken when at least half of it fits.
    All columns of ``docs`` are returned as they are. Documents without words give nothing to the
    mix and are left out.
    """
    _, plan = plan_mix(docs, seed, weights, max_repeats)
    rows = docs.where(F.regexp_like("text", F.lit(WORD))).select(
        F.struct("*").alias("doc"), "source", random_key(F.col("doc_id"), seed).alias("key")
    )
    copies = (F.col("passes") + _again(True)).cast("int")
    return (
        _with_source(rows, plan)
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies)))
        .select("doc.*")
    )
