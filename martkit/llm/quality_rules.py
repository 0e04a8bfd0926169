"""Quality rules whose limits adapt to each language and source.

Every document is measured once. The measures of each language and source go into KLL
quantile sketches, which merge across tasks and from groups into whole languages, so no
group is sorted and a group that holds a third of all rows is no slower. Limits lie a few
interquartile ranges outside the middle half of the group's documents; the documents are then
filtered by joining these limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.mixing import WORD
from martkit.llm.scratch import materialise

#: Characters that count as symbols, and those that separate words.
SYMBOLS = "#*$%&|<>"
SEPARATORS = " \t\n\x0b\x0c\r"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 0.30

#: Measure, and how much spread (interquartile range) a clean group shows at the least.
UPPER_LIMITS = {"symbol_rate": 0.01, "line_repeats": 0.08, "word_repeats": 0.05, "word_length": 0.5}
LOWER_LIMITS = {"word_length": 0.5}


def _once(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated a single time per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words inside windows of ``window`` words that occur at least twice."""
    starts = F.sequence(F.lit(1), F.size(words) - (window - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(window))))

    def covered(pairs: Column) -> Column:
        # Equal windows are neighbours after sorting; then count what their words cover.
        same = lambda i, j: F.get(pairs, i)["h"].eqNullSafe(F.get(pairs, j)["h"])
        hits = F.filter(
            F.sequence(F.lit(0), F.size(pairs) - 1),
            lambda i: ((i > 0) & same(i, i - 1)) | same(i, i + 1),
        )
        found = F.sort_array(F.transform(hits, lambda i: F.get(pairs, i)["i"]))
        return _once(
            found,
            lambda at: F.aggregate(
                at,
                F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
                lambda s, p: F.struct(
                    (s["n"] + F.least(F.lit(window), p - s["last"])).alias("n"), p.alias("last")
                ),
                lambda s: s["n"],
            ),
        )

    def count(hashed: Column) -> Column:
        pairs = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashed)) == F.size(hashed), 0).otherwise(_once(pairs, covered))

    return F.when(F.size(words) <= window, 0).otherwise(_once(hashes, count)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Count words, characters in words, symbols, repeated lines and repeated words.

    Takes ``doc_id``, ``lang``, ``source`` and ``text``; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    counts = _once(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda w: F.struct(F.size(w).cast("long").alias("words"), repeated_words(w).alias("repeats")),
    )
    return docs.select(
        "doc_id", "lang", "source", counts.alias("c"),
        F.length(F.translate(text, SEPARATORS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _once(lines, lambda x: F.size(x)).cast("long").alias("n_lines"),
    ).select(
        "doc_id", "lang", "source", F.col("c.words").alias("n_words"), "word_chars", "n_symbols",
        "n_dup_lines", F.col("c.repeats").alias("n_repeat_words"), "n_lines",
    )


def _rates(measured: DataFrame) -> DataFrame:
    per = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return measured.withColumns(
        {
            "symbol_rate": per("n_symbols", "word_chars"),
            "line_repeats": per("n_dup_lines", "n_lines"),
            "word_repeats": per("n_repeat_words", "n_words"),
            "word_length": per("word_chars", "n_words"),
        }
    )


def limits(rates: DataFrame, spread: float = 5.0, min_docs: int = 100) -> DataFrame:
    """Lower and upper limits of each measure per ``lang`` and ``source``.

    A group of fewer than ``min_docs`` documents uses the merged sketch of its language.
    """
    names = sorted({*UPPER_LIMITS, *LOWER_LIMITS})
    groups = rates.groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(F.col(n)).alias(n) for n in names], F.count(F.lit(1)).alias("docs")
    )
    groups = materialise(groups, "quality-sketches")
    languages = groups.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.kll_merge_agg_double(F.col(n)).alias(f"_{n}") for n in names]
    )
    both = groups.join(languages, F.col("lang").eqNullSafe(F.col("_lang")))
    out = ["lang", "source"]
    for n in names:
        sketch = F.when(F.col("docs") >= min_docs, F.col(n)).otherwise(F.col(f"_{n}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        gap = F.greatest(high - low, F.lit(UPPER_LIMITS[n])) * spread
        out += [(low - gap).alias(f"{n}_min"), (high + gap).alias(f"{n}_max")]
    return both.select(*out)


def quality_rules(docs: DataFrame, spread: float = 5.0, min_docs: int = 100) -> DataFrame:
    """Measure each document and say whether it stays.

    A document fails at once with fewer than 20 words or with over 30% of its words in
    repeated eight-word windows. The others set the limits of their language and source and
    stay if all their measures lie within them. Null languages and sources form groups of
    their own, repeated rows are judged alike, null and blank texts fail, and an empty table
    gives an empty result. Columns other than ``doc_id``, ``lang``, ``source`` and ``text``
    are ignored.
    """
    measured = materialise(
        measure(docs).withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > int(100 * MAX_REPEATED) * F.col("n_words")),
        ),
        "quality-measures",
    )
    rates = _rates(measured)
    found = materialise(limits(rates.where(~F.col("base_failed")), spread, min_docs), "quality-limits")
    found = found.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    within = F.lit(True)
    for n in UPPER_LIMITS:
        within = within & (F.col(n) <= F.col(f"{n}_max"))
    for n in LOWER_LIMITS:
        within = within & (F.col(n) >= F.col(f"{n}_min"))
    judged = rates.join(
        found, rates["lang"].eqNullSafe(found["_lang"]) & rates["source"].eqNullSafe(found["_source"]), "left"
    )
    return judged.select(
        *measured.columns, (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept")
    )
