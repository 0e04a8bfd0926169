"""Toxicity scores from two Kneser-Ney word models, one of toxic and one of ordinary texts.

A word counts once for each different word that it follows, so a phrase copied many times
counts once. Each model discounts these counts and spends what it saves on a distribution that
both share. A word too rare to judge therefore has nearly the same probability in both models,
and only expressions that one class clearly prefers tell the classes apart.

A text's two log-likelihoods are compared per word. Most of the difference is chance, added up
over hundreds of harmless words, so the part by which the toxic model leads on single words by
more than ``MARGIN`` is averaged over the text as a measure of its own. Logistic regression turns
both measures into a probability, on labelled texts that the word models have not seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import map_texts
from martkit.llm.filters import likely_members
from martkit.llm.scratch import materialise
from martkit.llm.training import bounded_labels, fit_logistic
from martkit.llm.words import LETTERS, hash_words, mix

DISCOUNT = 2.0
MARGIN = 1.0
#: Texts from which the probabilities are set.
MAX_CHECKS = 1_000_000
#: Words whose ratios every task holds; those of rarer words are joined to the texts' words.
MAX_WORDS = 1_000_000


def _lowered_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(pc.utf8_lower(batch.column("text").cast(pa.large_string())), LETTERS)


def _contexts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Distinct pairs of a word and a hash of the word before it, by label."""
    words, bounds = _lowered_words(batch)
    before = np.r_[np.uint64(0), words[:-1]][: len(words)]
    before[bounds[:-1][bounds[:-1] < len(words)]] = 0
    label = np.repeat(batch.column("label").to_numpy(zero_copy_only=False), np.diff(bounds))
    context = (mix(before) >> np.uint64(33)).astype(np.int32)
    _, first = np.unique(mix(words + before * np.uint64(3)) + label.astype(np.uint64), return_index=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(words[first].view(np.int64)), pa.array(context[first]), pa.array(label[first].astype(np.int32))],
        ["word", "context", "label"],
    )


def word_models(texts: DataFrame) -> tuple[DataFrame, float] | None:
    """Log-likelihood ratio (toxic over ordinary) of each word that the classes tell apart.

    ``texts`` holds ``text`` and ``label``. Returns a table of ``word`` (its hash), ``ratio`` and ``n``,
    how often it counts, and the ratio of every other word; nothing if a class has no words.
    """
    pairs = map_texts(texts.select("text", "label"), _contexts, "word long, context int, label int")
    counts = materialise(
        pairs.distinct().groupBy("word").agg(
            F.sum("label").cast("double").alias("toxic"),
            F.sum(1 - F.col("label")).cast("double").alias("ordinary"),
        ),
        "toxicity-words",
    )
    freed = lambda c: F.sum(F.least(F.col(c), F.lit(DISCOUNT)))
    totals = counts.agg(F.sum("toxic"), F.sum("ordinary"), freed("toxic"), freed("ordinary")).first()
    if not totals[0] or not totals[1]:
        return None
    n_toxic, n_ordinary, free_toxic, free_ordinary = totals
    n = F.col("toxic") + F.col("ordinary")
    shared = n / (n_toxic + n_ordinary)
    chance = lambda c, freed, total: (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + shared * freed) / total
    ratio = F.log(chance("toxic", free_toxic, n_toxic) / chance("ordinary", free_ordinary, n_ordinary))
    telling = counts.where(F.greatest("toxic", "ordinary") > DISCOUNT).select("word", ratio.alias("ratio"), n.alias("n"))
    return telling, float(np.log(free_toxic / n_toxic * n_ordinary / free_ordinary))


def _split_models(telling: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, DataFrame | None]:
    """Sorted hashes and ratios of the ``most`` most frequent words, and the table of all others."""
    table = telling.orderBy(F.desc("n"), "word").limit(most).toPandas()
    rarer = None
    if len(table) == most:
        n, word = float(table["n"].iloc[-1]), int(table["word"].iloc[-1])
        rarer = telling.where((F.col("n") < n) | ((F.col("n") == n) & (F.col("word") > word)))
        rarer = None if rarer.isEmpty() else rarer
    words = table["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], table["ratio"].to_numpy(float)[order], rarer


class Comparison:
    """Compares the likelihoods of texts under both models.

    ``models`` holds sorted words, their ratios, and the ratio of all other words. With ``list_others``
    each text's other words are returned too, as ``others``.
    """

    def __init__(self, models: Broadcast, list_others: bool):
        self.models, self.list_others = models, list_others

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        known, ratios, other = self.models.value
        words, bounds = _lowered_words(batch)
        ratio, found = np.full(len(words), other), np.zeros(len(words), bool)
        if len(known):
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            found = known[at] == words
            ratio = np.where(found, ratios[at], other)
        count = np.maximum(np.diff(bounds), 1)
        mean = lambda values: np.diff(np.r_[0, np.cumsum(values)][bounds]) / count
        others = pa.nulls(len(count), pa.list_(pa.int64()))
        if self.list_others:
            ends = np.r_[0, np.cumsum(~found)][bounds].astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(ends), pa.array(words[~found].view(np.int64)))
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), batch.column("content"), pa.array(mean(ratio)), pa.array(mean(np.maximum(ratio - MARGIN, 0))),
                pa.array(count.astype(np.int64)), others,
            ],
            ["doc_id", "content", "ratio", "lead", "n_words", "others"],
        )


def _add_rarer(measured: DataFrame, rarer: DataFrame, other: float) -> DataFrame:
    """Correct both measures by the words that were taken for unknown but have a ratio in ``rarer``."""
    words = measured.select("row", "n_words", F.explode("others").alias("word")).groupBy("row", "n_words", "word").count()
    share = F.col("count") / F.col("n_words")
    lead = F.greatest(F.col("ratio") - MARGIN, F.lit(0.0)) - max(other - MARGIN, 0.0)
    more = words.join(rarer, "word").groupBy("row").agg(
        F.sum(share * (F.col("ratio") - other)).alias("more_ratio"), F.sum(share * lead).alias("more_lead")
    )
    added = lambda c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0))
    return measured.drop("others").join(more, "row", "left").select(
        "doc_id", "content", added("ratio").alias("ratio"), F.greatest(added("lead"), F.lit(0.0)).alias("lead")
    )


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, max_checks: int = MAX_CHECKS, max_words: int = MAX_WORDS
) -> DataFrame:
    """Probability that each text is toxic.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` holds ``doc_id`` and ``label`` (1: toxic)
    of the rows to learn from. The word models count all of them but a fifth, of which about
    ``max_checks`` at most set the probabilities. Tasks hold the ratios of ``max_words`` words; this
    bounds memory and does not change the scores. Returns
    ``doc_id``, ``content`` (``xxhash64`` of the text), ``score``, and the two measures per word, ``ratio`` and ``lead``. Null, empty and
    wordless texts get the score of a text without evidence; repeated rows are scored alike; an
    empty table gives an empty result. Without labels of both kinds every score is 0.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).select("doc_id", "label")
    known = materialise(known, "toxicity-labels")
    # One labelled text in five is kept from the word models, to set the probabilities.
    checks = F.pmod(F.xxhash64(F.lit("check"), "doc_id"), F.lit(5)) == 0
    # Labels grow with the texts, so the join is a sorted one at every size. Texts without a label stay out of it.
    learned = known.where(~checks)
    models = word_models(likely_members(docs, learned).join(learned.hint("merge"), "doc_id"))
    telling, other = models or (None, 0.0)
    words, ratios, rarer = _split_models(telling, max_words) if models else (np.empty(0, np.uint64), np.empty(0), None)
    shared = docs.sparkSession.sparkContext.broadcast((words, ratios, other))
    kind = dict(docs.dtypes)["doc_id"]
    measured = map_texts(
        docs.select("doc_id", "text", F.xxhash64("text").alias("content")), Comparison(shared, rarer is not None),
        f"doc_id {kind}, content long, ratio double, lead double, n_words long, others array<long>",
    )
    if rarer is None:
        measured = materialise(measured.select("doc_id", "content", "ratio", "lead"), "toxicity-measures")
    else:
        measured = materialise(measured.withColumn("row", F.monotonically_increasing_id()), "toxicity-words-left")
        measured = materialise(_add_rarer(measured, rarer, other), "toxicity-measures")
    sample = measured.join(F.broadcast(bounded_labels(known.where(checks), max_checks)), "doc_id")
    sample = sample.select("ratio", "lead", "label").toPandas()
    if not len(words) or sample["label"].nunique() < 2:
        return measured.select("doc_id", "content", F.lit(0.0).alias("score"), "ratio", "lead")
    inputs = np.stack([np.sqrt(sample["lead"]) * 10, sample["ratio"], np.ones(len(sample))], axis=1)
    lead, ratio, base = fit_logistic(inputs, sample["label"].to_numpy(float), penalty=0.01).tolist()
    logit = F.sqrt("lead") * (10 * lead) + F.col("ratio") * ratio + base
    return measured.select("doc_id", "content", (1 / (1 + F.exp(-logit))).alias("score"), "ratio", "lead")
