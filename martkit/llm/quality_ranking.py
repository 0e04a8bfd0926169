"""Quality scores learned from preferences between pairs of documents.

In a Bradley-Terry model each document has a strength, and the chance that it is preferred to
another is the logistic function of the difference. Strengths are linear in measures of the
text, so the model is a logistic regression on differences between the measures of a good and a
poor document. Every labelled document takes part, in comparisons with some of the other kind. The
threshold is a quantile of the strengths of all labelled documents: the share of poor ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import map_texts
from martkit.llm.scratch import materialise
from martkit.llm.training import fit_preferences
from martkit.llm.words import SPACED, hash_words
from martkit.operators.quantiles import column_quantiles

#: Labelled documents of a group within which all pairs are compared, how many of them are of the rarer kind at
#: least, and the most rows of differences made at once. All are rough sizes.
GROUP, RIVALS, ROWS = 100, 20, 50_000
PENALTY = 5e-6
#: Kinds of characters whose share of a text is measured.
CHARACTERS = {
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "stops": ".,;:?'\"-()",
    "shouts": "!",
    "bars": "|<>{}[]\\/_=~^`",
    "symbols": "#*$%&@+",
    "breaks": "\n",
}
MEASURES = (*CHARACTERS, "variety", "repeats", "length", "word_length")


def _measures(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
    words, bounds = hash_words(texts, SPACED)
    counts = np.diff(bounds)
    some = np.maximum(counts, 1)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    letters = np.maximum(np.diff(offsets), 1)
    found = []
    for characters in CHARACTERS.values():
        is_kind = np.zeros(256, np.int64)
        is_kind[list(characters.encode())] = 1
        found.append(np.sqrt(np.diff(np.r_[0, np.cumsum(is_kind[data])][offsets]) / letters))
    owner = np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((words, owner))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order][new], minlength=len(texts))
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    # Longer texts repeat more words anyway, so variety is taken on a log scale.
    variety = np.where(counts > 1, np.log(np.maximum(distinct, 1)) / np.log(np.maximum(counts, 2)), 1.0)
    repeats = np.bincount(owner[same], minlength=len(texts)) / some
    found += [variety, np.sqrt(repeats), np.log1p(counts) / 10, np.minimum(letters / some, 20) / 10]
    vectors = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(found, 1).ravel()), len(MEASURES))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), vectors.cast(pa.list_(pa.float64()))], ["doc_id", "measures"]
    )


def _widen(measures):
    """Measures and their squares, so that both extremes of a measure can count as poor."""
    return np.concatenate([measures, measures**2], axis=1)


def _differences(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Measures of each good document of a group less those of each poor one."""
    for good, poor in zip(batch.column("good"), batch.column("poor")):
        good, poor = (_widen(side.values.flatten().to_numpy().reshape(-1, len(MEASURES))) for side in (good, poor))
        few = max(1, ROWS // len(poor))
        for start in range(0, len(good), few):
            yield (good[start : start + few, None] - poor[None]).reshape(-1, good.shape[1])


def _groups(labelled: DataFrame, good: int, poor: int) -> DataFrame:
    """Labelled documents dealt to small groups, as lists ``good`` and ``poor`` of measures.

    Documents of the rarer kind are in several groups if there are too few of them, so every group has some.
    """
    count = max(1, (good + poor) // GROUP)
    copies = -(-RIVALS * count // min(good, poor)) if count > 1 else 1
    rarer = F.col("label") == int(good < poor)
    copied = labelled.withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(rarer, copies).otherwise(1))))
    dealt = copied.withColumn("group", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(count)))
    side = lambda label: F.sort_array(F.collect_list(F.when(F.col("label") == label, F.col("measures"))))
    return dealt.groupBy("group").agg(side(1).alias("good"), side(0).alias("poor")).where("size(good) > 0 AND size(poor) > 0")


def _strength(weights: np.ndarray) -> Column:
    parts = [F.col("measures")[i] * (float(weights[i]) + F.col("measures")[i] * float(weights[i + len(MEASURES)])) for i in range(len(MEASURES))]
    return sum(parts[1:], parts[0])


def quality_scores(docs: DataFrame, labels: DataFrame, at_threshold: float = 0.7) -> DataFrame:
    """Score of each text from 0 (poor) to 1 (good).

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` holds ``doc_id`` and ``label`` (1: good) of
    the rows to learn from, all of which are used. Returns ``doc_id``,
    ``strength`` and ``score``; the score is a logistic function of the strength and equals
    ``at_threshold`` at the learned threshold. Null and empty texts are scored as texts without
    words, repeated rows alike, and an empty table gives an empty result. Without labels of
    both kinds every document gets strength 0 and score ``at_threshold``.
    """
    kind = dict(docs.dtypes)["doc_id"]
    measured = materialise(
        map_texts(docs.select("doc_id", "text"), _measures, f"doc_id {kind}, measures array<double>"),
        "quality-strengths",
    )
    known = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label")
    labelled = materialise(measured.join(known, "doc_id"), "quality-labelled")
    total, good = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < good < total:
        return measured.select("doc_id", F.lit(0.0).alias("strength"), F.lit(at_threshold).alias("score"))
    groups = materialise(_groups(labelled, good, total - good), "quality-comparisons")
    weights = fit_preferences(groups, _differences, 2 * len(MEASURES), PENALTY)
    strengths = labelled.select(_strength(weights).alias("strength"))
    threshold = column_quantiles(strengths, ["strength"], [1 - good / total]).first().q[0]
    shift = float(np.log(at_threshold / (1 - at_threshold)))
    return measured.select("doc_id", _strength(weights).alias("strength")).withColumn(
        "score", 1 / (1 + F.exp(F.lit(threshold - shift) - F.col("strength")))
    )
