import random

import numpy as np

from martkit.llm.quality_ranking import MEASURES, _groups, quality_scores
from martkit.llm.toxicity import toxicity_scores
from martkit.llm.training import fit_logistic, fit_preferences

#: Made-up stand-ins for insults.
INSULTS = ["blargh", "snorf", "grumbit"]


def corpus(count=600):
    """Made-up texts; every fifth is toxic and every seventh is shouted."""
    pick = random.Random(5)
    words = [f"{a}{b}{c}" for a in "bcdfglmnprst" for b in "aeiou" for c in ("n", "r", "s", "t", "l")]
    found = []
    for i in range(count):
        text = pick.choices(words, k=pick.randint(40, 160))
        if i % 5 == 0:
            for _ in range(3):
                text.insert(pick.randrange(len(text)), pick.choice(INSULTS))
        joined = " ".join(text)
        found.append((i, joined.upper().replace(" ", "!! ") if i % 7 == 0 else joined, None))
    return found


def accuracy(scores, threshold, truth):
    held_out = [(r.score >= threshold, truth(r.doc_id)) for r in scores.collect() if r.doc_id % 2]
    return sum(a == b for a, b in held_out) / len(held_out)


def test_toxicity_on_unseen_texts(spark, rows):
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 600, 2)], "doc_id long, label int")
    scores = toxicity_scores(rows(*corpus()), labels)
    assert accuracy(scores, 0.3, lambda i: i % 5 == 0) > 0.97


def test_rare_words_and_all_labels_count(spark, rows):
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 600, 2)], "doc_id long, label int")
    docs = rows(*corpus(), (None, "blargh snorf", None), (None, "blargh snorf", None))
    measures = lambda **most: sorted((r.doc_id or -1, r.ratio, r.lead) for r in toxicity_scores(docs, labels, **most).collect())
    whole = measures()
    assert np.allclose(measures(max_words=20, max_checks=50), whole, atol=1e-9)
    assert whole[0][2] > 0


def test_quality_on_unseen_texts(spark, rows):
    labels = spark.createDataFrame([(i, int(i % 7 != 0)) for i in range(0, 600, 2)], "doc_id long, label int")
    scores = quality_scores(rows(*corpus()), labels)
    assert accuracy(scores, 0.7, lambda i: i % 7 != 0) > 0.97


def test_odd_rows_and_missing_labels(spark, rows):
    odd = rows((1, None, None), (2, "", None), (2, "", None), (None, "a b", None), (4, "x" * 100_000, None), (5, "!", None))
    some = spark.createDataFrame([(1, 0), (4, 1), (5, None), (None, 1)], "doc_id long, label int")
    for labels in (some, some.limit(0)):
        for scored in (toxicity_scores(odd, labels), quality_scores(odd, labels)):
            found = [r.score for r in scored.collect()]
            assert len(found) == 6 and all(0 <= s <= 1 for s in found)
        assert toxicity_scores(odd.limit(0), labels).count() == 0
        assert quality_scores(odd.limit(0), labels).count() == 0


def test_quality_learns_from_every_label(spark):
    measures = [[float(i == j) for j in range(len(MEASURES))] for i in range(4)]
    labelled = spark.createDataFrame([(i, int(i % 9 != 0), measures[i % 4]) for i in range(2000)], "doc_id long, label int, measures array<double>")
    groups = _groups(labelled, 1777, 223).selectExpr("size(good) AS good", "size(poor) AS poor").collect()
    assert [sum(column) for column in zip(*groups)] == [1777, 2 * 223]


def test_preferences_of_a_table_equal_those_of_collected_rows(spark):
    rows = np.random.default_rng(1).normal(0.4, 1, (500, 3))
    table = spark.createDataFrame([(r.tolist(),) for r in rows], "row array<double>").repartition(4)
    read = lambda batch: iter([batch.column("row").flatten().to_numpy().reshape(-1, 3)])
    expected = fit_logistic(rows, np.ones(500), penalty=5.0)
    assert np.allclose(fit_preferences(table, read, 3, penalty=0.01), expected, atol=1e-5)
