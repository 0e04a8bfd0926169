from collections import defaultdict

import pytest

from martkit.llm.mixing import mix_sources, mixed_documents


def by_source(df):
    taken, targets, sizes = defaultdict(int), {}, defaultdict(int)
    for r in df.collect():
        taken[r.source] += r.taken
        targets[r.source] = r.target
        sizes[r.source] += r["size"]
        assert 0 <= r.taken <= 3 * r["size"]
    return taken, targets, sizes


def expected_targets(sizes):
    """Hand out all words by weight again and again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    capped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in capped]
        left = total - sum(capped.values())
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s: 3.0 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return capped | share
        capped |= over


def test_targets_are_met_and_capped(rows):
    found = [(i, "w " * (i % 7 + 1), "abcde"[i % 5]) for i in range(400)]
    found += [(1000, "one two three", "tiny"), (1001, None, None), (1002, "a b", None), (1003, " \n", "blank")]
    taken, targets, sizes = by_source(mix_sources(rows(*found)))
    for source, target in expected_targets(sizes).items():
        assert targets[source] == pytest.approx(target)
        assert taken[source] == pytest.approx(target, abs=1)
    assert taken["tiny"] == 9 and taken["blank"] == 0


def test_reruns_agree_and_rows_repeat(documents):
    first = sorted((r.doc_id, r.taken) for r in mix_sources(documents).collect())
    assert first == sorted((r.doc_id, r.taken) for r in mix_sources(documents.repartition(7)).collect())
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert words == pytest.approx(sum(t for _, t in first), rel=0.2)


def test_repeated_rows_and_empty_table(rows):
    same = rows(*[(1, "a b c", "s")] * 5, (2, "d", "t"))
    taken, _, _ = by_source(mix_sources(same))
    assert abs(taken["s"] + taken["t"] - 16) <= 5
    assert mix_sources(same.limit(0)).count() == 0
    assert mixed_documents(same.limit(0)).count() == 0
