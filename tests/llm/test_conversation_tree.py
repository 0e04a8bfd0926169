import hashlib
import random
from collections import defaultdict

import pytest

from martkit.llm import conversation_tree as tree


def by_hand(turns, others=()):
    """Every node with its figures, from the sequences of turns themselves."""
    talks = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in turns:
        talks[conv].append((turn is not None, turn, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(found, key=lambda t: t[:2] if t[0] else (False,))] for c, found in talks.items()}
    members = defaultdict(list)
    for conv, found in talks.items():
        for d in range(len(found) + 1):
            members[tuple(found[:d])].append(conv)
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(not any(q[:-1] == p for q in members if q) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(path))
        out.append((
            len(path), min(convs), min(members[path[:-1]]) if path else None, len(convs), len(children), leaves, saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def made(spark, turns):
    return spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(5)
    rows = []
    for conv in range(120):
        # A third of the conversations are alike.
        words = "ab" * 3 if conv % 3 == 0 else "".join(rng.choice("aé ") for _ in range(rng.randrange(8)))
        rows += [(conv, turn, rng.choice([None, "user"]) if turn > 3 else "user", word * 5) for turn, word in enumerate(words)]
    return rows


@pytest.mark.parametrize("cells", [1, 40, tree.CELLS])
def test_nodes_equal_those_found_by_hand(spark, talks, monkeypatch, cells):
    for row in range(0, len(talks), 17):
        talks[row] = (*talks[row][:3], None)
    split = tree._blocks
    # Small blocks, so that nodes go on over many cuts; the functions run in other processes.
    def blocks(batches):
        tree.CELLS = cells
        yield from split(batches)

    monkeypatch.setattr(tree, "_blocks", blocks)
    others = spark.createDataFrame([(5000,), (5001,), (3,), (None,)], "conv_id long")
    assert result(tree.conversation_tree(made(spark, talks), others)) == by_hand(talks, (5000, 5001))


def test_odd_rows(spark):
    long_text = "word " * 200_000
    turns = [(1, None, "user", "first"), (1, 0, "user", None), (1, 0, "user", None), (2, 3, None, long_text), (-4, 1, "user", "first")]
    df = made(spark, turns + [(None, 1, "user", "nobody")])
    extra = df.selectExpr("*", "turn AS node", "text AS ends", "conv_id AS depth")
    assert result(tree.conversation_tree(extra)) == by_hand(turns)
    assert result(tree.conversation_tree(df.limit(0))) == []


def test_one_very_long_conversation(spark):
    turns = [(1, t, "user", str(t % 7)) for t in range(3000)] + [(2, t, "user", str(t % 7)) for t in range(1500)]
    found = result(tree.conversation_tree(made(spark, turns)))
    assert len(found) == 3001 and sum(r[5] == 1 for r in found) == 3001
    assert max(r[6] for r in found) == 1500
