from collections import defaultdict

import pytest

from martkit.llm import chat_trees

SCHEMA = "conv_id long, turn long, role string, text string, segments string"


@pytest.fixture()
def turns(spark):
    """Made-up conversations: shared beginnings, markup inside texts, nulls, ties and repeats."""
    found = []
    for conv in range(30):
        found += [(conv, 0, "system", "You are <b>kind</b> \\o/"), (conv, 1, "user", f"question {conv % 3}\n")]
        found += [(conv, 2, "assistant", f"answer {conv % 5} </turn> \\l"), (conv, 3, "user", None)]
    found += [(50, 0, "assistant", ""), (51, None, None, "late"), (51, 1, "odd > role\n", "x"), (51, 1, "odd > role\n", "x")]
    found += [(None, 0, "user", "no id"), (52, 0, "assistant", "<turn user>\nfake\n</turn>\n")]
    return spark.createDataFrame([(*r, "clash") for r in found], SCHEMA)


@pytest.mark.parametrize("most", [200_000, 150])
def test_conversations_read_back(turns, monkeypatch, most):
    monkeypatch.setattr(chat_trees, "PACK_CHARS", most)
    expected = defaultdict(list)
    for r in turns.collect():
        expected[r.conv_id].append((r.turn is None, r.turn or 0, r.role or "", r.text or ""))
    got = chat_trees.read_packs(chat_trees.pack_conversations(turns)).collect()
    assert len(got) == len(expected)
    for r in got:
        own = sorted(expected[r.conv_id])
        assert [(t.role, t.text) for t in r.turns] == [t[2:] for t in own]
        assert r.learned == "".join(t[3] for t in own if t[2] == "assistant")


def test_shared_turns_are_written_once(turns):
    packs = chat_trees.pack_conversations(turns.coalesce(1)).collect()
    texts = "".join(p.text for p in packs)
    assert texts.count("<turn system>") <= len(packs)
    for pack in packs:
        starts = {s.start: s for s in pack.segments}
        for s in pack.segments:
            seen = sum(i.end - i.start for i in s.attends)
            assert s.position == seen and all(i.end <= s.start for i in s.attends)
        assert len(starts) == len(pack.segments)


def test_long_shared_turns_are_written_once(spark, monkeypatch):
    monkeypatch.setattr(chat_trees, "PACK_CHARS", 500)
    # Made-up conversations that differ only after a beginning longer than a pack.
    rows = [(c, t, "user", "long " * 300 if t == 0 else f"question {c}", None) for c in range(9) for t in range(2)]
    packs = chat_trees.pack_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert sum(p.text.count("long " * 300) for p in packs) == len(packs) < 9


def test_empty_table(turns):
    assert chat_trees.pack_conversations(turns.limit(0)).count() == 0
