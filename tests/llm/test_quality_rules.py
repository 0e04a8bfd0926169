import re
from collections import Counter

from martkit.llm.quality_rules import measure, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            inside.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)), len(inside),
    )


def test_measures_equal_plain_counts(rows, documents):
    odd = [None, "", " \t\n", "a", "a b c d e f g h " * 3, "x\n\nx\nx ", "é# 東京 $$\r\n\x0b|", "w " * 9, "q " * 20_000]
    table = rows(*enumerate_rows(odd)).unionByName(documents, allowMissingColumns=True)
    texts = {r.doc_id: r.text for r in table.collect()}
    for r in measure(table).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == brute(texts[r.doc_id]), r.doc_id


def enumerate_rows(texts):
    return [(-i - 1, t, None) for i, t in enumerate(texts)]


def test_limits_drop_outliers_only(rows):
    plain = " ".join(f"word{i}" for i in range(40))
    found = [(i, f"{plain} n{i}", "s") for i in range(200)] + [(900, plain.replace(" ", " ### "), "s"), (901, None, None)]
    kept = {r.doc_id: r.kept for r in quality_rules(rows(*found)).collect()}
    assert all(kept[i] for i in range(200))
    assert not kept[900] and not kept[901]
    assert quality_rules(rows(*found).limit(0)).count() == 0
