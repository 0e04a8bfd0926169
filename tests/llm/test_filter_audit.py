import re
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from martkit.llm.filter_audit import audit_text_filters, compare_orders


def failures(rows):
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and i > first.get(text, i),
        }
        yield i, source or "", {name for name, f in failed.items() if f}


def by_hand(rows, good, toxic):
    """Run the filters one after the other, in every order."""
    parts, found = defaultdict(list), {}
    for doc in failures(rows):
        parts[doc[1]].append(doc)
    for part, docs in parts.items():
        by_filter = defaultdict(int)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[2]]
                left = [d for d in left if name not in d[2]]
                by_filter[name] += len(gone)
                failing = sum(name in d[2] for d in docs)
                found[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(d[2] == {name} for d in docs),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone),
                ]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(by_filter[order[step - 1]])
    return found


def test_every_order_equals_running_the_filters(spark, rows):
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join(words), " ".join(words[:20]), "Same " * 80, "ODD # " + " ".join(words), " ".join(words).upper(), "", None, "é" * 5000, "a | b"]
    found = [(i, texts[i * 7 % len(texts)], ["web", "", None, "books"][i % 4]) for i in range(90)]
    # Repeated rows, and rows without an id.
    found += [(3, texts[3], "web")] * 3 + [(None, texts[0], "web"), (None, "alone", None)]
    labels = spark.createDataFrame([(i, i % 3 == 0, i % 5 == 0) for i in range(80)], "doc_id long, quality boolean, toxic boolean")
    labels = labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in ("quality", "toxic")])
    got = audit_text_filters(rows(*found), labels).collect()
    good, toxic = ({i for i in range(80) if i % n == 0} for n in (3, 5))
    expected = by_hand(found, good, toxic)
    assert len(got) == len(expected) == 3 * 600
    assert {tuple(r[:3]): list(r[3:]) for r in got} == expected


def test_empty_table_and_bad_filters(spark, rows):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_text_filters(rows((1, "a", "s")).limit(0), labels).count() == 0
    with pytest.raises(ValueError):
        compare_orders(labels, {})
    with pytest.raises(ValueError):
        compare_orders(labels, {c: F.lit(True) for c in "ABCDEFG"})
