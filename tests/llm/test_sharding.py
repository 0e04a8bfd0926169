from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from martkit.llm import sharding


def test_shares_follow_the_weights_and_few_keys_move(spark):
    keys = spark.range(60_000)
    placed = keys.select(
        *[sharding.shard_of(F.col("id"), w).alias(n) for n, w in {"old": [1, 2, 3], "grown": [1, 2, 3, 2], "closed": [1, 0, 3]}.items()]
    ).toPandas()
    assert (placed["old"].value_counts() / 60_000).to_dict() == pytest.approx({0: 1 / 6, 1: 2 / 6, 2: 3 / 6}, abs=0.01)
    moved = placed[placed["old"] != placed["grown"]]
    assert set(moved["grown"]) == {3} and len(moved) / 60_000 == pytest.approx(0.25, abs=0.01)
    emptied = placed[placed["old"] != placed["closed"]]
    assert set(emptied["old"]) == {1} and set(placed["closed"]) == {0, 2}


@pytest.mark.parametrize("weights", [[], [0.0], [1, -1]])
def test_weights_are_checked(spark, weights):
    with pytest.raises(ValueError):
        sharding.shard_of(F.lit(1), weights)


def test_slots_have_no_gaps_and_reruns_agree(rows, monkeypatch):
    monkeypatch.setattr(sharding, "RUN", 7)
    found = [(i, f"text é{i % 50}", "s") for i in range(500)] + [(1, "again", "s")] * 40 + [(None, None, None)] * 3 + [(None, "", "s"), (2, "", "s")]
    docs = rows(*found)
    plan = sharding.shard_plan(docs, [1.0] * 5).collect()
    slots = defaultdict(list)
    for r in plan:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    expected = Counter((i, len((t or "").encode()) + 8, crc32((t or "").encode())) for i, t, _ in found)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in plan) == expected
    assert sorted(map(str, plan)) == sorted(map(str, sharding.shard_plan(docs.repartition(9), [1.0] * 5).collect()))
    assert sharding.shard_plan(docs.limit(0), [1.0] * 5).count() == 0


def test_written_shards_hold_every_row(spark, rows, scratch):
    docs = rows(*[(i, f"text {i}", "s") for i in range(90)], (None, None, None))
    sharding.write_shards(docs, f"{scratch}/shards", [1, 1, 2], files=2)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(str, back.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert back.where(F.col("shard") != sharding.shard_of(sharding.record_key(back), [1, 1, 2])).count() == 0
