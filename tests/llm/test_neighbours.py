import numpy as np

from martkit.llm.neighbours import MultiIndex, nearest_neighbours


def test_recall_against_brute_force(spark):
    random = np.random.default_rng(0)
    centres = random.normal(size=(12, 16))
    points = (centres[random.integers(0, 12, 3000)] + 0.5 * random.normal(size=(3000, 16))).astype(np.float32)
    points[100:400] = points[100]
    table = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)], "vec_id long, embedding array<float>, cell string")
    queries = table.where("vec_id % 50 = 0")
    got = {}
    for r in nearest_neighbours(table, queries, k=20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits, exact = 0, points.astype(float)
    assert len(got) == 60
    for query, found in got.items():
        scores = (exact * exact[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        assert len(found) == 20 and query not in dict(found)
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))
        np.testing.assert_allclose([s for _, s in found], scores[[i for i, _ in found]])
        hits += len({i for i, _ in found} & set(order))
    assert hits >= 0.9 * 60 * 20


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, []), (2, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, table).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [(1, 1, 2), (2, 1, 1)]
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table.where("vec_id = 1"), table.where("vec_id = 1")).count() == 0


def test_cells_come_by_summed_distance():
    random = np.random.default_rng(1)
    index = MultiIndex((np.zeros((9, 2)), np.zeros((9, 2))), np.ones(81, np.int64))
    first, second = random.random(9), random.random(9)
    cells = list(index.visit(first, second))
    sums = [first[c // 9] + second[c % 9] for c in cells]
    assert sorted(cells) == list(range(81)) and sums == sorted(sums)
