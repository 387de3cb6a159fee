import numpy as np

from termsight.llm.cross_polytope import _search, nearest_vectors, rotate

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain_nearest(rows, query, k):
    usable = {i: np.array(v, dtype=np.float32).astype(float) for i, v, _ in rows
              if i is not None and v is not None and len(v) == 12 and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    if query not in usable:
        return []
    scores = sorted((-float((usable[query] * v).sum()), i) for i, v in usable.items() if i != query)
    return [i for _, i in scores[:k]]


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    shifted = [centres[i % 6] + 0.6 * rng.normal(size=12) for i in range(700)]
    rows = [(i, (v / np.linalg.norm(v)).tolist(), "") for i, v in enumerate(shifted)]
    rows += [(700 + i, rows[7][1], "") for i in range(60)]
    rows += [(800, None, ""), (801, [0.0] * 12, ""), (802, [float("nan")] * 12, ""), (803, [None] * 12, ""), (804, [1.0] * 3, ""), (None, [1.0] * 12, "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in sorted(nearest_vectors(vectors, vectors.where("vec_id % 10 = 0"), k=8).collect(), key=lambda r: r.rank):
        found.setdefault(r.query_id, []).append(r.vec_id)
    expected = {q: plain_nearest(rows, q, 8) for q in range(0, 810, 10)}
    expected = {q: near for q, near in expected.items() if near}
    assert found.keys() == expected.keys() and all(len(near) == 8 for near in found.values())
    assert np.mean([len(set(found[q]) & set(near)) / 8 for q, near in expected.items()]) >= 0.9
    assert found[700] == expected[700] == [7, *range(701, 708)], "equal vectors come in the order of their ids"


def test_few_candidates_are_all_returned(spark):
    rng = np.random.default_rng(5)
    vectors = spark.createDataFrame([(i, rng.normal(size=12).tolist(), "") for i in range(15)], SCHEMA)
    found = nearest_vectors(vectors, vectors.where("vec_id < 3"), k=20).collect()
    assert len(found) == 3 * 14
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).collect() == []


def test_rotation_keeps_inner_products():
    x = np.random.default_rng(0).normal(size=(9, 12))
    assert np.allclose(rotate(x, 3) @ rotate(x, 3).T, x @ x.T)


def test_equal_scores_at_the_cut_go_to_the_smaller_id(spark):
    signs = np.unique(np.random.default_rng(3).choice([-1.0, 1.0], (900, 12)), axis=0)
    signs = np.random.default_rng(4).permutation(signs)
    index = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(signs)], "node long, vector array<float>")
    queries = index.where("node < 40").withColumnRenamed("node", "query")
    found = {}
    for r in _search(index, queries, k=5, tables=1, probes=32, seed=0, block=4096).collect():
        found.setdefault(r.query, set()).add(r.node)
    scores = signs @ signs.T
    assert found == {q: set(np.lexsort((np.arange(len(signs)), -scores[q]))[:6].tolist()) for q in range(40)}
