import numpy as np
from pyspark.sql import functions as F

from chorus.llm.vector_forest import Forest, nearest


def brute_force(rows, k, every):
    good = [(i, np.array(v, np.float64)) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    out = {}
    for q, a in good:
        if q % every == 0:
            scored = sorted((-float(a @ b), i) for i, b in good if i != q and len(b) == len(a))
            out[q] = scored[:k]
    return out


def search(spark, rows, k):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    out = {}
    for r in nearest(df, F.col("vec_id") % 10 == 0, k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((3000, 24)).astype(np.float32) * rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    x[500:1400] = x[499]  # one vector fills a third of the table
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got, want = search(spark, rows, 20), brute_force(rows, 20, 10)
    assert got.keys() == want.keys()
    hits = [len({i for _, i, _ in got[q]} & {i for _, i in want[q]}) / 20 for q in want]
    assert np.mean(hits) >= 0.9
    for q, found in got.items():
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert found == sorted(found, key=lambda r: (-r[2], r[1]))
        for _, i, score in found:
            assert i != q and abs(score - float(x[q].astype(np.float64) @ x[i].astype(np.float64))) < 1e-9


def test_odd_vectors_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, []), (10, [1.0, 1.0]), (20, [1.0, 1.0, 1.0]), (30, None)]
    got = search(spark, rows, 5)
    want = brute_force(rows, 5, 10)
    assert {q: [(i, s) for _, i, s in f] for q, f in got.items()} == {q: [(i, -s) for s, i in f] for q, f in want.items() if f}
    assert search(spark, [], 5) == {}


def test_trees_together_give_the_best_and_their_ties():
    x = np.array([[1.0, 0.0], [0.0, 1.0], [0.5, 0.5], [0.5, -0.5], [0.1, 0.0]])
    query, row, score = Forest(x, trees=4).search(np.array([[1.0, 0.0], [0.0, 2.0]]), k=2, effort=4)
    assert sorted(zip(query.tolist(), row.tolist(), score.tolist())) == [(0, 0, 1.0), (0, 2, 0.5), (0, 3, 0.5), (1, 1, 2.0), (1, 2, 1.0)]
