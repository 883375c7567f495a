"""Neighbours found by the forest against all cosines."""

from __future__ import annotations

import numpy as np

from stagehand.llm import hash_forest
from stagehand.llm.hash_forest import nearest


def test_most_nearest_vectors_are_found(spark, monkeypatch):
    monkeypatch.setattr(hash_forest, "PART_ROWS", 900)
    monkeypatch.setattr(hash_forest, "BLOCK_ROWS", 20)
    x = np.random.default_rng(3).normal(size=(2000, 64)).astype(np.float32)
    x[1999], x[1998] = x[50], 2 * x[50]
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, part int")
    rows = nearest(df, df.where("vec_id % 50 = 0")).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    right = 0
    for q in range(0, 2000, 50):
        found = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == q)
        assert [r[0] for r in found] == [1, 2, 3, 4, 5] and q not in {r[1] for r in found}
        scores = unit @ unit[q]
        np.testing.assert_allclose([r[2] for r in found], [scores[r[1]] for r in found], rtol=1e-12)
        scores[q] = -2
        right += len({r[1] for r in found} & set(np.argsort(-scores)[:5].tolist()))
    assert right >= 0.9 * 200


def test_odd_vectors_take_no_part(spark):
    odd = [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [0.0, 0.0]), (4, None), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, []), (9, [1.0]), (10, [1.0, 2.0]), (10, [1.0, 2.0]), (11, [-1.0, 1e30])]
    df = spark.createDataFrame(odd, "vec_id long, embedding array<double>")
    rows = {(r.query_id, r["rank"], r.vec_id) for r in nearest(df, df).collect()}
    assert rows == {(1, 1, 2), (1, 2, 10), (1, 3, 11), (2, 1, 1), (2, 2, 10), (2, 3, 11), (10, 1, 1), (10, 2, 2), (10, 3, 11), (11, 1, 1), (11, 2, 2), (11, 3, 10)}
    assert nearest(df.limit(0), df).count() == 0
