"""Hard negatives against a search of all rows, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

import stagehand.llm.negatives as negatives
from stagehand.llm.negatives import SignCodes, hard_negatives, whole_products
from stagehand.llm.queries import mined_negatives


def by_hand(rows, anchors):
    """All (anchor, positive, rank, negative, scores), from every pair of rows."""
    out = set()
    for a, label, v in anchors:
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a and len(w) == len(v))
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            fit = [(n, i) for n, i, other in scored if other != label and 80 * -s <= 100 * -n <= 100 * -s]
            out |= {(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fit[:5], 1)}
    return out


@pytest.mark.parametrize("size", [3, 64, 70])
def test_scores_lie_within_their_bounds(size):
    rng = np.random.default_rng(size)
    x = np.vstack([np.floor(rng.normal(size=(400, size)) * 256), np.zeros((1, size)), np.full((1, size), 1e200)])
    codes = SignCodes(x)
    for q in (x[0], x[-2], x[-1], np.floor(rng.normal(size=size) * 9)):
        low, high = codes.bounds(q)
        with np.errstate(over="ignore", invalid="ignore"):
            exact = x / codes.scale @ (q / max(abs(q).max(), 1)) * codes.scale * max(abs(q).max(), 1)
            assert ((low <= exact) & (exact <= high) | ~np.isfinite(exact)).all()
    narrow = SignCodes(np.vstack([x[:1], -x[:1]]))
    assert narrow.bounds(x[0])[1][1] < 0 < narrow.bounds(x[0])[0][0]  # an opposite vector is told apart without its score


def test_huge_products_are_exact_or_the_nearest_long():
    v = np.array([[2.0**40, 3.0], [2.0**60, 2.0**60], [-(2.0**300), 1.0]])
    assert whole_products(v, np.array([2.0**20, 1.0])).tolist() == [2**60 + 3, 2**63 - 1, -(2**63)]


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "PART_ROWS", 120)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 15)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 8))
    rows = [(i, int(i % 3 == 0) + int(i % 5 == 0), np.floor((centres[i % 4] + rng.normal(size=8) / 3) * 20).tolist()) for i in range(400)]
    rows += [(1000 + i, 1, rows[0][2]) for i in range(30)] + [(2000, 0, [1.0, 2.0]), (2001, 0, [1.0, 2.0]), (2002, 7, [1.0, 2.0]), (2003, 7, [0.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>")
    anchors = [r for r in rows if r[0] % 10 == 0]
    odd = spark.createDataFrame([(1, None, [1.0]), (2, 1, None), (3, 1, [None, 1.0]), (None, 1, [1.0]), (4, 1, [])], df.schema).where("vec_id is null or label is null or vector is null or size(vector) < 8")
    got = hard_negatives(df.union(df).union(odd.withColumn("vec_id", odd.vec_id + 5000)), df.where("vec_id % 10 = 0")).collect()
    assert {tuple(r) for r in got} == by_hand(rows, anchors) and len(got) == len({tuple(r) for r in got}) > 100
    assert hard_negatives(df.limit(0), df.limit(0)).collect() == []


def test_labels_and_steps_of_stored_vectors(spark, scratch_dir):
    rng = np.random.default_rng(8)
    rows = [(i, int(rng.integers(10)), rng.normal(size=4).tolist(), "x") for i in range(300)]
    odd = [(300, None, [1.0] * 4, "x"), (301, 1, None, "x"), (302, 1, [math.nan, 1.0, 1.0, 1.0], "x"), (303, 1, [None, 1.0, 1.0, 1.0], "x"), (304, 2, [math.inf] * 4, "x")]
    spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>, vector string").write.parquet(f"{scratch_dir}/embeddings.parquet")
    whole = [(i, (label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows]
    assert {tuple(r) for r in mined_negatives(spark, scratch_dir).collect()} == by_hand(whole, [r for r in whole if r[0] % 100 == 0])
