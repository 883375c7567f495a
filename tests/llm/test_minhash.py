"""Fingerprints of documents against exact likeness, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from stagehand.llm.minhash import as_text, likeness, with_fingerprint, with_following
from stagehand.llm.queries import edited_fingerprints


def shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(90)) for _ in range(n))


def test_likeness_is_close_to_the_shared_part_of_shingles(spark):
    rng = random.Random(5)
    pairs = []
    for n in (1, 3, 5, 8, 20, 60, 300, 2000):
        a = made_up(rng, n)
        pairs += [(a, a), (a, made_up(rng, n)), (a, a + " " + made_up(rng, n)), (a, " \n".join(a.upper().split(" ")) + "\t")]
    pairs += [("", None), ("", "word"), (" \n ", ""), ("one", "two")]
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(pairs, "a string, b string"), "a", "x"), "b", "y")
    for row in df.select("a", "b", likeness("x", "y").alias("near"), as_text("x").alias("t"), as_text("y").alias("u")).collect():
        a, b = shingles(row.a or ""), shingles(row.b or "")
        exact = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(row.near - exact) < 0.13, (row.a[:40], row.b and row.b[:40])
        assert len(row.t) == 256 and (row.t == row.u) == (exact == 1.0)


@pytest.mark.parametrize("ids", [[], [7], [3, 1, 2], [None, 5, 5, None, 9], list(range(500, 0, -3)), [1] * 40 + [2, 3]])
def test_each_row_is_given_the_next_one(spark, ids):
    rows = [(i, f"t{n:03}") for n, i in enumerate(ids)]
    got = with_following(spark.createDataFrame(rows, "id long, text string"), "id", ["text"]).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want = {text: order[(n + 1) % len(order)][1] for n, (_, text) in enumerate(order)}
    assert {r.text: r.next_text for r in got} == want and len(got) == len(ids)


def test_edited_documents(spark, scratch_dir):
    texts = [(4, "añb𝄞cd"), (9, None), (11, "x"), (12, "one two three four five six"), (30, "")]
    spark.createDataFrame([(i, t, "other column") for i, t in texts], "doc_id long, text string, own string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r for r in edited_fingerprints(spark, scratch_dir).collect()}
    for n, (i, text) in enumerate(texts):
        text, following = text or "", texts[(n + 1) % len(texts)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (text == edited)
    assert got[30].near_next < 0.2 and got[9].near_edited == 1
