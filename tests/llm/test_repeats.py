"""Removal of repeated bytes against a plain version."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from stagehand.llm.repeats import suffixes, without_repeats


def plain(docs: dict[int, str | None]) -> dict[int, tuple]:
    texts = {i: (t or "").encode() for i, t in docs.items()}
    seen = Counter(t[s : s + 200] for t in texts.values() for s in range(len(t) - 199))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for s in range(len(t) - 199):
            if seen[t[s : s + 200]] > 1:
                gone[s : s + 200] = b"\1" * 200
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        out[i] = (bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), spans)
    return out


def test_cut_documents_equal_a_plain_version(spark):
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abcdefgh é日\n") for _ in range(n))
    passages = [text(n) for n in (150, 199, 200, 260, 700)]
    docs: dict[int, str | None] = {i: text(rng.randint(0, 300)).join(rng.choice([*passages, text(50)]) for _ in range(rng.randint(1, 5))) for i in range(120)}
    near = docs[5] * 2 + text(900)
    docs |= {200: near, 201: near[:700] + "x" + near[701:], 202: near, 203: None, 204: "", 205: "a" * 199, 206: "b" * 201, 207: "cd" * 400, 208: text(30) * 40}
    df = spark.createDataFrame([(i, t, 1, 1) for i, t in docs.items()], "doc_id long, text string, start int, first long")
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in without_repeats(df).collect()} == plain(docs)
    assert without_repeats(df.limit(0)).count() == 0


def test_every_window_of_a_long_text_has_one_suffix():
    data = np.frombuffer(random.Random(1).randbytes(1_200_000), np.uint8)
    ends = 0
    for _, _, start, size, _ in suffixes(data, np.array([len(data)])):
        assert start[0] == ends and (start[1:] == (start + size)[:-1]).all()
        ends = start[-1] + size[-1]
    assert ends == len(data) - 199
