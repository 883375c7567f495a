"""Alignment of two tokenizers against every pair of overlapping tokens, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

import stagehand.llm.alignment as alignment
from stagehand.llm.alignment import aligned_tokens, byte_alphabet

TEXTS = [
    "The cat sat on the mat.", "The cat  sat\non the\tmattress 12345!", None, "", " ", "naïve café 日本語 😀 Übergrößen", "a ▁ b", "<|endoftext|> <s> <0x41>",
    "The cat sat on the mat.", "unbelievably" * 60, "x", "\n\n", "word " * 200,
]


@pytest.fixture()
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def by_hand(texts, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b, alphabet = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), byte_alphabet()
    a.encode_special_tokens = True
    docs = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        x, y = a.encode(" " + (text or ""), add_special_tokens=False), b.encode(text or "")
        xs = [bytes(alphabet[c] for c in t) for t in x.tokens]
        ys = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y]
        if not text or b"".join(xs) != whole or b"".join(ys) != whole:
            docs.append((0, 0, [], []))
            continue
        xe, ye = ([sum(map(len, ts[: i + 1])) for i in range(len(ts))] for ts in (xs, ys))
        groups, i, j = [], 0, 0
        for end in sorted(set(xe) & set(ye)):
            k, m = xe.index(end) + 1, ye.index(end) + 1
            groups.append(",".join(map(str, x.ids[i:k])) + "|" + ",".join(map(str, y[j:m])))
            i, j = k, m
        links = [(p, q) for p, e, s in zip(x.ids, xe, map(len, xs)) for q, f, t in zip(y, ye, map(len, ys)) if e - s < f and f - t < e]
        docs.append((len(x.ids), len(y), groups, links))
    counts = Counter(p for d in docs for p in set(d[3]))
    most: dict[int, int] = {}
    for (p, _), n in counts.items():
        most[p] = max(most.get(p, 0), n)
    return [
        (n, m, len(g), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "", ";".join(g))
        for n, m, g, links in docs
    ]


@pytest.mark.parametrize("chunk", [1, 1 << 20])
def test_against_all_pairs_of_tokens(spark, files, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in aligned_tokens(docs, *files, keep_groups=True).collect()}
    want = by_hand(TEXTS, files)
    assert [got[i] for i in range(len(TEXTS))] == want
    assert want[2][:4] == want[6][:4] == (0, 0, 0, 0)


def test_repeated_ids_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, None)], "doc_id long, text string")
    rows = aligned_tokens(docs, *files).collect()
    assert sorted((r.doc_id or 0, r.count_sum) for r in rows) == [(0, 6), (1, 6), (1, 6), (2, 0)]
    assert aligned_tokens(docs.limit(0), *files).collect() == []
    assert aligned_tokens(docs.where("doc_id = 2"), *files).first().groups_sha256 == ""


def test_words_that_come_up_again_stay_known(files, monkeypatch):
    monkeypatch.setattr(alignment, "KNOWN", 2)
    aligner = alignment.Aligner(*files)
    aligner.align(["one two three"], False)
    code = aligner.b.known[" two"]
    aligner.align(["five two"], False)
    assert set(aligner.a.known) == set(aligner.b.known) == {" five", " two"}
    assert aligner.b.known[" two"] is code and len(aligner.windows) == 2
