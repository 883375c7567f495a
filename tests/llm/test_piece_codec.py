"""SentencePiece ids and texts against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest

from stagehand.llm.piece_codec import encode_pieces


def test_ids_and_texts_equal_the_library(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, rng = SentencePieceProcessor(model_file=path), random.Random(1)
    letters = " \n\t  aeinrst the▁ing日本é😀\x00.,0123=--__  "
    docs = dict(enumerate("".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(2000)))
    docs |= {5000: None, 5001: "", 5002: "Ein langer Text. " * 4000, 5003: "ab" * 9000}
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs.items()], "doc_id long, text string, piece_ids string")
    for r in encode_pieces(df, path).collect():
        ids = library.encode(docs[r.doc_id] or "")
        assert (r.piece_ids, r.n_pieces, r.decoded) == (ids, len(ids), library.decode(ids))
        assert r.decoded == (docs[r.doc_id] or "").replace("▁", " ")
    assert encode_pieces(df.limit(0), path).count() == 0
