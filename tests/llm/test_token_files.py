"""Token files against the tokenizer's own ids, and searches inside a wavelet matrix."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from stagehand.llm.token_files import WordEncoder, read_token_files, write_token_files
from stagehand.llm.wavelet import WaveletMatrix


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_are_encoded_as_in_their_text(tokenizer):
    from tokenizers import Tokenizer

    whole, words, rng = Tokenizer.from_file(tokenizer), WordEncoder(tokenizer), random.Random(1)
    letters = " \n\t\r\x0b\x1c\xa0 　 ab's'll12!?é²3日\x85—"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 14))) for _ in range(5000)]
    assert [np.frombuffer(x, "<u4").tolist() for x in words.encode(texts)] == [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]


def test_words_that_come_up_again_stay_known(tokenizer):
    encoder = WordEncoder(tokenizer, most=2)
    encoder.encode(["one two three"])
    code = encoder.known[" two"]
    encoder.encode(["five two"])
    assert set(encoder.known) == {"five", " two"} and encoder.known[" two"] is code


def test_files_give_back_the_ids_in_order(spark, scratch_dir, tokenizer):
    from tokenizers import Tokenizer

    docs = {9: "Hello  world", 2: None, 5: "", 70: "the end\n" * 5000, -3: "日本 text", 8: "Hello  world"}
    df = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, part int").repartition(3)
    write_token_files(df, tokenizer, f"{scratch_dir}/files")
    encode, want, start = Tokenizer.from_file(tokenizer).encode, set(), 0
    for i in sorted(docs):
        ids = np.array([*encode(docs[i] or "", add_special_tokens=False).ids, 0], "<u4")
        want.add((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(r) for r in read_token_files(spark, f"{scratch_dir}/files").collect()} == want
    write_token_files(df.limit(0), tokenizer, f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("size,most", [(0, 1), (1, 1), (513, 3), (5000, 50_000), (3000, 100_000)])
def test_wavelet_matrix_answers_as_the_plain_ids(size, most):
    ids = np.random.default_rng(size).zipf(1.3, size) % most
    matrix = WaveletMatrix.of(ids)
    assert (matrix.ids() == ids).all()
    for token in {0, 1, 2, most, *ids[:20].tolist()}:
        assert matrix.count(token) == (ids == token).sum()
        assert matrix.count(token, size // 2) == (ids[: size // 2] == token).sum()
        assert matrix.positions(token).tolist() == np.flatnonzero(ids == token).tolist()
    assert [matrix.access(i) for i in range(0, size, 97)] == ids[::97].tolist()
