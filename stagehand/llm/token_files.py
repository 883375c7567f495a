"""Token ids of a corpus in compressed files that can be read, counted and searched in place.

Documents are written in ascending doc_id order.  Each row of the Parquet files
is one shard: a wavelet matrix over the ids of about a million tokens, with the
ids and lengths of its documents.  Spark writes and reads the files, so they can
be kept in any store it reaches, and a lost task is simply run again.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.llm.common import documents_of, pieces
from stagehand.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 20
SHARD = "part int, seq int, n_tokens long, doc_ids binary, lengths binary, zeros binary, planes binary"
#: Unicode white space, some letters, and ASCII other than letters.
SPACE = r"\t-\r \x85\xa0  -     　"
LETTER = r"A-Za-zÀ-ÖØ-öø-ʯ"
OTHER = r"\x00-@\[-`{-\x7f"
#: Byte-level pre-tokenisers always cut before white space, and between a letter and ASCII that is none.
WORDS = re.compile(f"[{SPACE}]*[{LETTER}]+(?=[{OTHER}]|$)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
CACHED_WORDS = 400_000


class WordEncoder:
    """Encodes texts with a byte-level tokenizer file, each different word once as long as it is among the ``most`` remembered."""

    def __init__(self, path: str, most: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.most = Tokenizer.from_file(path), {}, most
        vocabulary = self.tokenizer.get_vocab()
        #: Whether a token starts with a space or a line feed, as byte-level vocabularies write them.
        self.starts = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts[[i for token, i in vocabulary.items() if token[:1] in ("Ġ", "Ċ")]] = True

    def _learn_letters(self, words: list[str], before: str = "") -> None:
        """Encode words of letters in one go, as one text; the space or line feed that each starts with parts their ids again.

        Words that start with neither get a line feed ``before`` them, whose id is dropped.
        """
        if not words:
            return
        ids = np.array(self.tokenizer.encode_batch_fast([before + before.join(words)], add_special_tokens=False)[0].ids, "<u4")
        cuts, data, skip = (4 * np.append(np.flatnonzero(self.starts[ids]), len(ids))).tolist(), ids.tobytes(), 4 * len(before)
        self.known.update(zip(words, [data[a + skip : b] for a, b in zip(cuts, cuts[1:])], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        words = [WORDS.findall(t) for t in texts]
        seen = set().union(*words)
        if len(self.known) > self.most:
            # Words that come up again are likely to be frequent ones.
            self.known = {w: self.known[w] for w in seen.intersection(self.known)}
        new = seen.difference(self.known)
        spaced, bare = [w for w in new if w[0] in " \n" and w[1:].isalpha()], [w for w in new if w.isalpha()]
        self._learn_letters(spaced)
        self._learn_letters(bare, "\n")
        rest = list(new.difference(spaced, bare))
        for word, code in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(code.ids, "<u4").tobytes()
        get = self.known.__getitem__
        return [b"".join(map(get, w)) for w in words]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept with the words it has seen for the next tasks of this process."""
    return WordEncoder(path)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode each text, append ``end_id`` and write all ids in ascending doc_id order to ``path``.

    A null text is an empty one and leaves the end id alone; rows with a null doc_id
    are left out; rows that share a doc_id stay beside each other.
    """
    end = np.array([end_id], "<u4").tobytes()

    def shard(seq: int, ids: list[int], codes: list[bytes]) -> pa.RecordBatch:
        from pyspark import TaskContext

        matrix = WaveletMatrix.of(np.frombuffer(b"".join(codes), "<u4"))
        row = {
            "part": TaskContext.get().partitionId(), "seq": seq, "n_tokens": matrix.size,
            "doc_ids": np.array(ids, "<i8").tobytes(),
            "lengths": np.array([len(c) // 4 for c in codes], "<u4").tobytes(),
            "zeros": matrix.zeros.tobytes(), "planes": matrix.planes.tobytes(),
        }
        types = [pa.int32(), pa.int32(), pa.int64()] + [pa.binary()] * 4
        return pa.record_batch([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ids, codes, held, seq = shared_encoder(tokenizer), [], [], 0, 0
        for batch in (part for b in batches for part in pieces(b)):
            for doc_id, code in zip(batch.column("doc_id").to_pylist(), encoder.encode([t or "" for t in batch.column("text").to_pylist()])):
                ids.append(doc_id)
                codes.append(code + end)
                held += len(codes[-1]) // 4
                if held >= SHARD_TOKENS:
                    yield shard(seq, ids, codes)
                    ids, codes, held, seq = [], [], 0, seq + 1
        if ids:
            yield shard(seq, ids, codes)

    ordered = documents_of(docs).where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, SHARD).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, decoded from the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it.
    """
    files = spark.read.parquet(path)
    # One row per written partition, so this window stays small whatever the corpus holds.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    first = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    shards = files.select("part", "seq", "n_tokens").join(first, "part")
    within = Window.partitionBy("part").orderBy("seq")
    starts = shards.select("part", "seq", (F.col("part_start") + F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("shard_start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            matrix = WaveletMatrix(row["n_tokens"], np.frombuffer(row["zeros"], np.int64), np.frombuffer(row["planes"], np.uint8))
            ids, lengths = matrix.ids().astype("<u4").tobytes(), np.frombuffer(row["lengths"], "<u4").astype(np.int64)
            ends = lengths.cumsum()
            sums = [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
            columns = [np.full(len(ends), row["part"], np.int32), np.full(len(ends), row["seq"], np.int32), np.frombuffer(row["doc_ids"], "<i8"), ends - lengths, lengths, np.array(sums, np.int64)]
            yield pa.record_batch([pa.array(c) for c in columns], ["part", "seq", "doc_id", "offset", "n_tokens", "ids_crc32"])

    documents = files.mapInArrow(unpack, "part int, seq int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return documents.join(starts, ["part", "seq"]).select("doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
