"""Language-model scores from a weighted backoff automaton that grows with the corpus.

Every n-gram of the texts learned from is a state.  It falls back to the state without its
first word, at a cost that shrinks the more often the state was seen; the chance of a word
mixes what each state on this path has counted.  So a state is just its count, and a text
needs the counts of its own n-grams only.

Tasks deal with a chunk of documents at a time.  A chunk sends each of its n-grams once, as
sorted and packed hashes, to the part of all hashes it belongs to; the counts of the whole
corpus come back in the same order.  No task holds more than its chunk or its part, and no
n-gram is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.llm.common import byte_texts, documents_of, pieces, stored

ORDER = 3
#: Falling back from a history of one and of two words weighs as much as this many sightings of it,
#: times the root of how often it was seen: the more often, the more words are known to follow.
FALLBACK = (12.0, 8.0)
CACHED_WORDS = 200_000
#: Bytes of text in a chunk, and tokens of the corpus for each part of the hashes.
CHUNK_BYTES, PART_TOKENS = 8 << 20, 2_000_000
KEY_BITS = 60
#: The token after the last word of a text.  No word is empty.
END = b""


def tokens(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end."""
    return [*text.lower().split(), END]


def word_hash(word: bytes) -> int:
    value = xxhash.xxh64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


class _Hashes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = word_hash(word)
        return found

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the tokens of all texts one after another, and how many each text has."""
        found, sizes = [], []
        for text in texts:
            words = tokens(text)
            sizes.append(len(words))
            found.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        return np.concatenate(found), np.array(sizes, np.int64)


def pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes in this order."""
    mixed = (a.view(np.uint64) * np.uint64(0x9E3779B185EBCA87)) ^ (b.view(np.uint64) + np.uint64(0x165667B19E3779F9))
    for factor in (0xC2B2AE3D27D4EB4F, 0x9E3779B185EBCA87):
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(factor)
    return (mixed ^ mixed >> np.uint64(29)).view(np.int64)


def ngrams(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(keys, mask) for each length up to ``ORDER``: the n-gram that ends at each word, where there is one.

    ``words`` starts with an end.  Only pairs look back over the end of a text.
    """
    keys, whole = words, np.ones(len(words), bool)
    inside = whole[1:]
    for _ in range(ORDER):
        yield keys, np.append(False, whole[1:])
        keys = np.append(0, pair_hash(keys[:-1], keys[1:]))
        whole = np.append(False, whole[:-1] & inside)
        inside = words[:-1] != word_hash(END)


def sent_keys(keys: np.ndarray) -> np.ndarray:
    """Keys as chunks exchange them: the first 60 bits, of which ten billion n-grams share one in a hundred million."""
    return keys.view(np.uint64) >> np.uint64(64 - KEY_BITS)


def packed(values: np.ndarray) -> bytes:
    """Integers compressed byte plane by byte plane, since most have few high digits."""
    size = values.dtype.itemsize
    return pa.compress(values.view(np.uint8).reshape(-1, size).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, count: int, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data, count * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(dtype).ravel()


_CHUNK = "chunk long, doc_ids array<long>, learn array<boolean>, sizes array<long>, n_tokens long, vocabulary binary, places binary"


def _read_chunks(chunk_bytes: int):
    """Chunks of documents as places in a vocabulary of word hashes, the most frequent first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk, hashes = TaskContext.get().partitionId() << 32, _Hashes()
        for batch in (p for b in batches for p in pieces(b, limit=chunk_bytes)):
            words, sizes = hashes.read(byte_texts(batch.column("text")))
            vocabulary, places, n = np.unique(words, return_inverse=True, return_counts=True)
            order = np.argsort(-n, kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            row = {
                "chunk": pa.array([chunk]),
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "learn": pa.array([batch.column("learn").to_pylist()], pa.list_(pa.bool_())),
                "sizes": pa.array([sizes]), "n_tokens": pa.array([len(words)]),
                "vocabulary": pa.array([vocabulary[order].tobytes()]), "places": pa.array([packed(rank[places])]),
            }
            yield pa.record_batch(list(row.values()), list(row))
            chunk += 1

    return run


def _chunk_words(row: pa.RecordBatch) -> np.ndarray:
    """Word hashes of a chunk, with an end before the first."""
    vocabulary = np.frombuffer(row.column("vocabulary")[0].as_py(), np.int64)
    return np.append(word_hash(END), vocabulary[unpacked(row.column("places")[0].as_py(), row.column("n_tokens")[0].as_py(), np.int32)])


def _part_keys(parts: int):
    """Sends the n-grams of each chunk, and how often it counts them, to the parts of the hashes they belong to."""
    # Part by part, hashes read as unsigned numbers go up.
    borders = np.array([(i << KEY_BITS) // parts for i in range(1, parts)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            chunk, out = row.column("chunk")[0].as_py(), []
            learn = np.append(False, np.repeat(row.column("learn").flatten().to_numpy(zero_copy_only=False), row.column("sizes").flatten().to_numpy()))
            for size, (keys, whole) in enumerate(ngrams(_chunk_words(row)), 1):
                found, at = np.unique(sent_keys(keys[whole]), return_inverse=True)
                n = np.bincount(at, weights=learn[whole], minlength=len(found)).astype(np.int32)
                cuts = [0, *np.searchsorted(found, borders).tolist(), len(found)]
                for part, (i, j) in enumerate(zip(cuts, cuts[1:])):
                    if i < j:
                        out.append((size, part, chunk, j - i, packed(np.diff(found[i:j], prepend=np.uint64(0))), packed(n[i:j])))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), _KEY_TYPES)], ["size", "part", "chunk", "n_keys", "keys", "counts"])

    return run


_KEY_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]


def _add_up(group: pa.Table) -> pa.Table:
    """The counts of all chunks together for each key that a chunk has sent, in the chunk's order.

    The first row also has the sum of all counts and the number of keys counted at all.
    """
    rows = group.select(["n_keys", "keys", "counts"]).to_pylist()
    keys = np.concatenate([unpacked(r["keys"], r["n_keys"], np.uint64).cumsum(dtype=np.uint64) for r in rows])
    found, at = np.unique(keys, return_inverse=True)
    sums = np.bincount(at, weights=np.concatenate([unpacked(r["counts"], r["n_keys"], np.int32) for r in rows]), minlength=len(found)).astype(np.int64)
    ends = np.cumsum([r["n_keys"] for r in rows])
    back = [packed(sums[at[e - r["n_keys"] : e]]) for r, e in zip(rows, ends)]
    once = lambda value: pa.array([int(value)] + [0] * (len(rows) - 1), pa.int64())
    kept = group.select(["size", "part", "chunk", "n_keys"])
    return kept.append_column("counts", pa.array(back, pa.binary())).append_column("total", once(sums.sum())).append_column("distinct", once((sums > 0).sum()))


def _walk(total: int, distinct: int, fallback: tuple[float, ...]):
    """Scores the documents of chunks, given the counts of their n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            sizes, counts = row.column("sizes").flatten().to_numpy(), [[] for _ in range(ORDER)]
            for part in row.column("counted")[0].as_py():
                counts[part["size"] - 1].append(unpacked(part["counts"], part["n_keys"], np.int64))
            starts, history = np.cumsum(sizes) - sizes, None
            for size, (keys, whole) in enumerate(ngrams(_chunk_words(row)), 1):
                _, at = np.unique(sent_keys(keys[whole]), return_inverse=True)
                n = np.zeros(len(keys))
                n[whole] = np.concatenate(counts[size - 1])[at] if len(at) else 0
                if size == 1:
                    chance = (n + 1) / (total + distinct + 1)
                    known, base = np.add.reduceat((n > 0)[1:].astype(np.int64), starts), np.add.reduceat(np.log10(chance)[1:], starts)
                    # The chunk's first text follows an end as well, and every text has one.
                    n[0] = n[-1]
                else:
                    seen = np.append(0, history[:-1])
                    back = fallback[size - 2] * np.sqrt(seen + 1)
                    chance[whole] = ((n + back * chance) / (seen + back))[whole]
                history = n
            score = np.add.reduceat(np.log10(chance)[1:], starts)
            columns = [row.column("doc_ids").flatten(), row.column("learn").flatten(), *map(pa.array, (sizes, known, base, score))]
            yield pa.record_batch(columns, ["doc_id", "learn", "n_tokens", "n_known", "base_score", "score"])

    return run


def text_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, learn, n_tokens, n_known, train_tokens, base_score, score) of every text.

    The model learns from the rows for which ``learn`` is true.  Scores are log10
    probabilities: base_score from single counts with one added, score from all n-grams.
    The end of a text is a token, so a null, empty or blank text has one.  Rows keep their
    doc_id, null or repeated; other columns are ignored.  An empty table gives no rows.
    """
    read = documents_of(docs, F.coalesce(learn, F.lit(False)).alias("learn"))
    chunks = stored(read.mapInArrow(_read_chunks(CHUNK_BYTES), _CHUNK))
    parts = -(-(chunks.agg(F.sum("n_tokens")).first()[0] or 1) // PART_TOKENS)
    keys = chunks.mapInArrow(_part_keys(parts), "size int, part int, chunk long, n_keys long, keys binary, counts binary")
    counted = stored(keys.groupBy("size", "part").applyInArrow(_add_up, "size int, part int, chunk long, n_keys long, counts binary, total long, distinct long"))
    sums = counted.where("size = 1").agg(F.sum("total").alias("total"), F.sum("distinct").alias("distinct")).first()
    total, distinct = sums.total or 0, sums.distinct or 0
    by_chunk = counted.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("size", "part", "n_keys", "counts"))).alias("counted"))
    scores = chunks.join(by_chunk, "chunk").mapInArrow(_walk(total, distinct, FALLBACK), "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double")
    return scores.select("doc_id", "learn", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
