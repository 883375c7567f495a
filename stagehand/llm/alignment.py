"""Aligning the tokens that two tokenizers cut the same documents into.

Both tokenizers encode a whole document.  Where tokens of both end at the same byte and
the next ones start with a space, the document is cut; these anchors part it into windows
of a few tokens, mostly words.  A window is aligned once for each pair of id sequences, and
remembered.  How many documents hold a pair of ids linked is counted over the corpus by
Spark: tasks deal with a chunk of documents at a time, so each chunk sends on every pair once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.common import documents_of, pieces, stored
from stagehand.llm.token_files import WordEncoder

#: Bytes of text in a chunk; words and windows that a process remembers at least until there are so many.
CHUNK_BYTES, KNOWN = 2 << 20, 200_000
#: A run of spaces and what follows up to the next one.
WORD = re.compile(" +[^ ]*")
B_MARK = 1 << 31
_CHUNK = (
    "chunk long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, sha256 array<string>, "
    "groups array<string>, pairs array<long>, holders array<long>, ends binary, refs binary, times binary"
)


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class PieceWords:
    """Encodes texts with a SentencePiece model, each different word once as long as it is remembered."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        # If no piece goes on with a space after another character, words don't affect each other.
        self.apart = all("▁" not in p.lstrip("▁") for p in self.pieces)
        is_byte = self.model.is_byte
        self.bytes = [bytes([int(p[3:5], 16)]) if is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(self.pieces)]
        self.known: dict[str, bytes] = {}
        self.changed: set[str] = set()  # known words of which the model changes a byte

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, which starts with a space; none if the model changes a byte of it."""
        words = [WORD.findall(t) for t in texts] if self.apart else [[t] for t in texts]
        seen = set().union(*words)
        if len(self.known) > KNOWN:
            self.known = {w: self.known[w] for w in seen.intersection(self.known)}
            self.changed.intersection_update(self.known)
        new = list(seen.difference(self.known))
        for word, ids in zip(new, self.model.encode([w[1:] for w in new], num_threads=1)):  # the model puts a space before each
            ids = ids if word != " " else [self.model.piece_to_id("▁")]
            self.known[word] = np.array(ids, "<u4").tobytes()
            if b"".join([self.bytes[i] for i in ids]) != word.encode():
                self.changed.add(word)
        get = self.known.__getitem__
        return [b"".join(map(get, w)) if self.changed.isdisjoint(w) else b"" for w in words]


class Aligner:
    """Encodes texts with a byte-level tokenizer file (A) and a SentencePiece model (B) and aligns their tokens."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = WordEncoder(a_path, KNOWN), PieceWords(b_path)
        self.a.tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        alphabet, vocabulary = byte_alphabet(), self.a.tokenizer.get_vocab()
        a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            a_bytes[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (a_bytes, self.b.bytes))
        self.a_spaced, self.b_spaced = (np.array([t[:1] == b" " for t in table]) for table in (a_bytes, self.b.bytes))
        #: Groups as text and linked pairs of ids as longs, by the ids of A and B in a window.
        self.windows: dict[bytes, tuple[str, bytes]] = {}

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Ids of A and B for each text after a space, as unsigned 32-bit integers; none if either loses a byte of it."""
        asked = [n for n, t in enumerate(texts) if t]
        spaced = [" " + texts[n] for n in asked]
        a, b = [b""] * len(texts), [b""] * len(texts)
        for n, text, x, y in zip(asked, spaced, self.a.encode(spaced), self.b.encode(spaced)):
            # Byte-level tokens can only lose bytes, not change them.
            if y and self.a_sizes[np.frombuffer(x, "<u4")].sum() == len(text.encode()):
                a[n], b[n] = x, y
        return a, b

    def learn(self, keys: list[bytes]) -> None:
        """Align windows that are new, all at once.

        In a window's key, the ids of B follow those of A with their highest bit set.
        """
        if not keys:
            return
        ids, window = np.frombuffer(b"".join(keys), "<u4"), np.repeat(np.arange(len(keys)), [len(k) // 4 for k in keys])
        of_b = ids >= B_MARK
        a, b = ids[~of_b], ids[of_b] & (B_MARK - 1)
        a_ends, b_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        # Each stretch between two ends, of whichever tokenizer, lies in one token of both.
        stretches = np.union1d(a_ends, b_ends)
        in_a, in_b = np.searchsorted(a_ends, stretches), np.searchsorted(b_ends, stretches)
        links = (a[in_a].astype(np.int64) << 32 | b[in_b]).astype("<i8").tobytes()
        until = np.searchsorted(window[~of_b][in_a], np.arange(len(keys)), "right").tolist()
        # Groups end where both do; their tokens are written in order, those of A first.
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_last, b_last = np.isin(a_ends, shared, assume_unique=True), np.isin(b_ends, shared, assume_unique=True)
        window_last = np.append(np.diff(window[of_b]) > 0, True)
        after = np.concatenate([np.where(a_last, "|", ","), np.where(window_last, "\n", np.where(b_last, ";", ","))])
        group = np.concatenate([2 * np.searchsorted(shared, a_ends), 2 * np.searchsorted(shared, b_ends) + 1])
        order = np.argsort(group, kind="stable")
        text = "".join([f"{i}{sign}" for i, sign in zip(np.concatenate([a, b])[order].tolist(), after[order].tolist())])
        for key, groups, start, end in zip(keys, text.split("\n"), [0, *until], until):
            self.windows[key] = groups, links[8 * start : 8 * end]

    def align(self, texts: list[str], keep_groups: bool) -> dict[str, list | np.ndarray | bytes]:
        """All documents of a chunk aligned: a value per document, and the chunk's linked pairs of ids.

        ``refs`` and ``times`` list, document after document up to ``ends``, which of the
        chunk's ``pairs`` it holds linked and how often.
        """
        a_codes, b_codes = self.encode(texts)
        n_a, n_b = (np.array([len(c) // 4 for c in codes]) for codes in (a_codes, b_codes))
        a, b = np.frombuffer(b"".join(a_codes), "<u4"), np.frombuffer(b"".join(b_codes), "<u4")
        until = np.append(0, n_a.cumsum())
        # Both tokenizers keep every byte, so ends can be compared across the whole chunk.
        _, at_a, at_b = np.intersect1d(self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum(), assume_unique=True, return_indices=True)
        after_a, after_b = np.minimum(at_a + 1, len(a) - 1), np.minimum(at_b + 1, len(b) - 1)
        anchor = np.isin(at_a + 1, until) | (self.a_spaced[a[after_a]] & self.b_spaced[b[after_b]])
        cut_a, cut_b = np.append(0, at_a[anchor] + 1), np.append(0, at_b[anchor] + 1)
        # The tokens of each window side by side, so that its key is one slice.
        both = np.empty(len(a) + len(b), "<u4")
        both[np.arange(len(a)) + np.repeat(cut_b[:-1], np.diff(cut_a))] = a
        both[np.arange(len(b)) + np.repeat(cut_a[1:], np.diff(cut_b))] = b | B_MARK
        data, cuts = both.tobytes(), (4 * (cut_a + cut_b)).tolist()
        keys = [data[i:j] for i, j in zip(cuts, cuts[1:])]
        own = {key: i for i, key in enumerate(dict.fromkeys(keys))}
        used = list(map(own.__getitem__, keys))
        if len(self.windows) > KNOWN:
            self.windows = {key: self.windows[key] for key in own if key in self.windows}
        self.learn([key for key in own if key not in self.windows])
        known = [self.windows[key] for key in own]
        # Windows of each document, and the links of each window.
        bounds = np.searchsorted(cut_a[1:], until, "right")
        pairs, of_link = np.unique(np.frombuffer(b"".join([links for _, links in known]), "<i8"), return_inverse=True)
        sizes, w = np.array([len(links) // 8 for _, links in known], np.int64), np.array(used, np.int64)
        starts, per_window = sizes.cumsum() - sizes, sizes[w]
        linked = of_link[np.repeat(starts[w] - (per_window.cumsum() - per_window), per_window) + np.arange(per_window.sum())]
        doc = np.repeat(np.repeat(np.arange(len(texts)), np.diff(bounds)), per_window)
        held, times = np.unique(doc * max(len(pairs), 1) + linked, return_counts=True)
        doc_held, refs = np.divmod(held, max(len(pairs), 1))
        written = [groups for groups, _ in known].__getitem__
        groups = [";".join(map(written, used[s:e])) for s, e in zip(bounds.tolist(), bounds[1:].tolist())]
        return {
            "n_a": n_a, "n_b": n_b,
            "n_groups": np.diff(np.searchsorted(at_a + 1, until, "right")),
            "n_links": np.bincount(doc, minlength=len(texts)),
            "sha256": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
            "groups": groups if keep_groups else None,
            "pairs": pairs, "holders": np.bincount(refs, minlength=len(pairs)),
            "ends": np.bincount(doc_held, minlength=len(texts)).cumsum().astype("<i8").tobytes(),
            "refs": refs.astype("<i4").tobytes(), "times": times.astype("<i4").tobytes(),
        }


@lru_cache(maxsize=1)
def shared_aligner(a_path: str, b_path: str) -> Aligner:
    """The aligner of two tokenizer files, kept with what it has seen for the next tasks of this process."""
    return Aligner(a_path, b_path)


def aligned_tokens(docs: DataFrame, a_path: str, b_path: str, keep_groups: bool = False) -> DataFrame:
    """One row per document with its tokens in both tokenizers and how they are linked.

    Two tokens are linked if their bytes overlap; bytes at which tokens of both end part a
    document into groups.  ``n_best`` counts the links to a token that the A token is linked
    to in as many documents as to any other; ``count_sum`` adds up the documents of all
    links.  ``groups_sha256`` is the digest of the groups, written as ``a1,a2|b1;a3|b2,b3``,
    and ``groups`` this text if asked for.  Texts that are null or empty, or of which a
    tokenizer changes a byte, have no tokens: zeros and an empty text.
    Rows count one by one, also if they share an id.
    """
    kept = stored(documents_of(docs).mapInArrow(_chunks(a_path, b_path, keep_groups), _CHUNK))
    pair = F.posexplode(F.arrays_zip("pairs", "holders")).alias("at", "p")
    held = kept.select("chunk", pair).select("chunk", "at", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("holders"))
    counts = held.groupBy("pair").agg(F.sum("holders").alias("n"))
    # One row per token of A.
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))
    counts = counts.withColumn("a", F.shiftright("pair", 32)).join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    known = held.join(counts, "pair").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("at", "n", "best"))).alias("known"))
    return kept.drop("pairs", "holders").join(known, "chunk", "left").mapInArrow(_with_counts, _RESULT + (", groups string" if keep_groups else ""))


_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _chunks(a_path: str, b_path: str, keep_groups: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk, aligner = TaskContext.get().partitionId() << 32, shared_aligner(a_path, b_path)
        for batch in (part for b in batches for part in pieces(b, limit=CHUNK_BYTES)):
            found = aligner.align([t or "" for t in batch.column("text").to_pylist()], keep_groups)
            lists = {k: pa.array([found[k]], pa.list_(pa.string() if k in ("sha256", "groups") else pa.int64())) for k in ("n_a", "n_b", "n_groups", "n_links", "sha256", "groups", "pairs", "holders")}
            columns = {"chunk": pa.array([chunk]), "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), **lists}
            columns |= {k: pa.array([found[k]], pa.binary()) for k in ("ends", "refs", "times")}
            yield pa.record_batch(list(columns.values()), list(columns))
            chunk += 1

    return run


def _with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of documents from chunks and what is known of their pairs over the whole corpus."""
    for row in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
        known = row.column("known").flatten()
        n, best = (known.field(f).to_numpy(zero_copy_only=False).astype(np.int64) for f in ("n", "best"))
        ends, refs, times = (np.frombuffer(row.column(c)[0].as_py(), t) for c, t in (("ends", "<i8"), ("refs", "<i4"), ("times", "<i4")))

        def per_doc(values: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, (values[refs] * times).cumsum())[np.append(0, ends)])

        columns = {c: row.column(c).flatten() for c in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")}
        out = [*columns.values(), pa.array(per_doc(best)), pa.array(per_doc(n)), row.column("sha256").flatten()]
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        if row.column("groups")[0].is_valid:
            out, names = [*out, row.column("groups").flatten()], [*names, "groups"]
        yield pa.record_batch(out, names)
