"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

The transducer is the composition of three parts, compiled from a model file:

* the normaliser writes each space as a mark and puts one before the text;
* the pieces read characters and write ids;
* characters that no piece knows are written as the ids of their UTF-8 bytes.

Byte-pair models do not choose the path with the best sum of piece scores: they
merge the best pair again and again.  That result is a path too.  Two pieces can
follow each other in it exactly when merging their joined text gives these two
back, so a link between two pieces costs nothing if that holds and is infinite
otherwise.  One path of finite cost is left, and it is the encoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stagehand.llm.common import documents_of, pieces

MARK = "▁"
CACHED_WORDS = 400_000
CACHED_LINKS = 500_000
INFINITE = float("inf")


class PieceCodec:
    """Encodes and decodes with a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        with open(path, "rb") as f:
            model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
        spec = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback are supported")
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError("only models that keep characters and white space as they are are supported")
        self.prefix = MARK if spec.add_dummy_prefix else ""
        normal, byte = 1, 6
        self.scores = {p.piece: p.score for p in model.pieces if p.type == normal}
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == normal}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == byte}
        #: Every beginning of a piece, and whether it is a piece itself.
        self.heads = {p[:i]: p[:i] in self.ids for p in self.ids for i in range(1, len(p) + 1)}
        #: What each id is read as; control pieces are read as nothing.
        self.texts = [p.piece.replace(MARK, " ").encode() if p.type == normal else bytes([int(p.piece[1:-1], 16)]) if p.type == byte else b"" for p in model.pieces]
        # Where no piece has a mark after another character, every path passes the place before such a mark.
        apart = not any(MARK in p.lstrip(MARK) for p in self.ids)
        self.words = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+" if apart else r"(?s).+")
        self.links: dict[tuple[str, str], float] = {}
        self.made: dict[str, list[tuple[float, str, str]] | None] = {}
        self.known = _Known(self)

    def merges(self, text: str) -> tuple[list[str], list[tuple[float, str, str]]]:
        """Merge the best-scored neighbours, the leftmost first, until no pair is a piece.

        Returns what is left, and for each merge its cost with the first and last part after it.
        """
        parts, steps = list(text), []
        while len(parts) > 1:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                break
            cost, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            steps.append((cost, parts[0], parts[-1]))
        return parts, steps

    def steps(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The merges that make a piece; None if merging its characters gives something else."""
        if piece not in self.made:
            parts, steps = self.merges(piece)
            self.made[piece] = steps + [(INFINITE, "", "")] if len(parts) == 1 else None
        return self.made[piece]

    def link_cost(self, before: str, piece: str) -> float:
        """0 if ``piece`` can follow ``before`` ("" at the start), else infinite.

        Both are merged side by side, the cheapest merge first.  They can follow each
        other if it is never the turn of a merge across the border between them.
        """
        right = self.steps(piece)
        if right is None:
            return INFINITE
        if not before:
            return 0
        left = self.steps(before)
        i = j = 0
        edge, start = before[-1], piece[0]
        while True:
            across = self.scores.get(edge + start)
            if across is not None and -across < left[i][0] and -across <= right[j][0]:
                return INFINITE
            if left[i][0] <= right[j][0]:
                if left[i][0] == INFINITE:
                    return 0
                edge = left[i][2]
                i += 1
            else:
                start = right[j][1]
                j += 1

    def _ends(self, word: str, start: int) -> list[int]:
        """Where the pieces that begin at ``start`` end, the longest last; a single character always counts."""
        found, heads = [start + 1], self.heads
        for end in range(start + 2, len(word) + 1):
            whole = heads.get(word[start:end])
            if whole is None:
                break
            if whole:
                found.append(end)
        return found

    def shortest_path(self, word: str) -> list[str]:
        """The pieces of the cheapest path; unknown characters stand for themselves.

        Each beginning of a word has one path of finite cost, and so has the whole
        word.  The search follows links without cost, the longest piece first, and
        never goes twice to a place from which the end cannot be reached.
        """
        links, size = self.links, len(word)
        path, places, options, closed = [""], [0], [self._ends(word, 0)], set()
        while places[-1] < size:
            start, ends = places[-1], options[-1]
            while ends:
                end = ends.pop()
                if end in closed:
                    continue
                link = path[-1], word[start:end]
                cost = links.get(link)
                if cost is None:
                    if len(links) > CACHED_LINKS:
                        links.clear()
                    cost = links[link] = self.link_cost(*link)
                if not cost:
                    path.append(link[1])
                    places.append(end)
                    options.append(self._ends(word, end) if end < size else [])
                    break
            else:
                closed.add(start)
                for stack in (path, places, options):
                    stack.pop()
        return path[1:]

    def word_ids(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.shortest_path(word):
            known = self.ids.get(piece)
            ids += [self.byte_ids[b] for b in piece.encode()] if known is None else [known]
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text."""
        if not text:
            return b""
        return b"".join(map(self.known.__getitem__, self.words.findall(self.prefix + text.replace(" ", MARK))))

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are not UTF-8 become replacement characters."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


class _Known(dict):
    """Ids of words seen before, up to a number of words."""

    def __init__(self, codec: PieceCodec):
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        ids = self.codec.word_ids(word)
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def shared_codec(path: str) -> PieceCodec:
    """The codec of a model file, kept with the words it has seen for the next tasks of this process."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, piece_ids, n_pieces, decoded): each text's ids and what they are read as.

    ``decoded`` is the text itself, except that the mark U+2581 comes back as a
    space.  A null or empty text has no ids.  Rows keep their doc_id, null or
    repeated; other columns are ignored.  ``model`` is a path every executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(model)
        for batch in (p for b in batches for p in pieces(b)):
            codes = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
            sizes = np.array([len(c) // 4 for c in codes], np.int32)
            flat = np.frombuffer(b"".join(codes), "<i4")
            ends = np.concatenate([[0], sizes.cumsum()]).astype(np.int32)
            decoded = [codec.decode(flat[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(sizes), pa.array(decoded, pa.string())], ["doc_id", "piece_ids", "n_pieces", "decoded"])

    return documents_of(docs).mapInArrow(run, "doc_id long, piece_ids array<int>, n_pieces int, decoded string")
