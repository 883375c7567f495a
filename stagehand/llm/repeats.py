"""Removes every byte that lies in a long string found more than once in the corpus.

The strings are grouped as a suffix array is built by bucket refinement: suffixes
first share a bucket if they begin alike, and only buckets with several members
are refined, by what follows at later offsets.

* Each window of 200 bytes names one place inside it, the k-gram with the smallest
  hash.  Equal windows name the same place, so about one suffix in eighty is kept.
* Neighbouring windows that name one place are judged together.  Their first bucket
  is the text that all of them hold: if nothing else is in it, none is repeated.
  Their refined bucket is the text that they cover together: if another is in it, all are.
* One member of each refined bucket goes on: it is cut into runs of fewer windows,
  whose buckets reach further, and in the end into single windows.

Buckets are told apart by two 64-bit hashes of their bytes.  All counts are combined
before they are shuffled, so a passage in very many documents fills no single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.common import byte_texts, documents_of, pieces, stored

WINDOW, GRAM = 200, 32
#: Windows in a run after each refinement.
RUNS = (16, 1)
#: Windows of one text looked at in one go.
STRETCH = 1 << 19


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Rolling:
    """Hashes of any stretch of a text, from sums of its bytes times the powers of an odd number."""

    BASE = 0x9E3779B97F4A7C15
    VALUES = np.random.default_rng(11).integers(1, 1 << 63, (2, 256), np.uint64)
    _known: tuple[np.ndarray, np.ndarray] | None = None

    def __init__(self, text: np.ndarray, kind: int = 0):
        if Rolling._known is None or len(Rolling._known[0]) <= len(text):
            size = max(1 << 14, 1 << len(text).bit_length())
            Rolling._known = _powers(self.BASE, size), _powers(pow(self.BASE, -1, 1 << 64), size)
        up, self.down = Rolling._known
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.VALUES[kind][text] * up[: len(text)], dtype=np.uint64)])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each stretch from ``start`` to ``end``."""
        h = (self.sums[end] - self.sums[start]) * self.down[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest value in each run of ``width`` values; the first one where its upper 44 bits tie."""
    n, low = len(values) - width + 1, np.uint64((1 << 20) - 1)
    rows = -(-len(values) // width)
    keys = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    keys[: len(values)] = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    grid = keys.reshape(rows, width)
    before = np.minimum.accumulate(grid, axis=1).ravel()
    after = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(after[:n], before[width - 1 : width - 1 + n]) & low).astype(np.int64)


def suffixes(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(first bucket, refined bucket, first window, number of windows, place) of the places that windows name.

    ``data`` has the bytes of texts one after another, ``ends`` where they end; no window crosses an end.
    """
    for begin in range(0, len(data) - WINDOW + 1, STRETCH):
        part = data[begin : begin + STRETCH + WINDOW - 1]
        whole = np.ones(len(part) - WINDOW + 1, bool)
        for end in (ends[(ends > begin) & (ends < begin + len(part))] - begin).tolist():
            whole[max(0, end - WINDOW + 1) : end] = False
        windows = np.flatnonzero(whole)
        if not len(windows):
            continue
        rolling = Rolling(part)
        grams = np.arange(len(part) - GRAM + 1)
        hashes = rolling.hashes(grams, grams + GRAM)
        named = _minima(hashes, WINDOW - GRAM + 1)[windows]
        turns = np.flatnonzero(np.concatenate([[True], named[1:] != named[:-1]]))
        starts, sizes = windows[turns], np.diff(np.append(turns, len(named)))
        yield hashes[named[turns]], rolling.hashes(starts, starts + sizes + WINDOW - 1), begin + starts, sizes, begin + named[turns]


def shorter_runs(data: np.ndarray, at: np.ndarray, size: np.ndarray, ahead: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """(run, first bucket, refined bucket, first window within the run, number of windows) of runs cut to at most ``most``.

    Run i has ``size[i]`` windows from ``at[i]`` on, and its place lies ``ahead[i]`` bytes further.
    Runs are cut by the distance from their place, so equal texts are cut alike.
    """
    run = np.repeat(np.arange(len(size)), size)
    window = np.arange(len(run)) - np.repeat(size.cumsum() - size, size)
    turn = (ahead[run] - window) // most
    cuts = np.flatnonzero(np.concatenate([[True], (turn[1:] != turn[:-1]) | (run[1:] != run[:-1])]))
    sizes, run, window, turn = np.diff(np.append(cuts, len(run))), run[cuts], window[cuts], turn[cuts]
    # What any window of a full run holds, also where this run is cut short by the next place.
    last = at[run] + ahead[run] - turn * most
    starts = at[run] + window
    return run, Rolling(data).hashes(last, last - most + 1 + WINDOW), Rolling(data, 1).hashes(starts, starts + sizes + WINDOW - 1), window, sizes


RUN = "first long, refined long, doc_id long, start int, size int, place int"
NAMES = ["first", "refined", "doc_id", "start", "size", "place"]


def _rows(first: np.ndarray, refined: np.ndarray, doc_id: np.ndarray, *places: np.ndarray) -> pa.RecordBatch:
    hashes = [pa.array(x.view(np.int64)) for x in (first, refined)]
    return pa.record_batch([*hashes, pa.array(doc_id), *(pa.array(x.astype(np.int32)) for x in places)], NAMES)


def _suffix_runs(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, limit=STRETCH)):
            texts, ids = byte_texts(batch.column("text")), batch.column("doc_id").to_numpy()
            ends = np.cumsum([len(t) for t in texts])
            begins = np.concatenate([[0], ends[:-1]])
            for first, refined, start, size, place in suffixes(np.frombuffer(b"".join(texts), np.uint8), ends):
                owner = np.searchsorted(ends, start, side="right")
                yield _rows(first, refined, ids[owner], start - begins[owner], size, place - begins[owner])

    return docs.mapInArrow(run, RUN)


def _texts_of(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """(doc_id, place, start, size, text): the bytes that each run's windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            rows = [(d, r["place"], r["start"], r["size"], t[r["start"] : r["start"] + r["size"] + WINDOW - 1]) for d, t, runs in zip(batch.column("doc_id").to_pylist(), byte_texts(batch.column("text")), batch.column("runs").to_pylist()) for r in runs]
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "place", "start", "size", "text"])

    lists = runs.groupBy("doc_id").agg(F.collect_list(F.struct("place", "start", "size")).alias("runs"))
    return docs.join(lists, "doc_id").select("doc_id", "text", "runs").mapInArrow(run, "doc_id long, place int, start int, size int, text binary")


def _cut_runs(texts: DataFrame, runs: DataFrame, most: int) -> DataFrame:
    """Runs of at most ``most`` windows, from ``runs`` and the texts around their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            texts = byte_texts(batch.column("text"))
            start, begin, size, place = (batch.column(c).to_numpy().astype(np.int64) for c in ("start", "from", "n", "place"))
            at = np.cumsum([0, *(len(t) for t in texts)])[:-1] + begin - start
            which, first, refined, window, sizes = shorter_runs(np.frombuffer(b"".join(texts), np.uint8), at, size, place - begin, most)
            yield _rows(first, refined, batch.column("doc_id").to_numpy()[which], begin[which] + window, sizes, place[which])

    wanted = runs.select("doc_id", "place", F.col("start").alias("from"), F.col("size").alias("n"))
    within = (F.col("from") >= F.col("start")) & (F.col("from") + F.col("n") <= F.col("start") + F.col("size"))
    return texts.join(wanted, ["doc_id", "place"]).where(within).select("doc_id", "place", "start", "text", "from", "n").mapInArrow(run, RUN)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, start, size): runs of windows whose bytes stand somewhere else as well."""
    runs, texts, found = stored(_suffix_runs(docs)), None, []
    for most in (*RUNS, 0):
        several = runs.groupBy("first").agg(F.count("*").alias("n"), (F.min("refined") != F.max("refined")).alias("mixed")).where("n > 1")
        runs = stored(runs.join(several.select("first", "mixed"), "first"))
        mixed = runs.where("mixed")
        refined = stored(mixed.groupBy("first", "refined").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "size", "place")).alias("one")))
        found += [runs.where("not mixed"), mixed.join(refined.where("n > 1").select("first", "refined"), ["first", "refined"], "left_semi")]
        if most:
            left = refined.select("one.*")
            texts = texts or stored(_texts_of(docs, left))
            runs = _cut_runs(texts, left, most)
    return reduce(DataFrame.unionByName, [f.select("doc_id", "start", "size") for f in found])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the bytes of any 200-byte string that starts anywhere else too.

    Returns doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans, the
    number of removed runs.  Strings lie within one document and may overlap their
    other copy; all are judged on the whole input.  A null text is an empty one.  Rows with
    a null doc_id are left out, doc_ids must differ, and other columns are ignored.
    """
    docs = documents_of(docs).where("doc_id is not null")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            out = []
            for text, runs in zip(byte_texts(batch.column("text")), batch.column("runs").to_pylist()):
                gone = np.zeros(len(text) + 1, np.int32)
                for r in runs or ():
                    gone[r["start"]] += 1
                    gone[r["start"] + r["size"] + WINDOW - 1] -= 1
                covered = gone.cumsum()[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~covered].tobytes()
                out.append((kept, len(text), len(text) - len(kept), int(np.count_nonzero(covered[1:] & ~covered[:-1]) + covered[:1].sum())))
            types = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*out), types))], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    runs = repeated_windows(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    return docs.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
