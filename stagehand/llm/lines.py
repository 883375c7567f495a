"""Reversible removal of lines that several documents repeat.

Exact reference tables say which document holds which line.  In front of them,
cuckoo filters per shard hold the lines that at least two documents share,
so that most lines of a document are cleared by a few bytes and only the rest
are looked up exactly.  Adding or removing documents changes the tables and only
those filter entries whose lines start or stop being shared, which makes every
removal of a line reversible.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagehand.llm.common import byte_texts, documents_of, stored
from stagehand.llm.cuckoo import CuckooFilter

#: Shorter lines (in characters) are never removed: list marks, brackets, single words.
MIN_CHARS = 10
#: A line's references are dealt over so many tasks per shard, so one common line does not fill one task.
SALTS = 8


def line_key(line: bytes) -> bytes | None:
    """128-bit hash of a line without case and outer white space; None for a short line."""
    line = line.strip().lower()
    if len(line) < MIN_CHARS or len(line) < 4 * MIN_CHARS and len(line.decode("utf-8", "replace")) < MIN_CHARS:
        return None
    return xxhash.xxh3_128_digest(line)


@dataclass
class LineIndex:
    """references: (shard, key, doc_id), one row per document and line; filters: (shard, data)."""

    references: DataFrame
    filters: DataFrame
    shards: int

    def save(self, path: str) -> None:
        self.references.write.parquet(f"{path}/references")
        self.filters.withColumn("shards", F.lit(self.shards)).write.parquet(f"{path}/filters")

    @classmethod
    def load(cls, spark: SparkSession, path: str, shards: int) -> LineIndex:
        return cls(spark.read.parquet(f"{path}/references"), spark.read.parquet(f"{path}/filters").select("shard", "data"), shards)


def empty_index(spark: SparkSession, shards: int | None = None) -> LineIndex:
    """An index without documents.  ``shards`` defaults to the session's shuffle partitions."""
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return LineIndex(
        spark.createDataFrame([], "shard int, key binary, doc_id long"), spark.createDataFrame([], "shard int, data binary"), shards
    )


def line_references(docs: DataFrame, shards: int) -> DataFrame:
    """(shard, key, doc_id) for each different line of each document."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{k for line in text.split(b"\n") if (k := line_key(line))} for text in byte_texts(batch.column("text"))]
            sizes = [len(x) for x in found]
            yield pa.record_batch(
                [pa.array([k for x in found for k in x], pa.binary()), pa.array(np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), sizes), pa.int64())],
                ["key", "doc_id"],
            )

    found = documents_of(docs).where("doc_id is not null").mapInArrow(keys, "key binary, doc_id long")
    return found.select(F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"), "key", "doc_id")


def shared_lines(references: DataFrame) -> DataFrame:
    """(shard, key, n_docs, first_doc) of the lines that at least two documents hold."""
    counted = references.groupBy("shard", "key").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    return counted.where("first_doc != last_doc").drop("last_doc")


def _low(keys: pd.Series) -> np.ndarray:
    """The first 8 bytes of each key."""
    return np.frombuffer(b"".join(k[:8] for k in keys), np.uint64)


def _update(key: tuple, stored: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """One shard's filters with some keys taken out and others added; a full filter gets a larger one beside it."""
    filters = [CuckooFilter.from_bytes(x) for x in stored["data"]]
    add, gone = _low(changes["key"][changes["shared"]]), _low(changes["key"][~changes["shared"]])
    # Where several filters may hold a key, its entry stays: taking out another line's would lose that line,
    # while one too many only costs a look at the exact tables.
    held = np.array([f.contains(gone) for f in filters]).reshape(len(filters), len(gone))
    sure = held.sum(axis=0) == 1
    for f, here in zip(filters, held):
        f.delete(gone[here & sure])
    if filters and filters[-1].has_room(len(add)):
        filters[-1].insert(add)
    elif len(add):
        filters.append(CuckooFilter(add, capacity=2 * len(add)))
    return pd.DataFrame({"shard": key[0], "data": [f.to_bytes() for f in filters]})


def _with_filters(index: LineIndex, references: DataFrame, before: DataFrame, after: DataFrame) -> LineIndex:
    """``before`` and ``after``: the shared lines among those that changed."""
    now = after.select("shard", "key", F.lit(True).alias("shared"))
    was = before.select("shard", "key", F.lit(False).alias("shared"))
    changes = now.join(was, ["shard", "key"], "left_anti").unionByName(was.join(now, ["shard", "key"], "left_anti"))
    filters = index.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(_update, "shard int, data binary")
    return LineIndex(references, stored(filters), index.shards)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with more documents.  Documents it already holds must be removed first."""
    new = stored(line_references(docs, index.shards))
    if index.references.isEmpty():
        after = shared_lines(new)
        return _with_filters(index, new, after.limit(0), after)
    held = index.references.join(new.select("shard", "key").distinct(), ["shard", "key"], "left_semi")
    return _with_filters(index, index.references.unionByName(new), shared_lines(held), shared_lines(held.unionByName(new)))


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents whose ids are in ``doc_ids``; their lines count no longer."""
    gone = index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    touched = gone.select("shard", "key").distinct()
    held = index.references.join(touched, ["shard", "key"], "left_semi")
    left = index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti").select("shard", "key", "doc_id")
    kept = held.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti").select("shard", "key", "doc_id")
    return _with_filters(index, stored(left), shared_lines(held), shared_lines(kept))


def repeated_lines(index: LineIndex, docs: DataFrame | None = None) -> DataFrame:
    """(doc_id, keys): the lines each document loses because a smaller doc_id holds them too.

    ``docs`` limits the answer to some documents of the index; without it all are looked at.
    """

    def probe(key: tuple, rows: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(stored):
            return rows[:0][["shard", "key", "doc_id"]]
        keys = _low(rows["key"])
        hit = np.logical_or.reduce([CuckooFilter.from_bytes(x).contains(keys) for x in stored["data"]])
        return rows[hit][["shard", "key", "doc_id"]]

    references = index.references if docs is None else line_references(docs, index.shards)
    dealt = references.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    copies = index.filters.withColumn("salt", F.explode(F.array([F.lit(i) for i in range(SALTS)])))
    maybe = dealt.groupBy("shard", "salt").cogroup(copies.groupBy("shard", "salt")).applyInPandas(probe, "shard int, key binary, doc_id long")
    exact = shared_lines(index.references).select("key", "first_doc")
    return maybe.join(exact, "key").where("doc_id != first_doc").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def without_repeated_lines(docs: DataFrame, index: LineIndex | None = None, more: tuple[str, ...] = ()) -> DataFrame:
    """Documents with the lines dropped that a document with a smaller id holds too.

    Returns doc_id, text, n_lines, n_dropped and sha256 (of the remaining text).
    Lines are compared without case (A-Z) and outer ASCII white space; lines under
    10 characters always stay.  The smallest doc_id that holds a line keeps all its
    copies.  A null or empty text is one empty line; rows with a null doc_id stay as
    they are; an empty table gives an empty result.  Columns named in ``more`` follow
    unchanged; others are ignored.
    """
    index = index or add_documents(empty_index(docs.sparkSession), docs)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, dropped, digests = [], [], [], []
            for text, keys in zip(byte_texts(batch.column("text")), batch.column("keys").to_pylist()):
                lines = text.split(b"\n")
                kept = lines
                if keys:
                    keys = set(keys)
                    kept = [line for line in lines if line_key(line) not in keys]
                    text = b"\n".join(kept)
                texts.append(text)
                sizes.append(len(lines))
                dropped.append(len(lines) - len(kept))
                digests.append(hashlib.sha256(text).hexdigest())
            columns = [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digests, pa.string())]
            yield pa.record_batch([*columns, *map(batch.column, more)], schema.names)

    schema = StructType([*StructType.fromDDL("doc_id long, text string, n_lines long, n_dropped long, sha256 string"), *docs.select(*more).schema])
    marked = documents_of(docs, *more).join(repeated_lines(index), "doc_id", "left").select("doc_id", "text", "keys", *more)
    return marked.mapInArrow(rewrite, schema)
