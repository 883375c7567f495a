"""Small helpers shared by the document operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.session import checkpoint_root

#: Text handled at a time inside a task, so that its arrays stay small whatever the batch holds.
PIECE_BYTES = 4 << 20


def id_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``: a stable split of documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def documents_of(docs: DataFrame, *more: str) -> DataFrame:
    """The id and text of each document, whatever other columns there are."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"), *more)


def byte_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is an empty one."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``limit`` bytes of text each; a longer text is a slice of its own."""
    sizes = pc.binary_length(batch.column(column).cast(pa.binary())).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + (size or 0) > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def hex_digits(value: Column) -> Column:
    """A long as 16 lower-case hex digits of its unsigned value."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a table of its own in the shared checkpoint folder, and read again.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/stagehand/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
