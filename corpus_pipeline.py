"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes the documents its predecessor kept, and the folder with the tables
it needs besides.  All stages but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm.common import stored
from stagehand.llm.contamination import contaminated
from stagehand.llm.lines import without_repeated_lines
from stagehand.llm.piece_codec import encode_pieces
from stagehand.llm.queries import toxicity_of, tokenizer_file
from stagehand.llm.simhash import fingerprint_groups
from stagehand.session import read_table


def text_key() -> Column:
    """Stands for a text where ids don't tell documents apart, because they are null or repeated."""
    return F.xxhash64("text")


def by_text(docs: DataFrame) -> DataFrame:
    """The texts, with their keys as ids."""
    return docs.select(text_key().alias("doc_id"), "text")


def new_column(docs: DataFrame) -> str:
    """A name that no column of the documents has, in any case."""
    taken, name = {c.lower() for c in docs.columns}, "text_key"
    while name in taken:
        name += "_"
    return name


def without_texts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents whose text is not among those found, which have keys as ids."""
    key = new_column(docs)
    return docs.withColumn(key, text_key()).join(found.select(F.col("doc_id").alias(key)), key, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    scores = toxicity_of(docs, read_table(spark, sf_dir, "labels"), by_text(docs))
    return without_texts(docs, scores.where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that a document with a smaller id holds too."""
    whole = docs.withColumn("row", F.struct(*(c for c in docs.columns if c != "text")))
    rest = without_repeated_lines(whole, more=("row",)).select("row.*", "text")
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once, and all documents without an id."""
    key = new_column(docs)
    keyed = docs.withColumn(key, text_key())
    groups = fingerprint_groups(keyed, more=(key,))
    first = groups.groupBy("component").agg(F.min(F.struct("doc_id", key)).alias("first")).select("first.*")
    once = keyed.where("doc_id is not null").dropDuplicates(["doc_id", key])
    return once.join(first, ["doc_id", key], "left_semi").unionByName(keyed.where("doc_id is null")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, not even with a few characters changed.

    Short items don't count here: they may be everyday phrases.
    """
    return without_texts(docs, contaminated(by_text(docs), read_table(spark, sf_dir, "benchmark")).where("not short"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and the text they decode to."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stage's result stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
