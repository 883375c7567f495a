"""Each document operator applied to whole tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm.alignment import aligned_tokens
from stagehand.llm.common import documents_of, id_remainder
from stagehand.llm.contamination import contaminated
from stagehand.llm.hash_forest import nearest
from stagehand.llm.lines import without_repeated_lines
from stagehand.llm.minhash import as_text, likeness, with_fingerprint, with_following
from stagehand.llm.negatives import hard_negatives
from stagehand.llm.ngram_model import text_scores
from stagehand.llm.piece_codec import encode_pieces
from stagehand.llm.quality import fit_quality, quality_scores
from stagehand.llm.repeats import without_repeats
from stagehand.llm.simhash import near_duplicates
from stagehand.llm.token_files import read_token_files, write_token_files
from stagehand.llm.toxicity import fit_toxicity, toxicity_scores
from stagehand.session import checkpoint_root, read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names; every executor must have it."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to."""
    return encode_pieces(read_table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def token_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents into searchable token files, and list from them where each document lies."""
    path = f"{checkpoint_root(spark)}/stagehand/token_files/{uuid.uuid4().hex}"
    write_token_files(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_files(spark, path)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines of each document other documents hold too, and a digest of what is left."""
    kept = without_repeated_lines(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", kept["sha256"].alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the errors of its best copy."""
    return contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")).drop("short")


def judged(scores: DataFrame, held_out: Column) -> DataFrame:
    """Scores with the rows a classifier did not learn from marked, and label 1 predicted from 0.7."""
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_of(docs: DataFrame, labels: DataFrame, judge: DataFrame | None = None) -> DataFrame:
    """Toxicity score of every document, or of those in ``judge``, learned from two thirds of the labelled ones."""
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    return judged(toxicity_scores(docs if judge is None else judge, fit_toxicity(docs, labels, ~held_out)), held_out)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document of a folder."""
    return toxicity_of(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs, held_out = read_table(spark, sf_dir, "documents"), id_remainder(F.col("doc_id"), 4) == 2
    return judged(quality_scores(docs, fit_quality(docs, read_table(spark, sf_dir, "labels"), ~held_out)), held_out)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    scores = text_scores(read_table(spark, sf_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document lies in long repeated strings, and a digest of what is left."""
    cut = without_repeats(read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited one, whose second half is taken from the next document."""
    docs = documents_of(read_table(spark, sf_dir, "documents")).withColumn("text", F.coalesce("text", F.lit("")))
    docs = with_following(with_fingerprint(docs, "text", "own"), "doc_id", ["text", "own"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    docs = docs.withColumn("n_chars", n.cast("long")).withColumn("edited", F.concat(F.substr("text", F.lit(1), n - half), F.substr("next_text", F.lit(1), half)))
    docs = with_fingerprint(docs.drop("text", "next_text"), "edited", "changed")
    return docs.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next_own").alias("near_next"),
    )


def linked_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of every document line up."""
    docs = read_table(spark, sf_dir, "documents")
    return aligned_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def in_steps(vector: Column, per_unit: int) -> Column:
    """A vector in whole steps, rounded down; components that are null or not finite become null."""

    def steps(x: Column) -> Column:
        x = F.greatest(F.least(x * per_unit, F.lit(1.7e308)), F.lit(-1.7e308))
        return F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x)  # greater doubles are whole

    return F.transform(vector.cast("array<double>"), lambda x: F.when(~F.isnan(x) & (F.abs(x) != float("inf")), steps(x)))


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with components in steps of 1/256; a seventh of the rows get the next label."""
    rows = read_table(spark, sf_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.select("vec_id", label.alias("label"), in_steps(F.col("embedding"), 256).alias("vector"))
    return hard_negatives(rows, rows.where("vec_id % 100 = 0"))
