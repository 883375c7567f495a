"""The stages on documents whose ids are null or repeated."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from stagehand.session import read_table


def passage(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijk") for _ in range(rng.randint(2, 9))) for _ in range(80))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t)) for i, t, s in rows], "doc_id long, text string, source string, n_chars int")


def rows(df):
    return sorted(((r.doc_id, r.text, r.source) for r in df.collect()), key=str)


def test_line_removal_keeps_every_row_with_its_own_text(spark):
    docs = frame(spark, [(1, "a line that is shared\none", "x"), (2, "a line that is shared\ntwo", "y"), (2, "another text", "z"), (2, "another text", "z"), (None, "a line that is shared\nthree", "w")])
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert rows(kept) == sorted([(1, "a line that is shared\none", "x"), (2, "two", "y"), (2, "another text", "z"), (2, "another text", "z"), (None, "a line that is shared\nthree", "w")], key=str)
    assert kept.columns == docs.columns and all(r.n_chars == len(r.text) for r in kept.collect())


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b, c = map(passage, range(3))
    docs = frame(spark, [(1, a, "x"), (1, a, "x"), (1, b, "y"), (2, a, "x"), (3, c, "z"), (None, a, "n"), (None, a, "n")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert rows(kept) == sorted([(1, a, "x"), (1, b, "y"), (3, c, "z"), (None, a, "n"), (None, a, "n")], key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_toxic, corpus_pipeline.drop_benchmark_leaks])
def test_texts_are_judged_whatever_their_id(spark, sf001, stage):
    docs = read_table(spark, sf001, "documents")
    kept = {r.doc_id for r in stage(spark, docs, sf001).select("doc_id").collect()}
    bad = docs.where(~docs["doc_id"].isin(list(kept))).first()
    good = docs.where(docs["doc_id"].isin(list(kept))).first()
    more = spark.createDataFrame([{**bad.asDict(), "doc_id": None, "source": "bad"}, {**bad.asDict(), "doc_id": good.doc_id, "source": "bad"}, {**good.asDict(), "doc_id": None, "source": "good"}], docs.schema)
    left = stage(spark, docs.unionByName(more), sf001)
    assert [r.source for r in left.where("source in ('good', 'bad')").collect()] == ["good"]
    assert left.where(left["doc_id"] == good.doc_id).count() == 1


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_leaks])
def test_columns_named_like_helpers_stay_as_they_are(spark, sf001, stage):
    a, b = map(passage, (7, 8))
    docs = spark.createDataFrame([(1, a, "own", 5, "row"), (2, b, None, 6, "row")], "doc_id long, text string, text_key string, Text_Key_ int, row string")
    kept = stage(spark, docs, sf001)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))
    assert stage(spark, docs.limit(0), sf001).collect() == []
