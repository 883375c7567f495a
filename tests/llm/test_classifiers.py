"""Quality and toxicity on rows kept apart.  All texts and labels are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stagehand.llm.quality import fit_quality, quality_scores
from stagehand.llm.toxicity import Lexicon, fit_toxicity, toxicity_scores

INSULTS = ["blorkhead", "snivelgit", "wazzock", "grobian"]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(2)
    docs, labels = [(9001, None, 1.0), (9002, "", 1.0), (9003, "word " * 20_000, 1.0)], [(9004, 1, 1), (None, 0, 0), (9005, None, None)]
    for i in range(600):
        words = ["".join(rng.choice(["ba", "ne", "ti", "ro", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(20, 80))]
        toxic, good = int(i % 4 == 0), int(i % 3 > 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        docs.append((i, " ".join(w if good else w + "$$$" for w in words), 1.0))
        labels.append((i, good, toxic))
    return spark.createDataFrame(docs, "doc_id long, text string, score double"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("label,fit,scores", [("quality", fit_quality, quality_scores), ("toxic", fit_toxicity, toxicity_scores)])
def test_labels_kept_apart_are_predicted(tables, label, fit, scores):
    docs, labels = tables
    rows = scores(docs, fit(docs, labels, F.col("doc_id") % 5 > 0))
    assert rows.count() == docs.count() and rows.where("score is null or score < 0 or score > 1").count() == 0
    apart = rows.join(labels, "doc_id").where("doc_id % 5 = 0")
    right = apart.where((F.col("score") >= 0.7).cast("int") == F.col(label)).count()
    assert right >= 0.95 * apart.count()
    assert scores(docs, fit(docs, labels.limit(0), F.lit(True))).count() == docs.count()


def test_lexicon_finds_words_with_one_error():
    lexicon = Lexicon([*INSULTS, "git"])
    assert lexicon.find("wazzock") == ("wazzock", 0)
    assert {lexicon.find(w) for w in ("wazock", "wazzzock", "wazz0ck", "azzock")} == {("wazzock", 1)}
    assert lexicon.find("wazoc") is lexicon.find("gut") is lexicon.find("") is None
