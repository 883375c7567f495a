"""Labelled rows that the document classifiers learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.llm.common import documents_of


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, use: Column, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents for which ``use`` holds.

    The rows with the smallest hashes of their ids are taken, so the sample is the same
    in every run.  Rows without an id or a label of 0 or 1 are left out; a document
    that is labelled both ways counts as 1.
    """
    known = labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels[label].cast("int").alias("label"))
    known = known.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & use).groupBy("doc_id").agg(F.max("label").alias("label"))
    some = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # The sample has two numbers a row and at most ``rows`` rows.
    return documents_of(docs).join(F.broadcast(some), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logistic_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (p - labels) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w
