"""Document quality from pooled random-indexing word vectors and a small neural network.

Random indexing gives each word a fixed sparse random vector and adds up those of
its neighbours: words used alike get similar vectors, without a matrix to factor.
Besides the word itself, its shape (case, digits, punctuation) is a word of its
own.  A document is the mean of its vectors; a two-layer network scores it, and a
temperature fitted on rows kept apart makes its outputs probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from stagehand.llm.common import documents_of, pieces
from stagehand.llm.training import labelled_sample, sigmoid

TRAINING_ROWS = 6_000
VOCABULARY = 20_000
DIMENSIONS = 48
HIDDEN = 24
CACHED_WORDS = 400_000
SHAPES = [(re.compile(p), r) for p, r in ((r"[^\W\d_]{2,}", lambda m: "A" if m[0].isupper() else "T" if m[0][0].isupper() else "a"), (r"\d+", "0"), (r"(.)\1+", r"\1\1"))]


def shape(word: str) -> str:
    """Letters, digits and repeats of a word reduced to their kind, in at most 12 characters."""
    for pattern, kind in SHAPES:
        word = pattern.sub(kind, word)
    return "\n" + word[:12]


def index_vector(word: str) -> np.ndarray:
    """The fixed random vector of a word: a few +1 and -1 among zeros."""
    rng = np.random.default_rng(zlib.crc32(word.encode()))
    out = np.zeros(DIMENSIONS, np.float32)
    out[rng.choice(DIMENSIONS, 6, replace=False)] = [1, 1, 1, -1, -1, -1]
    return out


class Words:
    """Turns texts into pairs of (word, shape) numbers; 0 is an unknown one."""

    def __init__(self, vocabulary: list[str]):
        self.numbers = {w: i for i, w in enumerate(vocabulary, 1)}
        self.known: dict[str, tuple[int, int]] = {}

    def _look(self, word: str) -> tuple[int, int]:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            found = self.known[word] = self.numbers.get(word.lower(), 0), self.numbers.get(shape(word), 0)
        return found

    def read(self, text: str | None) -> np.ndarray:
        return np.array([self._look(w) for w in (text or "").split()], np.int32).reshape(-1, 2)


@dataclass
class QualityModel:
    vocabulary: list[str]
    vectors: np.ndarray
    layers: list[np.ndarray] = field(default_factory=list)
    temperature: float = 1.0

    def pooled(self, words: np.ndarray) -> np.ndarray:
        """Mean word vector, mean shape vector, the share of repeated words and the length."""
        if not len(words):
            return np.zeros(2 * DIMENSIONS + 2, np.float32)
        n = len(words)
        means = [np.bincount(column, minlength=1) for column in words.T]
        used = [np.flatnonzero(m) for m in means]
        again = (words[1:] == words[:-1]).all(axis=1) & (words[1:, 0] > 0)
        return np.concatenate([*(m[u].astype(np.float32) @ self.vectors[u] / n for m, u in zip(means, used)), [again.mean() if n > 1 else 0, np.log1p(n) / 10]]).astype(np.float32)

    def logits(self, x: np.ndarray) -> np.ndarray:
        centre, scale, w1, b1, w2, b2 = self.layers
        return np.maximum((x - centre) / scale @ w1 + b1, 0) @ w2 + b2

    def score(self, words: Words, texts: list[str | None]) -> np.ndarray:
        x = np.array([self.pooled(words.read(t)) for t in texts]).reshape(len(texts), -1)
        return sigmoid(self.logits(x).astype(np.float64) / self.temperature)


def word_vectors(texts: list[np.ndarray], vocabulary: list[str]) -> np.ndarray:
    """Random-indexing vectors of unit length from the two neighbours on either side."""
    index = np.stack([np.zeros(DIMENSIONS, np.float32), *map(index_vector, vocabulary)])
    out = index.copy()
    for words in texts:
        around = index[words[:, 0]] + index[words[:, 1]]
        near = np.zeros_like(around)
        for step in (1, 2):
            near[step:] += around[:-step]
            near[:-step] += around[step:]
        for column in words.T:
            np.add.at(out, column, near)
    out[0] = 0
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def train_network(model: QualityModel, x: np.ndarray, y: np.ndarray, steps: int = 1500, rate: float = 3e-3) -> None:
    """Fit the two layers by Adam on four fifths of the rows, and the temperature on the others."""
    rng = np.random.default_rng(0)
    apart = np.arange(len(x)) % 5 == 0
    if len(x) < 20:
        apart[:] = False
    tx, ty = x[~apart], y[~apart]
    scale = np.maximum(tx.std(axis=0), 1e-3)
    model.layers = [tx.mean(axis=0), scale, rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.array(np.log((ty.sum() + 1) / (len(ty) - ty.sum() + 1)))]
    normal, means, squares = (tx - model.layers[0]) / scale, [0.0] * 4, [0.0] * 4
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(tx), 256)
        hidden = np.maximum(normal[rows] @ model.layers[2] + model.layers[3], 0)
        error = (sigmoid(hidden @ model.layers[4] + model.layers[5]) - ty[rows]) / len(rows)
        back = np.outer(error, model.layers[4]) * (hidden > 0)
        for i, slope in enumerate((normal[rows].T @ back + 1e-4 * model.layers[2], back.sum(axis=0), hidden.T @ error, error.sum())):
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.999 * squares[i] + 0.001 * slope**2
            model.layers[i + 2] = model.layers[i + 2] - rate * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    logits, labels = model.logits(x[apart]), y[apart]
    if len(logits):
        options = np.geomspace(0.25, 8, 60)
        losses = [np.logaddexp(0, np.where(labels == 1, -logits, logits) / t).mean() for t in options]
        model.temperature = float(options[int(np.argmin(losses))])


def fit_quality(docs: DataFrame, labels: DataFrame, use: Column, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn word vectors and network from at most ``rows`` labelled documents.  Without any, every score is 0.5."""
    sample = labelled_sample(docs, labels, "quality", use, rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found.update({k for w in set((text or "").split()) for k in (w.lower(), shape(w))})
        yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counted = sample.mapInArrow(count, "word string, n long").groupBy("word").sum("n").toDF("word", "n")
    model = QualityModel([r.word for r in counted.where("n > 1").orderBy(counted.n.desc(), "word").limit(VOCABULARY).collect()], np.zeros((0, 0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(model.vocabulary)
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array([words.read(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary()), batch.column("label")], ["doc_id", "words", "label"])

    rows_read = sorted(sample.mapInArrow(read, "doc_id long, words binary, label int").collect())
    texts = [np.frombuffer(r.words, np.int32).reshape(-1, 2) for r in rows_read]
    model.vectors = word_vectors(texts, model.vocabulary)
    if texts:
        train_network(model, np.array([model.pooled(t) for t in texts]), np.array([r.label for r in rows_read], float))
    else:
        model.layers = [np.zeros(1), np.ones(1), np.zeros((2 * DIMENSIONS + 2, 1)), np.zeros(1), np.zeros(1), np.zeros(())]
    return model


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): the probability that a document is of good quality.

    A null or empty text is scored like one without known words.  Rows keep their
    doc_id, null or repeated; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(sent.value.vocabulary)
        for batch in (p for b in batches for p in pieces(b)):
            yield pa.record_batch([batch.column("doc_id"), pa.array(sent.value.score(words, batch.column("text").to_pylist()))], ["doc_id", "score"])

    return documents_of(docs).mapInArrow(run, "doc_id long, score double")
