"""Toxicity of documents from a learned lexicon, misspellings and quotations included.

The lexicon holds the words that mark toxic documents among the labelled ones.
Each word of a text is read by a Levenshtein automaton that walks the lexicon's
trie, so terms written with an error are found too.  A window around each hit
tells terms that are only quoted or reported from abuse.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.llm.common import documents_of
from stagehand.llm.training import labelled_sample, logistic_weights, sigmoid

TRAINING_ROWS = 20_000
MAX_TERMS = 5_000
#: A term is in at least so many toxic documents, between as many different pairs of neighbours.
MIN_DOCUMENTS = 3
#: A term is so many times likelier in a toxic document than in a clean one; its misspellings at least by the second figure.
MIN_ODDS, MIN_MISSPELLED = 30, 3
#: Shorter words must match exactly; one error makes too many of them another word.
MIN_FUZZY = 5
WINDOW = 8
QUOTES = frozenset('"“”„«»')
REPORTING = frozenset("said says wrote called quote quoted word term".split())
#: A quoted term counts for so much of an open one.
QUOTED = 0.25
TOKENS = re.compile(r'\w+|["“”„«»]')
CACHED_WORDS = 400_000


class Lexicon:
    """Terms in a trie; ``find`` walks it with a Levenshtein automaton for a word."""

    def __init__(self, terms: list[str]):
        self.trie: dict = {}
        for term in terms:
            node = self.trie
            for c in term:
                node = node.setdefault(c, {})
            node[""] = term
        self.known: dict[str, tuple[str, int] | None] = {}

    def _walk(self, node: dict, word: str, at: int, left: int, found: list[tuple[int, str]]) -> None:
        """Follow the automaton's states: ``at`` characters read, ``left`` errors to spare."""
        if at == len(word) and "" in node:
            found.append((-left, node[""]))
        if left:
            if at < len(word):
                self._walk(node, word, at + 1, left - 1, found)
            for c, below in node.items():
                if c:
                    self._walk(below, word, at, left - 1, found)
                    if at < len(word) and c != word[at]:
                        self._walk(below, word, at + 1, left - 1, found)
        if at < len(word) and word[at] in node:
            self._walk(node[word[at]], word, at + 1, left, found)

    def find(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its errors (0 or 1); ties go to the first in alphabetical order."""
        if word in self.known:
            return self.known[word]
        budget, found = int(len(word) >= MIN_FUZZY), []
        self._walk(self.trie, word, 0, budget, found)
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        best = min(found, default=None)
        self.known[word] = best and (best[1], budget + best[0])
        return self.known[word]


@dataclass
class ToxicityModel:
    """Evidence of each term, exact and misspelled, and the weights that turn sums into a probability."""

    exact: dict[str, float]
    misspelled: dict[str, float]
    weights: np.ndarray

    def evidence(self, lexicon: Lexicon, text: str | None) -> tuple[float, float]:
        """Summed evidence of the terms in a text, and the number of its words."""
        words = TOKENS.findall((text or "").lower())
        total = 0.0
        for i, hit in [(i, hit) for i, hit in enumerate(map(lexicon.find, words)) if hit]:
            weight = (self.misspelled if hit[1] else self.exact).get(hit[0], 0.0)
            before, after = words[max(0, i - WINDOW) : i], words[i + 1 : i + 1 + WINDOW]
            quoted = not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after) or not REPORTING.isdisjoint(before[-2:])
            total += weight * (QUOTED if quoted else 1)
        return total, len(words)

    def features(self, evidence: np.ndarray) -> np.ndarray:
        """Columns for the regression from rows of (evidence, words)."""
        return np.log1p(evidence)

    def score(self, lexicon: Lexicon, texts: list[str | None]) -> np.ndarray:
        rows = np.array([self.evidence(lexicon, t) for t in texts]).reshape(-1, 2)
        return sigmoid(np.column_stack([self.features(rows), np.ones(len(rows))]) @ self.weights)


def _odds(toxic: float, clean: float, n_toxic: int, n_clean: int) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1) * (n_clean + 1) / (clean + 0.5))


def _count(sample: DataFrame, keys, kind: str) -> DataFrame:
    """Documents of each label by what ``keys`` finds in a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        read = keys()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                found.update((k, label) for k in read(text or ""))
            if len(found) > 500_000:
                yield rows(found)
                found = Counter()
        yield rows(found)

    def rows(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"key": k, "toxic": n * y, "clean": n * (1 - y)} for (k, y), n in found.items()], pa.schema([("key", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())]))

    return sample.mapInArrow(run, f"key {kind}, toxic long, clean long").groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, use: Column, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn the lexicon and its weights from at most ``rows`` labelled documents.

    Three quarters of them give the terms, the others the weights of the final score.
    """
    sample = labelled_sample(docs, labels, "toxic", use, rows)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))
    learn, tune = sample.where(part > 0), sample.where(part == 0)
    sizes = {r.label: r["count"] for r in learn.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)

    def words():
        return lambda text: {w for w in TOKENS.findall(text.lower()) if w not in QUOTES}

    strength = (F.col("toxic") + 0.5) / (n_toxic + 1) * (n_clean + 1) / (F.col("clean") + 0.5)
    counted = _count(learn, words, "string").where((F.col("toxic") >= MIN_DOCUMENTS) & (strength > MIN_ODDS))
    terms = {r.key: _odds(r.toxic, r.clean, n_toxic, n_clean) for r in counted.orderBy(strength.desc(), "key").limit(MAX_TERMS).collect()}

    # Copies of one document repeat its rare words between the same neighbours; terms stand between many.
    def places():
        def read(text: str) -> set[str]:
            w = ["", *TOKENS.findall(text.lower()), ""]
            return {f"{b} {xxhash.xxh32_hexdigest(f'{a} {c}')}" for a, b, c in zip(w, w[1:], w[2:]) if b in terms}

        return read

    spread = _count(learn.where("label = 1"), places, "string").groupBy(F.substring_index("key", " ", 1).alias("term")).count()
    terms = {r.term: terms[r.term] for r in spread.where(F.col("count") >= MIN_DOCUMENTS).collect()}

    def variants():
        lexicon = Lexicon(list(terms))
        return lambda text: {hit[0] for hit in map(lexicon.find, set(TOKENS.findall(text.lower()))) if hit and hit[1]}

    near = {r.key: (r.toxic, r.clean) for r in _count(learn, variants, "string").collect()}
    misspelled = {t: min(w, odds) for t, w in terms.items() if (odds := _odds(*near.get(t, (0, 0)), n_toxic, n_clean)) > math.log(MIN_MISSPELLED)}
    model = ToxicityModel(terms, misspelled, np.zeros(3))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(list(terms))
        for batch in batches:
            found = np.array([model.evidence(lexicon, t) for t in batch.column("text").to_pylist()]).reshape(-1, 2)
            yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column("label")], ["evidence", "words", "label"])

    seen = np.array([tuple(r) for r in tune.mapInArrow(measure, "evidence double, words double, label int").collect()]).reshape(-1, 3)
    model.weights = logistic_weights(model.features(seen[:, :2]), seen[:, 2], ridge=0.01)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): the probability that a document is toxic.

    A null or empty text scores as one without terms.  Rows keep their doc_id, null
    or repeated; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(list(model.exact))
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.score(lexicon, batch.column("text").to_pylist()))], ["doc_id", "score"])

    return documents_of(docs).mapInArrow(run, "doc_id long, score double")
