"""Hard negatives: for each anchor vector, rows of other labels that are almost as near as its positives.

Vectors are whole numbers, and nearness is their inner product, so all scores are exact.
A random rotation turns each vector into one bit per component, the signs, kept with the
vector's share along them (its alignment) and the length of the rest.  An anchor's product
with the signs takes a few population counts.  By the Cauchy-Schwarz inequality the rest can
add no more than the product of two lengths, which gives an interval that surely holds the
score.  Only rows whose interval reaches the scores asked for are scored themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows and anchors in one task.
PART_ROWS, BLOCK_ROWS = 5_000, 5_000
#: Bits of each rotated component of an anchor.
ANCHOR_BITS = 6


def whole_products(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors with another one; those beyond 64 bits take the nearest that fits."""
    if np.abs(vectors).max(initial=0) * np.abs(other).max(initial=0) * max(len(other), 1) < 2.0**52:
        return (vectors @ other).astype(np.int64)
    exact = np.array([[int(x) for x in v] for v in vectors], object).reshape(vectors.shape) @ np.array([int(x) for x in other], object)
    return np.array([min(max(int(s), -(2**63)), 2**63 - 1) for s in exact], np.int64)


class SignCodes:
    """One-bit codes of rotated vectors, with what bounds their inner products."""

    def __init__(self, vectors: np.ndarray):
        self.size = vectors.shape[1]
        self.scale = max(np.abs(vectors).max(initial=0), 1.0)  # keeps squares of huge numbers finite
        self.rotation = np.linalg.qr(np.random.default_rng(12).normal(size=(self.size, self.size)))[0]
        turned = vectors / self.scale @ self.rotation
        self.codes = self._packed(turned > 0)
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)
        self.alignment = np.abs(turned).sum(axis=1) / np.sqrt(self.size)
        self.rest = np.sqrt(np.maximum((turned**2).sum(axis=1) - self.alignment**2, 0))

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        """Rows of bits in 64-bit words."""
        data = np.packbits(bits, axis=1)
        return np.ascontiguousarray(np.pad(data, ((0, 0), (0, -data.shape[1] % 8)))).view(np.uint64)

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers that the inner product of each vector with the anchor is surely not below and not above."""
        scale = max(np.abs(anchor).max(initial=0), 1.0)
        turned = anchor / scale @ self.rotation
        low = turned.min()
        step = (turned.max() - low) / ((1 << ANCHOR_BITS) - 1) or 1.0
        levels = np.rint((turned - low) / step).astype(np.uint8)
        rounded = low + step * levels
        planes = self._packed((levels[None, :] >> np.arange(ANCHOR_BITS)[:, None] & 1).astype(bool))
        counts = sum(np.bitwise_count(self.codes & plane).sum(axis=1, dtype=np.int64) << b for b, plane in enumerate(planes))
        root = np.sqrt(self.size)
        along = (2 * (low * self.ones + step * counts) - rounded.sum()) / root  # the anchor's share along the signs
        off = np.abs(turned - rounded).sum() / root
        across = np.sqrt(np.maximum((turned**2).sum() - np.maximum(np.abs(along) - off, 0) ** 2, 0))
        middle, reach = self.alignment * along, self.alignment * off + self.rest * across
        slack = 1e-9 * self.size  # for rounding
        with np.errstate(over="ignore"):
            return (middle - reach - slack) * self.scale * scale, (middle + reach + slack) * self.scale * scale


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _search(find: Callable[[SignCodes, pd.DataFrame, np.ndarray, pd.Series], Iterator[tuple]], columns: list[str]):
    """A function for two co-grouped frames that looks for each anchor's rows."""

    def run(known: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(known) and len(anchors):
            vectors = np.stack(known["vector"])
            codes = SignCodes(vectors)
            for _, anchor in anchors.iterrows():
                found += find(codes, known, vectors, anchor)
        return pd.DataFrame(found, columns=columns)

    return run


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_share: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), highest scores first.

    Both tables have vec_id, label and vector, an array of whole numbers as doubles.  An
    anchor's positives are the first ``positives`` other rows of its label; for each of
    them, the negatives are the first ``negatives`` rows of other labels that score at least
    ``least_share`` percent as much and no more.  Ties go to the smaller vec_id.  Rows
    without an id, label or vector, or with a null in it, take no part; only vectors of one length are
    compared.  Of rows that share an id, the one with the least label, then vector, counts.
    """

    def usable(df: DataFrame) -> DataFrame:
        whole = df.where("vec_id is not null and label is not null and vector is not null").where(F.forall("vector", lambda x: x.isNotNull()))
        once = whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "vector")).alias("r"))
        return once.select("vec_id", "r.*").withColumn("size", F.size("vector")).where("size > 0")

    base, asked = usable(rows), usable(anchors)
    parts, blocks = base.count() // PART_ROWS + 1, asked.count() // BLOCK_ROWS + 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row in one group by its id, and in all groups of the other table."""
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    def nearest_positives(codes: SignCodes, known: pd.DataFrame, vectors: np.ndarray, anchor: pd.Series) -> Iterator[tuple]:
        ids = known["vec_id"].to_numpy()
        same = np.flatnonzero((known["label"].to_numpy() == anchor["label"]) & (ids != anchor["vec_id"]))
        low, high = (b[same] for b in codes.bounds(anchor["vector"]))
        if len(same) > positives:
            same = same[high >= np.partition(low, -positives)[-positives]]
        scores = whole_products(vectors[same], anchor["vector"])
        best = _first(scores, ids[same], positives)
        yield from zip([anchor["vec_id"]] * len(best), ids[same[best]], scores[best])

    def nearest_negatives(codes: SignCodes, known: pd.DataFrame, vectors: np.ndarray, anchor: pd.Series) -> Iterator[tuple]:
        ids, wanted = known["vec_id"].to_numpy(), [(int(p["score"]), int(p["vec_id"])) for p in anchor["positives"]]
        low, high = codes.bounds(anchor["vector"])
        # A negative score is never at least a share of itself and no more, so only these positives can have any.
        wanted = [(score, i) for score, i in wanted if score >= 0]
        if not wanted:
            return
        within = (high >= least_share / 100 * min(wanted)[0] * (1 - 1e-9)) & (low <= max(wanted)[0] * (1 + 1e-9))
        others = np.flatnonzero((known["label"].to_numpy() != anchor["label"]) & within)
        scores = whole_products(vectors[others], anchor["vector"])
        for score, positive in wanted:
            fit = np.flatnonzero((scores <= score) & (scores >= -(-least_share * score // 100)))
            best = fit[_first(scores[fit], ids[others[fit]], negatives)]
            for negative, reached in zip(ids[others[best]], scores[best]):
                yield anchor["vec_id"], positive, negative, score, reached

    base = dealt(base, "part", parts, "block", blocks).groupBy("size", "part", "block")

    def search(df: DataFrame, find, schema: str) -> DataFrame:
        groups = dealt(df, "block", blocks, "part", parts).groupBy("size", "part", "block")
        return base.cogroup(groups).applyInPandas(_search(find, [c.split()[0] for c in schema.split(", ")]), schema)

    near = search(asked, nearest_positives, "anchor_id long, vec_id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    chosen = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = search(asked.join(chosen, "vec_id"), nearest_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
