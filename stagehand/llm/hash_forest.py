"""Approximate nearest neighbours by cosine from a forest of hash prefixes.

Each tree gives every vector a long string of bits, one per random plane, and
keeps the strings sorted.  A query goes down each tree to the vectors that share
its longest prefix, then up all trees at once, a bit at a time, until enough
candidates share a prefix somewhere.  Their cosines are computed exactly.
Vectors are dealt into parts, each with a forest of its own, so a search is spread
over tasks of bounded size and its answers are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES, BITS = 64, 24
#: Candidates to gather, summed over the trees, for each vector of a part.  More cost time and find more.
EFFORT = 0.7
#: Vectors and queries in one task.
PART_ROWS, BLOCK_ROWS = 20_000, 5_000


class HashForest:
    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        rng = np.random.default_rng(17)
        self.planes = rng.normal(size=(trees, vectors.shape[1], BITS)).astype(np.float32)
        strings = [self._strings(vectors, p) for p in self.planes]
        self.orders = [np.argsort(s, kind="stable") for s in strings]
        self.sorted = [s[o] for s, o in zip(strings, self.orders)]

    @staticmethod
    def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return (scaled.astype(np.float32) @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1))

    def candidates(self, queries: np.ndarray, want: float) -> list[np.ndarray]:
        """For each query, the places of vectors under the longest prefixes that together hold ``want``."""
        strings = [self._strings(queries, p) for p in self.planes]
        ranges = np.zeros((len(queries), len(self.sorted), 2), np.int64)
        going = np.arange(len(queries))
        for cut in range(BITS + 1):  # bits of the prefix given up so far, the same in all trees
            for t, (known, own) in enumerate(zip(self.sorted, strings)):
                low = own[going] >> cut << cut
                ranges[going, t, 0] = np.searchsorted(known, low)
                ranges[going, t, 1] = np.searchsorted(known, low + (1 << cut))
            going = going[(ranges[going, :, 1] - ranges[going, :, 0]).sum(axis=1) < want]
            if not len(going):
                break
        out = []
        for spans in ranges:
            hit = np.zeros(len(self.orders[0]), bool)
            for order, (a, b) in zip(self.orders, spans):
                hit[order[a:b]] = True
            out.append(np.flatnonzero(hit))
        return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, effort: float = EFFORT) -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``k`` nearest vectors found for each query, its own id left out.

    Both tables have vec_id and embedding.  score is the cosine in double precision;
    ties go to the smaller vec_id.  Vectors that are null, empty, all zero or hold a
    null or non-finite number take no part, and only vectors of one length are
    compared.  Repeated rows of a vec_id count once.  Other columns are ignored.
    """
    number = F.col("embedding")
    whole = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(number, lambda x: x != 0)

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(df["vec_id"].cast("long").alias("vec_id"), df["embedding"].cast("array<double>").alias("embedding"))
        return rows.where(F.col("vec_id").isNotNull() & whole).withColumn("size", F.size("embedding"))

    base, asked = usable(vectors), usable(queries)
    parts, blocks = base.count() // PART_ROWS + 1, asked.count() // BLOCK_ROWS + 1
    own, other = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    base = base.withColumn("part", own(parts)).withColumn("block", other(blocks))
    asked = asked.withColumn("block", own(blocks)).withColumn("part", other(parts))

    def search(known: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, float]] = []
        if len(known) and len(wanted):
            known, wanted = known.drop_duplicates("vec_id"), wanted.drop_duplicates("vec_id")
            x, q, ids = np.stack(known["embedding"]), np.stack(wanted["embedding"]), known["vec_id"].to_numpy()
            lengths = np.linalg.norm(x, axis=1)
            for query, vector, found in zip(wanted["vec_id"], q, HashForest(x).candidates(q, min(effort * len(x) + 4 * k * TREES, TREES * len(x)))):
                found = found[ids[found] != query]
                score = x[found] @ vector / (lengths[found] * np.linalg.norm(vector))
                best = np.lexsort((ids[found], -score))[:k]
                out += zip([query] * len(best), ids[found[best]], score[best])
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = base.groupBy("size", "part", "block").cogroup(asked.groupBy("size", "part", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
