"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints are compared by joining a binary trie with itself: pairs of nodes
are walked down together, the differing bits on the way are added up, and a pair
is dropped as soon as they exceed the budget.  A sorted array serves as the trie;
a node is a range of it.  To spread the join, the 64 bits are cut into one block
more than the budget: two fingerprints within the budget agree on at least one
block, so rotating each block to the front and dealing by it brings every linked
pair together once or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagehand.llm.common import byte_texts, documents_of, hex_digits, pieces, stored
from stagehand.llm.components import component_ids

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Node pairs walked at a time in a task, and fingerprints in a group of blocks.
FRONTIER = 1 << 20
GROUP_ROWS = 100_000


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in over half the XXH64 values (seed 42) of the word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, more: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, bits) and the columns named in ``more``: the fingerprint of each document as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            found = np.array([fingerprint(t, shingle) for t in byte_texts(batch.column("text"))], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64)), *map(batch.column, more)], schema.names)

    schema = StructType([*StructType.fromDDL("doc_id long, bits long"), *docs.select(*more).schema])
    return documents_of(docs, *more).where("doc_id is not null").mapInArrow(run, schema)


def blocks(budget: int) -> list[tuple[int, int]]:
    """(first bit, width) of each of ``budget + 1`` blocks of 64 bits, from the highest bit down."""
    edges = [round(i * 64 / (budget + 1)) for i in range(budget + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if (up == parent).all():
            return parent
        parent = up


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of each pair; the smallest member is the root of a set."""
    while len(a):
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        parent = _roots(parent)
    return parent


def link_trie(keys: np.ndarray, width: int, budget: int) -> np.ndarray:
    """For sorted different keys, the first key each is linked to through pairs within ``budget`` bits.

    Only pairs that agree on the top ``width`` bits are looked for.  Smaller
    budgets come first: node pairs whose keys are all linked by then are dropped,
    so a crowd of close copies isn't compared pair by pair.
    """
    parent = np.arange(len(keys))
    top = keys >> np.uint64(64 - width)
    starts = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]]))
    ends = np.append(starts[1:], len(keys))
    many = ends - starts > 1
    roots = np.stack([starts[many], ends[many], starts[many], ends[many], np.zeros(many.sum(), np.int64)], axis=1)
    for most in range(1, budget + 1):
        stack = [(width, roots)]
        while stack:
            depth, pairs = stack.pop()
            if len(pairs) > FRONTIER:
                stack += [(depth, pairs[FRONTIER:]), (depth, pairs[:FRONTIER])]
                continue
            # Changes of set within the sorted keys tell whether a node is all one set.
            breaks = np.concatenate([[0], np.cumsum(parent[1:] != parent[:-1])])
            lo_a, hi_a, lo_b, hi_b, _ = pairs.T
            linked = (breaks[lo_a] == breaks[hi_a - 1]) & (breaks[lo_b] == breaks[hi_b - 1]) & (parent[lo_a] == parent[lo_b])
            pairs = pairs[~linked]
            lo_a, hi_a, lo_b, hi_b, _ = pairs.T
            leaf = (hi_a - lo_a == 1) & (hi_b - lo_b == 1)
            a, b = lo_a[leaf], lo_b[leaf]
            near = np.bitwise_count(keys[a] ^ keys[b]) <= most
            parent = _unite(parent, a[near], b[near])
            pairs = pairs[~leaf]
            if len(pairs):
                stack.append((depth + 1, _below(keys, pairs, depth, most)))
    return parent


def _below(keys: np.ndarray, pairs: np.ndarray, depth: int, most: int) -> np.ndarray:
    """The pairs of child nodes one bit further down that stay within the budget."""
    lo_a, hi_a, lo_b, hi_b, error = pairs.T
    mid_a, mid_b = _split(keys, lo_a, hi_a, depth), _split(keys, lo_b, hi_b, depth)
    same = lo_a == lo_b
    made = [
        (lo_a, mid_a, lo_b, mid_b, error, None),
        (mid_a, hi_a, mid_b, hi_b, error, None),
        (lo_a, mid_a, mid_b, hi_b, error + 1, None),
        (mid_a, hi_a, lo_b, mid_b, error + 1, ~same),  # a node with itself has one such pair, not two
    ]
    out = []
    for a, b, c, d, e, mask in made:
        keep = (b > a) & (d > c) & (e <= most) & ~((b - a == 1) & (a == c))
        out.append(np.stack([a, b, c, d, e], axis=1)[keep if mask is None else keep & mask])
    return np.concatenate(out)


def _split(keys: np.ndarray, lo: np.ndarray, hi: np.ndarray, depth: int) -> np.ndarray:
    """Where the keys of each node go over from bit 0 to bit 1 at ``depth``."""
    bit = np.uint64(1 << (63 - depth))
    prefix = keys[lo] & ~np.uint64((1 << (64 - depth)) - 1 if depth else 0xFFFFFFFFFFFFFFFF)
    return np.clip(np.searchsorted(keys, prefix | bit), lo, hi)


def near_links(prints: DataFrame, budget: int = MAX_BITS) -> DataFrame:
    """(a, b): links that connect all fingerprints within ``budget`` bits of each other.

    ``prints`` has different fingerprints in the column bits.  Linked fingerprints
    may be connected through others instead of directly.
    """
    cut = blocks(budget)
    # Blocks with the same value stay together; many values share a group, so that groups are few and alike.
    groups = max(1, prints.count() // GROUP_ROWS)
    dealt = prints.select("bits", F.explode(F.array([F.lit(i) for i in range(len(cut))])).alias("block"))
    value = F.lit(0).cast("long")
    for i, (start, width) in enumerate(cut):
        value = F.when(F.col("block") == i, F.shiftrightunsigned("bits", 64 - start - width).bitwiseAND((1 << width) - 1)).otherwise(value)
    dealt = dealt.select("bits", "block", F.pmod(F.xxhash64(value), F.lit(groups)).alias("part"))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        start, width = cut[key[0]]
        bits = rows["bits"].to_numpy().view(np.uint64)
        turned = np.sort((bits << np.uint64(start)) | (bits >> np.uint64(64 - start)) if start else bits)
        parent = link_trie(turned, width, budget)
        linked = np.flatnonzero(parent != np.arange(len(parent)))
        back = (turned >> np.uint64(start)) | (turned << np.uint64(64 - start)) if start else turned
        return pd.DataFrame({"a": back[parent[linked]].view(np.int64), "b": back[linked].view(np.int64)})

    return dealt.groupBy("block", "part").applyInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, budget: int = MAX_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most ``budget`` differing bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that can be reached over links.  Words are split at ASCII white space and
    compared without case (A-Z).  A text with fewer words than a shingle is one
    shingle; null, empty and blank texts have fingerprint zero and are linked like
    others.  Rows with a null doc_id are left out; other columns are ignored.
    """
    return fingerprint_groups(docs, shingle, budget).select("doc_id", hex_digits(F.col("bits")).alias("fingerprint"), "component_id")


def fingerprint_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, budget: int = MAX_BITS, more: tuple[str, ...] = ()) -> DataFrame:
    """(bits, doc_id, component, component_id) and the columns named in ``more``, as for ``near_duplicates``.

    Groups differ in component even where they share their smallest doc_id.
    """
    marked = stored(fingerprints(docs, shingle, more))
    prints = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc")))
    groups = component_ids(near_links(prints.select("bits"), budget))
    named = prints.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
    # The smallest doc_id over all fingerprints of a group; a fingerprint without links is its own group.
    smallest = named.where("component is not null").groupBy("component").agg(F.min("first_doc").alias("smallest"))
    members = named.join(smallest, "component", "left").select("bits", F.coalesce("component", "bits").alias("component"), F.coalesce("smallest", "first_doc").alias("component_id"))
    return marked.join(members, "bits")
