"""Finds benchmark items inside documents, edited copies included.

An item may differ from the document in some characters, the error budget.  Cut
into one piece more than that, at least one piece is left unchanged in every such
copy.  So one automaton over all pieces finds the places to look at, and Myers'
bit-parallel distance decides there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.common import documents_of

#: Errors allowed per character of an item.
ERROR_RATE = 0.07
#: Items with fewer characters may be everyday phrases, which many clean documents hold: only exact copies count.
MIN_CHARS = 30
#: Characters of items searched for in one pass over the documents.
BLOCK_CHARS = 2 << 20
OTHER = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower-case words with single spaces between them."""
    return OTHER.sub(" ", (text or "").lower()).strip()


def best_match(item: str, text: str, budget: int) -> tuple[int, int] | None:
    """(errors, end) of the best match of an item inside a text, by Myers' bit vectors; None beyond the budget."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, errors, best = every, 0, len(item), None
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | ~(across | plus) & every, plus & across
        errors += bool(up & top) - bool(down & top)
        up, down = up << 1 & every, down << 1 & every
        plus, minus = down | ~(same | minus | up) & every, up & (same | minus)
        if errors <= budget and (best is None or errors < best[0]):
            best = errors, end
    return best


class ItemFinder:
    """All items of a block, ready to be looked for in normalised texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [((i, short := len(text) < MIN_CHARS), text, 0 if short else int(len(text) * error_rate)) for i, text in items]
        hits: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            edges = [len(text) * j // (budget + 1) for j in range(budget + 2)]
            for a, b in zip(edges, edges[1:]):
                hits.setdefault(text[a:b], []).append((n, a))
        self.pieces = ahocorasick.Automaton()
        for piece, where in hits.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[tuple[int, bool], int]:
        """Errors of the best match of each item that the text holds, by its id and whether it is short."""
        starts: dict[int, set[int]] = {}
        for end, (size, where) in self.pieces.iter(text):
            for n, offset in where:
                starts.setdefault(n, set()).add(end + 1 - size - offset)
        found: dict[tuple[int, bool], int] = {}
        for n, places in starts.items():
            name, item, budget = self.items[n]
            if name[1]:
                if any(text[max(0, p - 1) : p].strip() == text[p + len(item) : p + len(item) + 1].strip() == "" for p in places):
                    found[name] = 0
                continue
            if any(p >= 0 and text.startswith(item, p) for p in places):
                found[name] = 0
                continue
            done = -len(text)
            for p in sorted(places):
                if p - done > budget:  # nearer places lie inside the part looked at before
                    done = p
                    match = best_match(item, text[max(0, p - budget) : p + len(item) + 2 * budget], budget)
                    if match:
                        found[name] = min(match[0], found.get(name, budget))
        return found


def contaminated(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """(doc_id, item_id, errors, short): each benchmark item that a document holds, with the errors of its best copy.

    Texts are compared as lower-case words; punctuation and white space do not
    count.  Of short items (under 30 characters) only exact copies between whole words
    are found, and marked, since clean documents may hold them too.  Null and empty
    items are not looked for, and null or empty documents hold nothing.  Rows with a null id are left
    out; repeated items with different ids are reported for each id.  Items are
    read in blocks of bounded size, with one pass over the documents per block.
    """
    known = items.select(items["item_id"].cast("long").alias("item_id"), items["text"].cast("string").alias("text")).where("item_id is not null and text is not null")
    blocks = 1 + (known.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    texts = documents_of(docs).where("doc_id is not null")

    def search(block: int) -> DataFrame:
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        wanted = [(r.item_id, p) for r in rows if (p := plain(r.text))]
        sent = docs.sparkSession.sparkContext.broadcast(wanted)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(sent.value, error_rate) if sent.value else None
            for batch in batches if finder else ():
                found = [(d, i, e, int(short)) for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()) for (i, short), e in finder.find(plain(t)).items()]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], [], []))], ["doc_id", "item_id", "errors", "short"])

        return texts.mapInArrow(run, "doc_id long, item_id long, errors long, short long")

    found = reduce(DataFrame.unionByName, [search(b) for b in range(blocks)])
    return found.groupBy("doc_id", "item_id").agg(F.min("errors").alias("errors"), (F.min("short") == 1).alias("short"))
