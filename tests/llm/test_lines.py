"""Line removal against a plain version, and its way back when documents leave."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd

from stagehand.llm.cuckoo import CuckooFilter
from stagehand.llm.lines import _update, add_documents, empty_index, remove_documents, without_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def low(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain(docs: dict[int, str | None]) -> set:
    lines = {i: (t or "").split("\n") for i, t in docs.items()}
    holders: dict[str, set] = {}
    for i, ls in lines.items():
        for line in ls:
            holders.setdefault(low(line.strip(SPACE)), set()).add(i)
    out = set()
    for i, ls in lines.items():
        kept = [x for x in ls if len(k := low(x.strip(SPACE))) < 10 or len(holders[k]) < 2 or min(holders[k]) == i]
        out.add((i, len(ls), len(ls) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return out


def made_up(n: int) -> dict[int, str | None]:
    rng = random.Random(3)
    pool = ["a common line of text", "  A Common LINE of text\t", "ÉCOLE primaire du nord", "École primaire du nord", "short", "", "日本語の行です、十文字以上", "日本語九文字です", "x" * 10, "x" * 9, "one more line\r"]
    docs: dict[int, str | None] = {i: "\n".join(rng.choice([*pool, f"only in document {i}"]) for _ in range(rng.randint(1, 12))) for i in range(n)}
    return docs | {n: None, n + 1: "", n + 2: "a common line of text\n" * 3000}


def rows(df):
    return {(r.doc_id, r.n_lines, r.n_dropped, r.sha256) for r in df.collect()}


def frame(spark, docs):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in docs.items()], "doc_id long, text string, key string, keys string")


def test_lines_equal_a_plain_version(spark):
    docs = made_up(150)
    assert rows(without_repeated_lines(frame(spark, docs))) == plain(docs)
    assert without_repeated_lines(frame(spark, {})).count() == 0


def test_documents_can_be_added_and_removed(spark):
    docs = made_up(60)
    early, late = ({i: t for i, t in docs.items() if i % 3 == r or r == 1 and i % 3 == 2} for r in (0, 1))
    index = add_documents(add_documents(empty_index(spark, 4), frame(spark, early)), frame(spark, late))
    assert rows(without_repeated_lines(frame(spark, docs), index)) == plain(docs)
    index = remove_documents(index, frame(spark, early))
    assert rows(without_repeated_lines(frame(spark, late), index)) == plain(late)


def test_a_line_that_leaves_takes_no_other_line_out_of_the_filters():
    rng = np.random.default_rng(6)
    keys, others = rng.integers(0, 1 << 63, 5_000, np.uint64), rng.integers(0, 1 << 63, 200_000, np.uint64)
    first = CuckooFilter(keys)
    mistaken = others[first.contains(others)]
    assert len(mistaken)
    held = pd.DataFrame({"shard": 0, "data": [first.to_bytes(), CuckooFilter(others).to_bytes()]})
    changes = pd.DataFrame({"key": [k.tobytes() + bytes(8) for k in mistaken], "shared": False})
    left = [CuckooFilter.from_bytes(x) for x in _update((0,), held, changes)["data"]]
    assert left[0].contains(keys).all()


def test_cuckoo_filter_holds_what_was_put_in():
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 1 << 63, 50_000, np.uint64)
    table = CuckooFilter(keys)
    assert table.contains(keys).all()
    other = rng.integers(0, 1 << 63, 50_000, np.uint64)
    assert table.contains(other).mean() < 0.01
    table.delete(keys[:20_000])
    assert table.contains(keys[20_000:]).all() and table.contains(keys[:20_000]).mean() < 0.01
    assert (CuckooFilter.from_bytes(table.to_bytes()).table == table.table).all()
