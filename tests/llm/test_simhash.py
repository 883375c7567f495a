"""SimHash groups against fingerprints and links computed one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from stagehand.llm.simhash import fingerprint, link_trie, near_duplicates


def plain_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    values = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] > group[a]:
                    group[b], changed = group[a], True
    return group


def test_groups_equal_a_plain_version(spark):
    rng = random.Random(7)
    words = ["Éa", "the", "The", "of", "x", "very", "long", "words", "1", "\xa0"]
    docs: dict[int, str | None] = {}
    for i in range(40):
        text = [rng.choice(words) + str(rng.randint(0, 50)) for _ in range(rng.randint(40, 400))]
        for j in range(3):
            near = list(text)
            for _ in range(j):
                near[rng.randrange(len(near))] = "changed"
            docs[300 - 3 * i - j] = rng.choice([" ", "\t", "\n "]).join(near)
    docs |= {1000: None, 7: "", 1001: " \n", 1002: "two words", 1003: "TWO  words", 1004: "word " * 20_000}
    prints = {i: plain_print(t) for i, t in docs.items()}
    groups = plain_groups(prints)
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs.items()], "doc_id long, text string, bits string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(df).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in docs}
    assert near_duplicates(df.limit(0)).count() == 0


def test_trie_links_what_pairs_link():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 30, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (900, 5), np.uint64)
    keys = np.unique(np.concatenate([centres[rng.integers(0, 30, 900)] ^ np.bitwise_xor.reduce(flips, axis=1), centres]))
    parent = link_trie(keys, 13, 4)
    top = keys >> np.uint64(51)
    linked = (np.bitwise_count(keys[:, None] ^ keys[None]) <= 4) & (top[:, None] == top[None])
    want = np.arange(len(keys))
    for _ in range(len(keys)):
        new = np.where(linked, want[None], len(keys)).min(axis=1)
        if (new == want).all():
            break
        want = new
    assert (parent == want).all()


def test_fingerprint_of_blank_text_is_zero():
    assert fingerprint(b" \n\t") == 0
