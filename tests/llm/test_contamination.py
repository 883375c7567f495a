"""Benchmark items in documents against plain edit distances."""

from __future__ import annotations

import random

from stagehand.llm.contamination import best_match, contaminated


def plain_errors(item: str, text: str) -> int:
    """Fewest edits that turn the item into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_vectors_give_the_edit_distance():
    rng = random.Random(8)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc ") for _ in range(rng.randint(1, n))) for n in (90, 120))
        assert best_match(item, text, len(item))[0] == plain_errors(item, text)


def test_edited_items_are_found_and_others_are_not(spark):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choice("abcdefghijk") for _ in range(rng.randint(2, 9))) for _ in range(n))
    items = [(i, words(25)) for i in range(20)] + [(50, None), (51, ""), (52, "the"), (None, words(20))]
    docs, want = [(100, None), (101, ""), (102, words(5000))], set()
    for i, text in items[:20]:
        edited = list(text.upper())
        for at in rng.sample(range(len(edited)), i % 5):
            edited[at] = "X"
        docs.append((i, words(30) + ".\n" + "".join(edited).replace(" ", " \n") + "! " + words(30)))
        want.add((i, i))
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    rows = contaminated(df, table).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want
    assert all(r.errors <= r.item_id % 5 for r in rows)
    assert contaminated(df, table.limit(0)).count() == contaminated(df.limit(0), table).count() == 0


def test_short_items_are_found_as_whole_words_and_marked(spark):
    texts = ["He asked: what is the capital of FRANCE?", "What is the capital of Frances", "what is the capitol of france", "see 4 2", "x4 2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "4 2"), (3, "?!")], "item_id long, text string")
    assert {tuple(r) for r in contaminated(docs, items).collect()} == {(0, 1, 0, True), (3, 2, 0, True)}
