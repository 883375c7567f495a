"""Language-model scores: exact counts, probabilities that add up to one, and gain on texts kept apart."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pyspark.sql import functions as F

from stagehand.llm import ngram_model
from stagehand.llm.ngram_model import FALLBACK, text_scores


def words(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")), ""]


def made_up(n: int) -> list[str]:
    rng = random.Random(4)
    follow = {w: rng.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}
    texts = []
    for i in range(n):
        text = [rng.choice("abcdefghijklmnop")]
        while len(text) < 60:
            text.append(rng.choice(follow[text[-1]]))
        texts.append(" ".join([*text, f"Rare{i}", f"RARE{i // 2}"]))
    return texts


@pytest.mark.parametrize("part_tokens", [500, 2_000_000])
def test_counts_are_exact_and_the_model_is_better(spark, monkeypatch, part_tokens):
    monkeypatch.setattr(ngram_model, "PART_TOKENS", part_tokens)
    texts = made_up(200)
    docs = dict(enumerate([*texts, None, "", "Éa éA\xa0x " * 3000, "unseen"]))
    df = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, n int")
    learn = [i for i in docs if i % 3]
    seen = Counter(w for i in learn for w in words(docs[i]))
    total, distinct = sum(seen.values()), len(seen)
    rows = text_scores(df, F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ws = words(docs[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in seen for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in ws))
    apart = [r for r in rows if r.doc_id % 3 == 0 and r.doc_id < 200]
    assert sum(r.score for r in apart) > 0.75 * sum(r.base_score for r in apart)


def plain_chance(seen: Counter, after: dict, unseen: int, history: tuple, word: str) -> float:
    """Probability of a word after a history of at most two words."""
    if not history:
        return (seen[(word,)] + 1) / unseen if (word,) in seen else 1 / unseen
    lower, followers = plain_chance(seen, after, unseen, history[1:], word), after.get(history, Counter())
    total = sum(followers.values())
    back = FALLBACK[len(history) - 1] * math.sqrt(total + 1)
    return (followers[word] + back * lower) / (total + back)


@pytest.mark.parametrize(("chunk_bytes", "part_tokens"), [(8 << 20, 2_000_000), (300, 40), (1, 3000)])
def test_every_ngram_counts_however_the_work_is_cut(spark, monkeypatch, chunk_bytes, part_tokens):
    monkeypatch.setattr(ngram_model, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(ngram_model, "PART_TOKENS", part_tokens)
    learn, apart = made_up(60)[:50] + ["", None], [*made_up(70)[60:], None, "a", "Rare1 rare1 new a b", "new new"]
    seen, after = Counter(), {}
    for text in learn:
        ws = ["", *words(text)]
        seen.update((w,) for w in ws[1:])
        for i in range(1, len(ws)):
            for history in (tuple(ws[i - 1 : i]), tuple(ws[i - 2 : i]) if i > 1 else None):
                if history:
                    after.setdefault(history, Counter())[ws[i]] += 1
    unseen = sum(seen.values()) + len(seen) + 1
    for history in ((), ("",), ("a",), *list(after)[:40], ("new", "a")):
        known = sum(plain_chance(seen, after, unseen, history, w) for (w,) in seen)
        assert known + plain_chance(seen, after, unseen, history, "new") == pytest.approx(1)
    texts = dict(enumerate([*learn, *apart]))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = text_scores(df, F.col("doc_id") < len(learn)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ws = ["", *words(texts[r.doc_id])]
        want = sum(math.log10(plain_chance(seen, after, unseen, tuple(ws[max(0, i - 2) : i]), ws[i])) for i in range(1, len(ws)))
        assert r.score == pytest.approx(want)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b"), (None, None), (None, None)], "doc_id long, text string")
    rows = text_scores(df, F.lit(None).cast("boolean")).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, False, 3, 0, 0, 0.0, 0.0), *[(None, False, 1, 0, 0, 0.0, 0.0)] * 2]
    assert text_scores(df.limit(0), F.lit(True)).collect() == []
