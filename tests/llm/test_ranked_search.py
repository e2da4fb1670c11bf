"""Search results against the scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from retailscope.llm import ranked_search
from retailscope.llm.ranked_search import search, words_of

DOCS = "doc_id long, text string, item_id string, rank string"
ITEMS = "item_id long, text string, doc_id string"


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(d[0], Counter(terms(d[1]))) for d in docs if d[0] is not None]
    n, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    rows = set()
    for item_id, text, *_ in items:
        ranked = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * n // max(1, length)
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            ranked.append((-score, doc_id))
        rows |= {(item_id, r, d, -s) for r, (s, d) in enumerate(sorted(ranked)[:k], start=1) if s < 0}
    return rows


def test_matches_scores_of_all_documents(spark, monkeypatch):
    rnd = random.Random(7)
    words = ["".join(rnd.choices("abcDé漢9", k=rnd.randint(1, 4))) for _ in range(300)]
    text = lambda k: rnd.choice([" ", "-", "\n", "_"]).join(rnd.choices(words, weights=[1 / i for i in range(1, 301)], k=k))
    texts = [text(rnd.choice([1, 5, 40, 400])) for _ in range(250)] + [None, "", " .,;", "²", text(30_000)]
    texts += [texts[3]] * 40 + [texts[5] + " more"] * 15
    ids = rnd.sample(range(-100, 9999), len(texts))
    docs = [(i, t, "x", "y") for i, t in zip(ids, texts, strict=True)] + [(None, words[0], "x", "y")]
    items = [(i, text(rnd.choice([1, 3, 30])), "z") for i in range(25)] + [(30, texts[3], "z"), (31, None, "z"), (32, "?!", "z"), (33, "nowhere", "z")]
    for at_once in (20_000, 250):
        monkeypatch.setattr(ranked_search, "WORDS_AT_ONCE", at_once)
        got = search(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS)).collect()
        assert len(got) == len({tuple(r) for r in got})
        assert {tuple(r) for r in got} == brute_force(docs, items, 10)


def test_repeated_rows_and_empty_tables(spark):
    docs, items = [(1, "a b", None, None), (1, "a b", None, None), (1, "c", None, None), (2, "b", None, None)], [(1, "b", None), (1, "b", None)]
    got = search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), k=3).collect()
    assert sorted((r["rank"], r.doc_id) for r in got) == [(1, 2), (2, 1), (3, 1)]
    assert search(spark.createDataFrame([], DOCS), spark.createDataFrame(items, ITEMS)).collect() == []
    assert search(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], ITEMS)).collect() == []


def test_few_documents_pass_the_bounds():
    rnd = random.Random(3)
    texts = [" ".join(rnd.choices([f"w{i}" for i in range(5000)], k=120)).encode() for _ in range(400)]
    counts = [Counter(words_of(t)) for t in texts]
    question = Counter({i: 1 for i in range(20)})
    asked = ranked_search.Questions(sorted(counts[7])[:20], np.full(20, 5000), [question], 400, 400 * 120)
    bounds = asked.bounds(*ranked_search.signatures(counts), np.array([120] * 400))[0]
    exact = [asked.score(0, c) for c in counts]
    assert all(b >= e for b, e in zip(bounds, exact, strict=True))
    assert sum(b >= exact[7] for b in bounds) == 1
