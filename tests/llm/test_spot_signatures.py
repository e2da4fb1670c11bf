"""Fingerprints and their neighbours against a plain version."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from retailscope.llm import spot_signatures
from retailscope.llm.spot_signatures import ANCHORS, edited_fingerprints, signatures


def chains(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    content = [(i, w) for i, w in enumerate(words) if w not in ANCHORS]
    after = lambda i: tuple(w for j, w in content if j > i)[:2]
    return {c for i, w in enumerate(words) if w in ANCHORS for c in [after(i)] if len(c) == 2} or {text}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if min(len(a), len(b)) >= 0.1 * max(len(a), len(b)) else 0.0


def test_matches_plain_version(spark, monkeypatch):
    monkeypatch.setattr(spot_signatures, "PART_BYTES", 700)
    rnd = random.Random(9)
    words = ["the", "of", "und", "la", "cat", "Haus", "niño", "42", "tree.", "is,", "🙂", "sea\n"]
    texts = [None, "", "a", "ab the"] + [" ".join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(120)]
    ids = rnd.sample(range(-500, 5000), len(texts))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, next string, found string")
    rows = {r.doc_id: r for r in edited_fingerprints(docs.repartition(3)).collect()}
    assert len(rows) == len(texts)
    order = sorted(ids, reverse=True)
    by_id = {i: t or "" for i, t in zip(ids, texts, strict=True)}
    for i, doc in enumerate(order):
        text, following = by_id[doc], by_id[order[(i + 1) % len(order)]]
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert rows[doc].edited == edited
        assert abs(rows[doc].near_edited - jaccard(chains(text), chains(edited))) < 1e-9
        assert abs(rows[doc].near_next - jaccard(chains(text), chains(following))) < 1e-9


def test_equal_texts_single_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "the big cat sat"), (1, "the big cat sat"), (None, None)], "doc_id long, text string")
    found = [r.s for r in docs.select(signatures(F.coalesce("text", F.lit(""))).alias("s")).collect()]
    assert found[0] == found[1] != found[2] and len(found[2]) == 1
    assert len(edited_fingerprints(docs).collect()) == 3
    assert [r.near_next for r in edited_fingerprints(docs.limit(1)).collect()] == [1.0]
    assert edited_fingerprints(docs.limit(0)).collect() == []
