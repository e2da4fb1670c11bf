"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import random
import re

import pytest

from retailscope.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, start string, version string"


def brute_force(rows: list[tuple], window: int) -> dict:
    """First occurrence of each window by (doc_id, start), then the words that later ones cover."""
    words = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows}
    first, out = {}, {}
    for doc in sorted(words):
        ws, gone = words[doc], set()
        for i in range(len(ws) - window + 1):
            if first.setdefault(tuple(ws[i : i + window]), (doc, i)) != (doc, i):
                gone.update(range(i, i + window))
        out[doc] = (len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone))
    return out


@pytest.mark.parametrize("window, block_words", [(4, 50), (7, 10**6)])
def test_matches_brute_force(spark, window, block_words):
    rnd = random.Random(window)
    passages = [[rnd.choice("abcdefgh") + rnd.choice("é xy") for _ in range(rnd.randint(3, 30))] for _ in range(12)]
    rows = []
    for i in range(150):
        text = rnd.choice([" ", "\n", "\t  "]).join(w for p in rnd.choices(passages, k=rnd.randint(0, 4)) for w in p)
        rows.append((i * 7 % 150, text, "x", "y"))
    rows += [(200, None, None, None), (201, "", None, None), (202, "same " * 500, None, None)]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), window, block_words).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == brute_force(rows, window)
    assert len(got) == len(rows)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(map(str, range(30)))
    rows = [(None, text, None, None), (5, text, None, None), (5, text, None, None), (5, "other " + text, None, None)]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 30, 0), (5, 30, 30), (5, 30, 30), (5, 31, 30)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
