"""Vector groups against all pairs, and URL lists against a plain replay of their changes."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np

from retailscope.llm.url_lists import judge_captures
from retailscope.llm.vector_groups import near_vectors

VECTORS = "vec_id long, embedding array<float>, label int, home string, component_id int"


def test_vectors_match_all_pairs(spark):
    rng, rows = np.random.default_rng(3), []
    for group in range(60):
        base = rng.normal(size=8)
        for _ in range(rng.integers(1, 9)):
            vector = (base + rng.normal(size=8) * 0.25).astype("f4").tolist()
            rows += [(vector, int(group % 3))] * int(rng.integers(1, 3))
    rows += [(None, 1), ([0.0] * 8, 1), ([math.nan] + [1.0] * 7, 1), ([math.inf] * 8, 1), ([None] + [1.0] * 7, 1), (rows[0][0], None), ([1.0, 2.0], 1)]
    ids = rng.permutation(len(rows)).tolist()
    df = spark.createDataFrame([(i, v, g, "x", 0) for i, (v, g) in zip(ids, rows, strict=True)], VECTORS)
    good = [(i, np.array(v, dtype=float), g) for i, (v, g) in zip(ids, rows, strict=True) if v and g is not None and None not in v and np.isfinite(v).all() and any(v)]
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(a, b) for a, x, g in good for b, y, h in good if a < b and g == h and len(x) == len(y) and cosine(x, y) >= 0.93]
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    expected = {i: (sum(i in x for x in links), root[i], root[i] == i) for i in ids}
    exact = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(df, block_rows=20).collect()}
    assert exact == expected
    for cell_rows in (40, 8):
        celled = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(df, cell_rows=cell_rows, block_rows=30).collect()}
        assert celled == expected
    assert near_vectors(df.limit(0)).collect() == []


def test_url_lists_match_replay(spark):
    rnd, start = random.Random(5), datetime(2026, 1, 1)
    day = lambda n: start + timedelta(days=n)
    entries = ["example.com", "a.example.com", "b.org", "b.org/x", "b.org/x/y", "COM"]
    changes = [(rnd.choice(["spam", "adult"]), e, day(n), rnd.random() < 0.6) for e in entries for n in rnd.sample(range(50), 4)]
    urls = ["http://a.example.com/", "https://me@b.org:80/x/y/z?q=b.org/no#t", "b.org/X", "https://other.net", "", None]
    captures = [(i, rnd.choice(urls), day(rnd.randint(-3, 55)), "x") for i in range(300)] + [(300, urls[0], None, "x")]
    names = {urls[0]: {"a.example.com", "example.com", "com"}, urls[1]: {"b.org", "org", "b.org/x", "b.org/x/y", "b.org/x/y/z"}, urls[2]: {"b.org", "b.org/x"}}
    expected = {}
    for page, url, time, _ in captures:
        state = {}
        for name, entry, changed, listed in sorted(changes, key=lambda c: (c[2], c[3])):
            if time and changed <= time and entry.lower() in names.get(url, ()):
                state[name, entry] = listed
        expected[page] = sorted({name for (name, _), listed in state.items() if listed})
    got = judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, list string"),
        spark.createDataFrame([*changes, ("spam", None, day(1), True)], "list string, entry string, changed_at timestamp, listed boolean"),
    ).collect()
    assert {r.page_id: r.lists for r in got} == expected
    assert all(r.blocked == bool(r.lists) for r in got) and len(got) == len(captures)
