"""Budgets against a plain recursive version, and the chosen documents against their budgets."""

from __future__ import annotations

import random
from collections import Counter

from retailscope.llm.mixing import Mix, leaf_budgets, mix_sources


def shared(budget: float, children: dict, weights: dict) -> dict:
    """Share by weight; what a child can't use is shared again among the others."""
    got, open_ = {}, dict(children)
    while open_:
        unit = budget / sum(weights.get(c, 1) for c in open_)
        short = [c for c in open_ if open_[c] <= unit * weights.get(c, 1)]
        if not short:
            return got | {c: unit * weights.get(c, 1) for c in open_}
        for c in short:
            got[c] = open_.pop(c)
            budget -= got[c]
    return got


def plain_budgets(leaves: dict, mix: Mix, budget: float) -> dict:
    if not next(iter(leaves)):
        return {(): min(budget, sum(leaves.values()) * mix.epochs)}
    children: dict = {}
    for path, tokens in leaves.items():
        children.setdefault(path[0], {})[path[1:]] = tokens
    most = {c: sum(v.values()) * mix.epochs for c, v in children.items()}
    own = shared(budget, most, mix.weights)
    return {(c, *path): b for c, sub in children.items() for path, b in plain_budgets(sub, mix, own[c]).items()}


def test_budgets_match_recursive_sharing(spark):
    rnd = random.Random(2)
    for share, epochs in ((0.5, 1.0), (0.9, 1.5), (3.0, 2.0)):
        mix = Mix(weights={"a": 5.0, "en": 3.0, "s1": 8.0, "s2": 0.1}, share=share, epochs=epochs)
        leaves = {(d, g, s): rnd.randint(1, 10 ** rnd.randint(1, 5)) for d in "abc" for g in ("en", "de") for s in ("s1", "s2", "s3")}
        df = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "domain string, language string, origin string, tokens long")
        got = {(r.domain, r.language, r.origin): r.budget for r in leaf_budgets(df, mix).collect()}
        expected = plain_budgets(leaves, mix, share * sum(leaves.values()))
        assert got.keys() == expected.keys()
        assert all(abs(got[k] - expected[k]) <= 1e-6 * max(1, expected[k]) for k in got)


def test_chosen_documents_meet_their_budgets(spark):
    rnd = random.Random(6)
    rows = [(i, "w " * rnd.randint(1, 9), rnd.choice(["en", None]), rnd.choice(["s1", "s1", "s1", "s2"]), "x") for i in range(900)]
    docs = spark.createDataFrame(rows + [(901, None, "en", "s1", "x"), (902, "", None, None, "x")], "doc_id long, text string, lang string, source string, epoch string")
    mix = Mix(domain_of={"s2": "books"}, weights={"books": 3.0}, share=0.9, epochs=3.0)
    chosen = mix_sources(docs, mix).collect()
    sizes, got = Counter(), Counter()
    for _, text, lang, source, _ in rows:
        sizes["books" if source == "s2" else "web", lang or "unknown", source] += len(text.split())
    for r in chosen:
        got[r.domain, r.language, r.origin] += r.tokens
    for leaf, budget in plain_budgets(sizes, mix, 0.9 * sum(sizes.values())).items():
        assert budget - 9 < got[leaf] <= budget + 1e-6
    assert len({(r.doc_id, r.epoch) for r in chosen}) == len(chosen)
    assert mix_sources(docs.limit(0), mix).collect() == []


def test_nothing_is_chosen_below_a_weight_of_zero(spark):
    rows = [(i, "some words here", ["en", "de"][i % 2], "s", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, last long")
    chosen = mix_sources(docs, Mix(weights={"de": 0.0}, share=0.5, epochs=1.0)).collect()
    assert {r.lang for r in chosen} == {"en"} and all(r["last"] == r.doc_id for r in chosen)
    assert len(chosen) == 20
