"""Quality of texts by its accuracy on labels left out of the training."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from retailscope.llm.quality import estimate_good_share, score_quality, text_traits, train_quality, trait_classes
from retailscope.llm.storage import documents


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_quality(docs, labels.where(~held & (F.col("quality") == 1)))
    rows = score_quality(docs, model).join(labels.where(held), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(s >= 0.3 for s in good) >= 0.99 * len(good)
    assert sum(s < 0.3 for s in bad) >= 0.9 * len(bad)
    share = sum(r.quality for r in rows) / len(rows)
    assert abs(model.good_share - share) < 0.05


def test_share_of_good_texts_comes_from_the_mixture():
    rng = np.random.default_rng(3)

    def rows(n: int, centre: float) -> np.ndarray:
        values = np.clip(rng.normal(centre, 0.08, (n, 3)), 0, 0.999)
        return (values * 20).astype(int) + 20 * np.arange(3)

    for share in (0.3, 0.8):
        web = np.concatenate([rows(int(4000 * share), 0.7), rows(int(4000 * (1 - share)), 0.3)])
        assert abs(estimate_good_share(rows(2000, 0.7), rng.permutation(web)) - share) < 0.05


def test_odd_rows(spark):
    # Invented texts; the bad ones shout and repeat themselves.
    rnd = random.Random(5)
    good = lambda: " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 8))) for _ in range(40)) + "."
    texts = [good() for _ in range(300)] + ["WOW WOW !! " * 30] * 60
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, good(), "x"), (400, None, "x"), (401, "", None), (402, "²½  ", "x"), (0, texts[0], "x")]
    rows.append((403, "long " * 200_000, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    trusted = spark.createDataFrame([(i, "y") for i in [*range(0, 300, 2), None, 0, 999]], "doc_id long, text string")
    model = train_quality(docs, trusted)
    found = score_quality(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    scores = {r.doc_id: r.score for r in found}
    assert min(scores[i] for i in range(300)) > max(scores[i] for i in range(300, 360))
    assert scores[400] == scores[401]
    assert train_quality(docs, trusted.limit(0)) is None
    assert {r.score for r in score_quality(docs, None).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).collect() == []


def test_traits_stay_in_their_classes():
    for text in (None, "", " \n", "a", "!!! ???", "1234", "A B C", "x" * 100_000, "line\nline\nline"):
        assert all(0 <= trait <= 1 for trait in text_traits(text))
        classes = trait_classes(text)
        assert (classes // 20 == np.arange(len(classes))).all()
