"""Severity of toxic language by its accuracy on labels left out of the training."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retailscope.llm.storage import documents
from retailscope.llm.toxicity import score_severity, train_severity


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_severity(docs, labels.where(~held))
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    found = score_severity(docs, model).withColumnRenamed("toxic", "found").join(labels.where(held), "doc_id").collect()
    caught = [r for r in found if r.found]
    right = sum(r.toxic for r in caught)
    # About 340 toxic documents train the model here; it gets better with more.
    assert right >= 0.95 * len(caught)
    assert right >= 0.8 * sum(r.toxic for r in found)


def test_made_up_grades_and_odd_rows(spark):
    # Invented texts: "blorp" stands for an insult.
    texts = ["nice day blorp you", "blorp blorp and a blorping blorpish day", "nice day to you", "a day", None, ""]
    rows = [(i, texts[i % len(texts)], "x") for i in range(240)] + [(None, "blorp", "x"), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, severity string")
    labels = spark.createDataFrame([(i, int(i % 6 < 2), 1) for i in range(240)] + [(None, 1, 1), (3, None, 1)], "doc_id long, toxic int, text int")
    model = train_severity(docs, labels)
    found = score_severity(docs, model).collect()
    assert len(found) == len(rows)
    by_text = {texts[r.doc_id % 6]: r for r in found if r.doc_id is not None}
    assert [by_text[t].toxic for t in texts] == [True, True, False, False, False, False]
    assert 2 >= by_text[texts[1]].severity > by_text[texts[0]].severity > by_text[texts[2]].severity >= 0
    assert train_severity(docs, labels.limit(0)) is None
    assert not any(r.toxic for r in score_severity(docs, None).collect())


def test_insults_of_a_small_language(spark):
    # Invented texts: "blorp" and "zrkun" stand for insults of a large and a small language.
    rnd = random.Random(4)
    words = {"large": [f"a{c}" for c in "bcdefghijklmnopq"], "small": [f"o{c}" for c in "bcdefghijklmnopq"]}
    text = lambda language, *more: " ".join([*rnd.choices(words[language], k=8), *more])
    rows = [(text("large", "blorp"), 1) for _ in range(400)] + [(text("small", "zrkun"), 1) for _ in range(8)]
    rows += [(text("large"), 0) for _ in range(400)] + [(text("small"), 0) for _ in range(60)] + [("copied", 1)] * 10
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    model = train_severity(docs, spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, toxic int"))
    assert "copied" not in model.weights
    assert [bool(model.at_least(t)[0] > 0.5) for t in ("ob oc zrkun", "ab ac blorp", "ob oc od", "ab ac ad")] == [True, True, False, False]
