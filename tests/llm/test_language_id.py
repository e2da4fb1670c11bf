"""Language identification by its accuracy on documents left out of the training."""

from __future__ import annotations

from pyspark.sql import functions as F

from retailscope.llm.language_id import predict_languages, train_language_model
from retailscope.llm.storage import documents


def test_held_out_accuracy(spark, data_root):
    docs = documents(spark, f"{data_root}/sf0.01")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.where(~held))
    found = predict_languages(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    right = [r.lang == r.lang_pred for r in found]
    assert len(right) > 150 and sum(right) / len(right) > 0.97
    assert sum(r.score for r in found) / len(found) > 0.9
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts_and_no_training_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 34 !?", None), (4, "der die das", "de"), (4, "der die das", "de"), (None, "the and of", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    model = train_language_model(docs)
    found = [(r.doc_id, r.lang_pred) for r in predict_languages(docs, model).collect()]
    assert found[:3] == [(1, "und"), (2, "und"), (3, "und")]
    assert found[3] == found[4] and len(found) == 6
    assert train_language_model(docs.limit(0)) is None
    assert {r.lang_pred for r in predict_languages(docs, None).collect()} == {"und"}


def test_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "5 ²"), (2, "½ ③ 7"), (3, "7 a")], "doc_id long, text string")
    model = train_language_model(spark.createDataFrame([("some text", "en"), ("ein Text", "de")] * 5, "text string, lang string"))
    found = {r.doc_id: (r.lang_pred == "und", r.score) for r in predict_languages(docs, model).collect()}
    assert found[1] == found[2] == (True, 0.0) and not found[3][0]
