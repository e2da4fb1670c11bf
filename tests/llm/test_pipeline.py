"""The stages of the corpus pipeline, one after the other on a small corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from retailscope.llm.storage import documents


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, sizes = documents(spark, folder).cache(), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder).cache()
        assert found.columns == docs.columns, name
        sizes.append((docs.count(), found.count()))
        docs = found
    assert sizes[1][1] < sizes[1][0] and sizes[2][1] == sizes[2][0]
    assert corpus_pipeline.run(spark, folder).where("n_tokens > 0").count() > 0


def test_odd_rows_and_clashing_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    extra = ("toxic", "severity", "domain", "last", "whole", "spans", "strict", "tokens", "epoch", "size", "component_id", "a")
    docs = documents(spark, folder)
    odd = [(None, "no id here", "en", "src1", 10), (7_000, None, None, None, None), (7_001, "", "en", None, 0)]
    odd += [(7_002, "the same row twice and more", None, "src2", 5)] * 2 + [(7_003, "very long " * 100_000, "en", "src3", 9)]
    docs = docs.union(spark.createDataFrame(odd, docs.schema)).withColumns({c: F.concat(F.lit(f"{c} "), "doc_id") for c in extra}).cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder).cache()
        assert found.columns == docs.columns, name
        for c in extra:
            assert found.where(F.col("doc_id").isNotNull() & ~F.col(c).eqNullSafe(F.concat(F.lit(f"{c} "), "doc_id"))).isEmpty(), (name, c)
        assert stage(spark, docs.limit(0), folder).collect() == []
        docs = found
    assert corpus_pipeline.encoded(spark, docs, folder).count() == docs.count()
