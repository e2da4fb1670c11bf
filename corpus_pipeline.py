"""Prepare a folder's documents for training: filter, deduplicate, redact, mix and encode them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.byte_pairs import encode_documents, read_ranks
from retailscope.llm.mixing import mix_sources
from retailscope.llm.personal_data import redact
from retailscope.llm.queries import CORPUS_MIX
from retailscope.llm.shingle_join import near_duplicates
from retailscope.llm.storage import documents, stored
from retailscope.llm.toxicity import score_severity, train_severity
from retailscope.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model doesn't take for toxic."""
    model = train_severity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    kept = {c: f"kept_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    rows = docs.select("doc_id", "text", *(F.col(c).alias(k) for c, k in kept.items()))
    clean = score_severity(rows, model, "text", *kept.values()).where("not toxic")
    return clean.select(*(F.col(kept.get(c, c)).alias(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id, with all its rows if it has several."""
    copies = near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced."""
    return redact(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents by the corpus's target weights; those of scarce sources come several times."""
    rows = docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("_row"))
    return mix_sources(rows, CORPUS_MIX).select("_row.*")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, read_ranks())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mixing", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is stored for the next."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
