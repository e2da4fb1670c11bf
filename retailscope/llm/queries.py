"""Corpus jobs over a folder of tables, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.byte_pairs import decode_documents, encode_documents, read_ranks
from retailscope.llm.language_id import predict_languages, train_language_model
from retailscope.llm.mixing import Mix, mix_sources
from retailscope.llm.personal_data import KINDS, find_personal_data
from retailscope.llm.quality import score_quality, train_quality
from retailscope.llm.ranked_search import search
from retailscope.llm.repeats import remove_repeats
from retailscope.llm.shingle_join import near_duplicates
from retailscope.llm.spot_signatures import edited_fingerprints, size_partition
from retailscope.llm.storage import documents
from retailscope.llm.toxicity import score_severity, train_severity
from retailscope.llm.vector_groups import near_vectors
from retailscope.sources.tables import table_path


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 20 or more words that occur earlier, as digests."""
    kept = remove_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their five-word shingles."""
    return near_duplicates(documents(spark, data_dir))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = read_ranks()
    rows = decode_documents(encode_documents(documents(spark, data_dir), ranks), ranks)
    digests = (F.sha2(column, 256).alias(name) for column, name in (("ids", "ids_sha256"), ("decoded", "decoded_sha256")))
    return rows.select("doc_id", "n_tokens", *digests)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out of the training."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = predict_languages(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity grade of each document, learned from the labelled ones."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return score_severity(docs, train_severity(docs, labels))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = find_personal_data(documents(spark, data_dir))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("strict", lambda s: s["kind"])
    counts = ((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS)
    return found.select("doc_id", *counts, F.sha2(joined("strict"), 256).alias("base_sha256"), joined("spans").alias("spans"))


#: The largest source is a crawl; the others are chosen sites, which count twice.
CORPUS_MIX = Mix(domain_of={"src0": "crawl"}, other_domain="sites", weights={"sites": 2.0, "en": 3.0})


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chosen for a training corpus of set weights, once for each epoch."""
    return mix_sources(documents(spark, data_dir), CORPUS_MIX).drop("text")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, with their likeness."""
    rows = edited_fingerprints(documents(spark, data_dir))
    joined = {c: F.array_join(F.transform(c, F.hex), " ") for c in ("found", "edited_found")}
    return rows.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        joined["found"].alias("fingerprint"),
        joined["edited_found"].alias("edited_fingerprint"),
        "near_edited",
        "near_next",
        size_partition(F.col("found")).alias("size_partition"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from those labelled as good; a fifth of the labels is held out."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    good = spark.read.parquet(table_path(data_dir, "labels")).where((F.col("quality") == 1) & ~held_out)
    found = score_quality(docs, train_quality(docs, good))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
