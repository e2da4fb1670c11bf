"""Language of a text from its character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed n-grams,
trained one document at a time with the follow-the-regularised-leader rule,
whose L1 penalty keeps most weights at zero. A temperature, fitted on documents
left out of the training, calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Documents of each language that train the model, on average.
TRAINING_DOCUMENTS = 600
BUCKETS = 1 << 15

_SIZES = (1, 2, 3)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # of each bucket, and last the intercept, by language
    temperature: float


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of a text in lower case, and how often each occurs."""
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    counts, hashed = np.zeros(BUCKETS, dtype=np.int64), np.zeros(len(letters), dtype=np.uint32)
    for size in _SIZES:
        kept = len(letters) - size + 1
        hashed = (hashed[:kept] ^ letters[size - 1 :]) * _FACTORS[size - 1]
        counts += np.bincount((hashed ^ (hashed >> np.uint32(15))) % np.uint32(BUCKETS), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _weighted(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * idf[found]
    return values / np.linalg.norm(values)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _follow_the_leader(rows, classes: int, *, alpha=0.5, beta=1.0, l1=0.02, l2=0.001, passes=3) -> np.ndarray:
    """Weights after ``passes`` passes over rows of (buckets, values, class)."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for found, values, own in rows:
            w = weights(found)
            error = _softmax(values @ w)
            error[own] -= 1
            gradient = values[:, None] * error
            squares = n[found] + gradient**2
            z[found] += gradient - (np.sqrt(squares) - np.sqrt(n[found])) / alpha * w
            n[found] = squares
    return weights(slice(None))


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of the texts each bucket occurs; counted in tasks, one row a bucket is collected."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts[ngram_counts(text.as_py())[0]] += 1
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["bucket", "n"])

    total = np.zeros(BUCKETS)
    for row in texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def train_language_model(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Learn from text and lang of ``docs``; rows without either are left out.

    Inverse document frequencies come from all texts. The weights are fitted to
    about ``training_documents`` different whole texts of each language, chosen by a hash.
    None if no row is left.
    """
    texts = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = texts.groupBy("lang").agg(F.count("*").alias("n"), F.countDistinct(F.xxhash64("text")).alias("different")).collect()
    if not counts:
        return None
    sizes = {r.lang: r.different for r in counts}
    languages = sorted(sizes)
    idf = np.log((1 + sum(r.n for r in counts)) / (1 + _document_frequencies(texts))) + 1

    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, training_documents / size)).otherwise(share)
    # Copies of a text are taken or left together, and count once.
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_counts(text.as_py()) for text in batch.column(0)]
            columns = [pa.array([x[i].astype("<i4").tobytes() for x in found], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(1), *columns], names=["lang", "buckets", "counts"])

    rows = []
    for row in sample.mapInArrow(features, "lang string, buckets binary, counts binary").collect():
        found, counts = (np.frombuffer(x, dtype="<i4") for x in (row.buckets, row.counts))
        values = np.append(_weighted(found, counts, idf), 1.0)
        rows.append((np.append(found, BUCKETS), values, languages.index(row.lang)))
    rows.sort(key=lambda r: (len(r[0]), r[1].tobytes()))
    np.random.default_rng(0).shuffle(rows)

    held, trained = rows[::5], [r for i, r in enumerate(rows) if i % 5] or rows
    weights = _follow_the_leader(trained, len(languages))
    scores = np.array([values @ weights[found] for found, values, _ in held]).reshape(len(held), len(languages))
    own = np.arange(len(held)), [r[2] for r in held]
    losses = {t: -np.log(_softmax(scores / t)[own] + 1e-12).sum() for t in np.geomspace(0.05, 20, 120)}
    return LanguageModel(languages, idf, weights.astype(np.float32), float(min(losses, key=losses.get)))


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score of each whole text.

    Texts that are missing or have no letter are ``und`` with a score of 0, as
    are all texts without a model. Other columns of ``docs`` are ignored.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1):
                text = text.as_py()
                if model is None or not text or not any(map(str.isalpha, text)):
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                found, counts = ngram_counts(text)
                raw = _weighted(found, counts, model.idf) @ model.weights[found] + model.weights[-1]
                likely = _softmax(raw / model.temperature)
                langs.append(model.languages[int(likely.argmax())])
                scores.append(float(likely.max()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(predicted, "doc_id long, lang_pred string, score double")
