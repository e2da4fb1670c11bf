"""Severity of toxic language, by ordinal regression on sparse text features.

Features are the words of a text and the stems of its longer words. A
cumulative-link model has one weight for each of them, shared by all grades,
and a threshold for each step from one grade to the next. The severity of a
text is its expected grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.storage import stored

#: Labelled documents of each kind, toxic or not, that train the model, on average.
TRAINING_DOCUMENTS = 5_000
#: Features with a weight, besides all telling ones: those whose texts are toxic most or least often.
FEATURES = 2_048
#: Different texts of the training sample that a feature occurs in at least, or half of the toxic
#: ones if these are few. It doesn't grow with the sample, so insults of a small language count too.
LEAST_TEXTS = 5
STEMS = (4, 5)
#: Share of toxic texts from which on a feature is telling: it counts towards the grade of a training document.
TELLING = 0.9

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray

    def at_least(self, text: str) -> np.ndarray:
        """Probability of each grade from 1 on, or a higher one."""
        score = sum(self.weights.get(feature, 0.0) for feature in text_features(text))
        return _logistic(score - self.thresholds)


def text_features(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return words | {f"{word[:length]}-" for length in STEMS for word in words if len(word) > length}


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _ordinal_regression(rows, columns, grades, weight, features, *, penalty=3e-5, rate=0.05, steps=600):
    """Weights and thresholds for documents that have feature columns[i] in row rows[i]."""
    steps_up = grades.max()
    values = np.concatenate([np.zeros(features), np.linspace(1, 2, steps_up)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    weight, documents = weight / weight.sum(), np.arange(len(grades))
    for step in range(1, steps + 1):
        score = np.bincount(rows, values[columns], len(grades))
        # Probability of a grade up to each document's own, and of a lower one.
        below = np.column_stack([np.zeros(len(score)), _logistic(values[features:] - score[:, None]), np.ones(len(score))])
        high, low = below[documents, grades + 1], below[documents, grades]
        pull = weight / np.maximum(high - low, 1e-9)
        up, down = np.bincount(grades, pull * high * (1 - high), steps_up + 1), np.bincount(grades, pull * low * (1 - low), steps_up + 1)
        slope = np.concatenate([np.bincount(columns, (weight * (1 - high - low))[rows], features), down[1:] - up[:-1]])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        size = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        values = values - size * mean / (1 - 0.9**step)
        shrink = np.minimum(size * penalty, rate)
        values[:features] = np.sign(values[:features]) * np.maximum(np.abs(values[:features]) - shrink[:features], 0)
        values[features:] = np.sort(values[features:])
    return values[:features], values[features:]


def train_severity(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> SeverityModel | None:
    """Learn from ``labels`` (doc_id, toxic 0 or 1); None unless both kinds occur.

    Labels tell toxic documents from others, not how toxic they are. A toxic
    document gets grade 2 if it has more telling features than the median one,
    and grade 1 otherwise. About ``training_documents`` of each kind are used,
    chosen by a hash, so their ids are few enough to broadcast.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").distinct()
    sizes = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    shares = {toxic: min(1.0, training_documents / n) for toxic, n in sizes.items()}
    share = F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0])
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sample = stored(texts.join(F.broadcast(chosen), "doc_id"), "labelled")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                found = pa.array([sorted(text_features(text.as_py())) for text in rows.column(0)], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([rows.column(1), found], names=["toxic", "features"])

    # Copies count once, so that one text can't make its words features.
    different = sample.groupBy("text").agg(F.avg("toxic").alias("toxic"))
    found = different.mapInArrow(features, "toxic double, features array<string>")
    counts = found.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
    usual, toxic_texts = different.agg(F.coalesce(F.avg("toxic"), F.lit(0.0)), F.count_if(F.col("toxic") > 0)).first()
    least = min(LEAST_TEXTS, max(1, toxic_texts // 2))
    counts = stored(counts.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).where(F.col("n") >= least), "features")
    distance = F.abs(F.col("toxic") - usual * F.col("n")) / F.sqrt("n")
    kept = counts.orderBy(distance.desc(), "feature").limit(FEATURES).collect()
    kept = sorted({*kept, *counts.where(F.col("toxic") >= TELLING * F.col("n")).collect()})
    vocabulary = {r.feature: i for i, r in enumerate(kept)}
    telling = np.array([r.toxic >= TELLING * r.n for r in kept], dtype=bool)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(vocabulary[f] for f in text_features(text.as_py()) if f in vocabulary) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int32()))], names=["toxic", "features"])

    rows = sample.select("text", F.col("toxic").cast("long").alias("toxic")).mapInArrow(indexed, "toxic long, features array<int>").collect()
    toxic = np.array([r.toxic for r in rows])
    if len(set(toxic.tolist())) < 2 or not vocabulary:
        return None
    columns = np.concatenate([np.array(r.features, dtype=np.int64) for r in rows])
    documents = np.repeat(np.arange(len(rows)), [len(r.features) for r in rows])
    signs = np.bincount(documents, telling[columns], len(rows))
    grades = toxic * (1 + (signs > np.median(signs[toxic == 1])))
    weight = np.array([1 / shares[t] for t in toxic.tolist()])
    weights, thresholds = _ordinal_regression(documents, columns, grades, weight, len(vocabulary))
    return SeverityModel({f: float(weights[i]) for f, i in vocabulary.items() if weights[i]}, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel | None, *carried: str) -> DataFrame:
    """doc_id, severity and toxic of each whole text, then the ``carried`` columns of ``docs``.

    severity is the expected grade; toxic tells whether grade 1 or higher is
    more likely than grade 0. Missing and empty texts, and all texts without a
    model, have severity 0 and aren't toxic.
    """

    # A carried text isn't sent twice.
    sent = list(dict.fromkeys(["text", *carried]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.at_least(text.as_py()) if model and text.as_py() else np.zeros(1) for text in batch.column(1)]
            severity, toxic = pa.array([float(p.sum()) for p in found], pa.float64()), pa.array([bool(p[0] > 0.5) for p in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), severity, toxic, *(batch.column(1 + sent.index(c)) for c in carried)], names=["doc_id", "severity", "toxic", *carried]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *sent)
    kinds = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in carried]
    return rows.mapInArrow(scored, ", ".join(["doc_id long", "severity double", "toxic boolean", *kinds]))
