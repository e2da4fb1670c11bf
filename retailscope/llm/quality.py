"""Quality of web text, learned from trusted documents and unlabelled ones.

Only good examples are labelled. An additive logistic model over a text's
traits, such as the share of repeated words or of symbols, minimises the
non-negative unbiased risk: trusted texts stand for the good part of the web,
and what they leave of the unlabelled texts' loss stands for the bad part. The
share of good texts in the web, which this needs, is estimated first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trusted and unlabelled documents that train the model, at most on average.
TRAINING_DOCUMENTS = 20_000
#: Each trait, a number from 0 to 1, is cut into this many classes of equal width.
CLASSES = 20
TRAITS = 10

_LETTERS = re.compile(r"[^\W\d_]+")
_SYMBOLS = re.compile(r"[^\w\s]")
_DIGITS = re.compile(r"\d")


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # of each class of each trait, and last the intercept
    good_share: float


def text_traits(text: str | None) -> list[float]:
    """Numbers from 0 to 1 that describe how a text is written, in any language; all 0 without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * TRAITS
    letters, lines, n = _LETTERS.findall(text), text.splitlines(), len(words)
    size = sum(map(len, words))
    counts = Counter(words)
    return [
        min(1.0, np.log1p(n) / 12),
        min(1.0, size / n / 20),
        sum(map(len, letters)) / size,
        min(1.0, 2 * len(_SYMBOLS.findall(text)) / size),
        len(_DIGITS.findall(text)) / size,
        sum(len(run) > 1 and run.isupper() for run in letters) / max(1, len(letters)),
        len(counts) / n,
        max(counts.values()) / n,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        1 - len(set(lines)) / len(lines),
    ]


def trait_classes(text: str | None) -> np.ndarray:
    """The class that each trait of a text falls into, numbered through all traits."""
    found = np.array(text_traits(text))
    return (np.minimum(found * CLASSES, CLASSES - 1).astype(np.int64) + CLASSES * np.arange(len(found))).astype(np.int32)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(good: np.ndarray, web: np.ndarray, share: float, steps: int = 400, rate: float = 0.05, penalty: float = 1e-4) -> np.ndarray:
    """Weights of least non-negative risk for rows of trait classes, given the share of good texts in the web.

    While the loss left for bad texts is below zero, which only chance can
    cause, steps go back on it instead of fitting it further.
    """
    weights = np.zeros(CLASSES * good.shape[1] + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def slope(rows: np.ndarray, pull: np.ndarray) -> np.ndarray:
        """Mean over rows of each weight's part in their scores, times ``pull``."""
        parts = np.bincount(rows.ravel(), np.repeat(pull, rows.shape[1]), len(weights))
        parts[-1] = pull.sum()
        return parts / len(rows)

    for step in range(1, steps + 1):
        at_good, at_web = (_logistic(weights[rows].sum(axis=1) + weights[-1]) for rows in (good, web))
        bad_loss = at_web.mean() - share * at_good.mean()
        pull = slope(good, at_good * (1 - at_good))
        bad = slope(web, at_web * (1 - at_web)) - share * pull
        gradient = -bad if bad_loss < 0 else bad - share * pull
        gradient += penalty * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights = weights - rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def estimate_good_share(good: np.ndarray, web: np.ndarray) -> float:
    """Share of good texts among ``web``, from rows of trait classes.

    A model tells the two apart on one half of the rows. On the other half, the
    share of web texts above a score, divided by that of good ones, comes down
    to the wanted share where no bad text scores as high. Then the halves swap.
    """
    found = []
    for own in (0, 1):
        weights = _fit(good[own::2], web[own::2], share=0.5)
        at_good, at_web = (np.sort(weights[rows[1 - own :: 2]].sum(axis=1)) for rows in (good, web))
        cuts = np.unique(np.quantile(at_good, np.linspace(0, 0.9, 91)))
        above_good, above_web = (1 - np.searchsorted(rows, cuts) / len(rows) for rows in (at_good, at_web))
        # Shares of few texts are uncertain, so the ratio is taken where it is low with its margin of error.
        margin = np.sqrt(1 / len(at_good) + 1 / len(at_web)) / above_good
        found.append((above_web / above_good)[np.argmin(above_web / above_good + margin)])
    return float(np.clip(np.mean(found), 0.01, 0.99))


def train_quality(docs: DataFrame, trusted: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> QualityModel | None:
    """Learn from all ``docs`` and the doc_ids in ``trusted``, which are good ones.

    About ``training_documents`` of each, chosen by a hash of their ids, send
    their trait classes to the driver. None with fewer than two texts of either kind.
    """
    trusted = trusted.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def chosen(rows: DataFrame) -> DataFrame:
        share = min(1.0, training_documents / max(1, rows.count()))
        return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trait_classes(text.as_py()).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["classes"])

    def rows(texts: DataFrame) -> np.ndarray:
        found = sorted(r.classes for r in texts.select("text").mapInArrow(classes, "classes binary").collect())
        shuffled = np.random.default_rng(0).permutation(len(found))
        return np.frombuffer(b"".join(found), dtype=np.int32).reshape(len(found), TRAITS)[shuffled]

    good = rows(texts.join(F.broadcast(chosen(trusted)), "doc_id"))
    web = rows(chosen(texts))
    if len(good) < 2 or len(web) < 2:
        return None
    share = estimate_good_share(good, web)
    return QualityModel(_fit(good, web, share), share)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and score, the probability that it is a good text, of each whole text.

    Missing and empty texts are scored alike, by what the model learned of such
    texts. Without a model every score is 0.5. Other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [model.weights[trait_classes(text.as_py())].sum() + model.weights[-1] if model else 0.0 for text in batch.column(1)]
            scores = pa.array(_logistic(np.array(raw, dtype=float)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")
