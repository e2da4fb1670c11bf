"""The best documents for each of many questions, by the words they share.

Documents are indexed in blocks. Each word of a document sets some bits of its
signature, and a block keeps its signatures by bit: one bitmap over documents for
each place. The bitmaps of a word's places, taken together, hold every document
with that word and a few others. Words that occur twice, four times and so on set
further bits. The weights of a question's words, summed over these bitmaps, so
bound each document's score from above.

The documents with the highest bounds are scored first. What the k-th of them
reaches is what any other document has to beat: all whose bound allows it are
scored on their whole texts, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.storage import stored
from retailscope.llm.words import CHUNK_BYTES, mix, word_hashes

#: Documents in a block of the index, at most.
BLOCK_ROWS = 512
#: Bitmaps for each entry of a signature, and places for each entry that a block makes room for.
PLACES, ROOM = 4, 8
#: A word that occurs 2**i times makes entries 0 to i, as far as there are levels.
LEVELS = 6
#: Different words of the questions that are searched for at once.
WORDS_AT_ONCE = 20_000

#: Bytes of words, A to Z in lower case; all others separate words.
_LETTERS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of letters and digits; every character beyond ASCII counts as a letter."""
    return (text or b"").translate(_LETTERS).split()


def _places(hashes: np.ndarray, level: int, height: int) -> np.ndarray:
    """The places of each word's entry for a level, as rows."""
    first = mix(hashes + np.uint64(level))
    steps = np.arange(PLACES, dtype=np.uint64) * (first >> np.uint64(32) | np.uint64(1))[:, None]
    return ((first[:, None] + steps) & np.uint64(height - 1)).astype(np.int64)


def signatures(counts: list[Counter]) -> tuple[int, bytes]:
    """Height and bitmaps of a block of documents, given how often each has its words."""
    documents = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
    times = np.fromiter((n for c in counts for n in c.values()), np.int64, len(documents))
    hashes = word_hashes(b" ".join(word for c in counts for word in c))[0]
    entries = [times >= 1 << level for level in range(LEVELS)]
    most = np.bincount(documents, sum(map(np.int64, entries)), len(counts)).max() if len(documents) else 1
    height = 1 << int(ROOM * most).bit_length()
    bits = np.zeros((height, len(counts)), dtype=bool)
    for level, chosen in enumerate(entries):
        bits[_places(hashes[chosen], level, height), documents[chosen][:, None]] = True
    return height, np.packbits(bits, axis=1).tobytes()


def index_documents(docs: DataFrame) -> DataFrame:
    """Blocks of signatures, with each document's id, digest and number of words."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Documents of like length share a block, so one long text doesn't widen many signatures.
            order = np.argsort(batch.column(2).to_numpy(), kind="stable")
            rows, counts, size = [], [], 0
            for i in order:
                counts.append(Counter(words_of(batch.column(3)[i].as_py())))
                rows.append(i)
                size += sum(map(len, counts[-1])) + len(counts[-1])
                if len(rows) == BLOCK_ROWS or size > CHUNK_BYTES:
                    yield block(batch, rows, counts)
                    rows, counts, size = [], [], 0
            if rows:
                yield block(batch, rows, counts)

    def block(batch: pa.RecordBatch, rows: list[int], counts: list[Counter]) -> pa.RecordBatch:
        ids, digests = (pa.array([batch.column(c).take(pa.array(rows)).to_pylist()]) for c in (0, 1))
        height, slices = signatures(counts)
        lengths = pa.array([[c.total() for c in counts]], pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays(
            [ids, digests, lengths, pa.array([height]), pa.array([slices], pa.binary())], names=["ids", "digests", "lengths", "height", "slices"]
        )

    text = F.col("text").cast("binary")
    rows = docs.where("doc_id is not null and text is not null")
    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.md5(text)).alias("digest"), F.octet_length(text).alias("size"), text.alias("text"))
    return rows.mapInArrow(blocks, "ids array<long>, digests array<binary>, lengths array<long>, height long, slices binary")


@dataclass(frozen=True)
class Questions:
    """Some questions with the weights of their words in a corpus."""

    words: list[bytes]
    weights: np.ndarray
    counts: list[Counter]  # of each question, by place in ``words``
    documents: int
    length: int  # of all documents, in words

    def spread(self, lengths: np.ndarray) -> np.ndarray:
        """How much each document's length dampens repeated words."""
        return 25 + 75 * lengths * self.documents // max(1, self.length)

    def score(self, question: int, found: Counter) -> int:
        """Exact score of a text with these words."""
        dampened = 8 * int(self.spread(np.array([found.total()]))[0])
        total = 0
        for word, repeats in self.counts[question].items():
            times = found[self.words[word]]
            total += repeats * int(self.weights[word]) * (1_000_000_000 * times // (1000 * times + dampened))
        return total

    def bounds(self, height: int, slices: bytes, lengths: np.ndarray) -> np.ndarray:
        """The highest possible score of each question, as rows, for each document of a block."""
        bitmaps = np.frombuffer(slices, dtype=np.uint8).reshape(height, -1)
        hashes = word_hashes(b" ".join(self.words))[0]
        dampened, before = 8 * self.spread(lengths), np.zeros(len(lengths), dtype=np.int64)
        present, found = None, np.zeros((len(self.words), len(lengths)), dtype=np.int64)
        for level in range(LEVELS):
            maps = np.bitwise_and.reduce(bitmaps[_places(hashes, level, height)], axis=1)
            present = maps if present is None else present & maps
            rows = np.flatnonzero(present.any(axis=1))
            times = np.full(len(lengths), (2 << level) - 1) if level < LEVELS - 1 else np.maximum(lengths, 1)
            most = np.maximum(before, 1_000_000_000 * times // (1000 * times + dampened))
            found[rows] += np.unpackbits(present[rows], axis=1, count=len(lengths)) * (most - before)
            before = most
        found *= self.weights[:, None]
        repeats = [np.fromiter(c.values(), np.int64, len(c)) for c in self.counts]
        return np.array([r @ found[list(c)] for r, c in zip(repeats, self.counts, strict=True)])


def _weighted(docs: DataFrame, index: DataFrame, texts: list[bytes]) -> Questions:
    """Questions with their words' weights, from counts over all documents."""
    counts = [Counter(words_of(text)) for text in texts]
    words = sorted({word for c in counts for word in c})
    known = frozenset(words)

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(known.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    texts = docs.where("doc_id is not null and text is not null").select(F.col("text").cast("binary").alias("text"))
    rows = texts.mapInArrow(holders, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    held = {bytes(r.word): r.n for r in rows}
    filled = F.size(F.filter("lengths", lambda n: n > 0))
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    documents, length = index.agg(F.coalesce(F.sum(filled), F.lit(0)), F.coalesce(F.sum(length), F.lit(0))).first()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(word, 0) + 1))) for word in words]
    places = {word: i for i, word in enumerate(words)}
    return Questions(words, np.array(weights), [Counter({places[w]: n for w, n in c.items()}) for c in counts], documents, length)


_FOUND = "question long, doc_id long, digest binary, bound long"


def _found(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64())
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names=["question", "doc_id", "digest", "bound"])


def _blocks(batches: Iterator[pa.RecordBatch], questions: Questions) -> Iterator[tuple[list, list, np.ndarray]]:
    for batch in batches:
        for ids, digests, lengths, height, slices in zip(*batch.columns, strict=True):
            yield ids.as_py(), digests.as_py(), questions.bounds(height.as_py(), slices.as_py(), np.array(lengths.as_py()))


def _most_promising(index: DataFrame, questions: Questions, k: int) -> DataFrame:
    """The k documents with the highest bounds for each question."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[tuple]] = [[] for _ in questions.counts]
        for ids, digests, bounds in _blocks(batches, questions):
            for question, row in enumerate(bounds):
                top = np.argsort(-row, kind="stable")[:k]
                rows = [(question, ids[i], digests[i], int(row[i])) for i in top if row[i] > 0]
                kept[question] = sorted(kept[question] + rows, key=lambda r: (-r[3], r[1]))[:k]
        yield _found([row for rows in kept for row in rows])

    order = Window.partitionBy("question").orderBy(F.desc("bound"), "doc_id")
    return index.mapInArrow(best, _FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")


def _possible(index: DataFrame, questions: Questions, least: list[int], k: int) -> DataFrame:
    """All documents whose bounds reach ``least``; of equal texts the k smallest ids, as others can't rank."""

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, digests, bounds in _blocks(batches, questions):
            question, at = np.nonzero(bounds >= np.array(least)[:, None])
            yield _found([(q, ids[i], digests[i], int(bounds[q, i])) for q, i in zip(question.tolist(), at.tolist(), strict=True)])

    copies = Window.partitionBy("question", "digest").orderBy("doc_id")
    return index.mapInArrow(reaching, _FOUND).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k).drop("copy")


def _ranked(docs: DataFrame, pairs: DataFrame, questions: Questions, k: int) -> DataFrame:
    """question, rank, doc_id and exact score of the k best of the pairs for each question."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, digest, asked in zip(*batch.columns, strict=True):
                found = Counter(words_of(text.as_py()))
                rows += [(q, None, digest.as_py(), questions.score(q, found)) for q in asked.as_py()]
            yield _found(rows)

    pairs = stored(pairs, "search-pairs")
    # Equal texts are read and scored once.
    texts = pairs.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.collect_set("question").alias("questions"))
    text = F.col("text").cast("binary")
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).join(texts, "doc_id")
    read = read.where(F.unhex(F.md5("text")) == F.col("digest")).select("text", "digest", "questions")
    scores = read.mapInArrow(scored, _FOUND).select("question", "digest", F.col("bound").alias("score")).distinct()
    rank = F.row_number().over(Window.partitionBy("question").orderBy(F.desc("score"), "doc_id"))
    rows = pairs.join(scores.where("score > 0"), ["question", "digest"]).withColumn("rank", rank)
    return rows.where(F.col("rank") <= k).select("question", "rank", "doc_id", "score")


def _searched_at_once(items: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """Questions in groups with a bounded number of different words."""
    group, words = [], set()
    rows = items.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary")).distinct()
    for item_id, text in rows.orderBy("item_id", "text").toLocalIterator():
        own = set(words_of(text))
        if group and len(words | own) > WORDS_AT_ONCE:
            yield group
            group, words = [], set()
        if own:
            group.append((item_id, bytes(text)))
            words |= own
    if group:
        yield group


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents of highest score for each row of ``items`` (item_id, text), as item_id, rank, doc_id, score.

    A word weighs floor(1000 ln((2N + 2) / (2 df + 1))), where df of N documents
    with any words have it. It adds its weight, for each time the question has
    it, times 10^9 tf / (1000 tf + 8m), rounded down, where the document has it tf
    times and m is 25 plus 75 times the document's length over the mean length.
    Only scores above 0 rank; equal ones by doc_id.

    Missing texts and ids have no part in this. Repeated rows of ``docs`` rank as
    documents of their own, repeated questions once. Other columns are ignored.
    """
    index = stored(index_documents(docs), "signatures")
    found = None
    for group in _searched_at_once(items):
        questions = _weighted(docs, index, [text for _, text in group])
        first = _ranked(docs, _most_promising(index, questions, k), questions, k)
        least = [1] * len(group)
        for row in first.where(F.col("rank") == k).collect():
            least[row.question] = row.score
        best = _ranked(docs, _possible(index, questions, least, k), questions, k)
        item_ids = docs.sparkSession.createDataFrame([(q, i) for q, (i, _) in enumerate(group)], "question long, item_id long")
        best = stored(best.join(item_ids, "question").select("item_id", "rank", "doc_id", "score"), "search-results")
        found = best if found is None else found.union(best)
    return found if found is not None else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
