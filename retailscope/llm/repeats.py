"""Removal of passages that occur earlier in the corpus.

The corpus is its own reference: every window of consecutive words is indexed
in one of many reference blocks, under its first occurrence. Each document is
parsed into factors against all blocks, where a factor is a run of windows that
occur earlier, and the words that factors cover are removed.

Windows that share their smallest five-word hash go to the same block. That
keeps neighbouring windows together, so a factor is cut only where this hash
changes; the pieces overlap by all but one word of a window, so a window that
lies across two pieces is checked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.words import chunks, mix, window_hashes, word_hashes

#: Words indexed in one reference block, on average; a block is held by one task.
BLOCK_WORDS = 4_000_000

_ANCHOR = 5
_INDEX = "block long, doc_ids binary, versions binary, firsts binary, steps binary, hashes binary, known binary"
_FACTORS = "doc_id long, version long, start long, windows long"


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive starts in one document."""
    new = np.ones(len(start), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    return first, np.diff(first, append=len(start))


def _index(batches: Iterator[pa.RecordBatch], window: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """Windows of each chunk of documents by reference block, each window once a chunk."""
    for batch in batches:
        ids, versions = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        order = np.lexsort((versions, ids))
        again = np.zeros(len(ids), dtype=bool)
        again[1:] = (np.diff(ids[order]) == 0) & (np.diff(versions[order]) == 0)
        order = order[~again]
        texts = [batch.column(2)[i].as_py() for i in order]
        for first, end, data, offsets in chunks(texts):
            words, places = word_hashes(data)
            firsts = np.searchsorted(places, offsets)
            counts = np.maximum(np.diff(firsts) - window + 1, 0)
            if not counts.sum():
                continue
            doc = np.repeat(np.arange(end - first), counts)
            place = np.arange(len(doc)) + np.repeat(firsts[:-1] - (np.cumsum(counts) - counts), counts)
            hashes = window_hashes(words, window)[place]
            new = np.zeros(len(hashes), dtype=bool)
            new[np.unique(hashes, return_index=True)[1]] = True

            chunk_ids, chunk_versions = ids[order[first:end]], versions[order[first:end]]
            old_doc, old_start = doc[~new], place[~new] - firsts[doc[~new]]
            run, length = _runs(old_doc, old_start)
            known = np.stack([chunk_ids[old_doc[run]], chunk_versions[old_doc[run]], old_start[run], length])

            doc, place, hashes = doc[new], place[new], hashes[new]
            anchor = _lowest(window_hashes(words, min(_ANCHOR, window)), max(1, window - _ANCHOR + 1))
            block = (mix(anchor[place]) % np.uint64(blocks)).astype(np.int64)
            by_block = np.argsort(block, kind="stable")
            cuts = np.flatnonzero(np.diff(block[by_block], prepend=-1))
            rows = []
            for part in np.split(by_block, cuts[1:]):
                inside = np.unique(doc[part])
                rows.append(
                    {
                        "block": int(block[part[0]]),
                        "doc_ids": chunk_ids[inside].tobytes(),
                        "versions": chunk_versions[inside].tobytes(),
                        "firsts": firsts[inside].astype(np.int64).tobytes(),
                        "steps": np.diff(place[part], prepend=0).astype(np.uint32).tobytes(),
                        "hashes": hashes[part].tobytes(),
                        "known": b"",
                    }
                )
            rows[int(hashes[0] % np.uint64(len(rows)))]["known"] = known.astype(np.int64).T.tobytes()
            yield pa.RecordBatch.from_pylist(rows, schema=_arrow(_INDEX))


def _factors(table: pa.Table) -> pa.Table:
    """Runs of windows of one reference block that have an earlier occurrence."""
    ids, versions, docs, starts, hashes, known, seen = [], [], [], [], [], [], 0
    for row in table.select(["doc_ids", "versions", "firsts", "steps", "hashes", "known"]).to_pylist():
        ids.append(np.frombuffer(row["doc_ids"], dtype=np.int64))
        versions.append(np.frombuffer(row["versions"], dtype=np.int64))
        firsts = np.frombuffer(row["firsts"], dtype=np.int64)
        place = np.cumsum(np.frombuffer(row["steps"], dtype=np.uint32), dtype=np.int64)
        doc = np.searchsorted(firsts, place, side="right") - 1
        docs.append((doc + seen).astype(np.int32))
        starts.append((place - firsts[doc]).astype(np.int32))
        hashes.append(np.frombuffer(row["hashes"], dtype=np.uint64))
        known.append(np.frombuffer(row["known"], dtype=np.int64).reshape(-1, 4))
        seen += len(firsts)
    ids, versions, docs, starts, hashes = map(np.concatenate, (ids, versions, docs, starts, hashes))
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    order = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) > 1 else order[:0]
    order = order[np.lexsort((starts[order], versions[docs[order]], ids[docs[order]], hashes[order]))]
    doc, start = docs[order], starts[order]
    group = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    first = np.repeat(group, np.diff(group, append=len(order)))
    # A repeated row of the same document is no earlier occurrence of itself.
    later = (ids[doc] != ids[doc[first]]) | (versions[doc] != versions[doc[first]]) | (start != start[first])
    doc, start = doc[later], start[later]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    run, length = _runs(doc, start)
    found = np.concatenate([*known, np.stack([ids[doc[run]], versions[doc[run]], start[run], length], axis=1)])
    return pa.table({f.name: found[:, i] for i, f in enumerate(_arrow(_FACTORS))}, schema=_arrow(_FACTORS))


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def _keyed(docs: DataFrame) -> DataFrame:
    """Id, text version and text; documents without an id come before all others."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"),
        F.xxhash64("text").alias("version"),
        F.col("text").cast("binary").alias("text"),
        F.col("doc_id").isNull().alias("no_id"),
    )


def repeat_factors(docs: DataFrame, window: int = 20, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Runs of ``windows`` windows, from word ``start`` on, that occur earlier in the corpus.

    Occurrences are ordered by doc_id, then by start. ``version`` is a hash of
    the text and tells apart different texts under one doc_id.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (6 * block_words)
    keyed = _keyed(docs).select("doc_id", "version", "text")
    index = keyed.mapInArrow(lambda batches: _index(batches, window, blocks), _INDEX)
    return index.groupBy("block").applyInArrow(_factors, _FACTORS)


def remove_repeats(docs: DataFrame, window: int = 20, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each document without the words of windows that occur earlier in the corpus.

    Returns doc_id, n_words, n_removed and text, the kept words joined by one
    space. A missing text has no words. Documents with fewer than ``window``
    words keep them all, as do repeated rows of one document, which count as
    one. Other columns of ``docs`` are ignored.
    """
    factors = (
        repeat_factors(docs, window, block_words)
        .groupBy("doc_id", "version")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("lengths"))
    )

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, texts = [], [], []
            for text, starts, lengths in zip(*(batch.column(i) for i in (2, 3, 4)), strict=True):
                words = (text.as_py() or b"").split()
                total.append(len(words))
                if starts.is_valid:
                    keep = np.ones(len(words), dtype=bool)
                    for start, length in zip(starts.as_py(), lengths.as_py(), strict=True):
                        keep[start : start + length + window - 1] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                removed.append(total[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    joined = _keyed(docs).join(factors, ["doc_id", "version"], "left")
    doc_id = F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id")
    return joined.select(doc_id, "version", "text", "starts", "lengths").mapInArrow(
        kept, "doc_id long, n_words long, n_removed long, text string"
    )
