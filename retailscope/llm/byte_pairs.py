"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece of text has one valid encoding, and that is the valid
encoding of a shorter prefix with one token more. Storing this last token for
each prefix is enough to read off the encoding of any of them. To encode a piece
once, only the prefixes on the way to its end are worked out. Appended bytes
leave earlier entries as they are, and after an edit only entries from there to
where they agree with the old ones again are worked out anew.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces and token pairs remembered in each Python worker.
REMEMBERED = 1 << 18


class _Remembered(dict):
    """Results of a function by argument; forgets all of them when full."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[key] = self.function(key)
        return found


class BytePairs:
    """Encoder and decoder for a table of tokens and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        #: Every beginning of a token, and whether it is a token itself.
        self.beginnings = {token[:n]: False for token in ranks for n in range(1, len(token))} | dict.fromkeys(ranks, True)
        self.halves = _Remembered(self._halves)
        self.follows = _Remembered(self._follows)
        self.pieces = _Remembered(self._piece)

    def merged(self, data: bytes, most: int = 1) -> list[bytes]:
        """Merge neighbours of the lowest rank until no two of them make a token, or ``most`` parts are left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > most:
            rank, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == 1 << 40:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _halves(self, token: bytes) -> list[bytes]:
        """The two tokens whose merge makes this one; none for a single byte, or if no merges lead to it."""
        parts = self.merged(token, most=2)
        return parts if len(parts) == 2 else []

    def _follows(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether the second token stays as it is behind the first; the first may be empty.

        Merges are taken back from the latest on. The tokens stay apart if their
        neighbouring parts never make a token that would have been merged earlier.
        """
        left, right = pair
        if any(len(token) > 1 and not self.halves[token] for token in pair):
            return False
        if not left:
            return True
        ranks, halves = self.ranks, self.halves
        limit = 1 << 40
        while ranks.get(left + right, 1 << 40) >= limit:
            of_left = ranks[left] if len(left) > 1 else -1
            of_right = ranks[right] if len(right) > 1 else -1
            if of_left < 0 and of_right < 0:
                return True
            # Of equal ranks, the merge further left comes first.
            if of_left > of_right:
                limit, left = of_left, halves[left][1]
            else:
                limit, right = of_right + 1, halves[right][0]
        return False

    def last_tokens(self, data: bytes, known: list[bytes] = ()) -> list[bytes]:
        """The last token of each prefix's encoding; ``known`` has those of the first prefixes."""
        done, size = len(known), len(data)
        last = [*known, *[None] * (size - done)]
        beginnings, follows = self.beginnings, self.follows
        # Tokens are tried by where they start, so the first that fits is the longest.
        for start in range(max(0, done + 1 - self.longest), size):
            before = last[start - 1] if start else b""
            for end in range(start, size):
                if last[end] is None:
                    token = data[start : end + 1]
                    whole = beginnings.get(token)
                    if whole is None:
                        break
                    if whole and follows[before, token]:
                        last[end] = token
        return last

    def replaced(self, data: bytes, last: list[bytes], start: int, end: int, new: bytes) -> tuple[bytes, list[bytes]]:
        """Put ``new`` in the place of data[start:end]; returns the new data and its last tokens."""
        edited, tail = data[:start] + new + data[end:], start + len(new)
        found, shift, same = last[:start], end - tail, 0
        while len(found) < len(edited):
            found = self.last_tokens(edited[: len(found) + 1], found)
            old = len(found) - 1 + shift
            agrees = len(found) > tail and len(found[-1]) <= len(found) - tail and found[-1] == last[old]
            same = same + 1 if agrees else 0
            if same == self.longest:  # what follows depends on no other entries
                return edited, found + last[old + 1 :]
        return edited, found

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one piece; a piece that is a token is encoded as that.

        Prefixes that end with the longest tokens are looked at first, and those
        still waiting when the whole piece is reached are never worked out.
        """
        ranks, beginnings, follows = self.ranks, self.beginnings, self.follows
        if data in ranks:
            return [ranks[data]]
        size, reached, before = len(data), 0, b""
        last, waiting = [None] * (size + 1), []
        while reached < size:
            for end in range(reached + 1, size + 1):
                token = data[reached:end]
                whole = beginnings.get(token)
                if whole is None:
                    break
                if whole and last[end] is None:
                    waiting.append((before, token, end))
            while True:
                before, token, end = waiting.pop()
                if last[end] is None and follows[before, token]:
                    break
            last[end] = before = token
            reached = end
        ids = []
        while reached:
            ids.append(ranks[last[reached]])
            reached -= len(last[reached])
        return ids[::-1]

    def _piece(self, piece: str) -> bytes:
        ids = self.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, _pattern().findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def _pattern():
    return regex.compile(PIECES)


@lru_cache(maxsize=1)
def byte_pairs(rank_file: bytes) -> BytePairs:
    """Encoder for the content of a rank file: on each line a token in base 64 and its rank."""
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())})


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file (about 1 MB) in ``folder``, or else in the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit integers) of each whole text.

    A missing or empty text has no ids. Rows are handled one by one, so repeated
    ones stay; other columns of ``docs`` are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(rank_file)
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                ids = [pairs.encode(text.as_py() or "") for text in rows.column(1)]
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column(0), counts, pa.array(ids, pa.binary())], names=["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encoded, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ids stand for."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(rank_file)
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                texts = pa.array([pairs.decode(ids.as_py()) for ids in rows.column(2)], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], names=["doc_id", "n_tokens", "ids", "decoded"])

    rows = encoded.select("doc_id", "n_tokens", "ids")
    return rows.mapInArrow(decoded, "doc_id long, n_tokens long, ids binary, decoded binary")
