"""Vectorised hashing of words and word windows, for use inside Arrow tasks.

Words are maximal runs of bytes other than space and U+0009 to U+000D. A word's
hash is a polynomial over its bytes and a window's hash a polynomial over its
words' hashes, both modulo 2**64, so equal word sequences always hash equally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: Bytes of text hashed at once; the working arrays take about 60 times as much.
CHUNK_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte base and of its inverse, 2**bits of each."""
    found = []
    for base in (_BYTE_BASE, pow(_BYTE_BASE, -1, 1 << 64)):
        powers = np.full(1 << bits, base, dtype=np.uint64)
        powers[0] = 1
        found.append(np.cumprod(powers, dtype=np.uint64))
    return found[0], found[1]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash and the offset of its first byte."""
    letters = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_IS_WORD[letters], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(_WORD_BASE, exponent, 1 << 64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each word, while that many are left."""
    total, done = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64), 0
    block, length = words, 1
    while length <= size:
        if size & length:
            total += _power(done) * block[done : done + len(total)]
            done += length
        if len(block) > length:
            block = block[:-length] + _power(length) * block[length:]
        length *= 2
    return mix(total)


def chunks(texts: Sequence[bytes | None]) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Join consecutive texts, about CHUNK_BYTES at a time, as (first, end, joined, offsets).

    A text longer than that makes a chunk of its own; none is cut. A missing
    text counts as empty.
    """
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        if parts and size + len(text or b"") > CHUNK_BYTES:
            yield first, i, b" ".join(parts), _offsets(parts)
            first, parts, size = i, [], 0
        parts.append(text or b"")
        size += len(parts[-1]) + 1
    if parts:
        yield first, len(texts), b" ".join(parts), _offsets(parts)


def _offsets(parts: list[bytes]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
