"""Vectorised access to the UTF-8 bytes of Arrow text columns inside Spark tasks.

Words are found and hashed for a whole batch at once with numpy; no Python
string is made.  Work goes piece by piece, so memory stays bounded however long
a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 17

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: ASCII characters other than letters and digits, for terms without punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.zeros(0, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        return cls.up[:n], cls.down[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset at which each text starts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(data: np.ndarray, size: int = PIECE, space: np.ndarray = SPACE) -> Iterator[tuple[int, int]]:
    """Ranges of about ``size`` bytes that together cover the data and end after a space."""
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        if end < len(data):
            back = space[data[start:end]][::-1].argmax()
            if space[data[end - 1 - back]]:
                end -= back
            else:
                while end < len(data) and not space[data[end - 1]]:
                    end += 1
        yield start, end
        start = end


def word_ranges(data: np.ndarray, cuts: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; no word goes across a position in ``cuts``."""
    edge = np.zeros(len(data) + 1, bool)
    edge[cuts] = edge[0] = edge[-1] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~space[data]
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any part of the bits can be used (splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True,
               space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of the first word of each text (plus the total).

    With ``lower``, A to Z are hashed as a to z.  ``space`` marks the bytes between words.
    """
    hashes, first = [np.zeros(0, np.uint64)], np.zeros(len(offsets), np.int64)
    total = 0
    for a, b in pieces(data, space=space):
        lo, hi = np.searchsorted(offsets, (a, b))
        part = data[a:b]
        starts, ends = word_ranges(part, offsets[lo:hi] - a, space)
        up, down = _Powers.get(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        codes = (LOWER[part] if lower else part).astype(np.uint64) + np.uint64(1)
        np.cumsum(codes * up[:-1], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        first[lo:hi] = total + np.searchsorted(starts, offsets[lo:hi] - a)
        total += len(starts)
    first[np.searchsorted(offsets, len(data)):] = total
    return np.concatenate(hashes), first


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by its first word; the last ``size - 1`` runs wrap round."""
    out = np.zeros(len(words), np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD1342543DE82EF95) + np.roll(words, -k)
    return mix(out)


def hashed_texts(texts: pa.Array, space: np.ndarray = SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some texts at a time: the number of the first one, and their words as by ``hash_words``."""
    ends = np.cumsum(np.diff(utf8(texts)[1])) // (8 * PIECE)
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        yield a, *hash_words(*utf8(texts.slice(a, b - a)), space=space)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The set of ``size``-word shingles of each text, rising; a text of fewer words is one shingle."""
    for _, words, first in hashed_texts(texts):
        runs = shingles(words, size)
        for s, e in zip(first[:-1].tolist(), first[1:].tolist()):
            if e - s >= size:
                yield np.unique(runs[s:e - size + 1])
            else:
                whole = np.zeros(min(1, e - s), np.uint64)
                for w in words[s:e]:
                    whole = mix(whole + w)
                yield whole
