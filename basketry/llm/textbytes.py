"""Vectorised hashing of many texts at once, on their UTF-8 bytes.

Texts of an Arrow batch lie end to end in one buffer, so numpy works on all
of them together. Substring hashes come from one running sum: with odd
multiplier B, the hash of bytes s..e is (P[e] - P[s]) / B**s modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of at most this many bytes (one longer text alone).
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20_240_101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept, and extended when too short."""
    key = str(base)
    have = _powers.get(key)
    if have is None or len(have) < n:
        size = max(n, CHUNK_BYTES + 1)
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        have = np.multiply.accumulate(factors)
        if size <= 4 * CHUNK_BYTES:
            _powers[key] = have
    return have[:n]


_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and where each begins (one more entry: the end). Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def chunks(starts: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges (first, last + 1) of texts that hold about `most` bytes and at most 65,536 texts."""
    i, n = 0, len(starts) - 1
    while i < n:
        j = int(np.searchsorted(starts, starts[i] + most, side="right")) - 1
        j = min(max(j, i + 1), n, i + 65_536)
        yield i, j
        i = j


class SubstringHashes:
    """Hashes of any substrings of one buffer, after one pass over it."""

    def __init__(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=self._sums[1:])
        self._inverse = _power_table(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_bounds(data: np.ndarray, starts: np.ndarray, between: np.ndarray = _SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never reaches over the end of its text. `between`: which bytes part words."""
    inside = ~between[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def shingles(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text as 48-bit hashes, sorted within the text, and each text's count.

    A text of fewer than `width` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    texts = len(starts) - 1
    s, e = word_bounds(data, starts)
    if not len(s):
        return np.zeros(0, np.uint64), np.zeros(texts, np.int64)
    words = SubstringHashes(data).of(s, e)
    first = np.searchsorted(s, starts)  # of each text, in words
    count = np.diff(first)
    owner = np.repeat(np.arange(texts), count)
    rank = np.arange(len(s)) - first[owner]
    full = rank <= count[owner] - width
    short = (count[owner] < width) & (rank == 0)
    at = np.flatnonzero(full | short)
    span = np.minimum(count[owner[at]], width)
    h = span.astype(np.uint64)
    for k in range(width):
        here = k < span
        step = np.where(here, words[np.minimum(at + k, len(words) - 1)], np.uint64(0))
        h = (h * np.uint64(_BASE)) ^ step
    keys = (owner[at].astype(np.uint64) << np.uint64(48)) | (mix(h) >> np.uint64(16))
    keys.sort()
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    return keys & np.uint64(2**48 - 1), np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=texts)
