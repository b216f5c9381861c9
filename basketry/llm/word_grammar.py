"""A run-length grammar of a word sequence, built by recompression, and common extensions read from it.

Each round first replaces every block of equal neighbours by one symbol, then
deals the symbols at random to a left and a right side and replaces every
neighbouring pair of a left and a right one by one symbol. What becomes of a
place depends only on the symbols beside it, so equal stretches get equal
symbols except at their ends, and two places are compared by a few symbols a
level instead of word by word.

Symbols are named by 64-bit hashes of what they replace. Only symbols of two
places under comparison are ever held against each other, so a wrong match
has a chance of about 2**-64 for each comparison.
"""

from __future__ import annotations

import numpy as np

from .textbytes import mix

_BLOCK = np.uint64(0x8CB92BA72F3D8DD7)
_PAIR = np.uint64(0xA24BAED4963EE407)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: One number a round, for dealing the symbols anew each time.
_ROUNDS = np.random.default_rng(20_240_102).integers(1, 2**63, 4096, dtype=np.uint64)


class _Level:
    """The symbols of one level and how they join into those of the next. Every array ends with an entry for the end."""

    def __init__(self, symbols: np.ndarray, first: np.ndarray) -> None:
        """`first`: where in `symbols` each symbol of the next level begins."""
        n = len(symbols)
        self.symbols = np.append(symbols, np.uint64(0))
        self.first = np.append(first, n).astype(np.int64)
        starts = np.zeros(n + 1, np.int64)
        starts[self.first] = 1
        self.starts = starts.astype(bool)
        self.parent = np.cumsum(starts) - 1
        # Steps from a place to the end of its block of equal symbols.
        ends = np.flatnonzero(np.append(symbols[1:] != symbols[:-1], True)) + 1 if n else np.zeros(0, np.int64)
        self.left = np.append(np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n), 1) if len(ends) < n else None

    def mirrored(self) -> _Level:
        return _Level(self.symbols[-2::-1], len(self.symbols) - 1 - self.first[:0:-1])

    def advanced(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.minimum(self.left[a], self.left[b]) if self.left is not None else np.ones(len(a), np.int64)


def _compressed(symbols: np.ndarray) -> list[_Level]:
    levels, turn = [], 0
    while len(symbols) > 1:
        turn += 1
        new = symbols[1:] != symbols[:-1]
        if not new.all():
            first = np.flatnonzero(np.append(True, new))
            levels.append(_Level(symbols, first))
            size = np.diff(first, append=len(symbols)).astype(np.uint64)
            symbols = np.where(size > 1, mix(symbols[first] * _STEP + size * _BLOCK), symbols[first])
        if len(symbols) > 1:
            on_left = mix(symbols ^ _ROUNDS[turn % len(_ROUNDS)]) >> np.uint64(63) == 0
            pairs = on_left[:-1] & ~on_left[1:]
            if pairs.any():
                first = np.flatnonzero(np.append(True, ~pairs))
                levels.append(_Level(symbols, first))
                joined = np.append(pairs, False)[first]
                second = symbols[np.minimum(first + 1, len(symbols) - 1)]
                symbols = np.where(joined, mix(symbols[first] * _STEP + mix(second ^ _PAIR)), symbols[first])
    return levels


def _common(levels: list[_Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols of the lowest level agree from places a and b on; a and b differ, and one may be the end."""
    origin, a, b = a, a.copy(), b.copy()
    stopped = np.full(len(a), -1)
    going = np.arange(len(a))
    for height, level in enumerate(levels):
        moving = going
        while len(moving):
            x, y = a[moving], b[moving]
            same = level.symbols[x] == level.symbols[y]
            stopped[moving[~same]] = height
            apart = same & ~(level.starts[x] & level.starts[y])
            moving, x, y = moving[apart], x[apart], y[apart]
            step = level.advanced(x, y)
            a[moving] += step
            b[moving] += step
        going = going[stopped[going] < 0]
        a[going], b[going] = level.parent[a[going]], level.parent[b[going]]
    # From where they differ, down to the first words that differ.
    for height in range(len(levels) - 1, 0, -1):
        level = levels[height - 1]
        moving = np.flatnonzero(stopped >= height)
        a[moving], b[moving] = level.first[a[moving]], level.first[b[moving]]
        while len(moving):
            x, y = a[moving], b[moving]
            same = level.symbols[x] == level.symbols[y]
            moving, x, y = moving[same], x[same], y[same]
            step = level.advanced(x, y)
            a[moving] += step
            b[moving] += step
    return a - origin


class WordGrammar:
    """Common extensions between any two places of `words` (hashes, none of them 0)."""

    def __init__(self, words: np.ndarray) -> None:
        self._n = len(words)
        self._ahead = _compressed(words)
        self._back = [level.mirrored() for level in self._ahead]

    def ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words from i and j on, for i < j."""
        return _common(self._ahead, i, j)

    def before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words that end just before i and j, for i < j."""
        return _common(self._back, self._n - j, self._n - i)
