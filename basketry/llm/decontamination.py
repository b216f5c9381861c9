"""Benchmark passages in documents, found under edits.

A copied passage with some characters changed, dropped or added keeps a small
edit distance. The CGK embedding walks over a text's characters and at each
step writes the current one and then moves on or stays, by a random bit that
depends on the step and the character; two texts at a small edit distance get
embeddings that agree in many places. Each set of sampled places of the
embedding gives a locality-sensitive hash for edit distance. Walks start all over an item and
all over a document, so a passage with its typos spread evenly still has
stretches that hash alike.

Where they do, the piece of the item around the place is compared first:
an item within the edit limit has a piece of at most 32 characters within it.
Then the whole item is searched for there by exact edit distance.

Items under 30 characters have too few walks. Cut into one part more than they
may have edits, one part is unchanged, so all places of the parts are looked
at. Items are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import numbered_rows, read_table, written

MAX_EDIT_PERCENT = 20
#: Numbers of the random walks, how many sets of places are sampled of each, and a walk's steps, of which half are sampled.
WALKS, SAMPLINGS = (1, 2, 3), 2
STEPS = 20
_ODD = np.uint32(0x9E3779B1)
#: Document characters from one walk's start to the next; items have a walk at each.
STRIDE = 2
SHORT = 30
PIECE = 32
#: Items of one block hold at most about this many characters in all.
BLOCK_CHARS = 1_000_000
CHUNK_CHARS = 1 << 17
#: Characters whose walks are made and places that are compared together; they fit a processor's cache.
WALKED, PLACES_AT_ONCE = 1 << 15, 1 << 13
#: A bound on memory where a text and an item repeat themselves.
MATCHES_AT_ONCE = 1 << 20
#: Places of one piece that are so close together are compared as one.
NEAR = 8

_FOUND = "doc_id long, item_id long, first_word long, n_words long, distance int, item_chars int"
_SPACE = 32


@cache
def _characters() -> np.ndarray:
    """The lower-case form of each character up to U+FFFF, and a space for all but letters, digits and their marks."""
    lower = [chr(c).lower() if unicodedata.category(chr(c))[0] in "LNM" else " " for c in range(1 << 16)]
    return np.array([ord(low) if len(low) == 1 else c for c, low in enumerate(lower)], np.uint32)


def _spaceless(code: int) -> bool:
    """Whether a character is of a script that writes words without spaces: Thai to Tibetan, Burmese, Khmer, kana, Han."""
    return any(a <= code <= b for a, b in ((0xE00, 0xFFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x3FFFF)))


def plain_characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case texts with one space between words, end to end, and the place of the space before each and after the last."""
    whole = " ".join(["", *(t or "" for t in texts), ""])
    codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 1 << 16, _characters()[np.minimum(codes, (1 << 16) - 1)], codes)
    keep = codes != _SPACE
    keep[1:] |= keep[:-1].copy()
    keep[0] = True
    edges = np.concatenate(([0], np.cumsum([len(t or "") + 1 for t in texts], dtype=np.int64)))
    return codes[keep], np.cumsum(keep)[edges] - 1


def _spread(h: np.ndarray) -> np.ndarray:
    """Every input bit over all 32 output bits."""
    h = (h ^ (h >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    h = (h ^ (h >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return h ^ (h >> np.uint32(16))


def walk_hashes(codes: np.ndarray, walk: int, stride: int = 1) -> np.ndarray:
    """For each sampling of places, its hashes of the CGK embeddings that start at every `stride`-th character."""
    parts = [_walk_hashes(codes[i : i + WALKED + STEPS], walk)[:, : min(WALKED, len(codes) - i) : stride] for i in range(0, len(codes), WALKED)]
    return _spread(np.concatenate(parts, axis=1))


def _walk_hashes(codes: np.ndarray, walk: int) -> np.ndarray:
    """From a character and step on, a walk does the same wherever it began, so hashes are made from the last step back."""
    drawn = _spread(codes.astype(np.uint32) * _ODD + np.uint32(walk))
    # Of two steps in a row one moves on and one is sampled, so no walk or sampling dwells on a few characters.
    even = drawn & np.uint32(0x55555555)
    ways = even | (~even & np.uint32(0x55555555)) << np.uint32(1)
    second = np.random.default_rng(walk).integers(0, 2, (SAMPLINGS, STEPS // 2))
    sampled = np.arange(STEPS) % 2 == np.repeat(second, 2, axis=1)
    # One place more, where walks stay that reach the end.
    hashes = np.full((SAMPLINGS, len(codes) + 1), STEPS, np.uint32)
    moves, change = np.empty(len(codes), np.int32), np.empty(len(codes), np.uint32)
    for step in range(STEPS - 1, -1, -1):
        np.left_shift(ways.view(np.int32), 31 - step, out=moves)
        np.right_shift(moves, 31, out=moves)  # all bits set where the walk moves on
        for h, chosen in zip(hashes, sampled[:, step]):
            here = h[:-1]
            np.bitwise_xor(here, h[1:], out=change)
            np.bitwise_and(change, moves.view(np.uint32), out=change)
            np.bitwise_xor(here, change, out=here)
            if chosen:
                np.bitwise_xor(here, drawn, out=here)
                np.multiply(here, _ODD, out=here)
    return hashes[:, :-1]


def _part_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the `width` characters from each place on."""
    drawn = np.concatenate((codes, np.zeros(width, np.uint32)))
    h = np.full(len(codes), width, np.uint32)
    for k in range(width):
        h = _spread(h * _ODD + drawn[k : k + len(codes)])
    return h


def closest(pattern: np.ndarray, text: np.ndarray, anchored: bool = False) -> tuple[int, int]:
    """The least edit distance of `pattern` to a part of `text`, and where the first such part ends; `anchored`: parts from its start only."""
    bits: dict[int, int] = {}
    for k, c in enumerate(pattern.tolist()):
        bits[c] = bits.get(c, 0) | 1 << k
    full, top = (1 << len(pattern)) - 1, len(pattern) - 1
    more, less, score = full, 0, len(pattern)
    best = (score, 0)
    for j, c in enumerate(text.tolist(), 1):
        same = bits.get(c, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | (full & ~(across | more)), more & across
        score += (up >> top & 1) - (down >> top & 1)
        up, down = (up << 1 | anchored) & full, down << 1 & full
        more, less = down | (full & ~(same | less | up)), up & (same | less)
        best = min(best, (score, j))
    return best


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


class ItemIndex:
    """The characters, pieces and hashes of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        codes, edges = plain_characters([t for _, t in items])
        self.ids, self.chars, self.most, self.patterns = [], [], [], []
        pieces, hashes = [], {}  # (item, start, characters) and, by kind of hash, (hashes, piece, place in the piece)
        for (item_id, _), a, b in zip(items, edges + 1, edges[1:]):
            if b <= a:
                continue
            size, most = int(b - a), int(b - a) * MAX_EDIT_PERCENT // 100
            if size < SHORT:
                # Short items stand as whole words, where their script has spaces.
                a, b = a - (not _spaceless(codes[a])), b + (not _spaceless(codes[b - 1]))
            pattern = codes[a:b]
            cuts = np.linspace(0, len(pattern), -(-len(pattern) // PIECE) + 1).astype(int)
            first = len(pieces)
            pieces += [(len(self.ids), i, pattern[i:j], most if len(cuts) == 2 else (j - i) * MAX_EDIT_PERCENT // 100 + 1) for i, j in zip(cuts, cuts[1:])]
            if size < SHORT:
                width = len(pattern) // (most + 1)
                at = np.arange(most + 1) * width
                hashes.setdefault(("part", width), []).append((_part_hashes(pattern, width)[at], np.full(len(at), first), at))
            else:
                at = np.arange(len(pattern) - STEPS // 2)
                piece = np.searchsorted(cuts, at, side="right") - 1
                for walk in WALKS:
                    for k, h in enumerate(walk_hashes(pattern, walk)):
                        hashes.setdefault((walk, k), []).append((h[at], first + piece, at - cuts[piece]))
            self.ids.append(item_id)
            self.chars.append(size)
            self.most.append(most)
            self.patterns.append(pattern)
        self.item, self.start = (np.array([p[k] for p in pieces], np.int64) for k in (0, 1))
        self.size, self.limit = np.array([len(p[2]) for p in pieces], np.int64), np.array([p[3] for p in pieces], np.int64)
        # Where each character stands in each piece, whose last one has the highest bit; characters share
        # 64 columns, which can only hide edits.
        self.places = np.zeros((len(pieces), 64), np.uint32)
        for n, (_, _, own, _) in enumerate(pieces):
            np.bitwise_or.at(self.places[n], own & 63, np.uint32(1) << np.arange(PIECE - len(own), PIECE, dtype=np.uint32))
        self.tables = {}
        for kind, parts in hashes.items():
            h, piece, at = (np.concatenate(column) for column in zip(*parts))
            order = np.argsort(h, kind="stable")
            # Most places of most documents match nothing; a bit map says so at once.
            shift = np.uint32(32 - min(24, len(h).bit_length() + 4))
            some = np.zeros(1 << (32 - int(shift)), bool)
            some[h >> shift] = True
            own, first = np.unique(h[order], return_index=True)
            self.tables[kind] = (own, np.append(first, len(h)), piece[order], at[order], shift, some)

    def _alike(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(piece, where it would start) of all places with equal hashes."""
        walks = {walk: walk_hashes(codes, walk, STRIDE) for walk in WALKS if (walk, 0) in self.tables}
        for (kind, k), (hashes, first, piece, offset, shift, some) in self.tables.items():
            stride = 1 if kind == "part" else STRIDE
            own = _part_hashes(codes, k) if kind == "part" else walks[kind][k]
            at = np.flatnonzero(some[own >> shift])
            entry = np.minimum(np.searchsorted(hashes, own[at]), len(hashes) - 1)
            same = hashes[entry] == own[at]
            at, entry = at[same] * stride, entry[same]
            times = first[entry + 1] - first[entry]
            total, i = np.cumsum(times), 0
            while i < len(at):
                j = max(i + 1, int(np.searchsorted(total, total[i] - times[i] + MATCHES_AT_ONCE, side="right")))
                n = times[i:j]
                each = np.repeat(first[entry[i:j]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield piece[each], np.repeat(at[i:j], n) - offset[each]
                i = j

    def _within(self, columns: np.ndarray, piece: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Whether each piece is within its limit of some part of the text near `begin`, by bit-parallel edit distance."""
        limit, score = self.limit[piece], self.size[piece].astype(np.int32)
        more, less = np.full(len(piece), ~np.uint32(0)), np.zeros(len(piece), np.uint32)
        across, up, down = np.empty_like(more), np.empty_like(more), np.empty_like(more)
        best, at, row, flat = score.copy(), begin - limit + 4 * PIECE, piece * 64, self.places.ravel()
        for _ in range(int((self.size[piece] + 2 * limit).max()) + NEAR):
            same = flat[row + columns[at]]
            np.bitwise_and(same, more, out=across)
            across += more
            across ^= more
            across |= same
            np.bitwise_and(more, across, out=down)
            np.bitwise_or(across, more, out=up)
            np.invert(up, out=up)
            up |= less
            # The highest bit says whether the distance of the whole piece grows or falls.
            score -= up.view(np.int32) >> 31
            score += down.view(np.int32) >> 31
            up <<= 1
            down <<= 1
            same |= less
            np.bitwise_and(up, same, out=less)
            same |= up
            np.invert(same, out=more)
            more |= down
            np.minimum(best, score, out=best)
            at += 1
        return best <= limit

    def held(self, codes: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first character, end, distance) of the items within the edit limit, the closest place of each run."""
        width = len(codes) // NEAR + PIECE
        keys = [_distinct(piece * width + (start + PIECE) // NEAR) for piece, start in self._alike(codes)]
        piece, start = np.divmod(_distinct(np.concatenate(keys)) if keys else np.zeros(0, np.int64), width)
        start = start * NEAR - PIECE
        columns = np.pad((codes & 63).astype(np.int64), 4 * PIECE)  # pieces may reach over the ends
        runs = range(0, len(piece), PLACES_AT_ONCE)
        near = [self._within(columns, piece[i : i + PLACES_AT_ONCE], start[i : i + PLACES_AT_ONCE]) for i in runs]
        spans: dict[tuple[int, int], list[list[int]]] = {}
        for k in np.flatnonzero(np.concatenate(near)) if near else ():
            item = int(self.item[piece[k]])
            begin, slack = int(start[k] - self.start[piece[k]]), 2 * self.most[item] + NEAR
            middle = min(max(int(start[k] + self.size[piece[k]] // 2), 0), len(codes) - 1)
            for text in {int(np.searchsorted(edges, x, side="right")) - 1 for x in (middle - PIECE // 2, middle, middle + PIECE // 2)}:
                if 0 <= text < len(edges) - 1:
                    a, b = max(begin - slack, int(edges[text])), min(begin + len(self.patterns[item]) + slack, int(edges[text + 1]) + 1)
                    spans.setdefault((text, item), []).append([a, b])
        for (text, item), own in spans.items():
            joined: list[list[int]] = []
            for a, b in sorted(own):
                if joined and a <= joined[-1][1]:
                    joined[-1][1] = max(b, joined[-1][1])
                else:
                    joined.append([a, b])
            for a, b in joined:
                distance, end = closest(self.patterns[item], codes[a:b])
                if distance <= self.most[item]:
                    _, back = closest(self.patterns[item][::-1], codes[a : a + end][::-1], anchored=True)
                    yield text, item, a + end - back, a + end, distance


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[str | None]]]:
    """Ids and texts in runs of about CHUNK_CHARS characters."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
        ids.append(doc_id)
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if size >= CHUNK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _held(docs: DataFrame, index: ItemIndex) -> DataFrame:
    kinds = [pa.int64()] * 4 + [pa.int32()] * 2
    names = ["doc_id", "item_id", "first_word", "n_words", "distance", "item_chars"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _texts(batch):
                codes, edges = plain_characters(texts)
                rows = []
                for text, item, a, b, distance in index.held(codes, edges):
                    before = int((codes[edges[text] + 1 : a + 1] == _SPACE).sum())
                    inside = int((codes[a + 1 : b - 1] == _SPACE).sum()) + 1
                    rows.append((ids[text], index.ids[item], before, inside, distance, index.chars[item]))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.mapInArrow(found, _FOUND)


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in items.filter("text is not null and item_id is not null").select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Each document and benchmark item it holds: (doc_id, item_id, first_word, n_words, distance, item_chars).

    `docs` has doc_id and text, `items` item_id and text. Case, punctuation
    and spacing are ignored. An item counts as held when some part of the text
    is within 20 edits per 100 characters of it; the closest part is reported,
    the first of equals. Items under 30 characters must stand as whole words in
    scripts that have spaces. Null texts and texts without letters or digits
    hold nothing and are not searched for, and no match gives an empty table.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # One block after the other, so that only one index is held at a time.
    parts = [written(_held(docs, ItemIndex(block)), "leaks") for block in _blocks(items)]
    if not parts:
        parts = [docs.sparkSession.createDataFrame([], _FOUND)]
    return (
        reduce(DataFrame.union, parts)
        .groupBy("doc_id", "item_id")
        .agg(F.min(F.struct("distance", "first_word", "n_words", "item_chars")).alias("best"))
        .select("doc_id", "item_id", "best.first_word", "best.n_words", "best.distance", "best.item_chars")
    )


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` without the rows that hold a benchmark item."""
    rows = numbered_rows(docs)
    found = benchmark_leaks(rows.select(F.col("row").alias("doc_id"), "document.text"), items)
    leaking = written(found.select(F.col("doc_id").alias("row")).distinct(), "leaks")
    return rows.join(leaking, "row", "left_anti").select("document.*")


def run_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    return benchmark_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
