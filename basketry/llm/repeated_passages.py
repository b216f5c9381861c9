"""Removal of passages that repeat across documents, by enhanced suffix arrays.

A suffix array of the whole corpus lists all suffixes in order; neighbours
with long common prefixes are repeats. Its intervals of common prefixes form
a tree, and a stack scan visits them with all their occurrences. An interval
whose occurrences do not all follow the same byte cannot be extended to the
left: it is a maximal repeat.

The array is spread over the cluster by content. Every window of 50 bytes
belongs to its anchor, the 24-byte string in it with the least hash, so equal
windows meet in one bucket wherever they stand. Runs of windows with one
anchor travel together as a snippet. Two steps keep this small: anchors that
only one document holds are left out first, by exchanging their hashes alone,
and equal snippets of a block of documents travel once. So a passage in a
third of all documents costs each bucket one entry per block. Windows of
anchors that very many blocks share are dealt out one by one.

Documents are dealt into blocks, and anchors into as many buckets. There are
as many as shuffle partitions, or more where a block would be larger than
BLOCK_BYTES; a task holds one at a time, so its memory does not grow with the
corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, shuffle_partitions
from .textbytes import CHUNK_BYTES, SubstringHashes, chunks, mix, utf8_buffer

MIN_BYTES = 50
ANCHOR_BYTES = 24
#: The most windows in a snippet; more have the same anchor only in periodic text.
RUN = MIN_BYTES - ANCHOR_BYTES + 1
CROWDED_BLOCKS = 1_000
#: Text in one block of documents, on average.
BLOCK_BYTES = 8_000_000
_LAST = np.iinfo(np.int64).max
_LOW = np.uint64(2**32 - 1)


class Runs:
    """Snippets of some texts: first window, windows, anchor and content hash of each, and the text it is in."""

    def __init__(self, data: np.ndarray, starts: np.ndarray) -> None:
        self._hashes = SubstringHashes(data)
        n = len(data) - MIN_BYTES + 1
        if n <= 0:
            self.first = self.windows = self.text = np.zeros(0, np.int64)
            self.anchor = self.content = np.zeros(0, np.uint64)
            return
        at = np.arange(len(data) - ANCHOR_BYTES + 1)
        least = self._hashes.of(at, at + ANCHOR_BYTES)
        width = 1
        while 2 * width <= RUN:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(least) - (RUN - width)], least[RUN - width :])
        inside = np.zeros(len(data) + 1, np.int8)  # 1 where a whole window starts within one text
        long = np.diff(starts) >= MIN_BYTES
        np.add.at(inside, starts[:-1][long], 1)
        np.add.at(inside, starts[1:][long] - MIN_BYTES + 1, -1)
        inside = np.cumsum(inside[:n], dtype=np.int8) > 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | (least[1:] != least[:-1])
        first, windows = np.flatnonzero(begins), np.flatnonzero(ends) + 1 - np.flatnonzero(begins)
        parts = -(-windows // RUN)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        self.windows = np.minimum(np.repeat(windows, parts) - number * RUN, RUN)
        self.first = np.repeat(first, parts) + number * RUN
        self.anchor = mix(least[self.first] + np.uint64(1))
        self.content = self.content_of(self.first, self.windows)
        self.text = np.searchsorted(starts, self.first, side="right") - 1

    def content_of(self, first: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return self._hashes.of(first, first + windows + MIN_BYTES - 1)

    def single(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, content hash and text of every window of the chosen runs."""
        n = self.windows[which]
        first = np.repeat(self.first[which] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return first, self.content_of(first, np.ones_like(first)), np.repeat(self.text[which], n)


def _runs(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[Runs, int, int]]:
    """Runs of all texts in turn, with the first byte and the first text they count from.

    A very long text is taken in overlapping parts, cut at fixed distances
    from its start, so it gives the same snippets each time.
    """
    for i, j in chunks(starts):
        a, b = int(starts[i]), int(starts[j])
        if j - i > 1 or b - a <= 4 * CHUNK_BYTES:
            yield Runs(data[a:b], starts[i : j + 1] - a), a, i
            continue
        for c in range(a, b - MIN_BYTES + 1, CHUNK_BYTES):
            part = data[c : min(c + CHUNK_BYTES + MIN_BYTES - 1, b)]
            yield Runs(part, np.array([0, len(part)])), c, i


def _ids(table: pa.Table) -> np.ndarray:
    """Document ids; a null one comes after all others."""
    return table.column("doc_id").fill_null(int(_LAST)).to_numpy()


def _cut(keys: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours begins."""
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)


def _anchors(block: int, table: pa.Table, buckets: int) -> pa.Table:
    """The block's anchors for each bucket as 32-bit hashes; one that several of its documents hold stands twice."""
    data, starts = utf8_buffer(table.column("text"))
    found = [(r.anchor, r.text + i) for r, _, i in _runs(data, starts)]
    anchor = np.concatenate([a for a, _ in found] or [np.zeros(0, np.uint64)])
    text = np.concatenate([t for _, t in found] or [np.zeros(0, np.int64)])
    order = np.argsort(anchor, kind="stable")
    anchor, text = anchor[order], text[order]
    cut = _cut(anchor)
    last = np.append(cut[1:], len(anchor)) - 1
    anchor = np.repeat(anchor[cut], 1 + (text[cut] != text[last]))
    bucket = (anchor >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    bucket, low = bucket[order], (anchor[order] & _LOW).astype("<u4")
    edges = np.append(_cut(bucket), len(bucket))
    rows = [(int(bucket[a]), block, low[a:b].tobytes()) for a, b in zip(edges, edges[1:])]
    return _table(rows, ["bucket", "block", "data"])


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = {"bucket": pa.int64(), "block": pa.int64()}
    columns = list(zip(*rows)) if rows else [()] * len(names)
    return pa.table([pa.array(c, kinds.get(n, pa.binary())) for n, c in zip(names, columns)], names=names)


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Of one bucket: for each block, its anchors that another document holds too, and those that crowd."""
    held = [np.frombuffer(d, "<u4") for d in table.column("data").to_pylist()]
    values = np.sort(np.concatenate(held))
    cut = _cut(values)
    times = np.diff(np.append(cut, len(values)))
    shared, crowded = values[cut][times > 1], values[cut][times > CROWDED_BLOCKS]
    bucket = table.column("bucket")[0].as_py()
    rows = []
    for block, own in zip(table.column("block").to_pylist(), held):
        own = own[_cut(own)]
        hits = own[_among(own, shared)]
        if len(hits):
            rows.append((bucket, block, hits.tobytes(), hits[_among(hits, crowded)].tobytes()))
    return _table(rows, ["bucket", "block", "data", "crowded"])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in `known`, a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


_SNIPPET = np.dtype([("content", "<u8"), ("least", "<i8"), ("most", "<i8"), ("anchor", "<u4"), ("windows", "<u1")])


def _snippets(docs: pa.Table, hits: pa.Table, buckets: int) -> pa.Table:
    """The block's distinct snippets around shared anchors, dealt to the anchors' buckets, with least and largest doc_id."""
    names = ["bucket", "block", "data", "text"]
    if not hits.num_rows or not docs.num_rows:
        return _table([], names)

    def known(column: str) -> np.ndarray:
        parts = [(np.uint64(b) << np.uint64(32)) | np.frombuffer(d, "<u4").astype(np.uint64) for b, d in zip(hits.column("bucket").to_pylist(), hits.column(column).to_pylist())]
        return np.sort(np.concatenate(parts))

    shared, crowded = known("data"), known("crowded")
    data, starts = utf8_buffer(docs.column("text"))
    ids, found = _ids(docs), []
    for r, base, i in _runs(data, starts):
        bucket = (r.anchor >> np.uint64(32)) % np.uint64(buckets)
        key = (bucket << np.uint64(32)) | (r.anchor & _LOW)
        hot = _among(key, crowded)
        some = _among(key, shared) & ~hot
        found.append((bucket[some], r.anchor[some] & _LOW, r.content[some], r.first[some] + base, r.windows[some], ids[r.text[some] + i]))
        if hot.any():
            first, content, text = r.single(np.flatnonzero(hot))
            found.append((content % np.uint64(buckets), content & _LOW, content, first + base, np.ones_like(first), ids[text + i]))
    bucket, anchor, content, first, windows, doc = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((doc, content, bucket))
    bucket, anchor, content, first, windows, doc = (c[order] for c in (bucket, anchor, content, first, windows, doc))
    cut = _cut(content)
    rows = np.zeros(len(cut), _SNIPPET)
    rows["content"], rows["least"], rows["anchor"], rows["windows"] = content[cut], doc[cut], anchor[cut], windows[cut]
    rows["most"] = doc[np.append(cut[1:], len(doc)) - 1] if len(cut) else 0
    first, bucket = first[cut], bucket[cut]
    edges = np.append(_cut(bucket), len(bucket))
    block, out = docs.column("block")[0].as_py(), []
    for a, b in zip(edges, edges[1:]):
        out.append((int(bucket[a]), block, rows[a:b].tobytes(), _gathered(data, first[a:b], rows["windows"][a:b] + np.int64(MIN_BYTES - 1)).tobytes()))
    return _table(out, names)


def _spread(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for length[0] numbers, then the same for the next."""
    return np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())


def _gathered(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of many pieces end to end, gathered in steps that bound the memory of their index."""
    step = 10_000
    parts = [data[_spread(first[k : k + step], length[k : k + step])] for k in range(0, len(first), step)]
    return np.concatenate(parts or [data[:0]])


def maximal_repeats(texts: np.ndarray, starts: np.ndarray, docs: np.ndarray, least: int = MIN_BYTES) -> tuple[np.ndarray, ...]:
    """Maximal repeats of at least `least` bytes among short texts, with all their occurrences.

    `texts` holds the texts end to end, `docs` the smallest document each
    is from. Returns for every occurrence its text, offset, length and the
    smallest document among all occurrences of that repeat.
    """
    length = np.diff(starts)
    suffixes = np.maximum(length - least + 1, 0)
    at = _spread(starts[:-1], suffixes)
    owner = np.repeat(np.arange(len(length)), suffixes)
    # Only suffixes that share their first bytes with another one can be in an interval.
    head = SubstringHashes(texts).of(at, at + least)
    order = np.argsort(head, kind="stable")
    same = head[order][1:] == head[order][:-1]
    again = np.sort(order[np.concatenate((same, [False])) | np.concatenate(([False], same))]) if len(order) else order
    at, owner = at[again], owner[again]
    none = np.zeros(0, np.int64)
    if not len(at):
        return none, none, none, none
    left = starts[owner + 1] - at
    width = int(left.max())
    rows = np.concatenate((texts, np.zeros(width, np.uint8)))[at[:, None] + np.arange(width)]
    rows[np.arange(width) >= left[:, None]] = 0
    # Padded rows that differ only in NULs at their end compare as equal: the shorter suffix comes first.
    array = np.lexsort((left, rows.view(f"S{width}").ravel()))
    at, owner, left, rows = at[array], owner[array], left[array], rows[array]
    differ = rows[1:] != rows[:-1]
    common = np.where(differ.any(1), differ.argmax(1), width) if len(rows) > 1 else none
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    # The byte before each suffix; -1 at the edge of a text, which may extend either way.
    before = np.where(at > starts[owner], texts[at - 1].astype(np.int64), -1).tolist()
    first_doc = docs[owner].tolist()
    found: list[tuple[int, int, int, int]] = []  # from, to, length, smallest document
    stack: list[list[int]] = []  # length, from, smallest document, byte before or -1
    for k, lcp in enumerate([*common.tolist(), 0]):
        begin, doc, byte = k, first_doc[k], before[k]
        while stack and stack[-1][0] > lcp:
            size, begin, d, b = stack.pop()
            doc, byte = min(doc, d), b if b == byte else -1
            if byte == -1:
                found.append((begin, k + 1, size, doc))
        if lcp >= least:
            if stack and stack[-1][0] == lcp:
                top = stack[-1]
                top[2], top[3] = min(top[2], doc), byte if byte == top[3] else -1
            else:
                stack.append([lcp, begin, doc, byte])
    if not found:
        return none, none, none, none
    begin, end, size, doc = np.array(found, np.int64).T
    which = _spread(begin, end - begin)
    return owner[which], at[which] - starts[owner[which]], np.repeat(size, end - begin), np.repeat(doc, end - begin)


_REPEAT = np.dtype([("content", "<u8"), ("first_doc", "<i8"), ("offset", "<u1"), ("length", "<u1"), ("windows", "<u1")])


def _parts_from_earlier(rows: np.ndarray, texts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The parts of distinct snippets that smaller documents hold in other snippets, joined where they touch.

    Such a part is removed wherever its snippet occurs, since the snippet's
    own smallest document already comes later.
    """
    order = np.argsort(rows["anchor"], kind="stable")
    cut = _cut(rows["anchor"][order])
    size = np.diff(np.append(cut, len(rows)))
    order = order[np.repeat(size > 1, size)]  # an anchor with one snippet has no other to share with
    cut = np.append(_cut(rows["anchor"][order]), len(order))
    length = np.diff(starts)
    ends = np.cumsum(length[order])
    found, i = [np.zeros(0, _REPEAT)], 0
    while i < len(order):
        # Whole anchors of about one chunk of text at a time.
        wanted = np.searchsorted(ends, (ends[i - 1] if i else 0) + CHUNK_BYTES)
        j = int(cut[min(np.searchsorted(cut, max(wanted, i + 1)), len(cut) - 1)])
        own, i = order[i:j], j
        text, offset, n, doc = maximal_repeats(_gathered(texts, starts[own], length[own]), np.concatenate(([0], np.cumsum(length[own]))), rows["least"][own])
        earlier = doc < rows["least"][own][text]
        if not earlier.any():
            continue
        text, offset, n, doc = text[earlier], offset[earlier], n[earlier], doc[earlier]
        by = np.lexsort((offset, text))
        begin = text[by] * 1000 + offset[by]
        end = np.maximum.accumulate(begin + n[by])
        new = np.concatenate(([True], begin[1:] > end[:-1]))
        at = np.flatnonzero(new)
        part = np.zeros(len(at), _REPEAT)
        last = np.append(at[1:], len(by)) - 1
        part["content"], part["windows"] = rows["content"][own][text[by][at]], _alone(rows[own[text[by][at]]])
        part["first_doc"] = np.minimum.reduceat(doc[by], at)
        part["offset"], part["length"] = offset[by][at], end[last] - begin[at]
        found.append(part)
    return np.concatenate(found)


def _alone(rows: np.ndarray) -> np.ndarray:
    """The number of windows, or 0 for a window of a crowded anchor, which was dealt out by its own content."""
    return np.where(rows["anchor"] == (rows["content"] & _LOW), 0, rows["windows"])


def _repeats(table: pa.Table) -> pa.Table:
    """Of one bucket: for each block, what to remove from its snippets, and for which documents."""
    held = [np.frombuffer(d, _SNIPPET) for d in table.column("data").to_pylist()]
    rows = np.concatenate(held)
    texts = np.concatenate([np.frombuffer(t, np.uint8) for t in table.column("text").to_pylist()])
    starts = np.concatenate(([0], np.cumsum(rows["windows"] + np.int64(MIN_BYTES - 1))))
    order = np.lexsort((rows["least"], rows["content"]))
    one = order[_cut(rows["content"][order])]  # of equal snippets, the one from the smallest document
    length = np.diff(starts)[one]
    whole = np.zeros(len(one), _REPEAT)
    whole["content"], whole["first_doc"], whole["length"], whole["windows"] = rows["content"][one], rows["least"][one], length, _alone(rows[one])
    distinct = _gathered(texts, starts[one], length)
    found = np.concatenate((whole, _parts_from_earlier(rows[one], distinct, np.concatenate(([0], np.cumsum(length))))))
    found = found[np.argsort(found["content"], kind="stable")]
    out = []
    for block, own in zip(table.column("block").to_pylist(), held):
        low, high = (np.searchsorted(found["content"], own["content"], side=s) for s in ("left", "right"))
        which, most = _spread(low, high - low), np.repeat(own["most"], high - low)
        which = which[found["first_doc"][which] < most]
        if len(which):
            out.append((block, found[which].tobytes()))
    return _table(out, ["block", "data"])


_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _without_repeats(docs: pa.Table, repeats: pa.Table, texts: bool) -> pa.Table:
    """What is left of each document of a block."""
    data, starts = utf8_buffer(docs.column("text"))
    ids = _ids(docs)
    known = np.concatenate([np.frombuffer(d, _REPEAT) for d in repeats.column("data").to_pylist()] or [np.zeros(0, _REPEAT)])
    known = known[np.argsort(known["content"], kind="stable")]
    cover = np.zeros(len(data) + 1, np.int32)

    def mark(first: np.ndarray, content: np.ndarray, doc: np.ndarray) -> None:
        low, high = (np.searchsorted(known["content"], content, side=s) for s in ("left", "right"))
        which, times = _spread(low, high - low), high - low
        earlier = known["first_doc"][which] < np.repeat(doc, times)
        begin = (np.repeat(first, times) + known["offset"][which])[earlier]
        np.add.at(cover, begin, 1)
        np.add.at(cover, begin + known["length"][which][earlier], -1)

    if len(known):
        alone = (known["windows"] == 0).any()
        for r, base, i in _runs(data, starts):
            mark(r.first + base, r.content, ids[r.text + i])
            if alone:  # windows of crowded anchors were dealt out one by one
                first, content, text = r.single(np.arange(len(r.windows)))
                mark(first + base, content, ids[text + i])
    removed = np.cumsum(cover[:-1]) > 0
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    begins[edges] = removed[edges]
    total = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[starts])
    n_removed, kept = total(removed), []
    for a, b, n in zip(starts, starts[1:], n_removed):
        kept.append((data[a:b][~removed[a:b]] if n else data[a:b]).tobytes())
    columns = [docs.column("doc_id"), pa.array(np.diff(starts)), pa.array(n_removed.astype(np.int64)), pa.array(total(begins).astype(np.int64))]
    columns += [pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept if texts else [None] * len(kept), pa.binary())]
    return pa.table(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(docs: DataFrame, texts: bool = True) -> DataFrame:
    """Every row with the bytes left when passages from smaller documents are gone.

    Removes each byte covered by a 50-byte string that also starts in a
    document with a smaller doc_id, judged on the input. Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept
    (the remaining bytes joined; null unless `texts`). A null text counts as
    empty. Rows with equal doc_id never remove from one another, and a null
    doc_id comes after all others.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    parts = max(shuffle_partitions(docs.sparkSession), size // BLOCK_BYTES + 1)
    # A block by id; a text takes part in the hash so that a repeated or null id cannot crowd one block.
    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(parts)).alias("block")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).select(block, "doc_id", "text")
    by_block = docs.groupBy("block")
    anchors = by_block.applyInArrow(lambda t: _anchors(t.column("block")[0].as_py(), t, parts), "bucket long, block long, data binary")
    hits = anchors.groupBy("bucket").applyInArrow(_shared_anchors, "bucket long, block long, data binary, crowded binary")
    snippets = by_block.cogroup(hits.groupBy("block")).applyInArrow(
        lambda d, h: _snippets(d, h, parts), "bucket long, block long, data binary, text binary"
    )
    repeats = snippets.groupBy("bucket").applyInArrow(_repeats, "block long, data binary")
    return by_block.cogroup(repeats.groupBy("block")).applyInArrow(lambda d, r: _without_repeats(d, r, texts), _RESULT)


def run_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    return remove_repeated_passages(read_table(spark, tables, "documents"), texts=False).drop("kept")
