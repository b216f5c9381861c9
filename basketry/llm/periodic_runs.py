"""Stretches of a text that repeat a few words over and over, and the text without the repeats.

A run is a stretch of words in which every word equals the one a period
before it, at least three periods and 24 words long, and which no word beside
it continues. For each period q, places q apart are compared at every q-th
word only: a run covers at least three of them. A grammar of the words then
tells how far each match reaches to both sides (`word_grammar`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textbytes import SubstringHashes, chunks, mix, utf8_buffer, word_bounds
from .word_grammar import WordGrammar

PERIODS = 3
LEAST_WORDS = 24
RUNS = "array<struct<start: long, length: long, period: long>>"
_SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _matches(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(q, first, last): words first*q, first*q + q, ... , last*q + 2q are equal; every such stretch for q up to `longest`."""
    found = []
    for q in range(1, longest + 1):
        grid = words[::q]
        equal = grid[1:] == grid[:-1]
        at = np.flatnonzero(equal[1:] & equal[:-1])
        if len(at):
            new = np.append(True, np.diff(at) > 1)
            found.append((np.full(int(new.sum()), q), at[new], at[np.append(new[1:], True)]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(column) for column in zip(*found))


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, length, smallest period) of all runs with periods up to `longest`, by start, then period.

    `words` are hashes. Places past the end equal nothing.
    """
    q, k, last = _matches(words, longest)
    if not len(q):
        return np.zeros((0, 3), np.int64)
    grammar = WordGrammar(words)
    rows = []
    while len(q):
        i = k * q
        end = i + q + grammar.ahead(i, i + q)
        start = i - grammar.before(i, i + q)
        long = end - start >= np.maximum(LEAST_WORDS, PERIODS * q)
        rows.append(np.stack([start, end, q], 1)[long])
        # The next three places of the grid that do not all lie in this run may lie in another.
        k = np.maximum(k + 1, -((2 * q - end) // q))
        more = k <= last
        q, k, last = q[more], k[more], last[more]
    runs = np.unique(np.concatenate(rows), axis=0)
    # A run also repeats with multiples of its period: keep the smallest.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))] if len(runs) else runs
    runs[:, 1] -= runs[:, 0]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_and_rest(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Of each text: the number of words, its runs, and the words left, joined by single spaces."""
    texts = len(starts) - 1
    begin, end = word_bounds(data, starts)
    first = np.searchsorted(begin, starts)
    count = np.diff(first)
    owner = np.repeat(np.arange(texts), count)
    # One mark behind each text equals no word, so no run reaches into another text.
    place = np.arange(len(begin)) + owner
    marked = np.zeros(len(begin) + texts, np.uint64)
    marked[place] = SubstringHashes(data).of(begin, end) | np.uint64(1)
    marked[first[1:] + np.arange(texts)] = mix(np.arange(1, texts + 1, dtype=np.uint64)) & ~np.uint64(1) | np.uint64(2)
    runs = find_runs(marked, int(count.max(initial=0)) // PERIODS)
    text = np.searchsorted(first[1:] + np.arange(texts), runs[:, 0])
    kept = np.ones(len(begin), bool)
    for (start, length, period), t in zip(runs.tolist(), text.tolist()):
        kept[start - t + period : start - t + length] = False
    runs[:, 0] -= first[text] + text
    # Bytes of the words left, and the one byte of white space behind each but a text's last.
    k = np.flatnonzero(kept)
    edge = np.zeros(len(data) + 1, np.int8)
    edge[begin[k]] = 1
    edge[end[k]] -= 1
    chosen = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    behind = k[:-1][owner[k[1:]] == owner[k[:-1]]]
    chosen[end[behind]] = True
    data = data.copy()
    data[end[behind]] = 0x20
    size = np.bincount(owner[k], end[k] - begin[k], texts) + np.bincount(owner[behind], minlength=texts)
    offsets = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
    rest = pa.StringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(data[chosen]))
    lists = np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(column)) for column in runs.T], fields=list(_SPAN))
    return pa.array(count), pa.ListArray.from_arrays(pa.array(lists), spans), rest


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, text) for every row: all runs of the whole text, and the text without their repeats.

    A run's first period stays; a word goes if any run holds it after that.
    The words left are joined by single spaces. Null and empty texts have no
    words and give an empty text; repeated rows are repeated; other columns
    are ignored.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8_buffer(batch.column("text"))
            for i, j in chunks(starts):
                own = starts[i : j + 1] - starts[i]
                columns = _runs_and_rest(data[starts[i] : starts[j]], own)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), *columns], ["doc_id", "n_words", "runs", "text"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(collapsed, f"doc_id long, n_words long, runs {RUNS}, text string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One row for each of `collapsed`: its number of runs, the one with most periods, and hashes of all runs and of the text.

    Equal numbers of periods: the run that starts first, then the shorter period.
    """
    best = F.array_max(
        F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r["length"].alias("n")))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    rows = collapsed.withColumn("best", best)
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.s")).alias("start"),
        F.col("best.n").alias("length"),
        (-F.col("best.p")).alias("period"),
        F.expr("1000 * best.n div -best.p").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
