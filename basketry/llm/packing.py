"""Packing of tokenised documents into training sequences of fixed length.

Documents are cut into pieces of at most one sequence. Only the histogram of
piece lengths, one number per length, reaches the driver. There, patterns of
two to four lengths that fill a sequence exactly are enumerated, non-negative
least squares finds how often to repeat each so that together they use up the
histogram, the counts are rounded down, and what is left is packed by best
fit. The plan says, for each length, which sequence and offset its first,
second, ... piece takes; Spark numbers the pieces of each length and looks
their places up. The plan's size depends on the sequence length, not on the
number of documents.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .tables import read_table, shuffle_partitions, written

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The same vocabulary for the slower tokenizer, which takes white space of any length.
WHOLE_VOCABULARY = "byte_bpe_50k.json"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def load_vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(vocabulary: tiktoken.Encoding, text: str | None, whole_path: str) -> np.ndarray:
    """A document's ids, with the end mark behind them."""
    try:
        ids = vocabulary.encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # its pattern runs out of stack on hundreds of thousands of spaces in a row
        ids = Tokenizer.from_file(whole_path).encode(text, add_special_tokens=False).ids
    return np.append(ids, END_OF_DOCUMENT).astype("<u4")


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for every piece of every row.

    Only documents longer than a sequence are cut, into full sequences from
    the end, so their first piece may be shorter. A null text counts as empty
    and gives one piece, the end mark.
    """
    path, whole_path = (os.path.join(tokenizer_dir, name) for name in (VOCABULARY, WHOLE_VOCABULARY))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(path)  # once for each task
        for batch in batches:
            rows: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = token_ids(vocabulary, text.as_py(), whole_path)
                cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    for column, value in zip(rows, (doc_id, k, a, b - a, zlib.crc32(ids[a:b]))):
                        column.append(value)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, _PIECES)


def _patterns(counts: np.ndarray, most: int = 60_000) -> np.ndarray:
    """Rows of up to four present lengths (0: unused) that add up to a full sequence."""
    size = len(counts) - 1
    present = np.flatnonzero(counts[:size])
    present = present[present > 0]
    if not len(present):
        return np.zeros((0, 4), np.int64)
    has = counts > 0
    has[0] = False
    typical = np.unique(np.quantile(np.repeat(present, np.minimum(counts[present], 1000)), np.linspace(0, 1, 24)).astype(int))
    typical = typical[has[typical]]
    found = []
    for parts in ((), tuple((t,) for t in typical), tuple((s, t) for s in typical for t in typical if s <= t)):
        for fixed in parts or ((),):
            rest = size - sum(fixed) - present
            ok = (rest >= present) & has[np.clip(rest, 0, size)]
            if ok.any():
                row = np.zeros((int(ok.sum()), 4), np.int64)
                row[:, 0], row[:, 1] = present[ok], rest[ok]
                for k, value in enumerate(fixed):
                    row[:, 2 + k] = value
                found.append(np.sort(row, axis=1))
    if not found:
        return np.zeros((0, 4), np.int64)
    rows = np.unique(np.concatenate(found), axis=0)
    return rows[np.linspace(0, len(rows) - 1, min(most, len(rows))).astype(int)]


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative repeats x of the patterns that minimise |A x - counts|**2, by accelerated projected gradient.

    A has a column per pattern with how often it uses each length.
    """
    used = patterns > 0
    size = len(counts)

    def total(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]) * used.ravel(), size)

    def back(r: np.ndarray) -> np.ndarray:
        return (r[patterns] * used).sum(1)

    # The largest eigenvalue of A'A bounds the step; a few power steps find it.
    v = np.ones(len(patterns))
    for _ in range(20):
        v = back(total(v))
        norm = np.linalg.norm(v)
        v /= norm
    step = 1 / (1.05 * norm)
    x = ahead = np.zeros(len(patterns))
    t = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - step * back(total(ahead) - counts))
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


def packing_plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """(lengths of one sequence, how many such sequences) so that all of `counts` is used; counts[n]: pieces of n tokens."""
    size, left, plan = len(counts) - 1, counts.astype(np.int64).copy(), []
    left[0] = 0
    patterns = _patterns(left)
    if len(patterns):
        repeats = fitted_repeats(patterns, left.astype(float))
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] < 1:
                break
            lengths, each = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            times = int(min(np.floor(repeats[k]), (left[lengths] // each).min()))
            if times > 0:
                left[lengths] -= times * each
                plan.append((np.repeat(lengths, each).tolist(), times))
    # Best fit for the rest: the longest piece first, then always the longest that still fits.
    while left.any():
        sequence, space, taken = [], size, left.copy()
        while space and (fits := np.flatnonzero(taken[: space + 1])).size:
            n = int(fits[-1])
            sequence.append(n)
            taken[n] -= 1
            space -= n
        lengths, each = np.unique(sequence, return_counts=True)
        times = int((left[lengths] // each).min())
        left[lengths] -= times * each
        plan.append((sequence, times))
    return plan


def _places(plan: list[tuple[list[int], int]], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys length * 2**44 + first rank, with the sequence of that rank and the offset in it."""
    next_rank, rows, sequence = np.zeros(size + 1, np.int64), [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append(((n << 44) + int(next_rank[n]), sequence, offset))
            next_rank[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy()


def packed(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """`pieces` (doc_id, piece, length, ...) with sequence_id and offset; offsets leave no gaps. No pieces give no rows."""
    spark = pieces.sparkSession
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_partitions(spark)))
    pieces = written(pieces.withColumn("salt", salt), "pieces")
    groups = pieces.groupBy("length", "salt").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in groups.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    keys, sequences, offsets = _places(packing_plan(counts), size)
    # A piece's number among those of its length: its number in its salted group, after the groups before.
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    first = groups.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("rank", within).join(first, ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("first"))
    ranked = ranked.select(*(c for c in pieces.columns if c != "salt"), "rank")
    columns = ranked.columns[:-1]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            wanted = (batch.column("length").to_numpy() << 44) + batch.column("rank").to_numpy()
            at = np.searchsorted(keys, wanted, side="right") - 1
            found = [pa.array(sequences[at] + wanted - keys[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *found], [*columns, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema.fields[:-1])
    return ranked.mapInArrow(placed, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every row with its place in a sequence of at most `size` tokens."""
    return packed(tokenized_pieces(docs, tokenizer_dir, size), size)


def run_packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """`tokenizer_dir` holds the vocabulary on every machine; by default the folder named by TOKENIZER_DIR."""
    return pack_documents(read_table(spark, tables, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
