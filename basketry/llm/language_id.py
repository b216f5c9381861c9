"""Language identification with a sparse linear model on character n-grams.

Features are hashed n-grams of one to three characters, weighted by their
share of the text times their inverse document frequency. Multinomial
logistic regression is trained with the follow-the-regularised-leader rule,
whose elastic-net penalty leaves most weights at exactly zero, and a
temperature fitted on rows held back from training makes the scores honest.

Document frequencies are counted over every training row in Spark. The
regression itself is fitted on a bounded sample, `per_language` rows of each
language, chosen by a hash of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

BUCKETS = 1 << 15
GRAMS = (1, 2, 3)
PER_LANGUAGE = 400
UNKNOWN = "und"
#: Characters handled at a time, and texts counted at a time.
_CHUNK_CHARS, _CHUNK_TEXTS = 1 << 19, 128

_FOLD = np.arange(128, dtype=np.uint32)
_FOLD[[c for c in range(128) if not chr(c).isalpha()]] = 32


def _runs(texts: list[str]) -> Iterator[tuple[int, int]]:
    i = 0
    while i < len(texts):
        j, size = i + 1, len(texts[i])
        while j < len(texts) and j - i < _CHUNK_TEXTS and size + len(texts[j]) <= _CHUNK_CHARS:
            size += len(texts[j])
            j += 1
        yield i, j
        i = j


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every n-gram of every text its bucket and the number of the text, in order of the text.

    Letters are lower-cased; ASCII digits, signs and spaces count as one
    space. Every text is framed by spaces, so no n-gram spans two texts.
    """
    framed = [f" {t.lower()}  " for t in texts]
    owner = np.repeat(np.arange(len(framed), dtype=np.int64), [len(t) for t in framed])
    chars = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.where(chars < 128, _FOLD[np.minimum(chars, 127)], chars).astype(np.uint64)
    columns, valid = [], []
    h = np.zeros(len(chars), np.uint64)
    for k in range(max(GRAMS)):
        shifted = np.full(len(chars), 32, np.uint64)
        shifted[: len(chars) - k] = chars[k:]
        h = (h + shifted + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if k + 1 in GRAMS:
            columns.append(((h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(49)).astype(np.int32))
    # The two spaces behind a text start no n-gram of their own.
    starts = np.concatenate(([True], owner[1:] != owner[:-1]))
    ends = np.concatenate((starts[1:], [True]))
    valid = ~ends & ~np.concatenate((ends[1:], [False]))
    return np.stack(columns, 1)[valid], owner[valid]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages, inverse document frequencies and temperature included
    bias: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language and its probability for every text; UNKNOWN and 0 without a letter."""
        known = [t if t and any(map(str.isalpha, t)) else "" for t in texts]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for i, j in _runs(known):
            grams, owner = gram_buckets(known[i:j])
            first = np.searchsorted(owner, np.arange(j - i))
            each = self.weights[grams[:, 0]]
            for k in range(1, grams.shape[1]):
                each += self.weights[grams[:, k]]
            if not len(each):
                continue
            sums = np.add.reduceat(each, np.minimum(first, len(each) - 1), axis=0, dtype=np.float64)
            length = np.maximum(np.bincount(owner, minlength=j - i), 1)
            p = _softmax(sums / length[:, None] + self.bias)
            best = p.argmax(1)
            for k in range(j - i):
                if known[i + k]:
                    names[i + k], scores[i + k] = self.languages[best[k]], p[k, best[k]]
        return names, scores


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_regression(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, rate: float = 0.5, l1: float = 1e-4, l2: float = 1e-4, epochs: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Follow-the-regularised-leader with an elastic net: (weights BUCKETS x classes, bias).

    `rows` are (buckets, values). Each weight keeps a running gradient z and
    squared gradients n, and is zero while |z| is at most l1.
    """
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def solved(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * l1 * (at < BUCKETS)[:, None] - z[at]
        return np.where(np.abs(z[at]) > l1, pull / ((1e-3 + np.sqrt(n[at])) / rate + l2), 0.0)

    random = np.random.default_rng(0)
    for _ in range(epochs):
        for k in random.permutation(len(rows)):
            at, x = np.append(rows[k][0], BUCKETS), np.append(rows[k][1], 1.0)
            w = solved(at)
            error = _softmax(x @ w)
            error[labels[k]] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    w = solved(np.arange(BUCKETS + 1))
    return w[:-1], w[-1]


def fitted_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the least log loss, from 1/8 to 8."""

    def loss(t: float) -> float:
        return -np.log(np.maximum(_softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean()

    return min(np.geomspace(0.125, 8, 61), key=loss) if len(labels) else 1.0


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, total = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for i, j in _runs(texts):
            grams, owner = gram_buckets(texts[i:j])
            seen = np.zeros((j - i, BUCKETS), bool)
            for k in range(grams.shape[1]):
                seen[owner, grams[:, k]] = True
            found += seen.sum(0)
        total += len(texts)
    at = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(found[at], total))], ["bucket", "n"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            n = np.bincount(gram_buckets([text])[0].ravel(), minlength=BUCKETS)
            at = np.flatnonzero(n)
            rows.append((at.astype(np.int32), (n[at] * len(GRAMS) / n.sum()).astype(np.float32)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.float32()))],
            ["lang", "buckets", "shares"],
        )


def train_language_model(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """A model from rows (doc_id, text, lang); rows with a null text or lang are left out.

    About `per_language` rows of each language train the regression, whatever
    the size of the table; document frequencies come from all rows. Without
    any row, the model knows no language and predicts UNKNOWN.
    """
    labelled = labelled.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    languages = sorted(sizes)
    frequencies = labelled.select("text").mapInArrow(_document_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS + 1)
    counts[frequencies["bucket"]] = frequencies["n"]
    inverse = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1
    # A share of each language's rows, by a hash that spreads ids evenly over 2**20 steps.
    step = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    share = F.create_map(*(x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(min(1 << 20, (per_language << 20) // n + 1)))))
    chosen = labelled.filter(step < share[F.col("lang")]).select("text", "lang")
    sample = chosen.mapInArrow(_counted, "lang string, buckets array<int>, shares array<float>").collect()
    sample.sort(key=lambda r: (r["lang"], r["buckets"], r["shares"]))
    labels = np.array([languages.index(r["lang"]) for r in sample])
    scale = 30.0  # shares are small; this brings a text's features to about unit length
    rows = []
    for r in sample:
        at = np.array(r["buckets"], np.int64)
        rows.append((at, np.array(r["shares"]) * inverse[at] * scale))
    back = np.arange(len(rows)) % 5 == 0
    train = np.flatnonzero(~back) if (~back).any() else np.arange(len(rows))
    weights, bias = fit_regression([rows[k] for k in train], labels[train], len(languages))
    held = np.flatnonzero(back)
    logits = np.array([x @ weights[at] + bias for at, x in (rows[k] for k in held)]).reshape(-1, len(languages))
    t = fitted_temperature(logits, labels[held])
    return LanguageModel(languages, (weights * inverse[:, None] * scale / t).astype(np.float32), bias / t)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every column of `docs` but text, with lang_pred and score; only text is looked at.

    A null text or one without a letter gives `und` and 0.
    """
    others = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    docs = docs.select(*others, "text")

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(names, pa.string()), pa.array(scores)], [*others, "lang_pred", "score"]
            )

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields[:-1])
    return docs.mapInArrow(predicted, f"{kinds}lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all rows, by their ids, that training never sees."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def run_language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    docs = read_table(spark, tables, "documents")
    model = train_language_model(docs.filter(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)
