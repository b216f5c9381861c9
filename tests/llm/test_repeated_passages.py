"""Removal of repeated passages against a direct search. The texts are made up for the test."""

import hashlib
import random

import pytest

from basketry.llm import repeated_passages


def _expected(rows):
    """By direct search: (bytes, removed, spans, digest) of each (doc_id, text), smaller ids first."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        flags = [False] * len(data)
        for p in range(len(data) - 49):
            if seen.setdefault(data[p : p + 50], doc_id) < doc_id:
                flags[p : p + 50] = [True] * 50
        kept = bytes(b for b, f in zip(data, flags) if not f)
        spans = sum(f and not before for f, before in zip(flags, [False, *flags]))
        out[doc_id] = (len(data), sum(flags), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("crowded", [1000, 2])
def test_agrees_with_direct_search(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED_BLOCKS", crowded)
    rng = random.Random(3)
    words = ["über", "the", "of", "and", "stone", "rivers", "é", "11", "\n"]
    shared = [" ".join(rng.choices(words, k=25)) for _ in range(4)]
    rows = [(k, " ".join(rng.choices(words, k=9)) + rng.choice(shared) + rng.choice(shared)[: rng.randrange(80)]) for k in range(60)]
    rows += [(60, None), (61, ""), (62, "x" * 300), (63, "x" * 120), (64, rows[3][1]), (65, "\0" * 70), (66, "\0" * 60 + "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got} == _expected(rows)
    assert all(hashlib.sha256(r["kept"]).hexdigest() == r["kept_sha256"] for r in got)


def test_texts_of_few_characters_and_nul(spark):
    rng = random.Random(11)
    for _ in range(4):
        letters = rng.choice(["ab\0", "a\0", "\0\0\0b"])
        rows = [(k, "".join(rng.choices(letters, k=rng.randrange(90))) + rng.choice(["", "\0" * 70, "ab" * 40])) for k in range(40)]
        got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got} == _expected(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeated_passages(docs).count() == 0
