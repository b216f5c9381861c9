"""Dealing records to shards, on rows made up for the test."""

import zlib
from collections import Counter

import pytest

from basketry.llm.sharding import best_shard, shard_documents, write_shards


def _documents(spark):
    # A third of the rows repeats one id; some have no id or no text.
    rows = [(k, f"text {k} é", k) for k in range(2000)] + [(7, "copy", 0)] * 1000 + [(None, None, 1), (None, "", 2), (2001, "x" * 300_000, 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int"), rows


def test_slots_have_no_gaps_and_one_more_shard_takes_rows_only_into_itself(spark):
    docs, rows = _documents(spark)
    got = shard_documents(docs, [1.0] * 5).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (doc_id, len((text or "").encode()) + 8, zlib.crc32((text or "").encode())) for doc_id, text, _ in rows
    )
    for shard in range(5):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert {r["grown_shard"] for r in got if r["grown_shard"] != r["shard"]} == {5}
    assert len({(r["doc_id"], r["shard"], r["grown_shard"]) for r in got}) == len({doc_id for doc_id, _, _ in rows})
    moved = sum(r["grown_shard"] == 5 for r in got if r["doc_id"] != 7) / 2000
    assert 1 / 6 - 0.04 < moved < 1 / 6 + 0.04


def test_shards_take_their_weight(spark):
    weights = [1.0, 2.0, 5.0]
    n = Counter(r[0] for r in spark.range(8000).select(best_shard(["id"], weights)).collect())
    assert all(abs(n[k] - 1000 * w) < 150 for k, w in enumerate(weights))
    assert {r[0] for r in spark.range(9).select(best_shard(["id"], [3.0])).collect()} == {0}
    with pytest.raises(ValueError):
        best_shard(["id"], [1.0, 0.0])


def test_written_shards_hold_every_record(spark, scratch):
    docs, rows = _documents(spark)
    path = write_shards(docs, ["doc_id"], [1.0] * 4, f"{scratch}/shards")
    assert Counter((r["doc_id"], r["text"]) for r in spark.read.parquet(path).collect()) == Counter((doc_id, text) for doc_id, text, _ in rows)


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
