"""The pipeline on a table with missing and repeated ids and awkward columns. Texts and the credential are made up for the test."""

import random

import corpus_pipeline

WORDS = "the river stone carries water through old towns where people trade cloth grain salt and paper every year".split()


def _text(seed):
    rng = random.Random(seed)
    return ". ".join(" ".join(rng.choices(WORDS, k=11)).capitalize() for _ in range(9)) + "."


def test_stages_on_rows_without_and_with_repeated_ids(spark, scratch):
    item = "which of the seven bridges over the northern canal was built first and by whom was it paid for"
    secret = "password = q7Zr1Lk09vTxPw"
    texts = [(1, _text(1)), (1, _text(1)), (None, _text(2)), (None, _text(2)), (2, _text(1)), (3, _text(3) + " " + item), (None, _text(4) + " " + item)]
    texts += [(None, f"{_text(5)} {secret}"), (4, _text(6)), (4, _text(7)), (5, None), (None, ""), (6, "a a a")]
    names = ["votes", "posterior", "live", "row", "document", "kept", "component"]
    rows = [(doc_id, text, "en", f"s{k}", len(text or ""), *[k] * len(names)) for k, (doc_id, text) in enumerate(texts)]
    kinds = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{n} int" for n in names)
    docs = spark.createDataFrame(rows, kinds)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs.write.parquet(f"{scratch}/{name}")
        docs = stage(spark, spark.read.parquet(f"{scratch}/{name}"), scratch)
        assert docs.columns == [f.split()[0] for f in kinds.split(", ")]
    got = docs.collect()
    assert all(r["votes"] == r["row"] == r["live"] == r["posterior"] for r in got)
    left = [r["text"] for r in got]
    assert sorted(t for t in left if "password" not in t) == sorted(_text(k) for k in (1, 2, 6, 7))
    assert [t for t in left if "password" in t] and secret not in "".join(left)
    assert corpus_pipeline.pack(spark, docs, scratch).count() == len(got)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        assert docs.count() == 0
