"""Packing, benchmark leaks and language identification on small texts, made up for the test."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from basketry.llm.decontamination import SAMPLINGS, STEPS, benchmark_leaks, plain_characters, walk_hashes, without_leaks
from basketry.llm.language_id import UNKNOWN, identify_languages, train_language_model
from basketry.llm.packing import pack_documents, packing_plan


def test_packed_ids_and_places(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = {1: "Hello world, it's 42!", 2: None, 3: "", 4: "words of a long text " * 40, 5: "é<|endoftext|> x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = sorted(pack_documents(docs, folder, size=64).collect(), key=lambda r: (r["doc_id"], r["piece"]))
    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for doc_id, text in texts.items():
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = [r for r in got if r["doc_id"] == doc_id]
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 64 for r in own[1:])
        assert all(zlib.crc32(ids[r["start"] : r["start"] + r["length"]]) == r["ids_crc32"] for r in own)
    end = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == end.get(r["sequence_id"], 0)
        end[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(end.values()) <= 64


def test_white_space_of_any_length_is_packed(spark):
    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + " " * 1_200_000 + "\n" * 900_000 + "b"
    got = pack_documents(spark.createDataFrame([(1, text), (2, "b")], "doc_id long, text string"), folder).collect()
    ids = np.array([*Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids, 0], "<u4")
    own = sorted((r for r in got if r["doc_id"] == 1), key=lambda r: r["start"])
    assert sum(r["length"] for r in own) == len(ids)
    assert all(zlib.crc32(ids[r["start"] : r["start"] + r["length"]]) == r["ids_crc32"] for r in own)


def test_plan_uses_every_piece_and_few_sequences():
    counts = np.bincount(np.random.default_rng(0).integers(1, 101, 5000), minlength=101)
    plan = packing_plan(counts)
    used = np.zeros(101, int)
    for lengths, times in plan:
        assert sum(lengths) <= 100
        np.add.at(used, lengths, times)
    assert (used == counts).all()
    assert sum(times for _, times in plan) <= 1.01 * (counts * np.arange(101)).sum() / 100 + 1


def test_edited_benchmark_items_are_found(spark):
    item = "which of the seven rivers that cross the northern plain carries most water in early spring"
    edited = item.replace("seven", "many").replace("most", "the most").upper()
    rows = [(1, f"before it. {item}? after"), (2, f"so {edited}!"), (3, "the rivers that cross the plain are calm"), (4, None), (5, item[:40])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "of the")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, items).collect()} == {(1, 7), (2, 7), (1, 9), (2, 9), (5, 9)}
    assert {r["doc_id"] for r in without_leaks(docs, items.filter("item_id < 9")).collect()} == {3, 4, 5}
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


def test_hashes_follow_the_walk_and_nothing_else():
    codes = np.random.default_rng(4).integers(97, 123, 900).astype(np.uint32)
    together = walk_hashes(codes, 1)
    assert len(together) == SAMPLINGS
    for at in (0, 5, 40, 300):
        alone = walk_hashes(codes[at : at + STEPS], 1)
        assert all(a[0] == t[at] for a, t in zip(alone, together))


def test_edits_among_items_of_all_lengths(spark):
    rng = np.random.default_rng(8)
    words = [f"w{k}" for k in range(2000)]
    items = {k: list(rng.choice(words, 12 + 9 * k)) for k in range(40)}
    rows = []
    for k, item in items.items():
        edited = list(item)
        for at in rng.choice(len(item), len(item) // 12, replace=False):
            edited[at] = str(rng.choice(words))
        rows.append((k, " ".join([*rng.choice(words, 30), *edited, *rng.choice(words, 30)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame([(k, " ".join(item)) for k, item in items.items()], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, table).collect()} == {(k, k) for k in items}


def test_typos_up_to_the_limit_spread_over_the_passage(spark):
    rng = np.random.default_rng(3)
    letters = list("etaoinshrdlucmfwypvbgk")
    items = {k: " ".join("".join(rng.choice(letters, n)) for n in rng.integers(2, 9, 20 + k % 30)) for k in range(200)}
    rows = []
    for k, item in items.items():
        for share, doc_id in ((5, k), (7, k + 1000)):  # a typo in every fifth or seventh character
            typos = "".join("z" if at % share == k % share and at // share < len(item) // 5 else c for at, c in enumerate(item))
            rows.append((doc_id, f"some words before {typos} and after"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}
    assert all(doc_id % 1000 == item_id for doc_id, item_id in found)
    assert sum(doc_id >= 1000 for doc_id, _ in found) >= 198 and sum(doc_id < 1000 for doc_id, _ in found) >= 190


def test_short_items_and_scripts_without_spaces(spark):
    items = {1: "北方平原的七条河流中哪一条在早春水量最大", 2: "แม่น้ำสายใดมีน้ำมากที่สุดในต้นฤดูใบไม้ผลิ", 3: "Photosynthesis", 4: "art", 5: "Mona Lisa", 6: "?!"}
    rows = [(k, f"{'前文' if k == 1 else 'so'} {text}。") for k, text in items.items()]
    rows += [(11, f"问题是{items[1].replace('七', '八')}呢"), (14, "a party"), (15, "the mona-lisa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = benchmark_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (11, 1), (2, 2), (3, 3), (4, 4), (5, 5), (15, 5)}


def test_languages_of_unseen_texts(spark):
    words = {"en": "the and of was that with from this which were", "de": "der die und nicht mit auf ist eine werden auch"}
    rows = [(k, " ".join(np.random.default_rng(k).choice(words[lang].split(), 12)), lang) for k in range(120) for lang in [("en", "de")[k % 2]]]
    model = train_language_model(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame([*rows[80:], (200, None, "en"), (201, "12 ?", "en")], "doc_id long, text string, lang string")
    got = identify_languages(unseen, model).collect()
    assert sum(r["lang_pred"] == r["lang"] for r in got) >= 38
    assert [r["lang_pred"] for r in got if r["doc_id"] >= 200] == [UNKNOWN] * 2
    assert all(0 <= r["score"] <= 1 for r in got)
