"""Whole queries on random small texts, compared with plain Python. All texts and credentials are made up for the test."""

import hashlib
import random
import re
import zlib

import pytest

from basketry.llm.decontamination import run_benchmark_leaks
from basketry.llm.language_id import run_language_predictions
from basketry.llm.licenses import run_license_findings
from basketry.llm.quality_rules import run_quality_verdicts
from basketry.llm.secrets import run_secret_findings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture
def tables(spark, scratch):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/tables/{name}.parquet")
        return f"{scratch}/tables"

    return write


def _texts(rng, pieces, n, longest=60):
    return [None, "", *("".join(rng.choice(pieces) for _ in range(rng.randrange(longest))) for _ in range(n))]


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_statistics(spark, tables):
    rng = random.Random(1)
    texts = _texts(rng, ["a ", "b ", "cé ", "a b a b a ", "\n", "\t", " ", "#* ", "<|> ", "same line\n", "\x0b", "Word. "], 300)
    got = _by_id(run_quality_verdicts(spark, tables("documents", [(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, source string")))
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        again = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again), failed)
        r = got[k]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == want, repr(text)
        assert not (failed and r["kept"])


def test_secret_places(spark, tables):
    kinds = {
        "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), lambda m: len(m[1]) >= 8),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
        "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
    }
    rng = random.Random(2)
    pieces = ["password", "Api_Key", "apikey", "TOKEN", '"', "'", " ", ": ", "=", "hunter2hunter", "x9", "AKIA", "AKIAABCDEFGH2345", "deadbeef" * 4, "0a", "é", "😀", "\n", "secret=", "==="]
    texts = _texts(rng, pieces, 400, 25)
    got = _by_id(run_secret_findings(spark, tables("documents", [(k, t, f"s{k % 7}") for k, t in enumerate(texts)], "doc_id long, text string, source string")))
    for k, text in enumerate(texts):
        found = [(m.start(), n, kind, m.end()) for n, (kind, (p, long)) in enumerate(kinds.items()) for m in p.finditer(text or "") if long(m)]
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        counts = tuple(sum(f[2] == kind for f in found) for kind in kinds)
        r = got[k]
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == counts, repr(text)
        assert r["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert set(filter(None, spans.split(","))) <= set(r["spans"].split(","))


def test_license_phrases(spark, tables):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    rng = random.Random(3)
    pieces = ["CC", " by", "-BY ", "cc ", "General ", "public\n", "license", "all ", "rights ", "reserved", ". ", "é", "x ", "_", "GNU "]
    texts = _texts(rng, pieces, 400, 40)
    got = _by_id(run_license_findings(spark, tables("documents", [(k, t) for k, t in enumerate(texts)], "doc_id long, text string")))
    for k, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts, r = [i for i, _ in places], got[k]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(words), len(places), min(starts, default=None), max(starts, default=None)), repr(text)
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(r["labels"].split(","))


def test_exact_benchmark_passages(spark, tables):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ba", "ko", "ri", "tel", "mun", "sha") for b in ("den", "lor", "ti", "vash", "u", "gop")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(k, text(15 + k)) for k in range(20)]
    rows = [(k, " ".join([text(30), items[k % 20][1] if k % 3 == 0 else text(20), text(30)])) for k in range(240)] + [(900, None), (901, "")]
    tables("benchmark", items, "item_id long, text string")
    found = run_benchmark_leaks(spark, tables("documents", rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(d, i) for d, t in rows for i, item in items if item in (t or "")}


def test_languages_are_learnt_from_other_documents(spark, tables):
    rng = random.Random(5)
    words = {"en": "the and of was that with from this which were", "de": "der die und nicht mit auf ist eine werden auch", "fr": "le la les est dans pour une avec sur pas"}
    rows = [(k, " ".join(rng.choice(words[lang].split()) for _ in range(15)), lang) for k in range(300) for lang in [list(words)[k % 3]]]
    rows += [(900, None, "en"), (901, "12 !?", "de"), (902, "und die der", None)]
    got = _by_id(run_language_predictions(spark, tables("documents", rows, "doc_id long, text string, lang string")))
    assert {k: r["held_out"] for k, r in got.items()} == {k: zlib.crc32(str(k).encode()) % 4 == 2 for k, _, _ in rows}
    unseen = [(got[k]["lang_pred"], lang) for k, _, lang in rows[:300] if got[k]["held_out"]]
    assert sum(a == b for a, b in unseen) >= 0.97 * len(unseen)
    assert [got[k]["lang_pred"] for k in (900, 901, 902)] == ["und", "und", "de"]
