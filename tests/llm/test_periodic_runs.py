"""Periodic runs against a direct search, on texts made up for the test."""

import hashlib
import re

import numpy as np

from basketry.llm.periodic_runs import collapse_periodic_runs, run_digests
from basketry.llm.word_grammar import WordGrammar


def _direct(words):
    """All runs (start, length, period), by comparing every word with the one a period before."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        s = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - s >= max(24, 3 * q):
                    found.setdefault((s, i - s), q)
                s = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def _texts():
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "one", "x " * 23, "x " * 24, "\tx" * 500, "a b " * 12 + "a", "a b " * 11 + "a", "é ß é ß " * 9]
    for k in range(150):
        words = []
        while len(words) < rng.integers(1, 300):
            base = rng.choice(["a", "b", "ü"] if k % 2 else [f"w{n}" for n in range(40)], rng.integers(1, 14)).tolist()
            words += (base * 40)[: rng.integers(1, 90)]
        texts.append(str(rng.choice([" ", "\n", " \t "])).join(words))
    return texts


def test_agrees_with_direct_search(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, runs int")
    collapsed = collapse_periodic_runs(docs)
    got = {r["doc_id"]: r for r in collapsed.collect()}
    digests = {r["doc_id"]: r for r in run_digests(collapsed).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _direct(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        rest = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert [tuple(r) for r in got[k]["runs"]] == runs and got[k]["text"] == rest and got[k]["n_words"] == len(words)
        d = digests[k]
        assert d["n_runs"] == len(runs) and d["collapsed_sha256"] == hashlib.sha256(rest.encode()).hexdigest()
        assert d["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (d["start"], d["length"], d["period"]) == best
        assert d["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
    assert sum(len(r["runs"]) for r in got.values()) > 150


def test_extensions_of_any_two_places():
    rng = np.random.default_rng(2)
    for letters in (1, 2, 5):
        words = rng.integers(1, letters + 1, 400).astype(np.uint64)
        words[200:300] = words[50:150]
        i, j = np.triu_indices(401, 1)
        ahead, before = np.zeros((402, 402), int), np.zeros((402, 402), int)
        for a in range(399, -1, -1):
            ahead[a, :400] = np.where(words == words[a], ahead[a + 1, 1:401] + 1, 0)
        for a in range(1, 401):
            before[a, 1:401] = np.where(words == words[a - 1], before[a - 1, :400] + 1, 0)
        grammar = WordGrammar(words)
        assert (grammar.ahead(i, j) == ahead[i, j]).all() and (grammar.before(i, j) == before[i, j]).all()


def test_one_very_long_text_and_an_empty_table(spark):
    words = ["stone", "river", "of"] * 100_000 + ["end"]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    row = collapse_periodic_runs(docs).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 300_000, 3)] and row["text"] == "stone river of end"
    assert run_digests(collapse_periodic_runs(docs.limit(0))).count() == 0
