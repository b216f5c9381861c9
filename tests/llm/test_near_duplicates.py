"""Near-duplicate components against all pairs. The texts are made up for the test."""

import random

from basketry.llm.near_duplicates import near_duplicates, without_near_duplicates


def _components(rows):
    sets = {}
    for doc_id, text in rows:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    found = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    found[a] = found[b] = min(found[a], found[b])
        if all(found[found[d]] == found[d] for d in found):
            break
    return {d: (len(sets[d]), found[d], found[d] == d) for d in sets}


def test_agrees_with_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(300)]
    base = [rng.choices(words, k=80) for _ in range(4)]
    rows = []
    for k in range(48):
        text = list(base[k % 4])
        for _ in range(k % 3):
            text[rng.randrange(80)] = rng.choice(words)
        rows.append((k, " ".join(text)))
    rows += [(50, None), (51, ""), (52, " \n"), (53, "Two words"), (54, "two  WORDS"), (55, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    expected = _components(rows)
    assert got == expected
    assert {r["doc_id"] for r in without_near_duplicates(docs).collect()} == {d for d, v in expected.items() if v[2]}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
