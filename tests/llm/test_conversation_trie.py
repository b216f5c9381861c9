"""The prefix trie against one built in memory. Roles and turns are made up for the test."""

import hashlib
import random

import pytest

from basketry.llm.conversation_trie import prefix_trie, trie_report
from basketry.llm.list_ranking import list_prefix_sums


def _direct(conversations):
    """{(conv_id, depth): (parent, members, children, leaves, saved, digest)} of {conv_id: [(role, text)]}."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    out = {}
    for key, convs in members.items():
        below = [k for k in members if k[: len(key)] == key]
        children = [k for k in below if len(k) == len(key) + 1]
        leaves = sum(not any(o[:-1] == k for o in members if o) for k in below)
        saved = sum((len(members[k]) - 1) * len(k[-1][1].split()) for k in below if k)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(key, [])))).encode()).hexdigest()
        out[min(convs), len(key)] = (min(members[key[:-1]]) if key else None, len(convs), len(children), leaves, saved, digest)
    return out


def _conversations(rng):
    out = {}
    for c in range(120):
        turns = list(out[rng.choice(list(out))][: rng.randrange(5)]) if out and rng.random() < 0.7 else []
        out[c * 3] = turns + [(rng.choice(["user", "assistant", ""]), " ".join(rng.choices("abc", k=rng.randrange(4)))) for _ in range(rng.randrange(4))]
    out[1000] = [("user", "again and again")] * 400
    out[1001] = out[1000][:250]
    return out


@pytest.mark.parametrize("one_task", [10, 100_000])
def test_agrees_with_a_trie_in_memory(spark, one_task):
    conversations = _conversations(random.Random(4))
    rows = [(c, n or None, role or None, text or None, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = prefix_trie(turns, conversations=ids, one_task=one_task)
    got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in trie_report((nodes, ends)).collect()}
    assert got == _direct(conversations)
    assert sorted(r["tour"] for r in nodes.collect())[0] == 0


def test_empty_table_and_conversations_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie_report(prefix_trie(turns)).count() == 0
    ids = spark.createDataFrame([(4,), (10,)], "conv_id long")
    row = trie_report(prefix_trie(turns, conversations=ids)).collect()
    assert [tuple(r) for r in row] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,10").hexdigest())]


def test_prefix_sums_along_a_shuffled_list(spark):
    order = random.Random(2).sample(range(3000), 3000)
    rows = [(a, b, a % 7) for a, b in zip(order, [*order[1:], -1])]
    links = spark.createDataFrame(rows, "id long, next long, v long")
    want, total = {}, 0
    for a in order:
        want[a] = total
        total += a % 7
    assert {r["id"]: r["v"] for r in list_prefix_sums(links, ["v"], one_task=200).collect()} == want
