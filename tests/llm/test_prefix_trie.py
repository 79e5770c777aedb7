"""The tree of conversation beginnings against a brute-force version."""

import hashlib
import random
from collections import defaultdict

import pytest

from tagweave.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def _brute_force(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in below if n}
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(n[:-1] == node for n in below if n),
            sum(n not in parents for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def _ordered(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("width", [1 << 18, 1, 16])
def test_equals_brute_force(spark, width):
    """A sketch of one counter can tell no beginning to be alone; one of 16 tells some."""
    rng = random.Random(11)
    conversations = {}
    for c in range(70):
        turns = [("user" if i % 2 == 0 else "assistant", rng.choice(["yes", "no", "", "maybe so"])) for i in range(rng.randint(1, 6))]
        conversations[c * 977 - 5000] = turns
    conversations |= {10**12 + i: [("user", "hello")] * 3 for i in range(9)} | {1: []}
    rows = [(c, i * 3 + 2, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids, width).collect()
    assert _ordered(got) == _ordered(_brute_force(conversations))


def test_beginnings_counted_too_often_keep_their_parents(spark):
    """In long conversations that soon differ, a small sketch takes some beginnings for shared that continue a lone one."""
    rng = random.Random(3)
    conversations = {c: [("user", rng.choice("ab"))] + [("user", f"{c} {i}") for i in range(30)] for c in range(12)}
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), width=512).collect()
    assert _ordered(got) == _ordered(_brute_force(conversations))


def test_odd_rows(spark):
    long = "word " * 100_000
    rows = [(1, None, "user", "a"), (1, 0, None, None), (1, 0, "", ""), (2, 5, "user", "a"), (2, 7, "user", long),
            (None, 1, "user", "a"), (3, 1, "user", "b"), (3, 1, "system", "c")]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA + ", depth string")
    expected = _brute_force({1: [("user", "a"), ("", ""), ("", "")], 2: [("user", "a"), ("user", long)], 3: [("system", "c"), ("user", "b")]})
    assert _ordered(conversation_trie(turns).collect()) == _ordered(expected)
    assert conversation_trie(turns.limit(0)).collect() == []
