"""Fingerprints: equal texts, odd rows, and the share of equal slots against the generalised Jaccard similarity."""

import random
from collections import Counter

import pytest

from tagweave.llm.fingerprints import as_text, fingerprints, likeness


def _similarity(one, other):
    one, other = Counter(one.split()), Counter(other.split())
    words = one | other
    return sum((one & other).values()) / sum(words.values())


def test_share_of_equal_slots_is_the_similarity(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    pairs = []
    for _ in range(12):  # words occur up to 9 times, so weights matter
        one = Counter({w: rng.randint(1, 9) for w in rng.sample(words, 30)})
        other = Counter({w: n if rng.random() < 0.6 else rng.randint(1, 9) for w, n in one.items() if rng.random() < 0.9})
        pairs.append((" ".join(one.elements()), " ".join(other.elements())))
    rows = [(i, side, text) for i, pair in enumerate(pairs) for side, text in enumerate(pair)]
    slots = 100
    found = fingerprints(spark.createDataFrame(rows, "id long, side int, text string"), ["id", "side"], slots=slots)
    one, other = (found.where(f"side = {side}").select("id", found.fingerprint.alias(f"of_{side}")) for side in (0, 1))
    near = {r.id: r.near for r in one.join(other, "id").select("id", likeness("of_0", "of_1").alias("near")).collect()}
    expected = [_similarity(*pair) for pair in pairs]
    assert 0.2 < min(expected) and max(expected) < 0.95
    assert all(abs(near[i] - s) < 4 * (s * (1 - s) / slots) ** 0.5 for i, s in enumerate(expected))
    assert abs(sum(near.values()) - sum(expected)) / len(expected) < 0.06


def test_odd_rows(spark):
    texts = [None, "", " \n", "one two two", "one  two\ttwo\n", "one two", "x " * 50_000, "x", "one two two"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(3, texts[3], "extra"), (None, "one two", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = fingerprints(docs).select("doc_id", as_text("fingerprint").alias("print")).collect()
    prints = {r.doc_id: r.print for r in found}
    assert len(found) == len(texts) + 1
    assert {len(p) for p in prints.values()} == {128}
    assert prints[0] == prints[1] == prints[2] != prints[3]
    assert prints[3] == prints[4] == prints[8] != prints[5] == prints[None]
    assert fingerprints(docs.limit(0)).collect() == []


@pytest.mark.parametrize("text", ["a b c d e f g h", "word " * 9 + "other"])
def test_repeated_rows_count_once(spark, text):
    docs = spark.createDataFrame([(1, text), (2, text), (2, text)], "doc_id long, text string")
    one, two = fingerprints(docs).orderBy("doc_id").collect()
    assert one.fingerprint == two.fingerprint
