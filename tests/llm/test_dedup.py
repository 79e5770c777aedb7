"""Exact duplicates, near duplicates and repeated passages against brute-force versions."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagweave.llm import ngram_join, repeated_passages
from tagweave.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tagweave.llm.ngram_join import NgramJoin, drop_near_duplicates, ngram_groups
from tagweave.llm.repeated_passages import drop_repeated_passages, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n long, _row string"


def made_up_texts():
    """Random words with copies, edited copies, shared passages and odd rows."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["é", "日本", "A", "a"]
    base = [" ".join(pick.choices(words, k=pick.choice([3, 40, 90, 200]))) for _ in range(40)]
    texts = list(base)
    for text in base:
        edited = text.split()
        for _ in range(pick.randint(0, 6)):
            edited[pick.randrange(len(edited))] = pick.choice(words)
        texts.append("\n".join(edited))
    passage = " ".join(pick.choices(words, k=60))
    texts += [f"{a} {passage} {b}" for a, b in zip(base[:6], base[6:12], strict=True)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "same " * 300, "same " * 299, "x" * 50_000]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7, "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def components(sets):
    label = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_near_duplicates_equal_all_pairs(docs):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    label = components(sets)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_groups(docs).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}
    assert len(set(label.values())) < len(label)


def test_near_duplicates_in_several_parts(docs, monkeypatch):
    want = {(r.doc_id, r.component_id) for r in ngram_groups(docs).collect()}
    monkeypatch.setattr(ngram_join, "GROUP_GRAMS", 100)
    assert {(r.doc_id, r.component_id) for r in ngram_groups(docs).collect()} == want


def test_near_duplicate_filter_keeps_columns_and_clean_rows(docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = {r.doc_id for r in kept.collect()}
    label = components({r.doc_id: shingles(r.text) for r in docs.collect()})
    assert got == {i for i, c in label.items() if i == c}


def passages_by_brute_force(texts, window):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[i:i + window]) for w in words.values() for i in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        covered = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(window)}
        out[i] = len(w), len(covered), " ".join(x for k, x in enumerate(w) if k not in covered)
    return out


@pytest.mark.parametrize("longest_list", [20_000, 2])
def test_repeated_passages_equal_brute_force(docs, monkeypatch, longest_list):
    monkeypatch.setattr(repeated_passages, "LONGEST_LIST", longest_list)
    want = passages_by_brute_force({r.doc_id: r.text for r in docs.collect()}, 35)
    got = {r.doc.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()}
    assert got == want
    assert any(removed and kept for _, removed, kept in want.values())


def test_texts_without_repeats_stay_as_they_are(docs):
    want = passages_by_brute_force({r.doc_id: r.text for r in docs.collect()}, 35)
    cleaned = drop_repeated_passages(docs)
    assert cleaned.columns == docs.columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in cleaned.collect():
        _, removed, kept = want[row.doc_id]
        assert row.text == (kept if removed else texts[row.doc_id] or "")


def test_exact_duplicates_equal_brute_force(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), []).append((-len(r.text or ""), r.doc_id))
    want = {
        i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(bare.encode()).hexdigest())
        for bare, g in groups.items() for _, i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs).collect()}
    assert got == want
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if w[2]}


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates, drop_repeated_passages])
def test_empty_tables_null_ids_and_repeated_rows(spark, drop):
    assert drop(spark.createDataFrame([], SCHEMA)).count() == 0
    long = " ".join(f"v{i}" for i in range(60))
    odd = spark.createDataFrame([(None, long, 1, ""), (1, "a b c", 1, ""), (1, "a b c", 1, ""), (2, None, None, None)], SCHEMA)
    got = drop(odd).select("doc_id").distinct().orderBy(F.col("doc_id")).collect()
    assert [r.doc_id for r in got] == [None, 1, 2]


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_one_row_of_a_group_stays_without_unique_ids(spark, drop):
    texts = [" ".join(f"{c}{i}" for i in range(60)) for c in "vw"]
    copies = [(i, text.replace(" ", space, 1), 1, "") for i, text in zip([None, 1], texts, strict=True) for space in (" ", "\t", "\n")]
    assert sorted(r.text[0] for r in drop(spark.createDataFrame(copies, SCHEMA)).collect()) == ["v", "w"]


def test_join_refuses_thresholds_that_signatures_miss():
    assert NgramJoin(percent=80).percent == 80
    with pytest.raises(ValueError, match="80 or more"):
        NgramJoin(percent=79)


def test_long_regular_words_differ(spark):
    """Made up for the test: words of a Thue-Morse sequence and its opposite have equal polynomial hashes modulo 2**64."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    rows = [(1, f"one two {word} four five"), (2, f"one two {other} four five"), (3, word), (4, other), (5, other.upper())]
    got = {r.doc_id: r.component_id for r in ngram_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4}


def test_sets_with_the_same_code_keep_their_own_links(spark):
    def grams(first):
        return np.arange(first, first + 10, dtype=">u8").tobytes()
    shared = spark.createDataFrame([(1, 1, 10), (1, 2, 10)], "center long, code long, n long")
    sets = [(1, b"a", grams(100)), (1, b"b", grams(5)), (2, b"c", grams(6))]
    found = ngram_join._links(shared, spark.createDataFrame(sets, "code long, set_id binary, grams binary"), 80)
    assert {frozenset(map(bytes, r)) for r in found.collect()} == {frozenset([b"b", b"c"])}


def test_windows_differ_if_any_bit_of_a_word_does():
    words = np.arange(1, 41, dtype=np.uint64) << np.uint64(32)
    other = words.copy()
    other[20] += np.uint64(1)
    text, start = repeated_passages.repeated_suffixes([words.tobytes(), other.tobytes()], 35)
    assert len(text) == len(start) == 0
    text, start = repeated_passages.repeated_suffixes([words.tobytes(), other[:20].tobytes() * 2, words.tobytes()], 35)
    assert sorted(zip(text.tolist(), start.tolist(), strict=True)) == [(t, s) for t in (0, 2) for s in range(6)]


def test_sorting_a_full_group_of_suffixes_takes_little_memory():
    codes = np.random.default_rng(2).integers(0, 1 << 63, (repeated_passages.GROUP_PLACES, 48)).astype(np.uint64)
    texts = [row.tobytes() for row in codes]
    tracemalloc.start()
    try:
        repeated_passages.repeated_suffixes(texts, 35)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()
