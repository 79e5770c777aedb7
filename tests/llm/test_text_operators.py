"""Quality rules, packing, tokens, license scan, archives, toxicity and tool calls on small made-up rows."""

import hashlib
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tagweave.llm.bpe import WordEndTokenizer, decode_ids, encode_texts
from tagweave.llm.license_scan import TEMPLATES, scan_licenses
from tagweave.llm.packing import best_fit, pack
from tagweave.llm.quality_rules import keep_good_documents, measure_quality
from tagweave.llm.tool_calls import link_tool_calls
from tagweave.llm.toxicity import BUCKETS, ToxicityModel, fit_toxicity, score_toxicity
from tagweave.llm.warc import read_warc, write_warc
from tagweave.session import scratch_path

ODD_TEXTS = [None, "", " \n\t", "a b a b a b", "x\nx\n\nx y\nx", "# $5 | <a>", "ΣΑΣ İé é ½ don't", "y" * 30_000,
             "the cat and the dog and the cat and the end", "<|endoftext|> a<|startoftext|>", "a\x1cb\u0085c"]


def test_measures_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, words string")
    for row in measure_quality(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        seen = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(covered)


def test_rules_keep_prose_and_drop_junk(spark):
    pick = random.Random(3)
    prose = " ".join(pick.choice(["the", "and", "of", "river", "stone", "house", "green", "walks", "tower", "seven"])
                     for _ in range(80))
    docs = spark.createDataFrame([(1, prose), (2, "buy now " * 60), (3, "### $$$ " * 60), (4, None)], "n_words long, text string")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert [r.n_words for r in kept.collect()] == [1]


def test_other_languages_need_no_known_stop_words(spark):
    """Made-up prose: of these tagged and untagged texts, only those in a known language fail for lack of stop words."""
    pick = random.Random(4)
    russian = " ".join(pick.choice("река камень дом зелёный идёт башня семь лес вода небо окно мост".split()) for _ in range(80))
    italian = " ".join(pick.choice("fiume pietra casa verde cammina torre sette bosco acqua cielo finestra ponte".split()) for _ in range(80))
    rows = [(1, russian, None), (2, russian, "ru"), (3, italian, "it-IT"), (4, italian, "EN_us"), (5, italian, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_good_documents(docs).collect()} == {1, 2, 3}
    assert {r.doc_id for r in keep_good_documents(docs.drop("lang")).collect()} == {1, 2}


def test_best_fit_fills_and_shrinks():
    pick = random.Random(1)
    sizes = [pick.choice([0, 3, 40, 700, 1024, 5000, 8192, pick.randint(1, 8192)]) for _ in range(2000)]
    bins = {}
    for size, (b, start, length) in zip(sizes, best_fit(sizes), strict=True):
        bins.setdefault(b, []).append((start, size, length))
    for pieces in bins.values():
        pieces.sort()
        assert [p[0] for p in pieces] == list(np.cumsum([0] + [p[1] for p in pieces])[:-1])
        used = sum(p[1] for p in pieces)
        assert {p[2] for p in pieces} == {min(n for n in (1024, 2048, 4096, 8192) if n >= used)}


def test_best_fit_opens_the_length_that_wastes_least():
    """Pieces of 3,000 fit alone, pairs of 2,500 fit together; either length by itself would leave room."""
    sizes = [3000, 2500] * 50
    bins = {b: length for b, _, length in best_fit(sizes, (3000, 5000))}
    assert sum(bins.values()) == sum(sizes)
    assert set(bins.values()) == {3000, 5000}


def test_packing_places_every_token_once(spark):
    sizes = {1: 20_000, 2: 0, 3: None, 4: 8192, 5: 17}
    rows = pack(spark.createDataFrame(list(sizes.items()), "doc_id long, n_tokens int")).collect()
    for doc, size in sizes.items():
        pieces = sorted((r.doc_start, r.n_tokens) for r in rows if r.doc_id == doc)
        assert sum(n for _, n in pieces) == (size or 0)
        assert [s for s, _ in pieces] == list(range(0, max(size or 0, 1), 8192))
    assert pack(spark.createDataFrame([], "doc_id long, n_tokens int")).count() == 0


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pick = random.Random(2)
    texts = ODD_TEXTS + ["".join(pick.choices("abcdehilnorst' é\nüß.,!9", k=300)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in decode_ids(encode_texts(docs, path), path).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.n_tokens == len(ids)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_licenses_are_found_with_edits(spark):
    mit = next(t.text for t in TEMPLATES if t.label == "mit" and not t.exact)
    edited = mit.replace("free of charge, ", "free of any charge, ").replace("associated ", "")
    rows = [(0, None), (1, "Under the MIT  License, or the Apache-License; mit\nlicense"), (2, f"some words before {edited} and after"),
            (3, "the General Public. License"), (4, "a license for the public in the software of the person to the end " * 50)]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].mentions, found[1].first_word, found[1].last_word, found[1].labels) == (3, 2, 8, "apache,mit")
    assert (found[2].mentions, found[2].labels) == (0, "mit") and 0.6 <= found[2].score <= 1
    assert found[3].mention_labels == "gpl"
    assert [(found[i].labels, found[i].score) for i in (0, 4)] == [("", 0.0)] * 2


def test_archive_round_trip_is_deterministic(spark):
    page = "<p>é" + "x" * 200
    rows = [(5, "http://a.example/ü b\n", page), (2, None, page), (3, "http://b.example", "short"), (4, "u", "short"), (9, "u", None)]
    rows += [(100 + i, f"http://c.example/{i}", f"{i} " * 400) for i in range(60)]
    files = []
    for parts in (1, 4):
        folder = scratch_path(spark, "archive-test")
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts)
        manifest = write_warc(pages, folder, shard_records=20, file_bytes=2000)
        files.append(sorted(tuple(r) for r in manifest.collect()))
        back = {int(r.page_id): r for r in read_warc(spark, folder).collect()}
        assert len(back) == len(rows)
        for page_id, _, html in rows:
            payload = (html or "").encode()
            assert back[page_id].payload_digest == hashlib.sha256(payload).hexdigest()
            assert back[page_id].payload_bytes == len(payload)
            assert back[page_id].payload == (None if page_id == 5 else payload)
        assert (back[5].record_type, back[5].refers_to) == ("revisit", "2")
    assert files[0] == files[1] and len(files[0]) > 4


@pytest.mark.parametrize("text", ["vitamin b", "a", "x\ny", "ends in ab", "", "one."])
def test_a_text_scores_the_same_at_the_end_of_a_slice(text):
    model = ToxicityModel(np.random.default_rng(5).normal(size=BUCKETS).astype(np.float32), 0.0)
    alone, = model.scores(pa.array([text]))
    assert alone == pytest.approx(model.scores(pa.array([text, "more words"]))[0], abs=1e-5)


def test_toxicity_on_held_out_misspellings(spark):
    """The insults are made up, so are their misspellings in the held-out texts."""
    pick = random.Random(4)
    plain = ["".join(pick.choices("aeioulmnrst", k=pick.randint(3, 8))) for _ in range(300)]

    def text(bad):
        words = pick.choices(plain, k=pick.randint(30, 200))
        for word in bad:
            words[pick.randrange(len(words))] = word
        return " ".join(words)

    rows = [(i, text(["zgorbax", "zgorbaxer"] if i % 4 == 0 else []), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_toxicity(labelled, labelled.select("doc_id", "label"))
    tests = [(i, text(["zgorbaxx", "zgorbaxy"] if i % 2 else [])) for i in range(40)] + [(40, None), (42, "")]
    scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in scores)


@pytest.fixture
def tools(spark):
    return spark.createDataFrame([("find", "query", "string", True), ("find", "limit", "integer", False)],
                                 "name string, parameter string, type string, required boolean")


def test_tool_calls_are_linked_ordered_and_validated(spark, tools):
    """Calls and results are made up for this test."""
    calls = spark.createDataFrame([
        (1, 1, "a", "find", '{"query": "x", "limit": 2}'), (1, 3, "b", "find", '{"limit": "$a", "extra": [1]}'),
        (1, 5, "c", "find", '{"query": "$b"}'), (1, 5, "d", "find", '{"query": "$d"}'), (1, 7, "e", "sing", "{}"),
        (1, 7, "f", "find", "not json"), (2, 1, "a", "find", '{"query": null}'), (2, 1, "a", "find", '{"query": null}'),
        (None, 1, "z", "find", '{"query": "q"}')], "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 2, "a", "one"), (1, 4, "a", "two"), (1, 4, "b", None), (2, 0, "a", "early"), (3, 1, "a", "lost")],
                                    "conv_id long, turn long, call_id string, content string")
    rows = link_tool_calls(calls, results, tools).collect()
    assert sorted((r.conv_id, r.call_id, r.turn, r.status) for r in rows if r.status in ("repeated", "early")) == [
        (1, "a", 4, "repeated"), (2, "a", 0, "early")]
    got = {(r.conv_id, r.call_id): r for r in rows if r.status not in ("repeated", "early")}
    assert len(rows) == len(got) + 2
    assert {k: r.status for k, r in got.items()} == {
        (1, "a"): "linked", (1, "b"): "linked", (1, "c"): "unanswered", (1, "d"): "unanswered", (1, "e"): "unanswered",
        (1, "f"): "unanswered", (2, "a"): "unanswered", (3, "a"): "orphan", (None, "z"): "unanswered"}
    assert [got[1, c].level for c in "abcd"] == [0, 1, 2, None]
    assert got[1, "b"].errors == ["missing: query", "type: limit", "unknown: extra"]
    assert [got[1, c].errors for c in "acef"] == [[], [], ["unknown tool"], ["invalid JSON"]]
    assert got[1, "a"].canonical == '{"arguments":{"limit":2,"query":"x"},"id":"a","name":"find","result":"one"}'
    assert json.loads(got[1, "c"].canonical) == {"arguments": {"query": "$b"}, "id": "c", "name": "find"}


def test_a_result_goes_to_one_call(spark, tools):
    """Made-up turns: an id that is used again ends the search for the result of the earlier call."""
    calls = spark.createDataFrame([(1, t, "call_0", "search", "{}") for t in (1, 5)],
                                  "conv_id long, turn long, call_id string, name string, arguments string")
    def linked(*turns):
        results = spark.createDataFrame([(1, t, "call_0", f"at {t}") for t in turns], "conv_id long, turn long, call_id string, content string")
        return sorted((r.turn, r.status) for r in link_tool_calls(calls, results, tools).collect())
    assert linked(6) == [(1, "unanswered"), (5, "linked")]
    assert linked(2, 6) == [(1, "linked"), (5, "linked")]
    assert linked(2, 3) == [(1, "linked"), (3, "repeated"), (5, "unanswered")]


def test_every_character_is_encoded_as_by_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    other, own = Tokenizer.from_file(path), WordEndTokenizer(path)
    other.no_truncation()
    texts = [f"a{chr(c)}{chr(c)} .1{chr(c)}." for c in range(0x32000) if not 0xD800 <= c < 0xE000]
    expected = [e.ids for e in other.encode_batch_fast(texts, add_special_tokens=False)]
    assert [t for t, ids in zip(texts, expected) if np.frombuffer(own.encode(t), "<u4").tolist() != ids] == []
