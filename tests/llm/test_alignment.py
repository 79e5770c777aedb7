"""Token alignment against a brute-force version over every byte of every text."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tagweave.llm.alignment import align_tokens, cut_path

# Made up for the test: special tokens, characters of several bytes, invalid or changed characters, long words.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "the quick brown fox", "the quick brown fox", None, "", " ", "\n\n  \t x",
    "<|endoftext|> </s> <0x41> <s>", "naïve café — 東京 🦊🦊", "a▁b", "x\u0000y", "̀é", "ſtraße  " * 40,
    "lorem ipsum dolor sit amet, " * 300, "a" * 5000, "1234567890" * 50, " " * 20_000 + "end",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _tokens(paths, text):
    """Ids and end of every token of both sides; nothing if a side changes the text."""
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(c): c for c in printable} | {chr(256 + n): c for n, c in enumerate(c for c in range(256) if c not in printable)}
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    bytes_a = [bytes(value[c] for c in a.id_to_token(i)) for i in ids_a]
    ids_b = b.encode(text)
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return None
    return (ids_a, np.cumsum([*map(len, bytes_a)]).tolist()), (ids_b, np.cumsum([*map(len, bytes_b)]).tolist())


def _brute_force(paths, texts):
    links, groups = [], []
    for text in texts:
        found = _tokens(paths, text or "")
        links.append([])
        groups.append([])
        if found is None:
            continue
        (ids_a, ends_a), (ids_b, ends_b) = found
        owner_a = [k for k, (s, e) in enumerate(zip([0, *ends_a], ends_a)) for _ in range(s, e)]
        owner_b = [k for k, (s, e) in enumerate(zip([0, *ends_b], ends_b)) for _ in range(s, e)]
        links[-1] = [(ids_a[i], ids_b[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
        begin = 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups[-1].append("|".join(",".join(str(i) for i, e in zip(ids, ends) if begin < e <= end)
                                       for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
            begin = end
    count = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [(len(g), len(own), sum(count[p] == best[p[0]] for p in own), sum(count[p] for p in own),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for g, own in zip(groups, links)]


@pytest.mark.parametrize(("piece_tokens", "frequent_pairs"), [(1 << 16, 1 << 20), (7, 20), (1, 0)])
def test_equals_brute_force(spark, paths, piece_tokens, frequent_pairs):
    texts = TEXTS if piece_tokens > 1 else TEXTS[:12]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row long")
    rows = align_tokens(docs.repartition(3), *paths, piece_tokens=piece_tokens, frequent_pairs=frequent_pairs).collect()
    got = {r.doc_id: (r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows}
    assert len(rows) == len(texts)
    assert [got[i] for i in range(len(texts))] == _brute_force(paths, texts)


def test_repeated_rows_and_empty_tables(spark, paths):
    docs = spark.createDataFrame([(None, "one two"), (1, "one two"), (1, "one two")], "doc_id long, text string")
    rows = align_tokens(docs, *paths).collect()
    assert sorted((r.doc_id or 0, r.count_sum == 3 * r.n_links) for r in rows) == [(0, True), (1, True), (1, True)]
    assert align_tokens(docs.limit(0), *paths).collect() == []


def test_cuts_divide_the_merged_ends():
    rng = np.random.default_rng(5)
    for length in (1, 3, 10):
        a, b = (np.unique(rng.integers(1, 60, 25)) for _ in range(2))
        order = sorted([(e, 0) for e in a.tolist()] + [(e, 1) for e in b.tolist()])
        for at, i, j in zip([*range(0, len(order), length), len(order)], *cut_path(a, b, length)):
            assert (i, j) == (sum(s == 0 for _, s in order[:at]), sum(s == 1 for _, s in order[:at]))
