"""Packed sequences hold the tokens of the texts."""

import base64
import os
from collections import Counter, defaultdict

from tagweave.llm.packing import pack_tokens


def test_pieces_carry_their_tokens(spark, scratch):
    ranks = os.path.join(scratch, "bytes.tiktoken")
    with open(ranks, "wb") as out:
        out.writelines(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256))
    rows = [(1, "one two " * 5), (1, "other text"), (None, "no id"), (None, "é"), (2, None), (3, "twice"), (3, "twice")]
    packed = pack_tokens(spark.createDataFrame(rows, "doc_id long, text string"), ranks, lengths=(8, 16)).collect()

    sequences = defaultdict(list)
    for r in packed:
        assert len(r.tokens) == r.n_tokens
        sequences[r.sequence].append((r.sequence_start, r.n_tokens))
    for places in sequences.values():
        at = 0
        for start, n in sorted(places):
            assert start == at
            at += n
    want = Counter((i, k, (text or "").encode()[k: k + 16]) for i, text in rows for k in range(0, max(len((text or "").encode()), 1), 16))
    assert Counter((r.doc_id, r.doc_start, bytes(r.tokens)) for r in packed) == want
