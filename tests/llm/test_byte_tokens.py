"""Byte-level encoding against the tokenizers library, with white space of any length."""

import os

from tokenizers import Tokenizer

from tagweave.llm.byte_tokens import ByteTokens, read_ranks
from tagweave.llm.packing import pack_documents, pack_tokens


def test_long_white_space():
    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    own = ByteTokens(read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")))
    spaces = [" " * 10_000, "\n" * 10_001, " \t\u3000" * 5_000, "\x1c" * 12_000]
    texts = ["", "plain text, 12 <|endoftext|>", *spaces] + [f"a{s}{end}" for s in spaces for end in ("b", "1", "", "'s ", "\x1c x")]
    texts.append("x".join(spaces))
    assert [own.encode(t) for t in texts] == [other.encode(t, add_special_tokens=False).ids for t in texts]


def test_documents_of_white_space_are_packed(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, " " * 2_000_000 + "end"), (2, "two words")], "doc_id long, text string")
    packed = pack_documents(docs, ranks).groupBy("doc_id").sum("n_tokens").collect()
    tokens = pack_tokens(docs, ranks).selectExpr("doc_id", "size(tokens) AS n").groupBy("doc_id").sum("n").collect()
    assert sorted(map(tuple, packed)) == sorted(map(tuple, tokens)) == [(1, 2_000_000), (2, 2)]
