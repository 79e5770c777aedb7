"""Byte-level BPE encoding of texts of any shape."""

from __future__ import annotations

import base64
import re

#: The split pattern that goes with the byte-level rank files.
TOKEN_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Runs of white space that are too long for the encoder's own splitting, which fails on about a million.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteTokens:
    """Encodes texts with the given tokens and ranks; special tokens are plain text."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.split = tiktoken.Encoding("split", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of a text.  A long run of white space is one word, but its last character goes with what follows."""
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.split.encode_ordinary(text[at: run.start()]) + self.whole.encode_ordinary(text[run.start(): end])
            at = end
        return ids + self.split.encode_ordinary(text[at:]) if at else self.split.encode_ordinary(text)
