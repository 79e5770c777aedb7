"""Byte-pair encoding of whole texts by dynamic programming over prefixes, and decoding.

Merging pairs in order is not needed to find the tokens of a word.  Every prefix
of a word has one last token: the vocabulary entry that ends there and is
compatible with the last token of the prefix before it.  An automaton over the
vocabulary lists the entries that end at each letter; following the last
tokens back from the end gives the ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase, Sequence
from tokenizers.pre_tokenizers import Split

from tagweave.llm.wordscan import slices
from tagweave.session import ship_package

#: Words that a worker remembers the tokens of; beyond that it starts afresh.
REMEMBERED = 500_000

#: Ends a token that ends a word.
WORD_END = "</w>"


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, and its byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokens(dict):
    """Maps a word to its token ids as little-endian 32-bit numbers, and keeps what it has found.

    Inside, a word is a string of its bytes, the last one moved up by 256, so that
    word ends take part in matching like any other letter.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        letters = _byte_letters()
        self.automaton = ahocorasick.Automaton()
        self.sizes = {}
        for token, number in vocabulary.items():
            word = token.removesuffix(WORD_END)
            inner = "".join(chr(letters[c]) for c in word)
            if word != token:
                inner = inner[:-1] + chr(ord(inner[-1]) + 256)
            self.automaton.add_word(inner, (number, len(inner)))
            self.sizes[number] = len(inner)
        self.automaton.make_automaton()
        self.rank = {}  # of the merge of two tokens
        self.made = {}  # by which merge a token came about, and of what
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.made[vocabulary[left + right]] = rank, *pair
        self.fits: dict[int, bool] = {}  # compatible pairs found so far

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when the text of both is merged in order.

        Takes back the merges next to the border, the latest first.  They would
        join across it if a merge of the neighbours came before the one taken back.
        """
        before = float("inf")
        while True:
            if self.rank.get((left, right), float("inf")) < before:
                return False
            left_made, right_made = self.made.get(left, (-1,)), self.made.get(right, (-1,))
            if left_made[0] > right_made[0]:
                before, left = left_made[0], left_made[2]
            elif right_made[0] >= 0:
                before, right = right_made[0] + 0.5, right_made[1]  # of equal merges the left one comes first
            else:
                return True

    def __missing__(self, word: str) -> bytes:
        inner = word.encode().decode("latin-1")
        inner = inner[:-1] + chr(ord(inner[-1]) + 256)
        last = [-1] * (len(inner) + 1)  # the last token of every prefix
        fits, done = self.fits, 0
        for end, (token, size) in self.automaton.iter(inner):
            if end == done - 1:
                continue
            start = end + 1 - size
            if start:
                pair = last[start] << 32 | token
                known = fits.get(pair)
                if known is None:
                    known = self._compare(pair, last[start], token)
                if not known:
                    continue
            done = end + 1
            last[done] = token
        tokens, at = [], len(inner)
        while at:
            tokens.append(last[at])
            at -= self.sizes[last[at]]
        found = np.array(tokens[::-1], "<u4").tobytes()
        if len(word) < 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def _compare(self, pair: int, left: int, right: int) -> bool:
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        self.fits[pair] = fits = self.compatible(left, right)
        return fits


def _char_class(name: str) -> str:
    """A Unicode property as the tokenizers library knows it, whose tables are of another version than ours."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))  # the planes beyond have no letters or numbers
    theirs = {c for run, _ in Split(Regex(rf"\p{{{name}}}+"), "removed", invert=True).pre_tokenize_str(every) for c in run}
    ours = set(regex.findall(rf"\p{{{name}}}", every))
    less, more = ("".join(f"{regex.escape(m[0])}-{regex.escape(m[-1])}" for m in _runs("".join(sorted(chars)))) or "\0"
                  for chars in (ours - theirs, theirs - ours))
    return rf"[[\p{{{name}}}--[{less}]]||[{more}--\0]]"


def _split_pattern() -> regex.Pattern:
    """Contractions, runs of letters, single digits, and runs of other visible characters."""
    letter, digit = _char_class("L"), _char_class("N")
    return regex.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d|{letter}+|{digit}|[^\p{{White_Space}}{letter}{digit}]+", regex.V1)


def _runs(letters: str) -> Iterator[str]:
    """Cut a string where its characters don't follow each other."""
    start = 0
    for i in range(1, len(letters) + 1):
        if i == len(letters) or ord(letters[i]) != ord(letters[i - 1]) + 1:
            yield letters[start:i]
            start = i


class _Pieces(dict):
    """Maps what stands between two spaces to its token ids, and keeps the short ones."""

    def __init__(self, tokens: WordTokens):
        self.tokens = tokens
        self.split = _split_pattern()

    def __missing__(self, piece: str) -> bytes:
        found = b"".join([self.tokens[word] for word in self.split.findall(piece)])
        if len(piece) < 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = found
        return found


class WordEndTokenizer:
    """A vocabulary of lower-case words with word ends, read from a tokenizer file in JSON."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        self.tokens = WordTokens(vocabulary, content["model"]["merges"])
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in content["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pieces = _Pieces(self.tokens)
        self.normal = Sequence([NFC(), Lowercase()]).normalize_str
        self.names = {i: t for t, i in vocabulary.items()} | {t["id"]: t["content"] for t in content["added_tokens"]}

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit numbers; the strings of special tokens give these."""
        out = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                out.append(self.special[part])
            else:
                plain = part.lower() if part.isascii() else self.normal(part)
                out += [self.pieces[piece] for piece in plain.replace("\n", " ").split(" ")]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens' strings with spaces between them."""
        names = self.names
        return " ".join([names[i] for i in np.frombuffer(ids, "<u4").tolist()])


_LOADED: dict[str, WordEndTokenizer] = {}


def _tokenizer(path: str) -> WordEndTokenizer:
    """One tokenizer per worker process and file."""
    if path not in _LOADED:
        _LOADED[path] = WordEndTokenizer(path)
    return _LOADED[path]


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids) of every row; ids holds little-endian 32-bit numbers, none for a null or empty text.

    path: a word-end tokenizer file that all workers can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for part in slices(batches, text_col):
            ids = [tokenizer.encode(text.as_py() or "") for text in part[text_col]]
            yield pa.RecordBatch.from_arrays(
                [part[id_col], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                [id_col, "n_tokens", "ids"])

    ship_package(docs.sparkSession)
    schema = StructType([docs.schema[id_col], StructField("n_tokens", LongType()), StructField("ids", BinaryType())])
    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the text of the column ``ids``, to what ``encode_texts`` returns."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for part in slices(batches, "ids"):
            texts = pa.array([tokenizer.decode(ids.as_py()) for ids in part["ids"]], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
