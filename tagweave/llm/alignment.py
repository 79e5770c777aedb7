"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes.  Merging their sorted token ends gives
everything: an end that both share closes a group, and every distinct end closes
the overlap of exactly one token of A with one of B.

1. Every text is encoded twice.  The merge path, the order in which the ends of
   both sides follow each other, is cut into pieces of equal length.  A binary
   search on each cutting diagonal finds how many tokens of either side lie
   before it, so pieces are independent of each other, however long their text is.
2. Each piece emits its overlaps and its part of the groups.  Counting in how many
   documents a pair of tokens overlaps takes one number for each pair and task.
3. The counts of the most frequent pairs, a bounded number, go to all tasks; the
   overlaps of other pairs find their count by a join.
4. The pieces of a document are put together; a group that a cut went through
   is closed by the piece that has its end.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tagweave.llm.byte_tokens import ByteTokens
from tagweave.llm.wordscan import slices
from tagweave.session import ship_package, staged

#: Tokens of both sides in a piece of a merge path.
PIECE_TOKENS = 1 << 16

#: Bytes of ids of one side that are merged at once.
TOKEN_BYTES = 1 << 18

#: Pairs whose counts are sent to all tasks; the counts of rarer ones are joined.
FREQUENT_PAIRS = 1 << 20


def _byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _ByteLevel:
    """Tokens of ``space + text`` by a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        if described.get("normalizer"):
            raise ValueError(f"{path} normalises texts")
        values = _byte_values()
        special = {token["id"] for token in described.get("added_tokens", [])}
        vocabulary = {i: bytes(values[c] for c in token) for token, i in described["model"]["vocab"].items() if i not in special}
        self.pieces = [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]
        # Ids follow the order of the merges, so they are ranks.
        self.tokens = ByteTokens({token: i for i, token in vocabulary.items()})

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokens.encode(" " + text), np.uint32)


class _Pieces(dict):
    """Tokens of ``space + text`` by a sentencepiece model, which adds the space itself.

    Where no piece of the vocabulary goes on after a word with a space, words with the spaces before them are
    encoded independently of each other, so each is encoded once and remembered as the bytes of its ids.
    """

    #: Words that are remembered.
    AT_MOST = 500_000

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        named = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i)
                       else b"" if self.model.is_control(i) or self.model.is_unknown(i)
                       else piece.replace("▁", " ").encode() for i, piece in enumerate(named)]
        by_word = not any(re.search("[^▁]▁", piece) for piece in named)
        self.words = re.compile(" *[^ ]+| +" if by_word else r"(?s:.+)")

    def __missing__(self, word: str) -> bytes | None:
        """Ids of a word that begins with a space; None if the model changes the word."""
        ids = self.model.encode(word[1:]) if len(word) > 1 else [self.model.piece_to_id("▁")]
        found = np.array(ids, np.uint32).tobytes() if b"".join([self.pieces[i] for i in ids]) == word.encode() else None
        if len(self) >= self.AT_MOST:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str) -> np.ndarray | None:
        words = [self[word] for word in self.words.findall(" " + text)]
        return None if None in words else np.frombuffer(b"".join(words), np.uint32)


@cache
def _encoders(a_path: str, b_path: str) -> tuple[_ByteLevel, _Pieces]:
    return _ByteLevel(a_path), _Pieces(b_path)


def cut_path(a_ends: np.ndarray, b_ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of either side lie before each cut of their merge path into pieces of ``length``.

    Of equal ends, that of A comes first.  All diagonals are searched at once.
    """
    total = len(a_ends) + len(b_ends)
    diagonal = np.append(np.arange(0, total, length), total)
    low, high = np.maximum(diagonal - len(b_ends), 0), np.minimum(diagonal, len(a_ends))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = np.zeros(len(diagonal), bool)
        before[open_] = a_ends[middle[open_]] <= b_ends[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low, diagonal - low


def _encode(docs: DataFrame, a_path: str, b_path: str, id_col: str, text_col: str, piece_tokens: int) -> DataFrame:
    """One row per piece of every merge path, with the tokens that end in it and the next one of either side.

    row tells rows of the input apart; a and b hold ids; a_start and b_start are where the first token begins.
    """
    sides = ("a", "b")
    schema = StructType([
        StructField("row", LongType()), docs.schema[id_col], StructField("piece", IntegerType()), StructField("pieces", IntegerType()),
        *[StructField(f"{s}_start", LongType()) for s in sides], *[StructField(f"{s}_own", IntegerType()) for s in sides],
        *[StructField(s, BinaryType()) for s in sides]])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(a_path, b_path)
        sizes, _ = _sizes(a_path, b_path)
        kind = _id_type(sizes)
        row = TaskContext.get().partitionId() << 40
        for part in slices(batches, text_col):
            out = []
            for i, text in enumerate(part[text_col].to_pylist()):
                ids = [e.encode(text) for e in encoders] if text else [None]
                if any(own is None for own in ids):
                    ids = [np.zeros(0, np.uint32)] * 2
                ends = [np.cumsum(size[own]) for size, own in zip(sizes, ids, strict=True)]
                cuts = cut_path(*ends, piece_tokens)
                last = max(len(cuts[0]) - 1, 1)
                for k in range(last):
                    spans = [(int(c[k]), int(c[k + 1])) if len(c) > 1 else (0, 0) for c in cuts]
                    out.append((row + i, i, k, last, *[int(e[s - 1]) if s else 0 for e, (s, _) in zip(ends, spans, strict=True)],
                                *[e - s for s, e in spans],
                                *[own[s: e + 1].astype(kind).tobytes() for own, (s, e) in zip(ids, spans, strict=True)]))
            row += len(part)
            columns = list(zip(*out, strict=True))
            columns[1] = part[id_col].take(pa.array(columns[1]))
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, of) for c, of in zip(columns, (
                    pa.int64(), None, pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(),
                    pa.binary(), pa.binary()), strict=True)], schema.names)

    return docs.select(id_col, text_col).mapInArrow(encode, schema)


class _Merged:
    """The merged pieces of a batch: positions of all pieces are kept apart by their high bits."""

    def __init__(self, part: pa.RecordBatch, sizes: list[np.ndarray]):
        base = np.arange(len(part)) << 40
        self.ids, self.ends, self.own, self.of = [], [], [], []
        for side, size in zip(("a", "b"), sizes, strict=True):
            data = part[side].to_pylist()
            kind = _id_type(sizes)
            counts = np.array([len(d) // kind.itemsize for d in data])
            ids = np.frombuffer(b"".join(data), kind).astype(np.int64)
            piece = np.repeat(np.arange(len(part)), counts)
            reached = np.concatenate([[0], np.cumsum(size[ids])])
            first = np.cumsum(counts) - counts
            begin = base + part[f"{side}_start"].to_numpy()
            self.ids.append(ids)
            self.of.append(piece)
            self.ends.append(reached[1:] + (begin - reached[first])[piece])
            self.own.append(np.flatnonzero(np.arange(len(ids)) - first[piece] < part[f"{side}_own"].to_numpy()[piece]))
        self.own_ids, self.own_ends = ([v[o] for v, o in zip(values, self.own, strict=True)] for values in (self.ids, self.ends))
        (a, b), (own_a, own_b) = self.ends, self.own
        before = base + part["a_start"].to_numpy()
        at = np.searchsorted(a, b[own_b])
        shared = (a[np.minimum(at, len(a) - 1)] == b[own_b]) if len(a) else np.zeros(len(own_b), bool)
        shared |= before[self.of[1][own_b]] == b[own_b]
        #: Ends that both sides share.
        self.shared = b[own_b][shared]
        #: Overlaps: tokens of A and B by place, closed by an end of A, or by one of B alone.
        self.links = [(own_a, np.searchsorted(b, a[own_a])), (at[~shared], own_b[~shared])]

    def pairs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The pair of ids of every overlap, a * width + b, and its piece."""
        a, b = (np.concatenate(side) for side in zip(*self.links, strict=True))
        return self.ids[0][a] * width + self.ids[1][b], self.of[0][a]

    def piece(self, k: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids and ends of either side's own tokens in a piece, and its shared ends."""
        spans = [slice(*np.searchsorted(e, [k << 40, (k + 1) << 40])) for e in self.own_ends]
        shared = self.shared[slice(*np.searchsorted(self.shared, [k << 40, (k + 1) << 40]))]
        return [i[s] for i, s in zip(self.own_ids, spans, strict=True)], [e[s] for e, s in zip(self.own_ends, spans, strict=True)], shared


def _joined(ids: np.ndarray) -> str | None:
    return ",".join(map(str, ids.tolist())) or None


def _group_text(ids: list[np.ndarray], ends: list[np.ndarray], shared: np.ndarray, texts: np.ndarray) -> tuple:
    """Groups of one piece as ``a1,a2|b1;a3|b2,b3``: the ids of the first group, the groups between, and the open rest.

    texts: for every id, its digits followed by a comma, by a bar and by a semicolon.
    """
    group = [np.searchsorted(shared, e) for e in ends]
    first_a, first_b = (np.searchsorted(g, np.arange(len(shared) + 2)) for g in group)
    out = np.empty(len(ids[0]) + len(ids[1]), object)
    for i, g, other, mark in ((ids[0], group[0], first_b[group[0]], 1), (ids[1], group[1], first_a[group[1] + 1], 2)):
        out[np.arange(len(i)) + other] = texts[mark * np.append(g[1:] != g[:-1], True)[: len(i)], i]
    begins = first_a + first_b
    open_ids = [_joined(i[f[-2]:]) for i, f in zip(ids, (first_a, first_b), strict=True)]
    if not len(shared):
        return None, None, None, *open_ids
    head = [_joined(i[: f[1]]) for i, f in zip(ids, (first_a, first_b), strict=True)]
    return *head, "".join(out[begins[1]: begins[-2]].tolist())[:-1] or None, *open_ids


def _pair_counts(tokens: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """(pair, n, best): in how many documents each pair overlaps, and whether that is the most for its token of A."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, width = _sizes(a_path, b_path)
        limit = width * len(sizes[0])
        pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in _token_slices(batches):
            found, piece = _Merged(part, sizes).pairs(width)
            found = np.unique(piece * limit + found)
            piece, found = found // limit, found % limit
            whole = part["pieces"].to_numpy()[piece] == 1
            # A pair of a document with several pieces may be in several of them.
            yield pa.RecordBatch.from_pydict({
                "pair": found[~whole], "row": part["row"].to_numpy()[piece[~whole]], "n": np.ones((~whole).sum(), np.int64)})
            pairs, at = np.unique(np.concatenate([pairs, found[whole]]), return_inverse=True)
            added = np.bincount(at[len(times):], minlength=len(pairs))
            added[at[: len(times)]] += times
            times = added
            if len(pairs) > FREQUENT_PAIRS:
                yield pa.RecordBatch.from_pydict({"pair": pairs, "row": pa.nulls(len(pairs), pa.int64()), "n": times})
                pairs, times = pairs[:0], times[:0]
        yield pa.RecordBatch.from_pydict({"pair": pairs, "row": pa.nulls(len(pairs), pa.int64()), "n": times})

    width = len(_encoders(a_path, b_path)[1].pieces)
    counts = (
        tokens.mapInArrow(count, "pair long, row long, n long")
        .groupBy("pair", "row").agg(F.sum("n").alias("n"))
        .groupBy("pair").agg(F.sum(F.when(F.col("row").isNull(), F.col("n")).otherwise(1)).alias("n")))
    same_a = Window.partitionBy(F.floor(F.col("pair") / width))
    return counts.select("pair", "n", (F.col("n") == F.max("n").over(same_a)).alias("best"))


def _sizes(a_path: str, b_path: str) -> tuple[list[np.ndarray], int]:
    """Bytes of every token of A and of B, and the size of B's vocabulary."""
    sizes = [np.array([len(p) for p in e.pieces]) for e in _encoders(a_path, b_path)]
    return sizes, len(sizes[1])


def _id_type(sizes: list[np.ndarray]) -> np.dtype:
    """The smallest type that holds the ids of both sides."""
    return np.dtype(np.uint16 if max(map(len, sizes)) <= 1 << 16 else np.uint32)


def _token_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return slices(batches, "a", TOKEN_BYTES)


def _frequent(counts: DataFrame, at_most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs in order, their counts and whether these are the best: all pairs whose count has so many bits, up to a number."""
    bits = F.length(F.bin("n"))
    level, total = 64, 0
    for row in sorted(counts.groupBy(bits.alias("bits")).count().collect(), reverse=True):
        total += row["count"]
        if total > at_most:
            break
        level = row.bits
    table = counts.where(bits >= level).toArrow().sort_by("pair")
    return table["pair"].to_numpy(), table["n"].to_numpy(), table["best"].to_numpy(zero_copy_only=False)


def _per_piece(values: np.ndarray, piece: np.ndarray, pieces: int) -> np.ndarray:
    """Sums of whole numbers for each piece."""
    out = np.zeros(pieces, np.int64)
    np.add.at(out, piece, values)
    return out


_RESULT = ("row long, piece int, pieces int, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string, head_a string, head_b string, middle string, tail_a string, tail_b string, "
           "rare array<long>")


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text",
                 piece_tokens: int = PIECE_TOKENS, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """For every row: id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    a_path: a byte-level BPE file of the tokenizers library, applied to a space and the
    text; b_path: a sentencepiece model, which adds the space itself.  Strings of
    special tokens are plain text.  Groups end where tokens of both sides end;
    links are the pairs of tokens that overlap.  A pair of ids counts the
    documents that have it linked: n_best is the number of links whose count is
    the highest for their id of A, ties included, and count_sum the sum over links.
    groups_sha256 is the digest of all groups, as in ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that one of the tokenizers changes, have no tokens:
    their numbers are 0 and the digest is an empty string.  Ids may repeat or be null;
    every row counts as a document of its own.  Other columns don't matter.
    """
    ship_package(docs.sparkSession)
    tokens = staged(_encode(docs, a_path, b_path, id_col, text_col, piece_tokens), "alignment-tokens")
    counts = staged(_pair_counts(tokens, a_path, b_path), "alignment-pairs")
    known = docs.sparkSession.sparkContext.broadcast(_frequent(counts, frequent_pairs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, width = _sizes(a_path, b_path)
        pairs, times, best = known.value
        digits = [str(i) for i in range(max(map(len, sizes)))]
        texts = np.array([[d + mark for d in digits] for mark in ",|;"], object)
        for part in _token_slices(batches):
            merged = _Merged(part, sizes)
            found, piece = merged.pairs(width)
            at = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
            hit = pairs[at] == found if len(pairs) else np.zeros(len(found), bool)
            order = np.argsort(piece[~hit], kind="stable")
            rare = np.split(found[~hit][order], np.cumsum(np.bincount(piece[~hit], minlength=len(part)))[:-1])
            groups = []
            for k, pieces in enumerate(part["pieces"].to_pylist()):
                ids, ends, shared = merged.piece(k)
                open_text = _group_text(ids, ends, shared, texts)
                if pieces == 1:
                    whole = ";".join(filter(None, ["|".join(filter(None, open_text[:2])), open_text[2]]))
                    groups.append((len(shared), hashlib.sha256(whole.encode()).hexdigest() if whole else "", *[None] * 5))
                else:
                    groups.append((len(shared), None, *open_text))
            n_groups, *group_texts = zip(*groups, strict=True)
            n = len(part)
            numbers = [part["a_own"].cast(pa.int64()), part["b_own"].cast(pa.int64()), pa.array(n_groups, pa.int64()),
                       pa.array(np.bincount(piece, minlength=n)), pa.array(_per_piece(best[at[hit]].astype(np.int64), piece[hit], n)),
                       pa.array(_per_piece(times[at[hit]], piece[hit], n))]
            yield pa.RecordBatch.from_arrays(
                [part["row"], part["piece"], part["pieces"], *numbers, *[pa.array(t, pa.string()) for t in group_texts],
                 pa.array(rare, pa.list_(pa.int64()))], [c.split()[0] for c in _RESULT.split(", ")])

    pieces = staged(tokens.drop(id_col).mapInArrow(describe, _RESULT), "alignment-pieces")
    joined = (pieces.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("links"))
              .join(counts, "pair").groupBy("row")
              .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"),
                   F.sum(F.col("links") * F.col("n")).alias("more_sum")))
    parts = F.array_sort(F.collect_list(F.when(F.col("pieces") > 1, F.struct(
        "piece", "n_groups", "head_a", "head_b", "middle", "tail_a", "tail_b"))))
    sums = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    whole = (
        pieces.groupBy("row").agg(*[F.sum(c).alias(c) for c in sums], F.max("groups_sha256").alias("digest"), parts.alias("parts"))
        .join(joined, "row", "left")
        .withColumns({"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
                      "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0)),
                      "groups_sha256": F.coalesce("digest", F.sha2(F.expr(_STITCHED), 256))}))
    return tokens.where("piece = 0").select("row", id_col).join(whole, "row").select(id_col, *sums, "groups_sha256")


# The groups of all pieces of a document; a and b are the ids of the group that is open between two pieces.
_STITCHED = """
    aggregate(parts, named_struct('done', cast(array() as array<string>), 'a', '', 'b', ''), (open, p) -> if(p.n_groups = 0,
        named_struct('done', open.done, 'a', concat_ws(',', nullif(open.a, ''), p.tail_a), 'b', concat_ws(',', nullif(open.b, ''), p.tail_b)),
        named_struct('done', concat(open.done, array(
            concat(concat_ws(',', nullif(open.a, ''), p.head_a), '|', concat_ws(',', nullif(open.b, ''), p.head_b)), p.middle)),
            'a', coalesce(p.tail_a, ''), 'b', coalesce(p.tail_b, ''))),
        end -> concat_ws(';', end.done))"""
