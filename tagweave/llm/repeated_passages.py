"""Passages that occur more than once in a corpus, found by sorting suffixes in groups, and their removal.

A window is a run of ``window`` words.  A word goes if a window over it also
starts anywhere else.  Only windows of this one length matter, so no suffix
tree is built and longer repeats are not told apart:

1. Every window names one of its word 8-grams, the one with the smallest hash, as
   its key; equal windows name the same one.  Neighbouring windows mostly
   share it, so a text has few keys.  Keys that occur once can't have repeated
   windows and drop out.
2. The suffixes that start a window with a repeated key are grouped by key, many
   keys to a group of bounded size.  A key with too many suffixes is lengthened
   to the whole window; counting then replaces the sorting.
3. In each group the suffixes are sorted by their first 2, 4, 8, ... words up to
   the window length.  Suffixes that are still together then have equal
   windows: these repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tagweave.llm.rows import ROW, row_key
from tagweave.llm.wordscan import Words, mix, scan_words, slices
from tagweave.session import ship_package, staged

#: Words of the n-gram that a window names as its key.
KEY_WORDS = 8

#: Keys that occur in more places than this are lengthened to the whole window.
LONGEST_LIST = 20_000

#: Places that one group of suffixes holds, about.  Sorting takes about 4 KB of memory for each.
GROUP_PLACES = 20_000


@dataclass
class Places:
    """For each place of a key in the texts: its hash and the first and last window start that name it."""

    keys: np.ndarray
    first: np.ndarray
    last: np.ndarray


def key_places(words: Words, window: int) -> Places:
    """The keys of all windows of a slice of texts."""
    starts = words.run_starts(window)
    if not len(starts):
        return Places(np.zeros(0, np.uint64), starts, starts)
    hashes = words.run_hashes(np.arange(len(words.codes) - KEY_WORDS + 1), KEY_WORDS)
    best, width, wanted = np.arange(len(hashes)), 1, window - KEY_WORDS + 1
    while width < wanted:  # place of the smallest hash among the next ``width``, the first one if equal
        step = min(width, wanted - width)
        one, other = best[:-step], best[step:]
        best = np.where(hashes[one] <= hashes[other], one, other)
        width += step
    best = best[starts]
    cuts = np.flatnonzero(np.diff(best, prepend=-1))
    return Places(hashes[best[cuts]], starts[cuts], starts[np.append(cuts[1:], len(starts)) - 1])


def _keys(texts: DataFrame, window: int) -> DataFrame:
    """(key, _row) of every place."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = scan_words(part["text"])
            places = key_places(words, window)
            rows = part[ROW].take(pa.array(words.rows()[places.first] if len(places.first) else places.first))
            yield pa.RecordBatch.from_pydict({"key": places.keys.astype(np.int64), ROW: rows})

    return texts.mapInArrow(find, f"key long, {ROW} binary")


def _suffixes(texts: DataFrame, window: int) -> DataFrame:
    """(key, _row, start, words, check) of the places whose key is in keys: the words from the first to the last window.

    For keys in long_keys there is one row per window instead: key and check are
    two hashes of the whole window, and words is null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = scan_words(part["text"])
            places = key_places(words, window)
            of_row = words.rows()[places.first] if len(places.first) else np.zeros(0, np.int64)
            bounds = np.searchsorted(of_row, np.arange(len(part) + 1))
            keep, whole = np.zeros(len(of_row), bool), np.zeros(len(of_row), bool)
            for i, (keys, long_keys) in enumerate(zip(part["keys"], part["long_keys"], strict=True)):
                here = slice(bounds[i], bounds[i + 1])
                found = places.keys[here].astype(np.int64)
                keep[here] = np.isin(found, keys.values.to_numpy())
                whole[here] = np.isin(found, long_keys.values.to_numpy())
            at = np.flatnonzero(keep & ~whole)
            yield pa.RecordBatch.from_pydict({
                "key": places.keys[at].astype(np.int64), ROW: part[ROW].take(pa.array(of_row[at])),
                "start": places.first[at] - words.first[of_row[at]],
                "words": pa.array([words.codes[a: b + window].tobytes() for a, b in
                                   zip(places.first[at].tolist(), places.last[at].tolist(), strict=True)], pa.binary()),
                "check": pa.nulls(len(at), pa.int64())})
            at = np.flatnonzero(whole)
            if len(at):
                windows = np.concatenate([np.arange(places.first[i], places.last[i] + 1) for i in at])
                row = np.repeat(of_row[at], places.last[at] - places.first[at] + 1)
                yield pa.RecordBatch.from_pydict({
                    "key": words.run_hashes(windows, window).astype(np.int64), ROW: part[ROW].take(pa.array(row)),
                    "start": windows - words.first[row], "words": pa.nulls(len(windows), pa.binary()),
                    "check": replace(words, codes=mix(words.codes)).run_hashes(windows, window).astype(np.int64)})

    return texts.mapInArrow(cut, f"key long, {ROW} binary, start long, words binary, check long")


def repeated_suffixes(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of the texts (words as 8-byte numbers) occur at least twice: text and start word.

    Sorts all suffixes by their first 2, 4, 8, ... words, each time from the order before.
    """
    sizes = np.array([len(t) // 8 for t in texts])
    codes = np.frombuffer(b"".join(texts), np.uint64)
    rank = np.unique(mix(codes[:-1]) + codes[1:], return_inverse=True)[1].astype(np.int64)
    depth = 2
    while depth < window:
        step = min(depth, window - depth)
        pairs = rank[:-step] * (int(rank.max()) + 1) + rank[step:]
        rank = np.unique(pairs, return_inverse=True)[1]
        depth += step
    begins = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), sizes - window + 1)
    start = np.arange(len(text)) - np.repeat(np.cumsum(sizes - window + 1) - (sizes - window + 1), sizes - window + 1)
    node = rank[begins[text] + start]
    again = np.bincount(node)[node] > 1
    return text[again], start[again]


def _repeats(suffixes: DataFrame, groups: int, window: int) -> DataFrame:
    """(_row, first, last): runs of window starts whose windows repeat."""

    def search(group: pa.Table) -> pa.Table:
        text, start = repeated_suffixes(group["words"].to_pylist(), window)
        start = start + group["start"].to_numpy()[text]
        new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(start, prepend=-9) != 1))
        ends = np.append(new[1:], len(text)) - 1
        return pa.table({ROW: group[ROW].take(pa.array(text[new])), "first": start[new], "last": start[ends[: len(new)]]})

    short = suffixes.where("words is not null").groupBy(F.pmod("key", F.lit(groups)).alias("group"))
    whole = suffixes.where("words is null").select("key", "check", ROW, "start")
    twice = staged(whole.groupBy("key", "check").count().where("count > 1").select("key", "check"), "passage-windows")
    return (short.applyInArrow(search, f"{ROW} binary, first long, last long")
            .union(whole.join(twice, ["key", "check"]).select(ROW, "start", "start")))


def _removal(schema: StructType, window: int, respace: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = scan_words(part["text"])
            kept, removed = [], []
            for i, spans in enumerate(part["spans"]):
                a, b = words.first[i], words.first[i + 1]
                cover = np.zeros(b - a + 1, np.int64)
                if spans.is_valid and len(spans.values):
                    np.add.at(cover, spans.values.field("first").to_numpy(), 1)
                    np.add.at(cover, spans.values.field("last").to_numpy() + window, -1)
                stay = np.flatnonzero(np.cumsum(cover)[:-1] == 0) + a
                removed.append(int(b - a - len(stay)))
                if not removed[-1] and not respace:
                    kept.append(part["text"][i].as_buffer().to_pybytes())
                    continue
                kept.append(b" ".join([words.data[s:e].tobytes() for s, e in
                                       zip(words.starts[stay].tolist(), words.ends[stay].tolist(), strict=True)]))
            yield pa.RecordBatch.from_arrays(
                [part["doc"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(words.counts(), pa.int64()),
                 pa.array(removed, pa.int64())], schema.names)

    return remove


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id",
                             text_col: str = "text", respace: bool = True) -> DataFrame:
    """For every row: doc (a struct of its columns but the text), kept_text, n_words, n_removed.

    Words are runs of characters other than white space, compared unchanged.
    The windows are judged on the input.  kept_text has the words that stay, joined
    by one space; a null text has none.  With respace=False, texts that lose nothing
    stay as they are.  Rows that repeat both id and text count as
    one text.  Two windows are taken as equal if 64 bits of the hash of every word are,
    or, for windows with very frequent runs of words, 128 bits of the window's hashes.
    """
    if window < 2 * KEY_WORDS:
        raise ValueError(f"window must be {2 * KEY_WORDS} words or more")
    ship_package(docs.sparkSession)
    key = row_key(id_col, text_col).alias(ROW)
    texts = docs.select(key, F.coalesce(F.col(text_col), F.lit("")).alias("text")).dropDuplicates([ROW])
    keys = staged(_keys(docs.select(key, F.col(text_col).alias("text")), window), "passage-places")
    repeated = staged(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "passage-keys")
    places = repeated.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    marked = keys.join(repeated, "key").groupBy(ROW).agg(
        F.collect_set("key").alias("keys"),
        F.collect_set(F.when(F.col("n") > LONGEST_LIST, F.col("key"))).alias("long_keys"))
    suffixes = _suffixes(texts.join(marked, ROW), window)
    spans = _repeats(suffixes, places // GROUP_PLACES + 1, window).groupBy(ROW).agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))

    others = [F.col(c) for c in docs.columns if c != text_col]
    described = docs.select(key, F.struct(*others).alias("doc")).join(spans, ROW, "left")
    schema = StructType([described.schema["doc"], StructField("kept_text", StringType()),
                         StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return texts.join(described, ROW).select("doc", "text", "spans").mapInArrow(_removal(schema, window, respace), schema)


def drop_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """The documents without their repeated words, with all their columns; other texts stay as they are."""
    cleaned = remove_repeated_passages(docs, window, id_col, text_col, respace=False)
    return cleaned.select(*[F.col("kept_text").alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns])
