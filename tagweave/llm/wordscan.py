"""Words and word n-grams of whole Arrow string columns, hashed with numpy.

A column of texts is one byte buffer with row offsets, so words are found and
hashed for all rows of a batch at once.  UTF-8 marks every byte of a character
beyond ASCII with the high bit, so a table over the 256 byte values states any
ASCII separator class exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII byte but digits and lower-case letters.
NOT_LOWER_ALNUM = np.zeros(256, bool)
NOT_LOWER_ALNUM[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

#: Words of this many bytes get a cryptographic hash.  Sums of powers modulo 2**64 can't tell some
#: very regular words of two letters apart, and these have about a thousand bytes.
LONG_WORD = 256

#: Text bytes handled at once; a longer single text makes a slice of its own.
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.bases = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64)] * 2

    def get(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            size = max(n, 1 << 16)
            for i, base in enumerate(self.bases):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                self.tables[i] = np.multiply.accumulate(table)
        return self.tables


_BYTE_POWERS = _Powers(0xD1342543DE82EF95)
_WORD_POWERS = _Powers(0xDA942042E4DD58B5)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Hash of values[start:end] for every range, equal for equal contents."""
    up, down = powers.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a slice of texts: byte ranges in ``data``, hashes, and where each row's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Row number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def run_starts(self, k: int) -> np.ndarray:
        """Start word of every run of k words within one row."""
        if len(self.codes) < k:
            return np.zeros(0, np.int64)
        rows = self.rows()
        return np.flatnonzero(rows[: len(rows) - k + 1] == rows[k - 1:])

    def run_hashes(self, at: np.ndarray, k: int) -> np.ndarray:
        """Hashes of the runs of k words that start at the given words."""
        return _range_hashes(self.codes, at, at + k, _WORD_POWERS)

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of k words within one row."""
        at = self.run_starts(k)
        return at, self.run_hashes(at, k)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column and the offsets of its rows; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def scan_words(texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Find the words of every row: the longest runs of bytes that are no separators.

    lower: turn A-Z into a-z first.
    """
    data, offsets = text_buffer(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = np.ones(len(data) + 2, bool)
    inside[[0, -1]] = False
    np.logical_not(separators[data], out=inside[1:-1])
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]  # a word never reaches into the next row
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes = _range_hashes(_BYTE_VALUES[data], starts, ends, _BYTE_POWERS)
    for i in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
        codes[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    return Words(data, starts, ends, codes, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each part hold about ``size`` bytes at most."""
    for batch in batches:
        _, offsets = text_buffer(batch[column])
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end
