"""Toxicity scores from subword embeddings averaged into a linear softmax, trained in numpy.

A word is the bag of its 3- to 5-byte subwords and itself, so an unseen misspelling
shares most vectors with the word it comes from.  A passage of PASSAGE words is
the average of its words, so a few bad words count the same in a short and a
long text.  A text scores as its worst passage does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tagweave.llm.wordscan import NOT_LOWER_ALNUM, Words, mix, scan_words, slices
from tagweave.session import ship_package

BUCKETS = 1 << 17
PASSAGE = 4
SUBWORDS = (3, 4, 5)

#: Weight of the label odds at the start.
START = 10.0

#: Texts that a subword must occur in to be learned, about.
SEEN = 8


def _spaced(texts: pa.Array) -> pa.Array:
    """Texts with a space before and after, so that subwords can cover word borders."""
    return pc.binary_join_element_wise("", texts.fill_null("").cast(pa.string()), "", " ")


def _subword_buckets(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all subwords of one length by position, and each word's first position and the one after its last.

    Words include the separator before and after them.  The last triple holds the words as a whole.
    """
    data = np.where(NOT_LOWER_ALNUM[words.data], np.uint8(32), words.data).astype(np.uint64)
    for n in SUBWORDS:
        value = np.full(max(len(data) - n + 1, 0), n, np.uint64)
        for i in range(n if len(value) else 0):
            value = value * np.uint64(257) + data[i: i + len(value)]
        first = np.minimum(words.starts - 1, len(value))  # no subword of this length may fit in at the end
        yield (mix(value) % np.uint64(BUCKETS)).astype(np.int32), first, np.maximum(words.ends + 2 - n, first)
    at = np.arange(len(words.codes))
    yield (words.codes % np.uint64(BUCKETS)).astype(np.int32), at, at + 1


@dataclass
class ToxicityModel:
    """weights: for each bucket, its vector times the difference of the two softmax rows; bias likewise."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the label for every text; a text without words has that of an empty passage."""
        words = scan_words(_spaced(texts), NOT_LOWER_ALNUM, lower=True)
        total, count = np.zeros(len(words.codes)), np.zeros(len(words.codes))
        for buckets, first, last in _subword_buckets(words):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets])])
            total += sums[last] - sums[first]
            count += last - first
        passage, begins = passages(words)
        worst = np.full(len(texts), 0.0)
        if len(begins):
            logits = np.bincount(passage, total / count) / PASSAGE
            has_words = np.flatnonzero(words.counts())
            worst[has_words] = np.maximum.reduceat(logits, begins[has_words])
        return 1 / (1 + np.exp(-(worst + self.bias)))


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Passage number of every word, and the first passage number of every text."""
    per_text = -(-words.counts() // PASSAGE)
    begins = np.cumsum(per_text) - per_text
    rows = words.rows()
    return begins[rows] + (np.arange(len(rows)) - words.first[rows]) // PASSAGE, begins


def train(texts: pa.Array, labels: np.ndarray, size: int = 4, steps: int = 20, rate: float = 0.05,
          decay: float = 1e-5, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax together by Adam on all texts at once.

    The worst passages of a text, weighted by a softmax over their scores, answer for its label.
    """
    words = scan_words(_spaced(texts), NOT_LOWER_ALNUM, lower=True)
    known, word = np.unique(words.codes, return_inverse=True)
    example = np.zeros(len(known), np.int64)
    example[word] = np.arange(len(word))
    bucket, of_word = [], []
    for buckets, first, last in _subword_buckets(words):
        n = (last - first)[example]
        at = np.repeat(first[example] - np.cumsum(n) + n, n) + np.arange(n.sum())
        bucket.append(buckets[at])
        of_word.append(np.repeat(np.arange(len(known)), n))
    bucket, of_word = np.concatenate(bucket), np.concatenate(of_word)
    share = 1 / np.bincount(of_word, minlength=len(known))

    # Subwords seen in few texts would only learn these texts by heart.
    pairs = np.unique(word * len(texts) + words.rows())
    seen = [np.bincount(bucket, np.bincount(at // len(texts), minlength=len(known))[of_word], BUCKETS)
            for at in (pairs[labels[pairs % len(texts)] == 0], pairs[labels[pairs % len(texts)] == 1])]
    often = (seen[0] + seen[1])[bucket] >= SEEN
    used, bucket = np.unique(bucket[often], return_inverse=True)
    of_word = of_word[often]
    passage, begins = passages(words)
    text = np.repeat(np.arange(len(texts)), -(-words.counts() // PASSAGE))
    filled = np.flatnonzero(words.counts())
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.1, (len(used), size)), rng.normal(0, 0.1, (size, 2)), np.zeros(2)]
    # Training starts from how much more often a subword occurs under one label than under the other.
    odds = [np.log((n[used] + 1) / (n[used].sum() + len(used))) for n in seen]
    weights[0][:, 0], weights[1][0] = odds[1] - odds[0], (-START, START)
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]

    def sums(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.bincount(index, v, n) for v in values.T], 1)

    for step in range(1, steps + 1):
        vectors, softmax, bias = weights
        of_words = sums(of_word, vectors[bucket], len(known)) * share[:, None]
        of_passages = sums(passage, of_words[word], len(text)) / PASSAGE
        logit = of_passages @ (softmax[:, 1] - softmax[:, 0])
        top = np.zeros(len(texts))
        top[filled] = np.maximum.reduceat(logit, begins[filled])
        attention = np.exp(4 * (logit - top[text]))
        attention /= np.bincount(text, attention, len(texts))[text]
        pooled = np.bincount(text, attention * logit, len(texts)) + bias[1] - bias[0]
        error = balance * (1 / (1 + np.exp(-pooled)) - labels) / len(texts)
        slope = (error[text] * attention)[:, None]
        toward = of_passages.T @ slope[:, 0]
        back = slope * (softmax[:, 1] - softmax[:, 0]) / PASSAGE
        back = sums(word, back[passage], len(known)) * share[:, None]
        slopes = [sums(bucket, back[of_word], len(used)), np.stack([-toward, toward], 1),
                  np.array([-error.sum(), error.sum()])]
        slopes[0] += decay * vectors
        for i, g in enumerate(slopes):
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.99 * squares[i] + 0.01 * g * g
            weights[i] -= rate * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
    table = np.zeros(BUCKETS, np.float32)
    table[used] = weights[0] @ (weights[1][:, 1] - weights[1][:, 0])
    return ToxicityModel(table, float(weights[2][1] - weights[2][0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "label", rows_per_label: int = 700) -> ToxicityModel:
    """Train on a repeatable random sample of at most ``rows_per_label`` rows of each label (0 and 1).

    The sample is drawn from the ids in ``labels`` and then fetches its texts, so no other text moves.
    Without examples of both labels, every text scores 0.
    """
    key = F.xxhash64(id_col).alias("key")
    drawn = [labels.where(F.col(label_col) == label).select(id_col, F.lit(label).alias("label"), key)
             .orderBy("key").limit(rows_per_label) for label in (0, 1)]
    sample = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(drawn[0].union(drawn[1])), id_col)
    table = sample.toArrow().sort_by("key").combine_chunks()
    labels = table["label"].to_numpy().astype(np.int64)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -100.0)
    return train(table["text"].combine_chunks(), labels)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row; null counts as an empty text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            yield pa.RecordBatch.from_arrays([part[id_col], pa.array(model.scores(part[text_col]))], [id_col, "score"])

    ship_package(docs.sparkSession)
    return docs.select(id_col, text_col).mapInArrow(
        score, StructType([docs.schema[id_col], StructField("score", DoubleType())]))
