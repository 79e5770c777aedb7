"""Near-duplicate texts: a Jaccard similarity join of word n-gram sets, and its connected groups.

1. Every text becomes its set of hashed word n-grams; equal sets become one node.
2. Nodes that could reach the threshold share a signature (see ``_signatures``).
   Signatures skip n-grams that very many texts share, so boilerplate
   doesn't bring unrelated texts together.
3. Nodes with a common signature are compared by a prefix tree: all sets are in
   one global order, the candidates of a node are walked in that order,
   candidates that begin alike share the overlap counted so far, and a branch
   ends once the n-grams left can't reach the threshold.
4. Groups are the connected components of the links found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.llm.rows import ROW, row_key, without_rows
from tagweave.llm.wordscan import Words, mix, scan_words, slices
from tagweave.operators.graph import connected_components
from tagweave.session import ship_package, staged

#: Counters of the sketch that tells frequent n-grams; its size doesn't depend on the input.
COUNTERS = 1 << 16

#: An n-gram counts as frequent if its counter holds this many times the average counter.
FREQUENT = 3.0

#: Infrequent n-grams that sign a text, and n-grams if there are fewer infrequent ones.
SIGNED, SIGNED_AT_MOST = 48, 160

#: n-grams of the sets that one group of comparisons holds at most, about.
GROUP_GRAMS = 2_000_000


@dataclass(frozen=True)
class NgramJoin:
    """n: words of an n-gram; percent: link two sets if 100 * shared >= percent * united, 80 or more.

    Less similar sets may have no signature in common, so their links would be lost.
    """

    n: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.percent < 80:
            raise ValueError("percent must be 80 or more")

    def sets(self, words: Words) -> Iterator[np.ndarray]:
        """Sorted distinct n-gram hashes of every text; a shorter text's words count as one n-gram."""
        at, grams = words.grams(self.n)
        cuts = np.searchsorted(at, words.first)
        counts = words.counts()
        short = {}
        for k in range(1, self.n):
            if (counts == k).any():
                starts, hashes = words.grams(k)
                short[k] = dict(zip(starts.tolist(), hashes, strict=True))
        for row, k in enumerate(counts.tolist()):
            if k >= self.n:
                yield np.unique(grams[cuts[row]:cuts[row + 1]])
            else:
                yield np.array([short[k][int(words.first[row])]] if k else [], np.uint64)


def _set_id(grams: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    return hashlib.blake2b(grams, digest_size=16).digest()


def _set_code(grams: np.ndarray) -> int:
    """A short code to find sets by; different sets may share one."""
    return int(mix(grams.sum(keepdims=True, dtype=np.uint64) + np.uint64(len(grams)))[0].astype(np.int64))


def _signatures(grams: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Hashes of which two sets with a similarity of 0.8 or more have one in common.

    The hash order of n-grams is random, and at least 4 of 5 n-grams in the union
    of two such sets are in both.  A signature covers an n-gram and its
    successor in that order, so unrelated texts that share a sentence rarely
    share one.  Of 48 such pairs none is shared with a probability of about
    1e-14, the order of a hash collision.  Frequent n-grams don't count: a
    signature goes on until it has two infrequent ones or four in all.  In small
    sets every n-gram signs, the last one followed by the first: as shared
    n-grams outnumber others four to one, four of them follow each other somewhere.
    """
    n = len(grams)
    common = frequent[grams & np.uint64(COUNTERS - 1)]
    signed = int(np.searchsorted(np.cumsum(~common), SIGNED)) + 1
    at = np.arange(min(n, signed, SIGNED_AT_MOST))
    out, rare = grams[at], (~common[at]).astype(np.int8)
    for _ in range(3):
        at = (at + 1) % n
        out = np.where(rare < 2, mix(out * np.uint64(3) + grams[at]), out)
        rare = rare + ~common[at] * (rare < 2)
    return np.unique(out)


def _frequent_grams(docs: DataFrame, join: NgramJoin, text_col: str) -> np.ndarray:
    """For each counter of the sketch over all texts, whether it holds frequent n-grams."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.int64)
        for part in slices(batches, text_col):
            sets = [np.zeros(0, np.uint64), *join.sets(scan_words(part[text_col], lower=True))]
            at = (np.concatenate(sets) & np.uint64(COUNTERS - 1)).astype(np.int64)
            counters += np.bincount(at, minlength=COUNTERS)
        used = np.flatnonzero(counters)
        yield pa.RecordBatch.from_pydict({"counter": used.astype(np.int32), "n": counters[used]})

    rows = (docs.select(text_col).mapInArrow(count, "counter int, n long")
            .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    totals = np.zeros(COUNTERS, np.int64)
    totals[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    return totals > max(FREQUENT * totals.mean(), 8)


def _nodes(docs: DataFrame, join: NgramJoin) -> DataFrame:
    """(_row, n, code, set_id) of every text; code and set_id are null without n-grams."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = list(join.sets(scan_words(part["text"], lower=True)))
            yield pa.RecordBatch.from_arrays(
                [part[ROW], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_code(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([_set_id(s) if len(s) else None for s in sets], pa.binary())], [ROW, "n", "code", "set_id"])

    return docs.select(ROW, "text").mapInArrow(describe, f"{ROW} binary, n long, code long, set_id binary")


def _signed(docs: DataFrame, join: NgramJoin, frequent: np.ndarray) -> DataFrame:
    """(signature, code, n): one row per signature of every text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = [s for s in join.sets(scan_words(part["text"], lower=True)) if len(s)]
            if sets:
                signatures = [_signatures(s, frequent) for s in sets]
                times = [len(s) for s in signatures]
                yield pa.RecordBatch.from_pydict({
                    "signature": np.concatenate(signatures).astype(np.int64),
                    "code": np.repeat(np.array([_set_code(s) for s in sets]), times),
                    "n": np.repeat(np.array([len(s) for s in sets]), times)})

    return docs.select("text").mapInArrow(sign, "signature long, code long, n long")


def _full_sets(docs: DataFrame, join: NgramJoin) -> DataFrame:
    """(code, set_id, grams): sorted n-grams as big-endian bytes, whose byte order is the order of the sets."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = join.sets(scan_words(part["text"], lower=True))
            yield pa.RecordBatch.from_arrays(
                [part["code"], part["set_id"], pa.array([s.astype(">u8").tobytes() for s in sets], pa.binary())],
                ["code", "set_id", "grams"])

    return docs.select("code", "set_id", "text").mapInArrow(write, "code long, set_id binary, grams binary")


class PrefixTree:
    """Sets in one global order, stored as a tree in which sets that begin alike share nodes.

    A node holds the next STEP n-grams of its sets.  The nodes of one depth are
    one numpy matrix, so a set walks down all branches of a level at once.
    """

    STEP = 64

    def __init__(self, sets: list[np.ndarray], absent: int):
        """sets: sorted small numbers in place of n-grams; absent: a number that is in no set."""
        self.sizes = np.array([len(s) for s in sets])
        self.levels = []
        self.ends = np.zeros(len(sets), np.int64)  # node of each set at its last level
        here = np.arange(len(sets))
        node = np.zeros(len(sets), np.int64)
        depth = 0
        while len(here):
            grams = np.full((len(here), self.STEP + 1), absent)
            grams[:, 0] = node[here]
            for i, k in enumerate(here):
                part = sets[k][depth: depth + self.STEP]
                grams[i, 1: len(part) + 1] = part
            first, which = np.unique(grams.view(f"V{grams.itemsize * grams.shape[1]}").ravel(),
                                     return_index=True, return_inverse=True)[1:]
            largest = np.zeros(len(first), np.int64)
            np.maximum.at(largest, which, self.sizes[here])
            self.levels.append((grams[first, 1:], grams[first, 0], largest))
            node[here] = which
            self.ends[here] = which
            depth += self.STEP
            here = here[self.sizes[here] > depth]
        self.last = (np.maximum(self.sizes, 1) - 1) // self.STEP

    def linked(self, has: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Places of the sets that reach the threshold with a set; has: for each number, whether it is in that set.

        A branch ends once even its largest set can't reach the threshold.
        """
        found = []
        shared = np.zeros(1, np.int64)
        for level, (grams, parents, largest) in enumerate(self.levels):
            alive = np.flatnonzero(shared[parents] >= 0)
            if not len(alive):
                break
            counts = np.full(len(parents), -1)
            counts[alive] = shared[parents[alive]] + has[grams[alive]].sum(1)
            left = np.maximum(largest - (level + 1) * self.STEP, 0)
            counts[(counts + left) * (100 + percent) < percent * (size + largest)] = -1
            ended = np.flatnonzero(self.last == level)
            overlap = counts[self.ends[ended]]
            found.append(ended[(overlap >= 0) & (overlap * (100 + percent) >= percent * (size + self.sizes[ended]))])
            shared = counts
        return np.concatenate(found)


def _compare_block(block: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that connect whatever is similar among the sets of a block.

    A block has one part, compared with itself, or two, compared with each other.
    """
    ids = block["set_id"]
    parts = block["part"].to_numpy()
    sets = [np.frombuffer(g, ">u8").astype(np.uint64) for g in block["grams"].to_pylist()]
    known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(numbers, np.cumsum([len(s) for s in sets])[:-1])
    stored = np.flatnonzero(parts == parts.max())
    asking = np.flatnonzero(parts == parts.min())
    tree = PrefixTree([sets[i] for i in stored], len(known))
    has = np.zeros(len(known) + 1, bool)
    label = np.arange(len(sets))
    for i in asking:
        has[sets[i]] = True
        near = label[np.append(stored[tree.linked(has, len(sets[i]), percent)], i)]
        has[sets[i]] = False
        if (near != near[0]).any():
            label[np.isin(label, near)] = near.min()
    joined = np.flatnonzero(label != np.arange(len(sets)))
    return pa.table({"a": ids.take(pa.array(label[joined])), "b": ids.take(pa.array(joined))})


def _links(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among the sets that share a signature; they connect each group of similar sets.

    Signatures with the same smallest code make one block, as they mostly have
    the same members.  All sets with a member's code are compared.  A block beyond GROUP_GRAMS is cut into parts, and every
    pair of parts is compared.
    """
    members = shared.select("center", "code", "n").distinct()
    parts = members.groupBy("center").agg(F.ceil(F.sum("n") / GROUP_GRAMS).alias("parts"))
    placed = (
        members.join(parts, "center")
        .withColumn("part", F.pmod(F.xxhash64("code"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("center", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "code")
    )
    return (placed.join(sets, "code").groupBy("center", "i", "j")
            .applyInArrow(lambda block: _compare_block(block, percent), "a binary, b binary"))


def ngram_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 join: NgramJoin = NgramJoin()) -> DataFrame:
    """For every row: id, n_shingles, component_id, kept and its row key.

    component_id is the smallest id reachable over links, the row's own included.
    A text with fewer words than n has one n-gram of all its words; a text
    without words, or null, has none and links with nothing.  Equal sets link.
    Upper-case A-Z counts as lower case.  Rows may repeat, and ids may be null:
    such a row joins its group, and a group without any id has the component null.
    Of a group, the row with the smallest id (null last) is kept, and of those the one with the smallest row key.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text"), row_key(id_col, text_col).alias(ROW))
    frequent = _frequent_grams(texts, join, "text")
    rows = staged(_nodes(texts, join), "ngram-nodes")

    signed = staged(_signed(texts, join, frequent), "ngram-signed")
    several = staged(signed.groupBy("signature").agg(F.min("code").alias("center"), F.max("code").alias("last"))
                     .where("center < last").drop("last"), "ngram-signatures")
    shared = staged(signed.join(several, "signature").distinct(), "ngram-shared")

    examples = (shared.select("code").distinct()
                .join(rows.groupBy("code", "set_id").agg(F.min(ROW).alias(ROW)), "code"))
    sets = staged(_full_sets(texts.join(examples, ROW).dropDuplicates(["set_id"]), join), "ngram-sets")

    components = connected_components(_links(shared, sets, join.percent), "a", "b").withColumnRenamed("node", "set_id")

    ids = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias(ROW))
    found = (ids.join(rows.dropDuplicates([ROW]), ROW)
             .join(components, "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    smallest = found.where("component is not null").groupBy("component").agg(
        F.min("id").alias("component_id"), F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", ROW)).alias("best"))
    return found.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce(F.col(ROW) == F.col(f"best.{ROW}"), F.lit(True)).alias("kept"), ROW)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         join: NgramJoin = NgramJoin()) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    dropped = ngram_groups(docs, id_col, text_col, join).where("not kept")
    return without_rows(docs, dropped, id_col, text_col)
