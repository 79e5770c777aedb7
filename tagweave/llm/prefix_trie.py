"""The tree of conversation beginnings: which conversations start alike, and what sharing that would save.

A node is a distinct sequence of first turns.  Its digest combines the digests of
its turns and their places, so a conversation yields one small row for each of its
beginnings, and texts are never shuffled.

1. A count-min sketch counts the digests of all beginnings.  It never counts too
   little: a beginning counted once belongs to one conversation, and so does
   everything after it.  Such tails are complete where they are.  It may count
   too much, so a beginning that seems shared can continue one that is not.
2. Only beginnings that may be shared are shuffled and grouped exactly.
3. Each node is charged to its smallest conversation.  Sums over a subtree are then
   sums over its members, each counting the nodes charged to it from there on.

No conversation, first turn or group of equal conversations has to fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tagweave.llm.running import PART, in_parts, running
from tagweave.session import ship_package, staged

#: Counters in each of the four rows of the sketch, whose size doesn't depend on the input.
WIDTH = 1 << 18

#: Conversations that meet a common beginning in one task to learn its name, about.
MEETING = 10_000

#: Ids that are written together before a node's list of ids is hashed.
IDS_TOGETHER = 4096

_NODE = ["node_a", "node_b"]


def _counters(a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Places of every digest in the four rows of the sketch."""
    a, b = a.view(np.uint64), b.view(np.uint64)
    return np.stack([((a + np.uint64(i) * b) % np.uint64(width)).astype(np.int64) + i * width for i in range(4)])


def _sketch(beginnings: DataFrame, width: int) -> np.ndarray:
    """Count all digests."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(4 * width, np.int64)
        for batch in batches:
            at = _counters(batch["node_a"].to_numpy(), batch["node_b"].to_numpy(), width)
            counters += np.bincount(at.ravel(), minlength=len(counters))
        used = np.flatnonzero(counters)
        yield pa.RecordBatch.from_pydict({"counter": used, "n": counters[used]})

    found = (beginnings.select(*_NODE).mapInArrow(count, "counter long, n long")
             .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    counters = np.zeros(4 * width, np.int64)
    counters[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counters


def _estimated(beginnings: DataFrame, width: int) -> DataFrame:
    """Add times and parent_times: how often a beginning and the one before it occur, or more."""
    known = beginnings.sparkSession.sparkContext.broadcast(_sketch(beginnings, width))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prefix in ("", "parent_"):
                at = _counters(*[batch[f"{prefix}{n}"].to_numpy() for n in _NODE], width)
                batch = batch.append_column(f"{prefix}times", pa.array(known.value[at].min(0)))
            yield batch

    schema = StructType([*beginnings.schema, *[StructField(c, LongType()) for c in ("times", "parent_times")]])
    return beginnings.mapInArrow(look_up, schema)


def _beginnings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and number of first turns, from 0: digests of these turns and of all but the last."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    small = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.length(text).cast("long").alias("chars"),
        F.xxhash64(role, text).alias("text_a"), F.xxhash64(F.lit(1), role, text).alias("text_b"))
    order = ["turn", "role", "text_a", "text_b"]
    placed = running(in_parts(small, ["conv_id", *order], "trie-turns"), "conv_id", order, {"depth": F.lit(1).cast("long")})
    own = {f"own_{s}": F.xxhash64("depth", f"text_{s}") for s in "ab"}
    digests = running(placed.withColumns(own), "conv_id", ["depth"],
                      {f"node_{s}": F.col(f"own_{s}") for s in "ab"}, F.bit_xor)
    columns = ["conv_id", PART, "depth", "chars", "is_end", *_NODE, *[f"parent_{n}" for n in _NODE]]
    paths = digests.withColumns(
        {f"parent_node_{s}": F.col(f"node_{s}").bitwiseXOR(F.col(f"own_{s}")) for s in "ab"}
        | {"is_end": (F.col("depth") == F.col("depth_all")).cast("long")}).select(*columns)
    zero = F.lit(0).cast("long")
    starts = paths.where("depth = 1").select("conv_id", PART, zero.alias("is_end"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        starts = starts.unionByName(ids.join(starts, "conv_id", "left_anti").select(
            "conv_id", F.lit(0).alias(PART), F.lit(1).cast("long").alias("is_end")))
    roots = starts.withColumns({c: zero for c in columns if c not in starts.columns})
    return paths.unionByName(roots)


def _id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids of each node in ascending order, joined by commas.

    Ids are sorted and written in short lists all over the cluster; one task then hashes the lists of a node as they pass.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            for a, b, ids in zip(*[batch[c].to_pylist() for c in (*_NODE, "ids")], strict=True):
                if node == (a, b):
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield _rows(done)
            done = []
        yield _rows([(*node, state.hexdigest())] if node else [])

    def _rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"node_a": a, "node_b": b, "ends_sha256": d} for a, b, d in found],
            pa.schema({"node_a": pa.int64(), "node_b": pa.int64(), "ends_sha256": pa.string()}))

    lists = (ends.groupBy(*_NODE, F.floor(F.col("conv_id") / IDS_TOGETHER).alias("at"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))
    return (lists.repartition(*_NODE).sortWithinPartitions(*_NODE, "at")
            .mapInArrow(digest, "node_a long, node_b long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one on.

    turns: conv_id (a whole number), turn, role, text.  Turns follow each other by turn, null first;
    those with the same number by role, then in an order that depends on their text alone.  A null role
    or text counts as empty.  Turns with a null conv_id belong to no conversation.  A repeated row is a
    turn of its own.  conversations: ids that may have no turns; they begin with nothing.
    Without any conversation there is no row.

    Returns conv_id (the smallest member), depth (number of turns), parent_conv_id (null at depth 0),
    n_convs (members: conversations that begin so), n_children (beginnings one turn longer), n_leaves
    (beginnings from this one on that no conversation continues), saved_chars (characters of last turns,
    each once for every member but the first, summed from this beginning on) and ends_sha256 (digest of
    the ids, ascending and joined by commas, of members without further turns).
    """
    ship_package(turns.sparkSession)
    seen = staged(_estimated(staged(_beginnings(turns, conversations), "trie-beginnings"), width), "trie-seen")
    alone, shared = seen.where("times = 1"), seen.where("times > 1")
    facts = ["depth", "chars", "times", "parent_times", *[f"parent_{n}" for n in _NODE]]
    nodes = staged(shared.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("is_end").alias("n_ends"),
        *[F.min(c).alias(c) for c in facts]), "trie-nodes")

    charged = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saves"),
                           (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaf"))
    path = shared.join(charged, ["conv_id", "depth"], "left").select("conv_id", PART, "depth", *_NODE, "saves", "leaf").union(
        alone.where("is_end = 1").select("conv_id", PART, "depth", F.lit(None), F.lit(None), F.lit(0), F.lit(1)))
    onwards = running(path, "conv_id", ["depth"], {
        "saved_chars": F.coalesce("saves", F.lit(0)), "n_leaves": F.coalesce("leaf", F.lit(0))}, backwards=True)
    sums = onwards.where("node_a is not null").groupBy(*_NODE).agg(
        F.sum("saved_chars").alias("saved_chars"), F.sum("n_leaves").alias("n_leaves"))

    # Beginnings that continue a shared one learn its name; many may continue the same one, so it comes in copies.
    columns = ["conv_id", "depth", "parent_times", *_NODE, *[f"parent_{n}" for n in _NODE], "is_end"]
    first_alone = alone.where("parent_times > 1 and depth > 0").select(*columns)
    continuing = nodes.where("depth > 0").withColumn("is_end", F.lit(None).cast("long")).select(*columns).union(first_alone)
    copies = F.floor(F.col("times") / MEETING)
    names = nodes.select(*[F.col(n).alias(f"parent_{n}") for n in _NODE], F.col("conv_id").alias("parent_conv_id"),
                         F.explode(F.sequence(F.lit(0).cast("long"), copies)).alias("copy"))
    named = continuing.withColumn(
        "copy", F.pmod(F.xxhash64("conv_id", "depth"), F.floor(F.col("parent_times") / MEETING) + 1)).join(
        names, ["parent_node_a", "parent_node_b", "copy"])
    children = continuing.groupBy(*[F.col(f"parent_{n}").alias(n) for n in _NODE]).agg(F.count("*").alias("n_children"))

    no_ids = F.sha2(F.lit(""), 256)
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    of_shared = (
        nodes.join(named.where("is_end is null").select(*_NODE, "parent_conv_id"), _NODE, "left")
        .join(children, _NODE, "left").join(sums, _NODE).join(_id_digests(shared.where("is_end = 1")), _NODE, "left")
        .withColumns({"parent_conv_id": F.when((F.col("parent_times") == 1) & (F.col("depth") > 0), F.col("conv_id"))
                      .otherwise(F.col("parent_conv_id")),
                      "n_children": F.coalesce("n_children", F.lit(0)), "ends_sha256": F.coalesce("ends_sha256", no_ids)}))
    tails = (
        named.where("is_end is not null").select("conv_id", "depth", "parent_conv_id", "is_end")
        .union(alone.where("parent_times = 1 or depth = 0").select(
            "conv_id", "depth", F.when(F.col("depth") > 0, F.col("conv_id")), "is_end"))
        .withColumns({"n_convs": F.lit(1), "n_children": 1 - F.col("is_end"), "n_leaves": F.lit(1), "saved_chars": F.lit(0),
                      "ends_sha256": F.when(F.col("is_end") == 1, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(no_ids)}))
    return of_shared.select(*result).union(tails.select(*result))
