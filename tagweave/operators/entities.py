"""Entity and candidate column types, and overlap resolution.

An extractor produces *candidates* for a text: spans with a label and a
score.  Resolution keeps a non-overlapping subset, taking candidates in rank
order (higher score, longer span, earlier start, earlier requested label,
lower rule or term id) and keeping each one that shares no character with a
span already kept.  Everything here is a column expression built from Spark's
higher-order array functions, so it runs inside the JVM on each row with no
shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTITY = T.StructType([
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
])
ENTITIES = T.ArrayType(ENTITY)

# Field order gives the rank order under the natural (ascending) struct order,
# so ``array_sort`` puts the best candidate first.
CANDIDATE = T.StructType([
    T.StructField("neg_score", T.DoubleType()),
    T.StructField("neg_len", T.IntegerType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("label_rank", T.IntegerType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
])
CANDIDATES = T.ArrayType(CANDIDATE)


def empty_candidates() -> Column:
    return F.array().cast(CANDIDATES)


def empty_entities() -> Column:
    return F.array().cast(ENTITIES)


def candidate(start: Column, end: Column, text: Column, label: Column, score: Column,
              label_rank: Column, source_id: Column) -> Column:
    return F.struct(
        (-score).cast("double").alias("neg_score"),
        (start - end).cast("int").alias("neg_len"),
        start.cast("int").alias("start"),
        label_rank.cast("int").alias("label_rank"),
        source_id.cast("long").alias("source_id"),
        end.cast("int").alias("end"),
        text.alias("text"),
        label.alias("label"),
        score.cast("double").alias("score"),
    )


def _overlaps(a, b) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def resolve_overlaps(candidates: Column) -> Column:
    """Greedy non-overlapping selection in rank order, returned sorted by start."""
    ranked = F.array_sort(candidates)
    kept = F.aggregate(
        ranked,
        empty_candidates(),
        lambda acc, c: F.when(F.exists(acc, lambda k: _overlaps(k, c)), acc)
        .otherwise(F.concat(acc, F.array(c))),
    )
    return F.array_sort(F.transform(kept, _as_entity))


def keep_all(candidates: Column) -> Column:
    """Every candidate as an entity, sorted by start then end (no resolution)."""
    return F.array_sort(F.transform(candidates, _as_entity))


def _as_entity(c) -> Column:
    return F.struct(
        c["start"].alias("start"), c["end"].alias("end"), c["text"].alias("text"),
        c["label"].alias("label"), c["score"].alias("score"))
