"""Output shapes of an entity column.

* wide: one string per label, the label's entity texts joined by ", " in
  start order ("" when none).  Commas inside an entity are not escaped.
* arrays: one ``array<string>`` per label, which keeps commas unambiguous.
* by label: one ``map<label, array<string>>`` with every requested label.
* long: one row per entity with offsets, text, label and score.

All are projections of one array column: no shuffle, and one evaluation of
the extractor however many label columns are derived from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.functions.text import as_col
from tagweave.operators.labels import label_column_name

SEPARATOR = ", "


def texts_of_label(entities, label: str) -> Column:
    """Entity texts of one label (exact, case-sensitive), in array order."""
    ents = as_col(entities)
    return F.transform(F.filter(ents, lambda e: e["label"] == F.lit(label)), lambda e: e["text"])


def joined_texts(entities, label: str, sep: str = SEPARATOR) -> Column:
    return F.array_join(texts_of_label(entities, label), sep)


def to_wide(df: DataFrame, entities: str, labels: Sequence[str], prefix: str = "",
            sep: str = SEPARATOR, drop: bool = True) -> DataFrame:
    """Adds one joined string column per label; a same-named column is replaced."""
    cols = {label_column_name(l, prefix): joined_texts(entities, l, sep) for l in labels}
    out = df.withColumns(cols)
    return out.drop(entities) if drop else out


def to_arrays(df: DataFrame, entities: str, labels: Sequence[str], prefix: str = "",
              drop: bool = True) -> DataFrame:
    cols = {label_column_name(l, prefix): texts_of_label(entities, l) for l in labels}
    out = df.withColumns(cols)
    return out.drop(entities) if drop else out


def by_label(entities, labels: Sequence[str]) -> Column:
    """``map<label, array<string>>`` holding every requested label."""
    if not labels:
        return F.create_map().cast("map<string,array<string>>")
    args = []
    for l in labels:
        args += [F.lit(l), texts_of_label(entities, l)]
    return F.create_map(*args)


def to_by_label(df: DataFrame, entities: str, labels: Sequence[str], name: str = "entities") -> DataFrame:
    return df.withColumn(name, by_label(entities, labels))


def to_long(df: DataFrame, keys: Sequence[str], entities: str) -> DataFrame:
    """One row per entity: the key columns, then start, end, text, label, score."""
    return (df.select(*keys, F.explode(entities).alias("_e"))
            .select(*keys, "_e.start", "_e.end", "_e.text", "_e.label", "_e.score"))


def pivot_long(long_df: DataFrame, keys: Sequence[str], labels: Sequence[str], prefix: str = "",
               sep: str = SEPARATOR) -> DataFrame:
    """One row per key from one row per entity: each label's texts joined in start order.

    Entities are grouped per key with the label values given up front, so
    the pivot needs no pass to discover them; keys without an entity of a
    label get ''.  Join the result back to the input rows to keep rows that
    have no entity at all.
    """
    grouped = (long_df.groupBy(*keys).pivot("label", list(labels))
               .agg(F.array_sort(F.collect_list(F.struct("start", "end", "text"))).alias("_s")))
    return grouped.select(*keys, *[
        F.array_join(F.transform(F.coalesce(F.col(f"`{l}`"), F.array().cast(
            "array<struct<start:int,end:int,text:string>>")), lambda e: e["text"]), sep)
        .alias(label_column_name(l, prefix)) for l in labels])
