"""License texts and mentions inside documents, found by diagonal voting.

If a text quotes a template, the quoted words keep their distance: place in the
text minus place in the template, the diagonal, is the same for all of them.
So every two-word run of every text is joined to its places in the templates,
matches are counted by diagonal, neighbouring diagonals are merged (a word was
added or left out), and spans with enough of the template count as found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.llm.rows import ROW, row_key
from tagweave.llm.wordscan import NOT_LOWER_ALNUM, scan_words, slices
from tagweave.session import ship_package


@dataclass(frozen=True)
class Template:
    """exact: all words must stand consecutively; otherwise a share of them in about this order is enough."""

    label: str
    text: str
    exact: bool = False


#: Short mentions, and the passages that identify common licenses.
TEMPLATES = (
    Template("mit", "mit license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction"""),
    Template("apache", """you may not use this file except in compliance with the License. You may obtain a copy of the
        License at http://www.apache.org/licenses/LICENSE-2.0"""),
    Template("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation"""),
    Template("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met"""),
)

#: Share of a long template's two-word runs that a span must have.
ENOUGH = 0.6

#: Matches that a diagonal of a long template needs before it can be merged, and how far merged ones lie apart.
VOTES, APART = 3, 3


def _template_runs(templates: tuple[Template, ...]) -> tuple[list[tuple[int, int, int]], list[int]]:
    """(hash, template, place) of every two-word run, and the runs of each template."""
    words = scan_words(pa.array([t.text for t in templates]), NOT_LOWER_ALNUM, lower=True)
    at, runs = words.grams(2)
    rows = words.rows()[at]
    places = list(zip(runs.astype(np.int64).tolist(), rows.tolist(), (at - words.first[rows]).tolist(), strict=True))
    return places, np.bincount(rows).tolist()


def _text_runs(docs: DataFrame) -> DataFrame:
    """(_row, at, run): every two-word run of every text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = scan_words(part["text"], NOT_LOWER_ALNUM, lower=True)
            at, runs = words.grams(2)
            rows = words.rows()[at] if len(at) else at
            yield pa.RecordBatch.from_pydict({
                ROW: part[ROW].take(pa.array(rows)), "at": at - words.first[rows], "run": runs.astype(np.int64)})

    return docs.mapInArrow(find, f"{ROW} binary, at long, run long")


def _word_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = scan_words(part["text"], NOT_LOWER_ALNUM, lower=True)
            yield pa.RecordBatch.from_arrays([part[ROW], pa.array(words.counts(), pa.int64())], [ROW, "n_words"])

    return docs.mapInArrow(count, f"{ROW} binary, n_words long")


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """(_row, label, exact, first, last, share) of every span found; places count words from 0.

    Words are runs of digits, lower-case letters (A-Z counts as a-z) and characters
    beyond ASCII.  Null and empty texts have no spans; equal rows share a key
    and their spans.
    """
    spark = docs.sparkSession
    ship_package(spark)
    places, sizes = _template_runs(templates)
    known = spark.createDataFrame(places, "run long, template int, place int")
    about = spark.createDataFrame(
        [(i, t.label, t.exact, sizes[i]) for i, t in enumerate(templates)],
        "template int, label string, exact boolean, size int")
    texts = docs.select(row_key(id_col, text_col).alias(ROW), F.col(text_col).alias("text"))
    diagonals = (
        _text_runs(texts).join(F.broadcast(known), "run")
        .groupBy(ROW, "template", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.countDistinct("at").alias("votes"), F.min("at").alias("first"), (F.max("at") + 1).alias("last"))
        .join(F.broadcast(about), "template")
        .where(F.when(F.col("exact"), F.col("votes") == F.col("size")).otherwise(F.col("votes") >= VOTES))
    )
    in_order = Window.partitionBy(ROW, "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > APART)
    return (
        diagonals.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(in_order))
        .groupBy(ROW, "label", "exact", "size", "template", "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"),
             F.least(F.sum("votes") / F.col("size"), F.lit(1.0)).alias("share"))
        .where((F.col("share") >= ENOUGH) & (F.col("last") - F.col("first") <= 2 * F.col("size")))
        .select(ROW, "label", "exact", "first", "last", "share")
    )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """For every row: id, n_words, mentions (places of exact templates), their first and last start, labels, score.

    mention_labels has the labels of the mentions, labels those of all spans, each
    sorted and joined by commas.  score is the largest share of a template
    that one span has, 0 without spans.
    """
    spans = license_spans(docs, id_col, text_col, templates)
    found = spans.groupBy(ROW).agg(
        F.count_if("exact").alias("mentions"),
        F.min(F.when(F.col("exact"), F.col("first"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("mention_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"))
    texts = docs.select(row_key(id_col, text_col).alias(ROW), F.col(text_col).alias("text"))
    ids = docs.select(row_key(id_col, text_col).alias(ROW), F.col(id_col).alias("id"))
    return (
        ids.join(_word_counts(texts).dropDuplicates([ROW]), ROW).join(found, ROW, "left")
        .select(F.col("id").alias(id_col), "n_words", F.coalesce("mentions", F.lit(0)).alias("mentions"),
                "first_word", "last_word", F.coalesce("mention_labels", F.lit("")).alias("mention_labels"),
                F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
    )
