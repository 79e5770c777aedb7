"""Exact duplicates: texts that are equal once white space is deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.llm.rows import ROW, SPACE_CLASS, row_key, without_rows


def bare_text(text_col: str) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), f"{SPACE_CLASS}+", "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: id, keep_id, group_size, kept, text_sha256 and its row key.

    Texts are grouped by a 128-bit content hash together with the bytes
    themselves, so two texts with colliding hashes stay apart.  Each map task
    first reduces its copies to one row, which keeps huge groups cheap; rows
    then find their group through short digests.  Of a group, the longest
    original text stays, of equally long ones the smallest id (null last), and
    of those the smallest row key.

    Null and empty texts are equal.  Rows that repeat both id and text are one
    document: they share one decision, and ``drop_exact_duplicates`` keeps one
    of them.  An empty table gives an empty result; other columns don't matter.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n"),
        bare_text(text_col).alias("bare"),
        row_key(id_col, text_col).alias(ROW),
    )
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("id").isNull().alias("unnamed"), F.col("id").alias("id"), ROW))
    groups = (
        texts.groupBy(F.md5("bare").alias("digest"), "bare")
        .agg(best.alias("best"), F.count("*").alias("group_size"))
        .select("digest", F.sha2("bare", 256).alias("text_sha256"), F.col("best.id").alias("keep_id"),
                F.col(f"best.{ROW}").alias("keep_row"), "group_size")
    )
    members = texts.select("id", ROW, F.md5("bare").alias("digest"), F.sha2("bare", 256).alias("text_sha256"))
    return members.join(groups, ["digest", "text_sha256"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col(ROW) == F.col("keep_row")).alias("kept"), "text_sha256", ROW)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    dropped = exact_duplicates(docs, id_col, text_col).where("not kept")
    return without_rows(docs, dropped, id_col, text_col)
