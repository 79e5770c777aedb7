"""Identity of document rows, and keeping only the rows that a decision leaves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Regex class of the characters that separate words: space and tab to carriage return.
SPACE_CLASS = r"[ \t-\r]"

ROW = "_row"


def row_key(id_col: str, text_col: str) -> Column:
    """128-bit key of a row's id and text, as 16 bytes; equal rows share it, and nulls are allowed in both."""
    halves = F.xxhash64(F.col(id_col), F.col(text_col)), F.xxhash64(F.lit(1), F.col(id_col), F.col(text_col))
    return F.unhex(F.concat(*[F.lpad(F.hex(h), 16, "0") for h in halves]))


def without_rows(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents whose row key is not in ``dropped[_row]``, each once, with all their columns.

    Copies of a row are dropped before the join, so that they don't meet in one task.
    """
    once = docs.withColumn(ROW, row_key(id_col, text_col)).dropDuplicates([ROW])
    return once.join(dropped.select(ROW), ROW, "left_anti").select(*docs.columns)
