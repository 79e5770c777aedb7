"""Spellings of the same entity brought together under one name."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagweave.functions.text import evaluate_once
from tagweave.session import ship_package

_SPACE = re.compile(r"\s+")


def bare_name(text: str) -> str:
    """The text with composed accents, in lower case, with single spaces, without spaces and punctuation at its ends."""
    text = _SPACE.sub(" ", unicodedata.normalize("NFC", text).lower())
    start, end = 0, len(text)
    while start < end and (text[start] == " " or unicodedata.category(text[start])[0] == "P"):
        start += 1
    while start < end and (text[end - 1] == " " or unicodedata.category(text[end - 1])[0] == "P"):
        end -= 1
    return text[start:end]


@F.pandas_udf(StringType())
def _bare_names(texts: pd.Series) -> pd.Series:
    return texts.map(bare_name, na_action="ignore")


def merge_variants(mentions: DataFrame) -> DataFrame:
    """(label, variant, name, mentions) for every distinct (label, text) of a table with one row per mention.

    Texts of one label are variants of an entity if they are equal after ``bare_name``; a text of which nothing
    is left is an entity of its own.  The name is the variant with most mentions, of equally frequent ones the
    first in code-point order.  Rows with a null text are no mention.

    Mentions are counted first, so only distinct texts are normalised and grouped.
    """
    ship_package(mentions.sparkSession)
    counted = mentions.where("text is not null").groupBy("label", F.col("text").alias("variant")).agg(F.count("*").alias("mentions"))
    keyed = counted.withColumn("bare", evaluate_once(_bare_names("variant"))).withColumn(
        "only", F.when(F.col("bare") == "", F.col("variant")).otherwise(""))
    key = ["label", "bare", "only"]
    names = keyed.groupBy(*key).agg(F.min(F.struct((-F.col("mentions")).alias("n"), "variant")).alias("best")).select(
        F.col("label").alias("_label"), F.col("bare").alias("_bare"), F.col("only").alias("_only"), F.col("best.variant").alias("name"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    return keyed.join(names, same).select("label", "variant", "name", "mentions")
