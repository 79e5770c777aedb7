"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data folder) and returns a DataFrame; all but
the last return the columns of the documents.  ``run`` writes what a stage
returns as Parquet below the shared scratch folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagweave.llm.exact_dedup import drop_exact_duplicates
from tagweave.llm.jobs import tokenizer_file
from tagweave.llm.ngram_join import drop_near_duplicates
from tagweave.llm.packing import pack_tokens
from tagweave.llm.quality_rules import keep_good_documents
from tagweave.llm.repeated_passages import drop_repeated_passages
from tagweave.session import staged
from tagweave.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return keep_good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once."""
    return drop_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of the documents in training sequences."""
    return pack_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("ngram_join", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
