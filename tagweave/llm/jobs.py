"""Jobs over the tables of a data folder: each applies one operator with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm.alignment import align_tokens
from tagweave.llm.bpe import decode_ids, encode_texts
from tagweave.llm.exact_dedup import exact_duplicates
from tagweave.llm.license_scan import scan_licenses
from tagweave.llm.ngram_join import ngram_groups
from tagweave.llm.packing import pack_documents
from tagweave.llm.quality_rules import measure_quality, verdict
from tagweave.llm.repeated_passages import remove_repeated_passages
from tagweave.llm.toxicity import fit_toxicity, score_toxicity
from tagweave.llm.warc import read_warc, write_warc
from tagweave.session import scratch_path
from tagweave.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 to 8,192 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many lie in repeated 35-word windows, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are similar to 0.8 or more."""
    return ngram_groups(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one of each that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes the rules."""
    base_failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return measure_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & verdict()).alias("kept"))


def bpe_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with the word-end vocabulary and decode them, as token counts and digests."""
    path = tokenizer_file("word_bpe_49k.json")
    encoded = encode_texts(read_table(spark, data_dir, "documents"), path)
    return decode_ids(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and texts in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.col("mentions").alias("n_base"), "first_word", "last_word",
        F.col("mention_labels").alias("base_labels"), "labels", "score")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files in the scratch folder and read them back."""
    folder = scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled documents outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common these pairs of tokens are."""
    return align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                        tokenizer_file("piece_bpe_32k.model"))
