"""Jobs describing the text column: distinct values, repeats, quality, windows, sizes.

Where only the identity of a text matters (counting distinct texts and their
lengths), texts are keyed by their SHA-256 digest and length, so shuffles
carry 40 bytes per row instead of the whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.functions import text as TX
from tagweave.operators.windows import word_windows
from tagweave.sources.tables import read_table

CELL_LIMIT = 32_767
WINDOW_WORDS = 384
WINDOW_STRIDE = 320


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-null text value, compared exactly."""
    return posts(spark, data_dir).select("text").where(F.col("text").isNotNull()).distinct()


DISTINCT_TEXTS_SQL = "SELECT DISTINCT text FROM posts WHERE text IS NOT NULL"


def text_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct text value; null is a group of its own."""
    return posts(spark, data_dir).groupBy("text").agg(F.count(F.lit(1)).alias("n_rows"))


TEXT_COUNTS_SQL = "SELECT text, count(*) AS n_rows FROM posts GROUP BY text"


def dedup_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: texts, distinct texts and characters saved by de-duplication."""
    p = posts(spark, data_dir).select("source_file", "text")
    has = F.col("text").isNotNull() & (F.col("text") != "")
    per_text = (p.where(has)
                .groupBy("source_file", F.sha2("text", 256).alias("_k"))
                .agg(F.count(F.lit(1)).alias("_n"), F.max(F.length("text")).alias("_len")))
    texts = per_text.groupBy("source_file").agg(
        F.sum("_n").alias("n_texts"), F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.col("_n") * F.col("_len")).alias("chars_all"), F.sum("_len").alias("chars_distinct"))
    rows = p.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    z = F.lit(0).cast("long")
    out = rows.join(texts, "source_file", "left")
    n_texts, n_distinct = F.coalesce(F.col("n_texts"), z), F.coalesce(F.col("n_distinct"), z)
    return out.select("source_file", "n_rows", n_texts.alias("n_texts"), n_distinct.alias("n_distinct"),
                      (n_texts - n_distinct).alias("saved"),
                      F.coalesce(F.col("chars_all"), z).cast("long").alias("chars_all"),
                      F.coalesce(F.col("chars_distinct"), z).cast("long").alias("chars_distinct"))


DEDUP_SAVINGS_SQL = """
WITH t AS (SELECT source_file, text FROM posts WHERE text IS NOT NULL AND text <> ''),
d AS (SELECT source_file, count(*) AS n_texts, count(DISTINCT text) AS n_distinct,
             sum(length(text)) AS chars_all FROM t GROUP BY source_file),
dd AS (SELECT source_file, sum(length(text)) AS chars_distinct
       FROM (SELECT DISTINCT source_file, text FROM t) GROUP BY source_file),
r AS (SELECT source_file, count(*) AS n_rows FROM posts GROUP BY source_file)
SELECT r.source_file, r.n_rows, coalesce(d.n_texts, 0) AS n_texts, coalesce(d.n_distinct, 0) AS n_distinct,
       coalesce(d.n_texts, 0) - coalesce(d.n_distinct, 0) AS saved,
       coalesce(d.chars_all, 0)::BIGINT AS chars_all, coalesce(dd.chars_distinct, 0)::BIGINT AS chars_distinct
FROM r LEFT JOIN d USING (source_file) LEFT JOIN dd USING (source_file)
"""


def text_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: nulls, empties, blanks, over-long texts, line breaks, non-ASCII, astral."""
    t = F.col("text")
    return posts(spark, data_dir).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(t.isNull(), 1)).alias("null_texts"),
        F.count(F.when(TX.is_empty(t), 1)).alias("empty_texts"),
        F.count(F.when(TX.is_blank(t), 1)).alias("blank_texts"),
        F.count(F.when(F.length(t) > CELL_LIMIT, 1)).alias("over_cell_limit"),
        F.count(F.when(TX.has_line_break(t), 1)).alias("with_line_break"),
        F.count(F.when(TX.has_non_ascii(t), 1)).alias("non_ascii"),
        F.count(F.when(TX.has_astral(t), 1)).alias("beyond_bmp"),
        F.max(F.length(t)).cast("int").alias("max_length"))


# Unicode white space (the White_Space property) as an RE2 character class.
_WS_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

TEXT_QUALITY_PROFILE_SQL = rf"""
SELECT source_file, count(*) AS n_rows,
  count(*) FILTER (WHERE text IS NULL) AS null_texts,
  count(*) FILTER (WHERE text = '') AS empty_texts,
  count(*) FILTER (WHERE text <> '' AND regexp_replace(text, '{_WS_CLASS}', '', 'g') = '') AS blank_texts,
  count(*) FILTER (WHERE length(text) > 32767) AS over_cell_limit,
  count(*) FILTER (WHERE regexp_matches(text, '[\r\n]')) AS with_line_break,
  count(*) FILTER (WHERE regexp_matches(text, '[^\x00-\x7F]')) AS non_ascii,
  count(*) FILTER (WHERE regexp_matches(text, '[\x{{10000}}-\x{{10FFFF}}]')) AS beyond_bmp,
  max(length(text))::INTEGER AS max_length
FROM posts GROUP BY source_file
"""


def long_text_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping word windows (384 words, stride 320) of every post version."""
    p = posts(spark, data_dir).select("post_id", "ingested_at", "text")
    w = word_windows(p, "text", WINDOW_WORDS, WINDOW_STRIDE)
    return w.dropDuplicates(["post_id", "ingested_at", "window_no"]).select(
        "post_id", "ingested_at", "window_no", "start", "end", "n_words")


def approx_distinct_texts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null texts per source file."""
    return posts(spark, data_dir).groupBy("source_file").agg(
        F.approx_count_distinct("text", rsd=rsd).cast("double").alias("approx_distinct"))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per language tag: text count and approximate 50th, 90th and 99th length percentiles."""
    p = posts(spark, data_dir).where(F.col("text").isNotNull())
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], accuracy)
    return p.groupBy("lang").agg(F.count(F.lit(1)).alias("n_texts"), q.alias("_q")).select(
        "lang", "n_texts", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
