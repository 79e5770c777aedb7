"""Annotation jobs over the posts, documents and conversations tables.

Each job takes a SparkSession and the folder holding the tables, and returns
a DataFrame.  Extraction is a per-row projection, so none of these jobs
shuffles the texts, except where one row per post version is asked for
(a shuffle of the small span rows) or texts are de-duplicated.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tagweave.functions.text import utc_day
from tagweave.operators import reshape
from tagweave.operators.graph import connected_components
from tagweave.operators.annotate import annotate, annotate_to_files, extract_distinct, extract_entities, spread
from tagweave.operators.extractors import LexiconExtractor, PatternExtractor
from tagweave.operators.labels import label_column_name
from tagweave.operators.redact import redact
from tagweave.operators.rows import distinct_versions, filter_text
from tagweave.operators.signals import reporting_ratios
from tagweave.session import ensure_checkpoint_dir
from tagweave.sources.tables import read_table

# The four fixed patterns of the shared-document jobs (Java regex syntax, case-sensitive).
FIXED_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "ip address": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "phone number": r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}",
    "license": r"Apache License|MIT License|GNU General Public License|CC BY-NC",
}

# Label list of the pattern-rule runs, in output order.
PATTERN_LABELS = ["email", "ip address", "phone number", "license", "url", "dosage"]
# Label list of the dictionary runs (label set 1), in output order.
LEXICON_LABELS = ["drug name", "manufacturer", "symptom", "agency"]
# The four labels of the file-annotation jobs.
FILE_LABELS = ["email", "ip address", "phone number", "license"]

DEFAULT_THRESHOLD = 0.4
WIDE_FILTER = "quorvex|port velane"
# Extractor input bound of the error-tolerant job, in code points.
MAX_INPUT_CHARS = 20_000

VERSION_KEY = ["post_id", "ingested_at"]


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def pattern_extractor(spark: SparkSession, data_dir: str, **kw) -> PatternExtractor:
    return PatternExtractor.from_table(read_table(spark, data_dir, "regex_rules"), **kw)


def lexicon_extractor(spark: SparkSession, data_dir: str, **kw) -> LexiconExtractor:
    return LexiconExtractor.from_table(read_table(spark, data_dir, "lexicon"), **kw)


def _fixed_wide(df: DataFrame, keys: list[str]) -> DataFrame:
    ext = PatternExtractor.from_patterns(FIXED_PATTERNS)
    labels = list(FIXED_PATTERNS)
    names = [label_column_name(l) for l in labels]
    found = ext.label_matches_frame(spread(df.select(*keys, "text")), "text", labels, names)
    return found.select(*keys, *[F.array_join(n, ", ").alias(n) for n in names])


def pattern_annotate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """documents annotated with the four fixed patterns, one joined column per label.

    Each label is matched on its own (matches of different labels may
    overlap), so this is the fast path: the matches of each label, with no
    offsets or resolution.
    """
    return _fixed_wide(read_table(spark, data_dir, "documents"), ["doc_id"])


PATTERN_ANNOTATE_DOCUMENTS_SQL = """
SELECT doc_id,
  coalesce(array_to_string(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}'), ', '), '') AS email,
  coalesce(array_to_string(regexp_extract_all(text, '[0-9]{1,3}(?:\\.[0-9]{1,3}){3}'), ', '), '') AS ip_address,
  coalesce(array_to_string(regexp_extract_all(text, '\\+1 \\([0-9]{3}\\) [0-9]{3}-[0-9]{4}'), ', '), '') AS phone_number,
  coalesce(array_to_string(regexp_extract_all(text, 'Apache License|MIT License|GNU General Public License|CC BY-NC'), ', '), '') AS license
FROM documents
"""


def annotate_conversation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation turn annotated with the four fixed patterns."""
    return _fixed_wide(read_table(spark, data_dir, "conversations"), ["conv_id", "turn", "role"])


ANNOTATE_CONVERSATION_TURNS_SQL = PATTERN_ANNOTATE_DOCUMENTS_SQL.replace(
    "SELECT doc_id,", "SELECT conv_id, turn, role,").replace("FROM documents", "FROM conversations")


def _long(df: DataFrame, extractor, labels, threshold) -> DataFrame:
    ann = extract_entities(spread(df.select(*VERSION_KEY, "text")), "text", extractor, labels, threshold)
    spans = reshape.to_long(ann, VERSION_KEY, "entities")
    # One row per post version: re-deliveries repeat the same spans, so the
    # de-duplication shuffles span rows only, never the texts.
    return spans.dropDuplicates(VERSION_KEY + ["start"])


def pattern_entities_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern-rule entities of every post version, overlaps resolved, one row each."""
    return _long(posts(spark, data_dir), pattern_extractor(spark, data_dir), PATTERN_LABELS, DEFAULT_THRESHOLD)


def lexicon_entities_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary entities of every post version, overlaps resolved, one row each."""
    return _long(posts(spark, data_dir), lexicon_extractor(spark, data_dir), LEXICON_LABELS, DEFAULT_THRESHOLD)


def annotate_table_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered posts with one joined text column per pattern label."""
    ext = pattern_extractor(spark, data_dir)
    ext.check(spark, PATTERN_LABELS, DEFAULT_THRESHOLD)
    df = spread(filter_text(posts(spark, data_dir), "text", WIDE_FILTER))
    return annotate(df, "text", PATTERN_LABELS, ext, DEFAULT_THRESHOLD, form="wide")


def annotate_table_wide_to_files(spark: SparkSession, data_dir: str, out_dir: str):
    """The same annotation as :func:`annotate_table_wide`, run as a whole job.

    Labels and the filter are checked before any data is read; the result
    is written once as UTF-8 CSV with a header and as one-sheet XLSX
    workbooks (texts as plain strings) below ``out_dir``; returns the rows
    processed, the rows failed and the elapsed time.
    """
    return annotate_to_files(spread(posts(spark, data_dir)), "text", PATTERN_LABELS,
                             pattern_extractor(spark, data_dir), DEFAULT_THRESHOLD, out_dir,
                             filter_pattern=WIDE_FILTER)


def _version_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary entities of every post version.

    Each row is extracted where it lies and re-deliveries are dropped
    afterwards by key, so only the compact entity arrays are shuffled.
    """
    df = spread(posts(spark, data_dir).select(*VERSION_KEY, "text"))
    ann = extract_entities(df, "text", lexicon_extractor(spark, data_dir), LEXICON_LABELS, DEFAULT_THRESHOLD)
    return ann.select(*VERSION_KEY, "entities").dropDuplicates(VERSION_KEY)


def annotate_label_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One array of entity texts per dictionary label for every post version."""
    return reshape.to_arrays(_version_entities(spark, data_dir), "entities", LEXICON_LABELS)


def entities_of_one_label(spark: SparkSession, data_dir: str, label: str = "symptom") -> DataFrame:
    """Texts of one label's entities after extraction with the full label list."""
    ann = _version_entities(spark, data_dir)
    return ann.select(*VERSION_KEY, reshape.texts_of_label("entities", label).alias(label + "s"))


def annotate_distinct_texts(spark: SparkSession, data_dir: str, threshold: float = 0.3,
                            observation: Observation | None = None) -> DataFrame:
    """Dictionary annotation extracting each distinct text once, attached to every row.

    Pass an ``Observation`` to learn, after the first action, how many
    distinct texts were extracted (``distinct_texts``).
    """
    df = posts(spark, data_dir).select(*VERSION_KEY, "text")
    ann = extract_distinct(df, "text", lexicon_extractor(spark, data_dir), LEXICON_LABELS, threshold,
                           observation=observation)
    out = reshape.to_wide(ann.drop("_error"), "_entities", LEXICON_LABELS)
    return out.select(*VERSION_KEY, "text", *[label_column_name(l) for l in LEXICON_LABELS])


def error_tolerant_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern annotation whose extractor rejects texts over 20,000 code points.

    A rejected row gets status 'error', its message and empty label columns;
    the job goes on.
    """
    ext = pattern_extractor(spark, data_dir, max_chars=MAX_INPUT_CHARS)
    df = spread(posts(spark, data_dir).select(*VERSION_KEY, "text"))
    out = annotate(df, "text", PATTERN_LABELS, ext, DEFAULT_THRESHOLD, form="wide", status=True)
    return out.select(*VERSION_KEY, "status", "error", *[label_column_name(l) for l in PATTERN_LABELS])


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line summary of the error-tolerant run.

    All counters come from one aggregation over the annotated rows (distinct
    texts by a two-phase distinct aggregate); the wall time covers that run.
    """
    t0 = time.time()
    ext = pattern_extractor(spark, data_dir, max_chars=MAX_INPUT_CHARS)
    df = spread(posts(spark, data_dir).select("text"))
    ann = extract_entities(df, "text", ext, PATTERN_LABELS, DEFAULT_THRESHOLD, error_col="error")
    ok = F.col("error").isNull()
    n_ent = F.size("entities")
    row = ann.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count("error").alias("rows_failed"),
        F.count(F.when(F.col("text").isNull() | (F.col("text") == ""), 1)).alias("rows_null_or_empty"),
        F.count(F.when(ok & (n_ent > 0), 1)).alias("rows_with_entity"),
        F.sum(F.when(ok, n_ent).otherwise(0)).cast("long").alias("entities"),
        F.count_distinct(F.sha2("text", 256)).alias("distinct_texts"),
    ).first()
    elapsed = time.time() - t0
    return spark.createDataFrame(
        [(row.rows_in, row.rows_failed, row.rows_null_or_empty, row.rows_with_entity, row.entities or 0,
          row.distinct_texts, float(elapsed))],
        "rows_in bigint, rows_failed bigint, rows_null_or_empty bigint, rows_with_entity bigint, "
        "entities bigint, distinct_texts bigint, elapsed_seconds double")


# --------------------------------------------------------------------------
# Aggregates over extracted entities
# --------------------------------------------------------------------------

def _latest_with_entities(df: DataFrame, extractor, labels, threshold, carry: list[str]) -> DataFrame:
    """Entities of each post's latest version, plus the carried columns.

    Every row is extracted where it lies and only the compact entity arrays
    are shuffled to pick each post's latest version, so texts never cross the
    network.  Re-deliveries and superseded edits cost extraction time only.
    """
    ann = extract_entities(spread(df.select("post_id", "ingested_at", *carry, "text")), "text",
                           extractor, labels, threshold)
    packed = F.struct("ingested_at", *carry, "entities")
    latest = ann.groupBy("post_id").agg(F.max_by(packed, "ingested_at").alias("_v"))
    return latest.select("post_id", *[F.col(f"_v.{c}").alias(c) for c in ["ingested_at", *carry, "entities"]])


def entity_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, rows with an entity, and mentions of each pattern label."""
    df = spread(posts(spark, data_dir).select("source_file", "text"))
    ann = extract_entities(df, "text", pattern_extractor(spark, data_dir), PATTERN_LABELS, DEFAULT_THRESHOLD)
    counts = [F.sum(F.size(reshape.texts_of_label("entities", l))).cast("long").alias(label_column_name(l))
              for l in PATTERN_LABELS]
    return ann.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.size("entities") > 0, 1)).alias("rows_with_entity"),
        *counts)


def entity_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern mentions and posts per UTC posting day and label, latest versions only."""
    latest = _latest_with_entities(posts(spark, data_dir), pattern_extractor(spark, data_dir), PATTERN_LABELS,
                                   DEFAULT_THRESHOLD, ["posted_at"])
    ents = latest.where(F.col("posted_at").isNotNull()).select(
        "post_id", utc_day("posted_at").alias("day"), F.explode("entities").alias("e"))
    return ents.groupBy("day", F.col("e.label").alias("label")).agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("post_id").alias("posts"))


def author_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary mentions and posts per author and label, latest versions only."""
    latest = _latest_with_entities(posts(spark, data_dir), lexicon_extractor(spark, data_dir), LEXICON_LABELS,
                                   DEFAULT_THRESHOLD, ["author"])
    ents = latest.where(F.col("author").isNotNull()).select("author", "post_id", F.explode("entities").alias("e"))
    return ents.groupBy("author", F.col("e.label").alias("label")).agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("post_id").alias("posts"))


def _latest_lexicon_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = _latest_with_entities(posts(spark, data_dir), lexicon_extractor(spark, data_dir), LEXICON_LABELS,
                                   DEFAULT_THRESHOLD, [])
    return latest.select("post_id", F.explode("entities").alias("e")).select(
        "post_id", F.col("e.label").alias("label"), F.lower("e.text").alias("entity"))


def top_entities_per_label(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most mentioned (lower-cased) dictionary entities of each label.

    The rank filter on a window lets Spark apply a per-task group limit
    before the shuffle, so at most k rows per label leave each task.
    """
    counts = _latest_lexicon_mentions(spark, data_dir).groupBy("label", "entity").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("post_id").alias("posts"))
    w = Window.partitionBy("label").orderBy(F.col("mentions").desc(), F.col("entity"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("label", "rank", "entity", "mentions", "posts"))


MIN_SHARED_POSTS = 2


def _node_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(a, b, n_posts): pairs of distinct nodes (label, entity) found in the same posts.

    Each post's distinct nodes are sorted once and paired inside the row, so
    the only shuffle is the pair count, combined map-side.  The pairs of one
    post grow with the square of its distinct entities, which one text bounds.
    """
    mentions = _latest_lexicon_mentions(spark, data_dir)
    nodes = mentions.groupBy("post_id").agg(
        F.array_sort(F.collect_set(F.struct("label", "entity"))).alias("nodes"))
    pairs = nodes.select("post_id", F.explode(F.flatten(F.transform(
        "nodes", lambda a, i: F.transform(F.slice("nodes", i + 2, F.size("nodes")),
                                           lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p"))
    return (pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b"))
            .agg(F.count(F.lit(1)).alias("n_posts"))
            .where(F.col("n_posts") >= MIN_SHARED_POSTS))


def entity_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different entities mentioned together in at least two posts."""
    return _node_pairs(spark, data_dir).select(
        F.col("a.label").alias("label_a"), F.col("a.entity").alias("entity_a"),
        F.col("b.label").alias("label_b"), F.col("b.entity").alias("entity_b"), "n_posts")


def entity_cooccurrence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of entities linked by repeated co-mention, named by their smallest node."""
    cc = connected_components(_node_pairs(spark, data_dir), "a", "b")
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return cc.join(sizes, "component").select(
        F.col("node.label").alias("label"), F.col("node.entity").alias("entity"),
        F.concat(F.col("component.label"), F.lit("|"), F.col("component.entity")).alias("component"),
        "size")


def approx_top_entities(spark: SparkSession, data_dir: str, share: float = 0.0075) -> DataFrame:
    """Frequent dictionary entities over every posts row, in one pass over posts.

    Mentions are counted per (label, lower-cased entity) with map-side
    combining, so memory per task is bounded by its distinct entities and
    the counts are exact (zero error).  The count table is checkpointed, its
    total taken, and entities at or above ``share`` of all mentions kept; the
    default lies between the 0.5% floor and the 1% guarantee.
    """
    ensure_checkpoint_dir(spark)
    df = spread(posts(spark, data_dir).select("text"))
    ann = extract_entities(df, "text", lexicon_extractor(spark, data_dir), LEXICON_LABELS, DEFAULT_THRESHOLD)
    counts = (ann.select(F.explode("entities").alias("e"))
              .groupBy(F.col("e.label").alias("label"), F.lower("e.text").alias("entity"))
              .agg(F.count(F.lit(1)).alias("n"))).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(share * total)).select(
        "label", "entity", F.col("n").cast("double").alias("approx_mentions"))


# Labels of personal data, in order of preference.
PERSONAL_LABELS = ["email", "ip address", "phone number"]


def redact_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All post versions with e-mail addresses, IP addresses and phone numbers masked, so that texts can be shared."""
    versions = distinct_versions(posts(spark, data_dir).select(*VERSION_KEY, "text"), VERSION_KEY)
    extractor = pattern_extractor(spark, data_dir)
    extractor.check(spark, PERSONAL_LABELS, DEFAULT_THRESHOLD)
    return redact(versions, "text", extractor, PERSONAL_LABELS, DEFAULT_THRESHOLD)


def drug_symptom_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symptoms that texts mention with one drug more often than with others, a first sign of side effects.

    A text counts once, however many posts carry it.
    """
    df = posts(spark, data_dir).withColumn("digest", F.sha2("text", 256))
    latest = _latest_with_entities(df, lexicon_extractor(spark, data_dir), LEXICON_LABELS, DEFAULT_THRESHOLD, ["digest"])
    named = {c: F.array_distinct(F.transform(reshape.texts_of_label("entities", label), F.lower))
             for c, label in (("drug", "drug name"), ("symptom", "symptom"))}
    reports = latest.select("digest", *[v.alias(c) for c, v in named.items()]).where(F.size("drug") > 0).dropDuplicates(["digest"])
    return reporting_ratios(reports, "drug", "symptom")


def entity_counts_by_channel_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary mentions and posts per channel, language and label, latest versions only.

    Tags such as EN and en-GB are one language; posts without a tag are 'und'.
    """
    latest = _latest_with_entities(posts(spark, data_dir), lexicon_extractor(spark, data_dir), LEXICON_LABELS,
                                   DEFAULT_THRESHOLD, ["channel", "lang"])
    tag = F.regexp_replace(F.lower("lang"), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    language = F.coalesce(F.nullif(F.regexp_replace(tag, r"(?s)[-_].*", ""), F.lit("")), F.lit("und"))
    ents = latest.select("channel", language.alias("language"), "post_id", F.explode("entities").alias("e"))
    return ents.groupBy("channel", "language", F.col("e.label").alias("label")).agg(
        F.count("*").alias("mentions"), F.count_distinct("post_id").alias("posts"))
