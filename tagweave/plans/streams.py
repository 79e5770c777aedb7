"""Stream, restart and incremental jobs over the posts, run_rows and spans tables.

Each job streams a table of the data folder through its Structured
Streaming query to completion, with checkpoints and sinks in a fresh folder
below the cluster's checkpoint root, and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagweave.functions.text import utc_day
from tagweave.operators import reshape
from tagweave.operators.annotate import extract_entities, spread
from tagweave.plans.annotation import DEFAULT_THRESHOLD, PATTERN_LABELS, pattern_extractor
from tagweave.plans.runs import DEDUPE_SPAN_RETRIES_SQL
from tagweave.session import scratch_path
from tagweave.sources.tables import read_table
from tagweave.streaming import jobs as J


def _table_files(data_dir: str, name: str) -> str:
    """A pattern for a table that is one file or a folder of files; streams refuse the plain path of one file."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return J.read_stream(spark, _table_files(data_dir, name), read_table(spark, data_dir, name).schema)


def annotate_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts annotated as they stream in, each version appended to the sink once."""
    base = scratch_path(spark, "post-stream")
    stream = _table_stream(spark, data_dir, "posts")
    ext = pattern_extractor(spark, data_dir)
    ext.check(spark, PATTERN_LABELS, DEFAULT_THRESHOLD)
    J.annotate_stream_once(stream, ext, PATTERN_LABELS, DEFAULT_THRESHOLD, base + "/sink", base + "/checkpoint")
    return J.annotated_versions(spark, base + "/sink", PATTERN_LABELS)


def label_counts_stream_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly posting-time windows of pattern mentions over the post stream."""
    base = scratch_path(spark, "window-counts")
    stream = _table_stream(spark, data_dir, "posts")
    ext = pattern_extractor(spark, data_dir)
    J.window_counts_stream(stream, ext, PATTERN_LABELS, DEFAULT_THRESHOLD, base + "/sink", base + "/checkpoint")
    return J.window_counts(spark, base + "/sink")


def run_log_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-run counts of succeeded and failed rows from the streamed run log."""
    base = scratch_path(spark, "run-log")
    stream = _table_stream(spark, data_dir, "run_rows")
    J.run_log_stream(stream, base + "/pairs", base + "/counts", base + "/checkpoint")
    return J.read_run_counts(spark, base + "/counts")


def span_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity stream of retried tasks upserted into one row per emitted entity."""
    base = scratch_path(spark, "span-stream")
    stream = _table_stream(spark, data_dir, "spans")
    J.span_dedupe_stream(stream, base + "/sink", base + "/checkpoint")
    return J.read_deduped_spans(spark, base + "/sink")


def annotate_with_restart(spark: SparkSession, data_dir: str, table: str | None = None,
                          checkpoint: str | None = None, files_per_batch: int = 100) -> DataFrame:
    """All posts annotated into a written table; a stopped run resumes where it stopped.

    Pass the same ``table`` and ``checkpoint`` again to resume a stopped run: it
    skips the batches of ``files_per_batch`` input files that were committed.
    """
    base = scratch_path(spark, "restart")
    table = table or base + "/table"
    checkpoint = checkpoint or base + "/checkpoint"
    schema = read_table(spark, data_dir, "posts").schema
    ext = pattern_extractor(spark, data_dir)
    ext.check(spark, PATTERN_LABELS, DEFAULT_THRESHOLD)
    return J.annotate_to_table(spark, _table_files(data_dir, "posts"), schema, ext, PATTERN_LABELS, DEFAULT_THRESHOLD,
                               table, checkpoint, max_files_per_trigger=files_per_batch)


def annotate_incremental_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Posts annotated in daily batches (by UTC ingestion day), merged by post_id.

    Every row is annotated in one pass and each day's rows are written as
    that day's batch part of the target; the target resolves each post_id to
    its latest version, the state that merging the days one by one leaves.
    """
    target = target or scratch_path(spark, "upsert")
    posts = spread(read_table(spark, data_dir, "posts").select("post_id", "ingested_at", "text"))
    ext = pattern_extractor(spark, data_dir)
    ext.check(spark, PATTERN_LABELS, DEFAULT_THRESHOLD)
    ann = reshape.to_wide(extract_entities(posts, "text", ext, PATTERN_LABELS, DEFAULT_THRESHOLD),
                          "entities", PATTERN_LABELS)
    J.merge_batches(ann.withColumn("day", utc_day("ingested_at").cast("string")), target, "day")
    return J.read_merged(spark, target)


RUN_LOG_STREAM_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT run_id, post_id, attempt, status FROM run_rows),
p AS (
  SELECT run_id, post_id, max(CASE WHEN status = 'ok' THEN 1 ELSE 0 END) AS ok,
         arg_max(status, attempt) AS last, count(DISTINCT attempt) AS n_attempts
  FROM r GROUP BY run_id, post_id)
SELECT run_id, sum(ok)::BIGINT AS ok_rows, count(*) FILTER (WHERE last = 'error') AS failed_rows,
       sum(n_attempts)::BIGINT AS attempts
FROM p GROUP BY run_id
"""

# The upserted entity table equals de-duplicating every span row received.
SPAN_STREAM_DEDUPE_SQL = DEDUPE_SPAN_RETRIES_SQL
