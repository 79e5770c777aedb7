"""Streaming and restartable annotation jobs.

All jobs are Structured Streaming queries with a checkpoint folder, run with
``Trigger.AvailableNow`` by the job functions below (the same query runs
continuously with a processing-time trigger).  Results must not depend on
arrival order, batch boundaries or restarts, so no job drops rows by a
watermark: every micro-batch is written idempotently under its batch id
(re-running a batch after a restart overwrites exactly its own output),
and results that span batches are resolved by key from those tables.
What a job keeps across batches therefore lives in tables on shared
storage, not in executor memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.operators import reshape
from tagweave.operators import spans as S
from tagweave.operators.annotate import extract_entities
from tagweave.operators.labels import label_column_name, normalize_labels

DAY_MICROS = 24 * 3600 * 1_000_000


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """The Parquet files of a folder (optionally only those matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def run_available(stream: DataFrame, each_batch, checkpoint: str) -> None:
    """Process everything available now through ``each_batch``, then stop."""
    q = (stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if _exists(spark, path) else None


# --------------------------------------------------------------------------
# Annotated post versions, each appended once
# --------------------------------------------------------------------------

VERSION = ["post_id", "ingested_at"]


def annotate_stream_once(stream: DataFrame, extractor, labels, threshold: float, sink: str,
                         checkpoint: str) -> None:
    """Annotate each arriving post version and append it to ``sink`` exactly once.

    Re-deliveries are dropped by the stream's own de-duplication on
    (post_id, ingested_at), whose keys live in the checkpointed state store
    (no watermark, so a late copy is still recognised whatever the arrival
    order; use the RocksDB state store provider for large key sets).  Each
    batch writes its own folder of the sink, overwritten if the batch is
    replayed after a restart, and the state rolls back with it, so a
    version is never written twice nor lost.
    """
    labels = normalize_labels(labels)

    def each(batch: DataFrame, batch_id: int) -> None:
        ann = extract_entities(batch, "text", extractor, labels, threshold)
        _write_batch(reshape.to_wide(ann, "entities", labels), sink, batch_id)

    versions = stream.select("post_id", "ingested_at", "source_file", "text").dropDuplicates(VERSION)
    run_available(versions, each, checkpoint)


def annotated_versions(spark: SparkSession, sink: str, labels) -> DataFrame:
    return spark.read.parquet(sink).select(
        "post_id", "ingested_at", "source_file", "text", *[label_column_name(l) for l in labels])


# --------------------------------------------------------------------------
# Hourly label counts by posting time
# --------------------------------------------------------------------------

def window_counts_stream(stream: DataFrame, extractor, labels, threshold: float, sink: str,
                         checkpoint: str, window: str = "1 hour", max_delay_micros: int = DAY_MICROS) -> None:
    """Per batch: mentions of each label in each post version, by posting-time window.

    Rows without posted_at or received more than ``max_delay_micros`` after
    it are dropped by that rule alone, never by arrival.  Each batch writes
    (window_start, label, post_id, ingested_at, mentions); copies of a
    version write the same row, so the final count de-duplicates them.
    """
    labels = normalize_labels(labels)

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.where(F.col("posted_at").isNotNull()
                            & ((F.unix_micros("ingested_at") - F.unix_micros("posted_at")) <= max_delay_micros))
                .dropDuplicates(VERSION))
        ann = extract_entities(rows, "text", extractor, labels, threshold)
        per_row = (ann.select("post_id", "ingested_at", F.window("posted_at", window).start.alias("window_start"),
                              F.explode("entities").alias("e"))
                   .groupBy("window_start", F.col("e.label").alias("label"), "post_id", "ingested_at")
                   .agg(F.count(F.lit(1)).alias("mentions")))
        _write_batch(per_row, sink, batch_id)

    run_available(stream.select("post_id", "ingested_at", "posted_at", "text"), each, checkpoint)


def window_counts(spark: SparkSession, sink: str) -> DataFrame:
    rows = spark.read.parquet(sink).dropDuplicates(["window_start", "label", "post_id", "ingested_at"])
    return rows.groupBy("window_start", "label").agg(
        F.sum("mentions").cast("long").alias("mentions"), F.count_distinct("post_id").alias("posts"))


# --------------------------------------------------------------------------
# Per-run counts from the run log
# --------------------------------------------------------------------------

def _pair_state(rows: DataFrame) -> DataFrame:
    """Per (run, post): any ok row, the status of the highest attempt, the attempts seen."""
    return rows.groupBy("run_id", "post_id").agg(
        F.max(F.when(F.col("status") == "ok", 1).otherwise(0)).alias("_ok"),
        F.max_by("status", "attempt").alias("_last"),
        F.collect_set("attempt").alias("_attempts"))


def _per_run(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("run_id").agg(
        F.sum("_ok").cast("long").alias("ok_rows"),
        F.count(F.when(F.col("_last") == "error", 1)).alias("failed_rows"),
        F.sum(F.size("_attempts")).cast("long").alias("attempts"))


def run_counts(log: DataFrame) -> DataFrame:
    """Per run: posts with an ok row, posts whose latest attempt failed, distinct attempts."""
    return _per_run(_pair_state(log))


def run_log_stream(stream: DataFrame, pairs_table: str, counts_table: str, checkpoint: str) -> None:
    """Keep a per-run counts table up to date as run-log rows arrive.

    A streaming aggregation keeps each (run, post) pair's state in the
    checkpointed state store (exact repeats change nothing).  In update
    mode a batch emits only the pairs it changed, which are stored as that
    batch's part of the pairs table; the counts of the runs it touched are
    then recomputed from their pairs' latest states and replace those runs'
    partitions of the counts table.
    """
    spark = stream.sparkSession
    state = _pair_state(stream.select("run_id", "post_id", "attempt", "status"))

    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, pairs_table, batch_id)
        touched = batch.select("run_id").distinct()
        parts = spark.read.parquet(pairs_table).join(touched, "run_id", "left_semi")
        latest = (parts.groupBy("run_id", "post_id")
                  .agg(F.max_by(F.struct("_ok", "_last", "_attempts"), "batch_id").alias("_s"))
                  .select("run_id", "post_id", "_s.*"))
        (_per_run(latest).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(counts_table))

    q = (state.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_run_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    return spark.read.parquet(counts_table).select(
        F.col("run_id").cast("long").alias("run_id"), "ok_rows", "failed_rows", "attempts")


# --------------------------------------------------------------------------
# Entity stream de-duplication with upserts
# --------------------------------------------------------------------------

def span_dedupe_stream(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Upsert one row per emitted entity into ``sink`` as span rows arrive.

    A streaming aggregation keyed by entity keeps, in the checkpointed state
    store, the earliest copy (ties: smallest span_id) and the number of rows
    received.  In update mode each batch emits only the entities it changed;
    they are written as that batch's part of the sink (replaced if the
    batch is replayed), and readers take each entity's row from its latest
    part, so every batch costs work in proportion to its own size.
    """
    order = F.struct("emitted_at", "span_id")
    kept = F.struct("span_id", "text", "score", "emitted_at")
    agg = stream.groupBy(*S.ENTITY_KEY).agg(F.min_by(kept, order).alias("_k"),
                                            F.count(F.lit(1)).alias("n_copies"))

    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(*S.ENTITY_KEY, "_k.span_id", "_k.text", "_k.score", "_k.emitted_at",
                                  "n_copies"), sink, batch_id)

    q = (agg.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_deduped_spans(spark: SparkSession, sink: str) -> DataFrame:
    """The upserted entities: each entity's row from the latest batch that changed it."""
    parts = spark.read.parquet(sink)
    cols = ["span_id", "text", "score", "emitted_at", "n_copies"]
    latest = parts.groupBy(*S.ENTITY_KEY).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return latest.select(*S.ENTITY_KEY, *[F.col(f"_r.{c}").alias(c) for c in cols])


# --------------------------------------------------------------------------
# Restartable batch annotation into a written table
# --------------------------------------------------------------------------

def annotate_to_table(spark: SparkSession, source: str, schema, extractor, labels, threshold: float,
                      table: str, checkpoint: str, max_files_per_trigger: int | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """Annotate every row of the Parquet ``source`` into the Parquet ``table``.

    The input is read as a stream and written by Spark's file sink, which
    records each committed batch in the table's metadata log: a stopped run,
    started again with the same checkpoint, skips the batches already
    committed and writes every input row exactly once (repeats in the
    input stay repeats).
    """
    labels = normalize_labels(labels)
    stream = read_stream(spark, source, schema, max_files_per_trigger, file_glob)
    ann = extract_entities(stream.select("post_id", "ingested_at", "text"), "text", extractor, labels, threshold)
    q = (reshape.to_wide(ann, "entities", labels).writeStream.format("parquet")
         .option("path", table).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(table)


# --------------------------------------------------------------------------
# Daily batches merged by key
# --------------------------------------------------------------------------

def merge_batch(batch: DataFrame, target: str, batch_name: str) -> None:
    """Merge one batch into a key-versioned target by writing it as its own part.

    The target is a log of batch parts; re-running a batch overwrites only
    its own part, so it is harmless.  Each batch costs one write of its own
    size, never a rewrite of the target.
    """
    batch.write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_name}"))


def merge_batches(rows: DataFrame, target: str, batch_col: str) -> None:
    """Merge many batches at once: each value of ``batch_col`` is one batch part.

    Keeping the greatest version per key is commutative and idempotent, so
    writing all parts in one job (each replacing only its own part) leaves
    the target exactly as merging the batches one by one in order would.
    """
    (rows.withColumnRenamed(batch_col, "batch").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(target))


def read_merged(spark: SparkSession, target: str, key: str = "post_id", version: str = "ingested_at") -> DataFrame:
    """The target as merged: for each key, the row with the greatest version."""
    parts = spark.read.parquet(target).drop("batch")
    cols = [c for c in parts.columns]
    latest = parts.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in cols])
