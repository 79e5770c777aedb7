"""Annotation: run an extractor over a text column and shape the result.

``annotate`` is the user-level entry point: optional text filter, extraction
(optionally once per distinct text), and one of the output shapes.  Rows are
independent, so without de-duplication the whole job is a map over the input
partitions: no shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tagweave.functions.text import evaluate_once
from tagweave.operators import reshape
from tagweave.operators.entities import empty_entities
from tagweave.operators.extractors import check_extractor
from tagweave.operators.labels import distinct_labels, label_column_name, normalize_labels
from tagweave.operators.rows import filter_text

RESULT_COL = "_result"


# Tasks per core when an input has to be spread: texts vary in length by four
# orders of magnitude, so several smaller tasks per core even out the tail.
TASKS_PER_CORE = 4


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields too few splits over the cluster's cores.

    A single large row group is one split; extraction is CPU-bound per row, so
    a round-robin repartition pays off when the scan has fewer partitions than
    cores.  Inputs made of many files or row groups are left alone.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < (min_partitions or cores):
        return df.repartition(min_partitions or cores * TASKS_PER_CORE)
    return df


def spread_by(df: DataFrame, column: str, *keys: str) -> DataFrame:
    """Spread rows evenly over the cluster, those with the same value of a column next to each other.

    A task that writes a file for every value then writes few files.  The rows of a frequent value go to
    several tasks, told apart by ``keys``.
    """
    partitions = max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE)
    return df.repartitionByRange(partitions, column, F.xxhash64(*keys))


def extract_entities(df: DataFrame, text_col: str, extractor, labels: Sequence[str],
                     threshold: float = 0.4, out: str = "entities", error_col: str | None = None,
                     resolve: bool = True) -> DataFrame:
    """Adds ``out`` (array of entity structs) and optionally an error column."""
    labels = distinct_labels(labels)
    if hasattr(extractor, "extract_frame"):
        out_df = extractor.extract_frame(df, text_col, labels, threshold, RESULT_COL, resolve=resolve)
    else:
        res = extractor.extract(F.col(text_col).cast("string"), labels, threshold, resolve=resolve)
        out_df = df.withColumn(RESULT_COL, res)
    out_df = out_df.withColumn(RESULT_COL, evaluate_once(F.col(RESULT_COL)))
    cols = {out: F.col(f"{RESULT_COL}.entities")}
    if error_col:
        cols[error_col] = F.col(f"{RESULT_COL}.error")
    return out_df.withColumns(cols).drop(RESULT_COL)


def annotate(df: DataFrame, text_col: str, labels: Sequence[str], extractor, threshold: float = 0.4,
             form: str = "wide", prefix: str = "", dedupe: bool = False, filter_pattern: str | None = None,
             literal: bool = False, status: bool = False, on_error: str = "empty") -> DataFrame:
    """Annotate ``text_col`` and return the rows with their labels.

    ``form`` is ``wide`` (one joined string per label), ``arrays`` (one array
    per label), ``map`` (one ``entities`` map column) or ``long`` (one row per
    entity).  ``dedupe`` extracts each distinct text once and joins results
    back by text.  ``status`` adds ``status`` ('ok' or 'error') and ``error``.
    ``on_error`` is ``empty`` (a failed row gets no entities and the job goes
    on) or ``fail`` (the first failed row stops the job with its error).
    Labels and patterns are checked before any data is read.
    """
    if on_error not in ("empty", "fail"):
        raise ValueError(f"on_error must be 'empty' or 'fail', not {on_error!r}")
    labels = normalize_labels(labels)
    spark = df.sparkSession
    check_extractor(spark, extractor, labels, threshold)
    if filter_pattern:
        df = filter_text(df, text_col, filter_pattern, literal=literal)
    if dedupe:
        ann = extract_distinct(df, text_col, extractor, labels, threshold)
        ann = ann.select(*df.columns, "_entities", "_error")
    else:
        ann = extract_entities(df, text_col, extractor, labels, threshold, out="_entities", error_col="_error")
    if on_error == "fail":
        ann = ann.withColumn("_entities", F.when(F.col("_error").isNull(), F.col("_entities")).otherwise(
            F.raise_error(F.concat(F.lit("extraction failed: "), F.col("_error")))))
    if status:
        ann = ann.withColumns({
            "status": F.when(F.col("_error").isNull(), F.lit("ok")).otherwise(F.lit("error")),
            "error": F.col("_error")})
    ann = ann.drop("_error")
    if form == "wide":
        return reshape.to_wide(ann, "_entities", labels, prefix=prefix)
    if form == "arrays":
        return reshape.to_arrays(ann, "_entities", labels, prefix=prefix)
    if form == "map":
        return reshape.to_by_label(ann, "_entities", labels).drop("_entities")
    if form == "entities":
        return ann.withColumnRenamed("_entities", "entities")
    if form == "long":
        # The entity's own text replaces the input text column.
        keys = [c for c in ann.columns if c not in ("_entities", text_col)]
        return reshape.to_long(ann, keys, "_entities")
    raise ValueError(f"unknown form {form!r}")


def extract_distinct(df: DataFrame, text_col: str, extractor, labels: Sequence[str],
                     threshold: float, observation: Observation | None = None) -> DataFrame:
    """Extract each distinct non-null text once and attach the result to its rows.

    Texts are keyed by their SHA-256 digest.  The distinct texts are found
    with a partial (map-side) aggregation, so a text repeated in many rows
    leaves each map task once.  The rows then travel to the join with only
    their key, and the text comes back from the result side, so the join
    shuffles small rows on the hot side: a message repeated in a third of
    all rows costs a key per row, and adaptive execution splits that skewed
    key across tasks or broadcasts the results when they turn out small.
    """
    key = F.sha2(F.col(text_col).cast("string"), 256)
    texts = (df.select(F.col(text_col).cast("string").alias("_t")).where(F.col("_t").isNotNull())
             .groupBy(F.sha2("_t", 256).alias("_k")).agg(F.any_value("_t").alias("_t")))
    if observation is not None:
        texts = texts.observe(observation, F.count(F.lit(1)).alias("distinct_texts"))
    results = extract_entities(texts, "_t", extractor, labels, threshold, out="_entities",
                               error_col="_error")
    rows = df.withColumn("_k", key).drop(text_col)
    joined = rows.join(results.withColumnRenamed("_t", text_col), on="_k", how="left").drop("_k")
    return joined.withColumn("_entities", F.coalesce(F.col("_entities"), empty_entities()))



@dataclass
class RunReport:
    """cut_rows: the rows whose text is longer than a spreadsheet cell holds and was cut in the workbooks."""

    rows_processed: int
    rows_failed: int
    elapsed_seconds: float
    cut_rows: DataFrame | None = None


def observe_run(df: DataFrame, status_col: str = "status") -> tuple[DataFrame, Observation]:
    """Attach counters of processed and failed rows, filled by the next action."""
    obs = Observation("annotation_run")
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("rows_processed"),
        F.sum(F.when(F.col(status_col) == F.lit("error"), 1).otherwise(0)).alias("rows_failed"),
    )
    return observed, obs


def annotate_to_files(df: DataFrame, text_col: str, labels: Sequence[str], extractor, threshold: float,
                      out_dir: str, filter_pattern: str | None = None, literal: bool = False,
                      prefix: str = "") -> RunReport:
    """The whole annotation run: check, filter, annotate, write CSV and XLSX, report.

    Labels and the filter pattern are checked before any data is read.  The
    annotated rows are computed once into a Parquet table under ``out_dir``
    and both the UTF-8 CSV (``out_dir/csv``) and the one-sheet XLSX
    workbooks (``out_dir/xlsx``, texts as plain strings) are written from
    it, so extraction never runs twice.  Rows processed and failed are
    counted while the table is written.
    """
    from tagweave.sinks.csv import write_csv
    from tagweave.sinks.xlsx import write_xlsx

    t0 = time.time()
    labels = normalize_labels(labels)
    spark = df.sparkSession
    check_extractor(spark, extractor, labels, threshold)
    if filter_pattern:
        df = filter_text(df, text_col, filter_pattern, literal=literal)
    wide = annotate(df, text_col, labels, extractor, threshold, form="wide", prefix=prefix, status=True)
    observed, obs = observe_run(wide)
    table = out_dir.rstrip("/") + "/table"
    observed.write.mode("overwrite").parquet(table)
    stats = obs.get
    rows = spark.read.parquet(table).drop("status", "error")
    write_csv(rows, out_dir.rstrip("/") + "/csv")
    cut = write_xlsx(rows, out_dir.rstrip("/") + "/xlsx")
    return RunReport(int(stats.get("rows_processed") or 0), int(stats.get("rows_failed") or 0), time.time() - t0, cut)


def merge_annotations(df: DataFrame, results: DataFrame, text_col: str, labels: Sequence[str],
                      prefix: str = "") -> DataFrame:
    """Update label columns of ``df`` from results keyed by text.

    ``results`` holds ``text_col`` and one column per label (as produced by
    ``annotate`` on distinct texts).  Label columns missing from ``df`` are
    added as null first; then rows whose text has a result take it, and the
    others keep their old value.  The results side is keyed by the text's
    SHA-256 digest, so the rows shuffle only their key and label columns
    besides their own columns.
    """
    cols = [label_column_name(l, prefix) for l in normalize_labels(labels)]
    base = df.withColumns({c: F.lit(None).cast("string") for c in cols if c not in df.columns})
    res = results.select(F.sha2(F.col(text_col).cast("string"), 256).alias("_k"),
                         *[F.col(c).alias(f"_new_{c}") for c in cols]).dropDuplicates(["_k"])
    joined = base.withColumn("_k", F.sha2(F.col(text_col).cast("string"), 256)).join(res, "_k", "left")
    return joined.select(*[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in cols else F.col(c)
                           for c in base.columns])


__all__ = ["RunReport", "annotate", "annotate_to_files", "extract_distinct", "extract_entities",
           "merge_annotations", "observe_run", "spread"]
