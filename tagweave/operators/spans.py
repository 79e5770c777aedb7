"""Stored entities of extraction runs: cleaning, validation and reshaping.

The ``spans`` log of a run is noisy: retried tasks re-emit entities, rows
repeat exactly, offsets can be impossible, and some labels were never
requested.  Every report on stored entities starts from *clean spans*: one
row per emitted entity (``dedupe_retries``) whose span_id passes
``consistency_check``.

All steps are joins and aggregations keyed by run and post.  Per-key work is
bounded by the entities of one post, so a hot run or post never collects an
unbounded group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTITY_KEY = ["run_id", "post_id", "start", "end", "label"]


def dedupe_retries(spans: DataFrame) -> DataFrame:
    """One row per (run_id, post_id, start, end, label).

    Keeps the copy with the earliest emitted_at (ties: smallest span_id) and
    counts every row of the group, exact repeats included.  ``min_by`` is a
    partial aggregate, so each map task forwards one row per entity.
    """
    order = F.struct("emitted_at", "span_id")
    kept = F.struct("span_id", "text", "score", "emitted_at")
    return (spans.groupBy(*ENTITY_KEY)
            .agg(F.min_by(kept, order).alias("_k"), F.count(F.lit(1)).alias("n_copies"))
            .select(*ENTITY_KEY, "_k.span_id", "_k.text", "_k.score", "_k.emitted_at", "n_copies"))


def reference_texts(posts: DataFrame) -> DataFrame:
    """(post_id, ref_text): the text of each post's earliest delivered version."""
    return posts.groupBy("post_id").agg(F.min_by("text", "ingested_at").alias("ref_text"))


def run_labels(ner_runs: DataFrame, label_sets: DataFrame) -> DataFrame:
    """(run_id, label) for every label of each run's label set, as written."""
    return (ner_runs.select("run_id", "label_set_id")
            .join(label_sets.select(F.col("set_id").alias("label_set_id"), "label"), "label_set_id")
            .where(F.col("label").isNotNull())
            .select("run_id", "label").distinct())


def consistency_check(spans: DataFrame, ner_runs: DataFrame, label_sets: DataFrame,
                      posts: DataFrame, keep_span_columns: bool = False) -> DataFrame:
    """(span_id, run_id, post_id, valid, reason) for every distinct span_id.

    Reasons, first that applies: 'unknown post', 'bad offsets', 'null text',
    'text mismatch', 'label not requested'.  Offsets and slices are in code
    points of the post's earliest version.  With ``keep_span_columns`` every
    column of the span row is kept as well.
    """
    one = spans.dropDuplicates(["span_id"])
    # Only posts that have spans need their reference text; the semi-join
    # lets adaptive execution filter posts before their texts are shuffled.
    refs = reference_texts(posts.join(spans.select("post_id").distinct(), "post_id", "left_semi"))
    labels = run_labels(ner_runs, label_sets).withColumn("_requested", F.lit(True))
    j = (one.join(refs, "post_id", "left")
         .join(labels, ["run_id", "label"], "left"))
    ref = F.col("ref_text")
    start, end = F.col("start"), F.col("end")
    reason = (F.when(ref.isNull(), F.lit("unknown post"))
              .when((start < 0) | (end <= start) | (end > F.length(ref)), F.lit("bad offsets"))
              .when(F.col("text").isNull(), F.lit("null text"))
              .when(F.col("text") != F.substring(ref, start + 1, end - start), F.lit("text mismatch"))
              .when(F.col("_requested").isNull(), F.lit("label not requested")))
    cols = spans.columns if keep_span_columns else ["span_id", "run_id", "post_id"]
    return j.select(*cols, reason.isNull().alias("valid"), reason.alias("reason"))


def check_and_quarantine(spans: DataFrame, ner_runs: DataFrame, label_sets: DataFrame, posts: DataFrame,
                         path: str) -> DataFrame:
    """Run the consistency check once and write it, split by validity, to ``path``.

    ``path/valid=false`` is the quarantine table: the invalid spans with all
    their columns and the reason.  Returns the check read back from the
    written table, so later actions do not recompute it.
    """
    full = consistency_check(spans, ner_runs, label_sets, posts, keep_span_columns=True)
    full.write.mode("overwrite").partitionBy("valid").parquet(path)
    back = spans.sparkSession.read.schema(full.schema).parquet(path)
    return back.select("span_id", "run_id", "post_id", F.col("valid").cast("boolean").alias("valid"), "reason")


def clean_spans(spans: DataFrame, ner_runs: DataFrame, label_sets: DataFrame, posts: DataFrame,
                above_threshold: bool = False) -> DataFrame:
    """De-duplicated entities whose kept span_id is valid.

    With ``above_threshold``, only entities scoring strictly above their
    run's threshold remain; the run's threshold is added as a column either
    way.
    """
    checked = consistency_check(spans, ner_runs, label_sets, posts).where("valid").select("span_id")
    out = (dedupe_retries(spans).join(checked, "span_id", "left_semi")
           .join(ner_runs.select("run_id", "threshold"), "run_id"))
    if above_threshold:
        out = out.where(F.col("score") > F.col("threshold"))
    return out


def above_run_threshold(spans: DataFrame, ner_runs: DataFrame) -> DataFrame:
    """Distinct span_ids scoring strictly above their run's threshold."""
    return (spans.dropDuplicates(["span_id"])
            .join(ner_runs.select("run_id", "threshold"), "run_id")
            .where(F.col("score") > F.col("threshold"))
            .select("span_id", "run_id", "post_id", "start", "end", "text", "label", "score"))


def ok_pairs(run_rows: DataFrame) -> DataFrame:
    """Distinct (run_id, post_id) with at least one 'ok' row."""
    return run_rows.where(F.col("status") == "ok").select("run_id", "post_id").distinct()


def ordered_texts(spans_col: Column, label: Column | str) -> Column:
    """Texts of the spans with exactly this label, ordered by start then end."""
    lab = F.lit(label) if isinstance(label, str) else label
    picked = F.filter(spans_col, lambda s: s["label"] == lab)
    return F.transform(F.array_sort(picked), lambda s: s["text"])


def spans_per_pair(clean: DataFrame) -> DataFrame:
    """(run_id, post_id, spans) with the pair's spans as a start-ordered array."""
    return clean.groupBy("run_id", "post_id").agg(
        F.collect_list(F.struct("start", "end", "label", "text")).alias("spans"))


def run_label_arrays(ner_runs: DataFrame, label_sets: DataFrame) -> DataFrame:
    """(run_id, labels): the run's non-null, non-blank labels as written, repeats once, by position."""
    ls = label_sets.select(F.col("set_id").alias("label_set_id"), "position", "label")
    per_set = ls.groupBy("label_set_id").agg(F.array_sort(F.collect_list(F.struct("position", "label"))).alias("_l"))
    labels = F.array_distinct(F.transform(
        F.filter(F.col("_l"), lambda x: x["label"].isNotNull() & ~x["label"].rlike(r"^[\p{IsWhite_Space}]*$")),
        lambda x: x["label"]))
    return ner_runs.select("run_id", "label_set_id").join(
        per_set.select("label_set_id", labels.alias("labels")), "label_set_id", "left").select(
        "run_id", F.coalesce("labels", F.array().cast("array<string>")).alias("labels"))


def greedy_non_overlapping(ranked: Column) -> Column:
    """Keep each element (in the given order) sharing no position with a kept one."""
    return F.aggregate(
        ranked,
        F.slice(ranked, 1, 0),
        lambda acc, c: F.when(F.exists(acc, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])), acc)
        .otherwise(F.concat(acc, F.array(c))))
