"""Reports over stored extraction runs: spans, run logs and gold annotations.

Inputs are the ``spans``, ``run_rows``, ``ner_runs``, ``label_sets``,
``posts`` and ``gold_spans`` tables of a data folder.  Run-level tables
(``ner_runs``, ``label_sets``) are small and end up broadcast by the
optimizer; everything keyed by post is joined and aggregated with shuffles
on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.operators import spans as S
from tagweave.operators.evaluation import calibrate_scores, span_confusions
from tagweave.operators.labels import label_column_name
from tagweave.operators.signals import threshold_drift
from tagweave.operators.variants import merge_variants
from tagweave.plans.annotation import LEXICON_LABELS
from tagweave.session import scratch_path
from tagweave.sources.tables import Tables

SWEEP_THRESHOLDS = [round(0.1 * k, 1) for k in range(1, 10)]
CALIBRATION_THRESHOLDS = [round(0.05 * k, 2) for k in range(1, 20)]


def _clean(t: Tables, above_threshold: bool) -> DataFrame:
    return S.clean_spans(t.spans, t.ner_runs, t.label_sets, t.posts, above_threshold=above_threshold)


def dedupe_span_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per emitted entity, keeping the earliest copy and counting copies."""
    return S.dedupe_retries(Tables(spark, data_dir).spans)


DEDUPE_SPAN_RETRIES_SQL = """
SELECT run_id, post_id, start, "end", label, k.span_id, k.text, k.score, k.emitted_at, n_copies
FROM (
  SELECT run_id, post_id, start, "end", label,
         arg_min({'span_id': span_id, 'text': text, 'score': score, 'emitted_at': emitted_at},
                 (emitted_at, span_id)) AS k,
         count(*) AS n_copies
  FROM spans GROUP BY run_id, post_id, start, "end", label)
"""


def span_consistency_check(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Validity and first failing reason of every distinct stored span.

    The check is computed once and written, split by validity, below
    ``quarantine_path`` or a fresh folder below the checkpoint root; its
    ``valid=false`` part is the quarantine table of invalid spans with their
    reasons.
    """
    t = Tables(spark, data_dir)
    return S.check_and_quarantine(t.spans, t.ner_runs, t.label_sets, t.posts,
                                  quarantine_path or scratch_path(spark, "span-check"))


def threshold_filter_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored spans scoring strictly above their run's threshold, one per span_id."""
    t = Tables(spark, data_dir)
    return S.above_run_threshold(t.spans, t.ner_runs)


THRESHOLD_FILTER_SPANS_SQL = """
SELECT DISTINCT s.span_id, s.run_id, s.post_id, s.start, s."end", s.text, s.label, s.score
FROM spans s JOIN ner_runs r USING (run_id)
WHERE s.score > r.threshold
"""


def label_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and label: clean kept mentions, posts and distinct texts."""
    clean = _clean(Tables(spark, data_dir), above_threshold=True)
    return clean.groupBy("run_id", "label").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct("text").alias("distinct_texts"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per threshold 0.1..0.9 and label: clean spans scoring strictly above it.

    Each span is expanded only to the thresholds below its score and the
    counts are combined map-side, so the shuffle carries one row per
    (threshold, label) per task.
    """
    clean = _clean(Tables(spark, data_dir), above_threshold=False)
    ts = F.array(*[F.lit(t) for t in SWEEP_THRESHOLDS])
    exploded = clean.select("label", F.explode(F.filter(ts, lambda t: F.col("score") > t)).alias("threshold"))
    return exploded.groupBy("threshold", "label").agg(F.count(F.lit(1)).alias("n_spans"))


def spans_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per processed (run, post): a map from each requested label to its kept texts."""
    t = Tables(spark, data_dir)
    clean = _clean(t, above_threshold=True)
    per_pair = S.spans_per_pair(clean)
    labels = S.run_label_arrays(t.ner_runs, t.label_sets)
    base = S.ok_pairs(t.run_rows).join(per_pair, ["run_id", "post_id"], "left").join(labels, "run_id", "left")
    spans = F.coalesce(F.col("spans"), F.array().cast("array<struct<start:int,end:int,label:string,text:string>>"))
    labs = F.coalesce(F.col("labels"), F.array().cast("array<string>"))
    entities = F.map_from_arrays(labs, F.transform(labs, lambda l: S.ordered_texts(spans, l)))
    return base.select("run_id", "post_id", entities.alias("entities"))


def spans_to_wide(spark: SparkSession, data_dir: str, label_set_id: int = 1,
                  labels: list[str] | None = None) -> DataFrame:
    """Kept texts of runs using one label set, one joined column per label."""
    labels = labels or LEXICON_LABELS
    t = Tables(spark, data_dir)
    runs = t.ner_runs.where(F.col("label_set_id") == label_set_id).select("run_id")
    clean = _clean(t, above_threshold=True).join(runs, "run_id", "left_semi")
    per_pair = S.spans_per_pair(clean)
    base = S.ok_pairs(t.run_rows).join(runs, "run_id", "left_semi").join(per_pair, ["run_id", "post_id"], "left")
    spans = F.coalesce(F.col("spans"), F.array().cast("array<struct<start:int,end:int,label:string,text:string>>"))
    return base.select("run_id", "post_id", *[
        F.array_join(S.ordered_texts(spans, l), ", ").alias(label_column_name(l)) for l in labels])


def resolve_span_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run, post): clean kept spans reduced to a non-overlapping set.

    Rank: higher score, longer span, earlier start, label in code-point
    order, lower span_id.  The greedy pass runs on each pair's own array.
    """
    clean = _clean(Tables(spark, data_dir), above_threshold=True)
    ranked = F.struct(
        (-F.col("score")).alias("neg_score"), (F.col("start") - F.col("end")).alias("neg_len"),
        "start", "label", "span_id", "end", "score")
    grouped = clean.groupBy("run_id", "post_id").agg(F.array_sort(F.collect_list(ranked)).alias("_c"))
    kept = grouped.select("run_id", "post_id", F.explode(S.greedy_non_overlapping(F.col("_c"))).alias("k"))
    return kept.select("k.span_id", "run_id", "post_id", "k.start", "k.end", "k.label", "k.score")


def merge_run_annotations(spark: SparkSession, data_dir: str, label_set_id: int = 1,
                          labels: list[str] | None = None) -> DataFrame:
    """Per post: label columns from the latest run (by started_at) that processed it."""
    labels = labels or LEXICON_LABELS
    t = Tables(spark, data_dir)
    runs = t.ner_runs.where(F.col("label_set_id") == label_set_id).select("run_id", "started_at")
    chosen = (S.ok_pairs(t.run_rows).join(runs, "run_id")
              .groupBy("post_id").agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id")))
    clean = _clean(t, above_threshold=True).join(runs.select("run_id"), "run_id", "left_semi")
    per_pair = S.spans_per_pair(clean)
    posts = t.posts.select("post_id").distinct()
    j = posts.join(chosen, "post_id", "left").join(per_pair, ["run_id", "post_id"], "left")
    spans = F.coalesce(F.col("spans"), F.array().cast("array<struct<start:int,end:int,label:string,text:string>>"))
    cols = [F.when(F.col("run_id").isNotNull(), F.array_join(S.ordered_texts(spans, l), ", "))
            .alias(label_column_name(l)) for l in labels]
    return j.select("post_id", "run_id", *cols)


def late_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: spans delivered after the run ended, and the longest delay."""
    t = Tables(spark, data_dir)
    j = t.spans.join(t.ner_runs.select("run_id", "ended_at"), "run_id").where(F.col("emitted_at") > F.col("ended_at"))
    delay = F.floor((F.unix_micros("emitted_at") - F.unix_micros("ended_at")) / F.lit(1_000_000)).cast("long")
    return j.groupBy("run_id").agg(F.count_distinct("span_id").alias("n_late"), F.max(delay).alias("max_delay_seconds"))


LATE_SPAN_REPORT_SQL = """
SELECT s.run_id, count(DISTINCT s.span_id) AS n_late,
       max(floor((epoch_us(s.emitted_at) - epoch_us(r.ended_at)) / 1000000))::BIGINT AS max_delay_seconds
FROM spans s JOIN ner_runs r USING (run_id)
WHERE s.emitted_at > r.ended_at
GROUP BY s.run_id
"""


def _latest_attempts(run_rows: DataFrame) -> DataFrame:
    """Per (run, post): the row with the highest attempt (exact repeats are copies)."""
    return (run_rows.groupBy("run_id", "post_id")
            .agg(F.max_by(F.struct("attempt", "status", "error"), "attempt").alias("_l"))
            .select("run_id", "post_id", "_l.attempt", "_l.status", "_l.error"))


def run_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run, post) pairs whose latest attempt failed, with that attempt's error."""
    latest = _latest_attempts(Tables(spark, data_dir).run_rows)
    return latest.where(F.col("status") == "error").select("run_id", "post_id", "attempt", "error")


RUN_FAILED_ROWS_SQL = """
SELECT run_id, post_id, attempt, error FROM (
  SELECT DISTINCT run_id, post_id, attempt, status, error,
         max(attempt) OVER (PARTITION BY run_id, post_id) AS top
  FROM run_rows)
WHERE attempt = top AND status = 'error'
"""


def run_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows logged, ok, failed and retried; spans emitted and kept."""
    t = Tables(spark, data_dir)
    per_post = t.run_rows.groupBy("run_id", "post_id").agg(
        F.max(F.when(F.col("status") == "ok", 1).otherwise(0)).alias("_ok"),
        F.max_by("status", "attempt").alias("_last"),
        F.max("attempt").alias("_top"))
    rows = per_post.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows_logged"),
        F.sum("_ok").alias("rows_ok"),
        F.count(F.when(F.col("_last") == "error", 1)).alias("rows_failed"),
        F.count(F.when(F.col("_top") > 1, 1)).alias("rows_retried"))
    runs = t.ner_runs.select("run_id", "status", "threshold")
    sp = (t.spans.dropDuplicates(["span_id"]).join(runs.select("run_id", "threshold"), "run_id")
          .groupBy("run_id").agg(F.count(F.lit(1)).alias("spans"),
                                 F.count(F.when(F.col("score") > F.col("threshold"), 1)).alias("spans_kept")))
    out = runs.join(rows, "run_id", "left").join(sp, "run_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("run_id", "status", *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in
                                             ["rows_logged", "rows_ok", "rows_failed", "rows_retried", "spans",
                                              "spans_kept"]])


RUN_PROGRESS_REPORT_SQL = """
WITH rr AS (SELECT DISTINCT * FROM run_rows),
per_post AS (
  SELECT run_id, post_id, max(CASE WHEN status = 'ok' THEN 1 ELSE 0 END) AS ok,
         arg_max(status, attempt) AS last, max(attempt) AS top
  FROM rr GROUP BY run_id, post_id),
r AS (
  SELECT run_id, count(*) AS rows_logged, sum(ok) AS rows_ok,
         count(*) FILTER (WHERE last = 'error') AS rows_failed,
         count(*) FILTER (WHERE top > 1) AS rows_retried
  FROM per_post GROUP BY run_id),
s AS (
  SELECT s.run_id, count(DISTINCT s.span_id) AS spans,
         count(DISTINCT s.span_id) FILTER (WHERE s.score > n.threshold) AS spans_kept
  FROM spans s JOIN ner_runs n USING (run_id) GROUP BY s.run_id)
SELECT n.run_id, n.status,
       coalesce(r.rows_logged, 0)::BIGINT AS rows_logged, coalesce(r.rows_ok, 0)::BIGINT AS rows_ok,
       coalesce(r.rows_failed, 0)::BIGINT AS rows_failed, coalesce(r.rows_retried, 0)::BIGINT AS rows_retried,
       coalesce(s.spans, 0)::BIGINT AS spans, coalesce(s.spans_kept, 0)::BIGINT AS spans_kept
FROM ner_runs n LEFT JOIN r USING (run_id) LEFT JOIN s USING (run_id)
"""


def compare_run_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For runs a < b with the same label set: entities found by both, only a, only b.

    Run pairs come from the small run table; each 'ok' row of run a is joined
    to the pairs it belongs to, so the work grows with rows times the runs
    sharing a label set, never with pairs of posts.
    """
    t = Tables(spark, data_dir)
    runs = t.ner_runs.select("run_id", "label_set_id")
    pairs = (runs.alias("a").join(runs.alias("b"), "label_set_id")
             .where(F.col("a.run_id") < F.col("b.run_id"))
             .select(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")))
    ok = S.ok_pairs(t.run_rows)
    shared = (ok.withColumnRenamed("run_id", "run_a").join(pairs, "run_a")
              .join(ok.withColumnRenamed("run_id", "run_b"), ["run_b", "post_id"], "left_semi"))
    clean = _clean(t, above_threshold=True).select("run_id", "post_id", "start", "end", "label")
    ca = clean.withColumnRenamed("run_id", "run_a").join(shared, ["run_a", "post_id"])
    cb = clean.withColumnRenamed("run_id", "run_b").join(shared, ["run_b", "post_id"])
    key = ["run_a", "run_b", "post_id", "start", "end", "label"]
    matched = (ca.withColumn("_a", F.lit(1)).join(cb.withColumn("_b", F.lit(1)), key, "full_outer")
               .groupBy("run_a", "run_b").agg(
                   F.count(F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), 1)).alias("both"),
                   F.count(F.when(F.col("_b").isNull(), 1)).alias("only_a"),
                   F.count(F.when(F.col("_a").isNull(), 1)).alias("only_b")))
    n_shared = shared.groupBy("run_a", "run_b").agg(F.count(F.lit(1)).alias("shared_posts"))
    out = n_shared.join(matched, ["run_a", "run_b"], "left")
    zero = F.lit(0).cast("long")
    return out.select("run_a", "run_b", "shared_posts",
                      *[F.coalesce(F.col(c), zero).alias(c) for c in ["both", "only_a", "only_b"]])


# --------------------------------------------------------------------------
# Gold annotations
# --------------------------------------------------------------------------

def _gold(t: Tables) -> DataFrame:
    return t.gold_spans.select("post_id", "start", "end", "label").distinct()


def _eval_frame(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(predictions with a gold match flag, gold spans per run) on evaluated posts.

    Evaluated posts of a run: posts with gold rows and an 'ok' row of the run.
    Only labels of the run's set (non-blank, distinct) are scored.
    """
    gold = _gold(t)
    gold_posts = gold.select("post_id").distinct()
    evals = S.ok_pairs(t.run_rows).join(gold_posts, "post_id", "left_semi")
    run_labels = S.run_label_arrays(t.ner_runs, t.label_sets).select("run_id", F.explode("labels").alias("label"))
    preds = (_clean(t, above_threshold=False).join(evals, ["run_id", "post_id"], "left_semi")
             .join(run_labels, ["run_id", "label"], "left_semi")
             .join(gold.withColumn("_match", F.lit(True)), ["post_id", "start", "end", "label"], "left")
             .select("run_id", "label", "score", "threshold", F.coalesce("_match", F.lit(False)).alias("match")))
    gold_runs = (gold.join(evals, "post_id").join(run_labels, ["run_id", "label"], "left_semi")
                 .groupBy("run_id", "label").agg(F.count(F.lit(1)).alias("n_gold")))
    return preds, gold_runs, run_labels


def _prf(tp, fp, fn):
    precision = F.when((tp + fp) > 0, tp / (tp + fp))
    recall = F.when((tp + fn) > 0, tp / (tp + fn))
    f1 = F.when(tp > 0, 2 * tp / (2 * tp + fp + fn))
    return precision, recall, f1


def gold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and label: tp, fp, fn, precision, recall and F1 against gold spans."""
    t = Tables(spark, data_dir)
    preds, gold_runs, run_labels = _eval_frame(t)
    kept = preds.where(F.col("score") > F.col("threshold")).groupBy("run_id", "label").agg(
        F.count(F.when(F.col("match"), 1)).alias("tp"), F.count(F.when(~F.col("match"), 1)).alias("fp"))
    out = run_labels.join(kept, ["run_id", "label"], "left").join(gold_runs, ["run_id", "label"], "left")
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("long")
    fp = F.coalesce(F.col("fp"), F.lit(0)).cast("long")
    fn = (F.coalesce(F.col("n_gold"), F.lit(0)) - tp).cast("long")
    precision, recall, f1 = _prf(tp, fp, fn)
    return out.select("run_id", "label", tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
                      precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: the threshold in 0.05..0.95 with the best F1 over all runs."""
    t = Tables(spark, data_dir)
    preds, gold_runs, run_labels = _eval_frame(t)
    ts = F.array(*[F.lit(x) for x in CALIBRATION_THRESHOLDS])
    per_t = (preds.select("label", "match", F.explode(F.filter(ts, lambda x: F.col("score") > x)).alias("t"))
             .groupBy("label", "t").agg(F.count(F.when(F.col("match"), 1)).alias("tp"),
                                        F.count(F.when(~F.col("match"), 1)).alias("fp")))
    n_gold = gold_runs.groupBy("label").agg(F.sum("n_gold").alias("n_gold"))
    grid = run_labels.select("label").distinct().select("label", F.explode(ts).alias("t"))
    full = grid.join(per_t, ["label", "t"], "left").join(n_gold, "label", "left")
    tp = F.coalesce("tp", F.lit(0)).cast("long")
    fp = F.coalesce("fp", F.lit(0)).cast("long")
    ng = F.coalesce("n_gold", F.lit(0)).cast("long")
    _, _, f1 = _prf(tp, fp, ng - tp)
    scored = full.select("label", "t", f1.alias("f1"), ng.alias("n_gold"))
    best = scored.groupBy("label").agg(
        F.max_by(F.struct("f1", "t"), F.struct(F.col("f1"), -F.col("t"))).alias("_b"),
        F.max("n_gold").alias("n_gold"))
    return best.select("label", F.when(F.col("_b.f1").isNotNull(), F.col("_b.t")).alias("best_threshold"),
                       F.col("_b.f1").alias("f1"), "n_gold")


def label_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: which labels and borders its kept entities have where people marked something."""
    t = Tables(spark, data_dir)
    gold = _gold(t)
    evals = S.ok_pairs(t.run_rows).join(gold.select("post_id").distinct(), "post_id", "left_semi")
    asked = S.run_label_arrays(t.ner_runs, t.label_sets).select("run_id", F.explode("labels").alias("label"))
    found = (_clean(t, above_threshold=True).join(evals, ["run_id", "post_id"], "left_semi")
             .join(asked, ["run_id", "label"], "left_semi"))
    marked = gold.join(evals, "post_id").join(asked.withColumn("asked", F.lit(True)), ["run_id", "label"], "left")
    return span_confusions(marked.fillna(False, "asked"), found)


def calibrate_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored entity with the chance that it is right, learned per model from the annotated posts."""
    t = Tables(spark, data_dir)
    gold = _gold(t)
    spans = _clean(t, above_threshold=False).join(t.ner_runs.select("run_id", "model_ref"), "run_id")
    evals = S.ok_pairs(t.run_rows).join(gold.select("post_id").distinct(), "post_id", "left_semi")
    known = spans.join(evals, ["run_id", "post_id"], "left_semi").join(
        gold.withColumn("right", F.lit(True)), ["post_id", "start", "end", "label"], "left").fillna(False, "right")
    return calibrate_scores(spans.select("span_id", "run_id", "model_ref", "score"), known)


def lexicon_from_gold(spark: SparkSession, data_dir: str, min_votes: int = 3, min_share: float = 0.8) -> DataFrame:
    """Dictionary entries learned from gold: texts that annotators consistently label one way."""
    gold = Tables(spark, data_dir).gold_spans.distinct()
    votes = gold.groupBy("text", "label").agg(F.count(F.lit(1)).alias("v"))
    per_term = votes.groupBy("text").agg(
        F.sum("v").alias("n_votes"), F.max_by(F.struct("v", "label"), F.struct("v", F.col("label"))).alias("_top"))
    share = F.col("_top.v") / F.col("n_votes")
    return (per_term.where((F.col("n_votes") >= min_votes) & (share >= min_share))
            .select(F.col("text").alias("term"), F.col("_top.label").alias("label"), share.alias("score"),
                    F.col("n_votes").cast("long").alias("n_votes")))


LEXICON_FROM_GOLD_SQL = """
WITH g AS (SELECT DISTINCT * FROM gold_spans),
v AS (SELECT text, label, count(*) AS v FROM g GROUP BY text, label),
t AS (SELECT text, sum(v) AS n_votes, max(v) AS top FROM v GROUP BY text)
SELECT t.text AS term, v.label, v.v / t.n_votes AS score, t.n_votes::BIGINT AS n_votes
FROM t JOIN v ON v.text = t.text AND v.v = t.top
WHERE t.n_votes >= 3 AND v.v / t.n_votes >= 0.8
"""


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotator pair: shared posts, spans marked by both or one, and agreement."""
    gold = Tables(spark, data_dir).gold_spans.distinct()
    marks = gold.select("annotator", "post_id", "start", "end", "label").distinct()
    who = marks.select("annotator", "post_id").distinct()
    pairs = (who.alias("a").join(who.alias("b"), "post_id")
             .where(F.col("a.annotator") < F.col("b.annotator"))
             .select(F.col("a.annotator").alias("annotator_a"), F.col("b.annotator").alias("annotator_b"), "post_id"))
    ma = marks.withColumnRenamed("annotator", "annotator_a").join(pairs, ["annotator_a", "post_id"])
    mb = marks.withColumnRenamed("annotator", "annotator_b").join(pairs, ["annotator_b", "post_id"])
    key = ["annotator_a", "annotator_b", "post_id", "start", "end", "label"]
    cmp = (ma.withColumn("_a", F.lit(1)).join(mb.withColumn("_b", F.lit(1)), key, "full_outer")
           .groupBy("annotator_a", "annotator_b").agg(
               F.count(F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), 1)).alias("both"),
               F.count(F.when(F.col("_b").isNull(), 1)).alias("only_a"),
               F.count(F.when(F.col("_a").isNull(), 1)).alias("only_b")))
    shared = pairs.groupBy("annotator_a", "annotator_b").agg(F.count(F.lit(1)).alias("shared_posts"))
    out = shared.join(cmp, ["annotator_a", "annotator_b"], "left")
    z = F.lit(0).cast("long")
    both, oa, ob = [F.coalesce(F.col(c), z) for c in ("both", "only_a", "only_b")]
    denom = 2 * both + oa + ob
    return out.select("annotator_a", "annotator_b", "shared_posts", both.alias("both"), oa.alias("only_a"),
                      ob.alias("only_b"), F.when(denom > 0, 2 * both / denom).alias("agreement"))


# --------------------------------------------------------------------------
# SQL statements of the same results, used to check the jobs
# --------------------------------------------------------------------------

# Clean spans: de-duplicated retries whose kept span_id passes the consistency check.
CLEAN_SPANS_SQL_PREFIX = """
WITH refs AS (
  SELECT post_id, arg_min({'t': text}, ingested_at).t AS ref_text FROM posts GROUP BY post_id),
rl AS (
  SELECT DISTINCT r.run_id, l.label FROM ner_runs r JOIN label_sets l ON l.set_id = r.label_set_id
  WHERE l.label IS NOT NULL),
one AS (SELECT DISTINCT ON (span_id) * FROM spans),
chk AS (
  SELECT o.span_id, o.run_id, o.post_id,
    CASE WHEN f.ref_text IS NULL THEN 'unknown post'
         WHEN o.start < 0 OR o."end" <= o.start OR o."end" > length(f.ref_text) THEN 'bad offsets'
         WHEN o.text IS NULL THEN 'null text'
         WHEN o.text <> substring(f.ref_text, o.start + 1, o."end" - o.start) THEN 'text mismatch'
         WHEN rl.label IS NULL THEN 'label not requested' END AS reason
  FROM one o LEFT JOIN refs f USING (post_id) LEFT JOIN rl ON rl.run_id = o.run_id AND rl.label = o.label),
dd AS (
  SELECT run_id, post_id, start, "end", label, k.span_id, k.text, k.score FROM (
    SELECT run_id, post_id, start, "end", label,
           arg_min({'span_id': span_id, 'text': text, 'score': score}, (emitted_at, span_id)) AS k
    FROM spans GROUP BY run_id, post_id, start, "end", label)),
clean AS (
  SELECT dd.*, n.threshold FROM dd JOIN ner_runs n USING (run_id)
  WHERE dd.span_id IN (SELECT span_id FROM chk WHERE reason IS NULL)),
kept AS (SELECT * FROM clean WHERE score > threshold),
ok AS (SELECT DISTINCT run_id, post_id FROM run_rows WHERE status = 'ok')
"""

SPAN_CONSISTENCY_CHECK_SQL = CLEAN_SPANS_SQL_PREFIX + """
SELECT span_id, run_id, post_id, reason IS NULL AS valid, reason FROM chk
"""

LABEL_MENTION_COUNTS_SQL = CLEAN_SPANS_SQL_PREFIX + """
SELECT run_id, label, count(*) AS mentions, count(DISTINCT post_id) AS posts,
       count(DISTINCT text) AS distinct_texts
FROM kept GROUP BY run_id, label
"""

THRESHOLD_SWEEP_SQL = CLEAN_SPANS_SQL_PREFIX + """
SELECT t.threshold, c.label, count(*) AS n_spans
FROM clean c JOIN (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS threshold) t
  ON c.score > t.threshold
GROUP BY t.threshold, c.label
"""

SPANS_TO_WIDE_SQL = CLEAN_SPANS_SQL_PREFIX + """
, r1 AS (SELECT run_id FROM ner_runs WHERE label_set_id = 1)
SELECT o.run_id, o.post_id,
  coalesce(string_agg(k.text, ', ' ORDER BY k.start, k."end") FILTER (WHERE k.label = 'drug name'), '') AS drug_name,
  coalesce(string_agg(k.text, ', ' ORDER BY k.start, k."end") FILTER (WHERE k.label = 'manufacturer'), '') AS manufacturer,
  coalesce(string_agg(k.text, ', ' ORDER BY k.start, k."end") FILTER (WHERE k.label = 'symptom'), '') AS symptom,
  coalesce(string_agg(k.text, ', ' ORDER BY k.start, k."end") FILTER (WHERE k.label = 'agency'), '') AS agency
FROM ok o JOIN r1 USING (run_id) LEFT JOIN kept k ON k.run_id = o.run_id AND k.post_id = o.post_id
GROUP BY o.run_id, o.post_id
"""

MERGE_RUN_ANNOTATIONS_SQL = CLEAN_SPANS_SQL_PREFIX + """
, r1 AS (SELECT run_id, started_at FROM ner_runs WHERE label_set_id = 1),
chosen AS (
  SELECT o.post_id, arg_max(o.run_id, (r1.started_at, o.run_id)) AS run_id
  FROM ok o JOIN r1 USING (run_id) GROUP BY o.post_id),
p AS (SELECT DISTINCT post_id FROM posts)
SELECT p.post_id, c.run_id,
  CASE WHEN c.run_id IS NOT NULL THEN coalesce(string_agg(k.text, ', ' ORDER BY k.start, k."end") FILTER (WHERE k.label = 'drug name'), '') END AS drug_name,
  CASE WHEN c.run_id IS NOT NULL THEN coalesce(string_agg(k.text, ', ' ORDER BY k.start, k."end") FILTER (WHERE k.label = 'manufacturer'), '') END AS manufacturer,
  CASE WHEN c.run_id IS NOT NULL THEN coalesce(string_agg(k.text, ', ' ORDER BY k.start, k."end") FILTER (WHERE k.label = 'symptom'), '') END AS symptom,
  CASE WHEN c.run_id IS NOT NULL THEN coalesce(string_agg(k.text, ', ' ORDER BY k.start, k."end") FILTER (WHERE k.label = 'agency'), '') END AS agency
FROM p LEFT JOIN chosen c USING (post_id) LEFT JOIN kept k ON k.run_id = c.run_id AND k.post_id = p.post_id
GROUP BY p.post_id, c.run_id
"""

COMPARE_RUN_PAIRS_SQL = CLEAN_SPANS_SQL_PREFIX + """
, pairs AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b FROM ner_runs a JOIN ner_runs b
    ON a.label_set_id = b.label_set_id AND a.run_id < b.run_id),
shared AS (
  SELECT p.run_a, p.run_b, oa.post_id FROM pairs p
  JOIN ok oa ON oa.run_id = p.run_a JOIN ok ob ON ob.run_id = p.run_b AND ob.post_id = oa.post_id),
ka AS (SELECT s.run_a, s.run_b, k.post_id, k.start, k."end", k.label FROM shared s
       JOIN kept k ON k.run_id = s.run_a AND k.post_id = s.post_id),
kb AS (SELECT s.run_a, s.run_b, k.post_id, k.start, k."end", k.label FROM shared s
       JOIN kept k ON k.run_id = s.run_b AND k.post_id = s.post_id),
cmp AS (
  SELECT coalesce(ka.run_a, kb.run_a) AS run_a, coalesce(ka.run_b, kb.run_b) AS run_b,
         count(*) FILTER (WHERE ka.run_a IS NOT NULL AND kb.run_a IS NOT NULL) AS both,
         count(*) FILTER (WHERE kb.run_a IS NULL) AS only_a,
         count(*) FILTER (WHERE ka.run_a IS NULL) AS only_b
  FROM ka FULL OUTER JOIN kb USING (run_a, run_b, post_id, start, "end", label)
  GROUP BY 1, 2)
SELECT s.run_a, s.run_b, count(*) AS shared_posts, coalesce(max(c.both), 0) AS both,
       coalesce(max(c.only_a), 0) AS only_a, coalesce(max(c.only_b), 0) AS only_b
FROM shared s LEFT JOIN cmp c USING (run_a, run_b) GROUP BY s.run_a, s.run_b
"""

GOLD_EVALUATION_SQL = CLEAN_SPANS_SQL_PREFIX + """
, gold AS (SELECT DISTINCT post_id, start, "end", label FROM gold_spans),
evals AS (SELECT * FROM ok WHERE post_id IN (SELECT post_id FROM gold)),
labs AS (
  SELECT DISTINCT r.run_id, l.label FROM ner_runs r JOIN label_sets l ON l.set_id = r.label_set_id
  WHERE l.label IS NOT NULL AND NOT regexp_matches(l.label, '^\\s*$')),
preds AS (
  SELECT k.run_id, k.label, g.post_id IS NOT NULL AS hit FROM kept k
  JOIN evals e ON e.run_id = k.run_id AND e.post_id = k.post_id
  JOIN labs ON labs.run_id = k.run_id AND labs.label = k.label
  LEFT JOIN gold g ON g.post_id = k.post_id AND g.start = k.start AND g."end" = k."end" AND g.label = k.label),
g_runs AS (
  SELECT e.run_id, g.label, count(*) AS n_gold FROM gold g JOIN evals e USING (post_id)
  JOIN labs ON labs.run_id = e.run_id AND labs.label = g.label GROUP BY 1, 2),
c AS (
  SELECT labs.run_id, labs.label,
    (SELECT count(*) FROM preds p WHERE p.run_id = labs.run_id AND p.label = labs.label AND p.hit) AS tp,
    (SELECT count(*) FROM preds p WHERE p.run_id = labs.run_id AND p.label = labs.label AND NOT p.hit) AS fp,
    coalesce((SELECT n_gold FROM g_runs g WHERE g.run_id = labs.run_id AND g.label = labs.label), 0) AS n_gold
  FROM labs),
m AS (
  SELECT run_id, label, tp, fp, n_gold - tp AS fn,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN n_gold > 0 THEN tp / n_gold END AS recall
  FROM c)
SELECT run_id, label, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

ANNOTATOR_AGREEMENT_SQL = """
WITH marks AS (SELECT DISTINCT annotator, post_id, start, "end", label FROM gold_spans),
who AS (SELECT DISTINCT annotator, post_id FROM marks),
pairs AS (
  SELECT a.annotator AS annotator_a, b.annotator AS annotator_b, a.post_id
  FROM who a JOIN who b ON a.post_id = b.post_id AND a.annotator < b.annotator),
ma AS (SELECT p.annotator_a, p.annotator_b, m.post_id, m.start, m."end", m.label
       FROM pairs p JOIN marks m ON m.annotator = p.annotator_a AND m.post_id = p.post_id),
mb AS (SELECT p.annotator_a, p.annotator_b, m.post_id, m.start, m."end", m.label
       FROM pairs p JOIN marks m ON m.annotator = p.annotator_b AND m.post_id = p.post_id),
cmp AS (
  SELECT coalesce(ma.annotator_a, mb.annotator_a) AS annotator_a,
         coalesce(ma.annotator_b, mb.annotator_b) AS annotator_b,
         count(*) FILTER (WHERE ma.post_id IS NOT NULL AND mb.post_id IS NOT NULL) AS both,
         count(*) FILTER (WHERE mb.post_id IS NULL) AS only_a,
         count(*) FILTER (WHERE ma.post_id IS NULL) AS only_b
  FROM ma FULL OUTER JOIN mb USING (annotator_a, annotator_b, post_id, start, "end", label)
  GROUP BY 1, 2),
s AS (SELECT annotator_a, annotator_b, count(*) AS shared_posts FROM pairs GROUP BY 1, 2)
SELECT s.annotator_a, s.annotator_b, s.shared_posts, coalesce(c.both, 0) AS both,
       coalesce(c.only_a, 0) AS only_a, coalesce(c.only_b, 0) AS only_b,
       CASE WHEN 2 * coalesce(c.both, 0) + coalesce(c.only_a, 0) + coalesce(c.only_b, 0) > 0
            THEN 2 * coalesce(c.both, 0) / (2 * coalesce(c.both, 0) + coalesce(c.only_a, 0) + coalesce(c.only_b, 0))
       END AS agreement
FROM s LEFT JOIN cmp c USING (annotator_a, annotator_b)
"""


def merge_entity_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of an entity in the kept spans of all runs, with the name they share and its mentions."""
    return merge_variants(_clean(Tables(spark, data_dir), above_threshold=True))


def run_threshold_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each run's valid spans near its threshold by label and hour of emission, to spot miscalibrated runs."""
    return threshold_drift(_clean(Tables(spark, data_dir), above_threshold=False))


RUN_THRESHOLD_DRIFT_SQL = CLEAN_SPANS_SQL_PREFIX + """
, hourly AS (
  SELECT run_id, label, date_trunc('hour', emitted_at) AS hour, count(*) AS n_spans,
         count(*) FILTER (WHERE abs(score - threshold) <= 0.125) AS n_near
  FROM clean JOIN (SELECT DISTINCT span_id, emitted_at FROM spans) USING (span_id) GROUP BY ALL)
SELECT *, n_near / n_spans AS near_share,
       n_near / n_spans - lag(n_near / n_spans) OVER (PARTITION BY run_id, label ORDER BY hour) AS change
FROM hourly
"""


LABEL_CONFUSIONS_SQL = CLEAN_SPANS_SQL_PREFIX + """
, gold AS (SELECT DISTINCT post_id, start, "end", label FROM gold_spans),
evals AS (SELECT * FROM ok WHERE post_id IN (SELECT post_id FROM gold)),
labs AS (SELECT * FROM rl WHERE NOT regexp_matches(label, '^\\s*$')),
found AS (SELECT k.* FROM kept k SEMI JOIN evals USING (run_id, post_id) SEMI JOIN labs USING (run_id, label)),
marked AS (SELECT e.run_id, g.* FROM gold g JOIN evals e USING (post_id)),
pairs AS (
  SELECT m.run_id, m.post_id, m.start, m."end", m.label, f.label AS found_label, f.span_id,
         f.start = m.start AND f."end" = m."end" AS same_border, f.score,
         least(f."end", m."end") - greatest(f.start, m.start) AS shared
  FROM marked m JOIN found f USING (run_id, post_id)
  WHERE least(f."end", m."end") > greatest(f.start, m.start)),
best AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (
    PARTITION BY run_id, post_id, start, "end", label
    ORDER BY shared DESC, same_border DESC, found_label = label DESC, score DESC, span_id) = 1),
matches AS (
  SELECT m.run_id, m.label AS gold_label, b.found_label, b.same_border
  FROM marked m SEMI JOIN labs USING (run_id, label)
  LEFT JOIN best b USING (run_id, post_id, start, "end", label)
  UNION ALL
  SELECT run_id, NULL, label, NULL FROM found WHERE span_id NOT IN (SELECT span_id FROM pairs))
SELECT run_id, gold_label, found_label, same_border, count(*) AS n FROM matches GROUP BY ALL
"""
