"""Found entities held against human annotations: what gets confused, how scores relate to being right, and
which wording of a label finds most."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.session import ship_package, staged

SPAN = ["start", "end", "label"]


def span_confusions(gold: DataFrame, found: DataFrame) -> DataFrame:
    """(run_id, gold_label, found_label, same_border, n): what each run found where people marked something.

    gold: run_id, post_id, start, end, label, and asked, whether the run was asked for the label.
    found: run_id, post_id, start, end, label, score, span_id.
    Each gold span with an asked label counts once, with the found span that shares most characters with it; of
    equals the one with the same borders, then the same label, higher score, lower span_id.  If there is none,
    found_label and same_border are null.  Found spans that touch no gold span at all count with gold_label
    and same_border null.
    """
    g, f = gold.alias("g"), found.alias("f")
    shared = F.least("g.end", "f.end") - F.greatest("g.start", "f.start")
    same_post = (F.col("g.run_id") == F.col("f.run_id")) & (F.col("g.post_id") == F.col("f.post_id"))
    touching = g.join(f, same_post & (F.col("g.start") < F.col("f.end")) & (F.col("f.start") < F.col("g.end")) & (shared > 0), "full_outer")
    same_border = (F.col("g.start") == F.col("f.start")) & (F.col("g.end") == F.col("f.end"))
    order = F.struct(-shared, ~same_border, F.col("g.label") != F.col("f.label"), -F.col("f.score"), F.col("f.span_id"))
    matches = touching.where("g.run_id is null or g.asked").groupBy(
        F.coalesce("g.run_id", "f.run_id").alias("run_id"), "g.post_id", *[F.col(f"g.{c}").alias(f"gold_{c}") for c in SPAN],
        F.when(F.col("g.run_id").isNull(), F.col("f.span_id")).alias("alone")
    ).agg(F.min_by(F.struct(F.col("f.label").alias("found_label"), same_border.alias("same_border")), order).alias("best"))
    return matches.groupBy("run_id", "gold_label", "best.found_label", "best.same_border").agg(F.count("*").alias("n"))


def calibrate_scores(spans: DataFrame, known: DataFrame, by: str = "model_ref") -> DataFrame:
    """Adds probability: the chance that a span with this score is right, from a rising curve for each ``by``.

    known: by, score and right, whether people marked the same.  The curve is the isotonic regression of right on
    score.  Between two known scores it keeps the value of the lower one, below the lowest that of the lowest; it
    is null for models without known spans.

    Spans are counted by score before curves are fitted, one after the other, as models are few; only a curve's
    steps come to the driver.
    """
    counted = staged(known.groupBy(by, "score").agg(
        F.avg(F.col("right").cast("double")).alias("share"), F.count("*").cast("double").alias("n")), "known-scores")
    fit = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n")
    curves = {}
    for (name,) in counted.select(by).distinct().collect():
        model = fit.fit(counted.where(F.col(by) == name))
        curves[name] = model.boundaries.toArray(), model.predictions.toArray()
    ship_package(spans.sparkSession)

    @F.pandas_udf("double")
    def probability(names: pd.Series, scores: pd.Series) -> pd.Series:
        out = pd.Series(pd.NA, names.index, dtype="Float64")
        for name, rows in scores.groupby(names):
            if name in curves:
                bounds, values = curves[name]
                out[rows.index] = values[np.maximum(np.searchsorted(bounds, rows.to_numpy(), "right") - 1, 0)]
        return out

    return spans.withColumn("probability", probability(by, "score"))


def rank_wordings(found: DataFrame, gold: DataFrame) -> DataFrame:
    """(model_ref, label, wording, tp, fp, fn, f1, rank): how well each wording finds what people gave a label.

    found: model_ref, wording, post_id, start, end; gold: distinct post_id, start, end, label.  Only wordings that
    found at least one gold span of the label are listed; rank 1 has the highest f1, ties go by wording.
    """
    right = found.join(gold, ["post_id", "start", "end"]).groupBy("model_ref", "label", "wording").agg(F.count("*").alias("tp"))
    n_found = found.groupBy("model_ref", "wording").agg(F.count("*").alias("n_found"))
    n_gold = gold.groupBy("label").agg(F.count("*").alias("n_gold"))
    fp, fn = F.col("n_found") - F.col("tp"), F.col("n_gold") - F.col("tp")
    scored = right.join(n_found, ["model_ref", "wording"]).join(n_gold, "label").select(
        "model_ref", "label", "wording", "tp", fp.alias("fp"), fn.alias("fn"), (2 * F.col("tp") / (2 * F.col("tp") + fp + fn)).alias("f1"))
    best_first = Window.partitionBy("model_ref", "label").orderBy(F.desc("f1"), "wording")
    return scored.withColumn("rank", F.row_number().over(best_first))
