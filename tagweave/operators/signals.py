"""Reports over mentions: what occurs together more often than apart, and changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def reporting_ratios(reports: DataFrame, cause: str, effect: str) -> DataFrame:
    """Proportional reporting ratio of every cause and effect that a report has together.

    reports: one row per report, with an array of distinct causes and one of distinct effects; rows without a
    cause are no reports.  Returns cause, effect, n_both, n_<cause>, n_<effect>, n_reports and ratio: how much more
    often reports with the cause have the effect than the others, null if none of the others has it.
    """
    reports = reports.where(F.size(cause) > 0)
    pairs = reports.select(F.explode(cause).alias(cause), effect).select(cause, F.explode(effect).alias(effect))
    both = pairs.groupBy(cause, effect).agg(F.count("*").alias("n_both"))
    of_cause, of_effect = (reports.select(F.explode(c).alias(c)).groupBy(c).agg(F.count("*").alias(f"n_{c}")) for c in (cause, effect))
    total = reports.agg(F.count("*").alias("n_reports"))
    others = F.col(f"n_{effect}") - F.col("n_both")
    ratio = (F.col("n_both") / F.col(f"n_{cause}")) / F.nullif(
        others / F.nullif(F.col("n_reports") - F.col(f"n_{cause}"), F.lit(0)), F.lit(0.0))
    return both.join(of_cause, cause).join(of_effect, effect).crossJoin(total).select(
        cause, effect, "n_both", f"n_{cause}", f"n_{effect}", "n_reports", ratio.alias("ratio"))


def threshold_drift(spans: DataFrame, margin: float = 0.125) -> DataFrame:
    """Share of spans near their run's threshold, by run, label and UTC hour, and its change since the hour before.

    spans: run_id, label, emitted_at, score, threshold.  A span is near if its score differs by ``margin`` at most.
    Hours without spans are skipped; the first hour of a run and label has no change.  Spans are counted
    before hours are put in order, so a hot run sends one row per hour and task.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_micros("emitted_at") / (HOUR * 1_000_000)) * HOUR)
    hourly = spans.groupBy("run_id", "label", hour.alias("hour")).agg(
        F.count("*").alias("n_spans"), F.count_if(F.abs(F.col("score") - F.col("threshold")) <= margin).alias("n_near"))
    shares = hourly.withColumn("near_share", F.col("n_near") / F.col("n_spans"))
    before = F.lag("near_share").over(Window.partitionBy("run_id", "label").orderBy("hour"))
    return shares.withColumn("change", F.col("near_share") - before)
