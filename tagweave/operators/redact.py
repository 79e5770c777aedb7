"""Masking entities in texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.functions.text import evaluate_once
from tagweave.operators.annotate import extract_entities

# Candidates come in order of their start, so each one joins the last stretch or begins a new one.
_STRETCHES = """
    aggregate({entities}, cast(array() as array<struct<start: int, end: int, best: struct<neg_score: double, rank: int>>>),
        (found, e) -> if(size(found) > 0 and e.start < found[size(found) - 1].end,
            concat(slice(found, 1, size(found) - 1), array(named_struct(
                'start', found[size(found) - 1].start, 'end', greatest(found[size(found) - 1].end, e.end),
                'best', array_min(array(found[size(found) - 1].best, named_struct('neg_score', -e.score, 'rank', {rank})))))),
            concat(found, array(named_struct('start', e.start, 'end', e.end, 'best', named_struct('neg_score', -e.score, 'rank', {rank}))))))"""
_MASKED = """
    concat(array_join(transform(_stretches, (s, i) -> concat(
            substring({text}, if(i = 0, 1, _stretches[i - 1].end + 1), s.start - if(i = 0, 0, _stretches[i - 1].end)),
            '[', _labels[s.best.rank - 1], ']')), ''),
        substring({text}, if(size(_stretches) = 0, 1, _stretches[size(_stretches) - 1].end + 1)))"""


def redact(df: DataFrame, text_col: str, extractor, labels: Sequence[str], threshold: float = 0.4,
           count_col: str = "n_masked") -> DataFrame:
    """Replace every entity in a text by its label in square brackets, and add the number of replacements.

    All matches above the threshold count, also those that lose against a better one, so no part of a
    match stays readable.  Matches that share a character, directly or through others, are one stretch, named by its
    highest-scoring match, of equal scores the one with the earlier label.  Other characters stay as they are.
    A null text stays null, with 0 replacements.  A text whose extraction fails stops the job instead of passing unmasked.
    """
    found = extract_entities(df, text_col, extractor, labels, threshold, out="_found", error_col="_error", resolve=False)
    found = found.withColumn("_found", F.when(F.col("_error").isNull(), F.col("_found")).otherwise(
        F.raise_error(F.concat(F.lit("not masked: "), F.col("_error")))))
    known = found.withColumn("_labels", F.array(*[F.lit(label) for label in labels]))
    stretches = _STRETCHES.format(entities="_found", rank="cast(array_position(_labels, e.label) as int)")
    text = f"`{text_col}`"
    return (known.withColumn("_stretches", evaluate_once(F.expr(stretches)))
            .withColumns({text_col: F.expr(_MASKED.format(text=text)), count_col: F.size("_stretches")})
            .select(*[F.col(f"`{c}`") for c in df.columns if c != count_col], count_col))
