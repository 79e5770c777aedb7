"""Entities held against human annotations, with hand-made rows and brute-force versions."""

import os

import pytest

from tagweave.operators.evaluation import calibrate_scores, rank_wordings, span_confusions
from tagweave.plans import runs


def test_gold_spans_match_what_covers_them_most(spark):
    gold = [(1, 1, 0, 10, "drug", True), (1, 1, 20, 25, "drug", True), (1, 1, 40, 45, "maker", False), (1, 2, 5, 5, "drug", True),
            (1, 3, 0, 4, "drug", True), (2, 1, 0, 10, "drug", True)]
    found = [(1, 1, 0, 4, "drug", 0.9, 1), (1, 1, 4, 12, "maker", 0.5, 2), (1, 1, 41, 43, "drug", 0.9, 3), (1, 1, 60, 61, "drug", 0.9, 4),
             (1, 3, 0, 4, "maker", 0.9, 5), (1, 3, 0, 4, "drug", 0.1, 6), (1, 3, 0, 9, "agency", 1.0, 7), (1, 1, 61, 62, "drug", 0.9, 8)]
    got = span_confusions(spark.createDataFrame(gold, "run_id int, post_id int, start int, end int, label string, asked boolean"),
                          spark.createDataFrame(found, "run_id int, post_id int, start int, end int, label string, score double, span_id int"))
    assert {tuple(r) for r in got.collect()} == {
        (1, "drug", "maker", False, 1),  # 6 of 10 characters against 4
        (1, "drug", None, None, 2),      # nothing there, or a span without characters
        (1, "drug", "drug", True, 1),    # same borders, then same label, before a higher score
        (1, None, "drug", None, 2),      # touches nothing; a label that wasn't asked for still counts as touched
        (2, "drug", None, None, 1)}


def rising_fit(points):
    """Least-squares rising values of (score, right) points: equal scores are one step, falling steps are merged."""
    steps = []
    for score in sorted({s for s, _ in points}):
        here = [r for s, r in points if s == score]
        steps.append([sum(here), len(here), [score]])
        while len(steps) > 1 and steps[-2][0] / steps[-2][1] >= steps[-1][0] / steps[-1][1]:
            total, n, scores = steps.pop()
            steps[-1] = [steps[-1][0] + total, steps[-1][1] + n, steps[-1][2] + scores]
    return {s: total / n for total, n, scores in steps for s in scores}


def curve_at(fit, score):
    return fit[max((s for s in fit if s <= score), default=min(fit))]


def test_scores_become_chances(spark):
    known = [("a", 0.3, False), ("a", 0.5, True), ("a", 0.5, False), ("a", 0.6, False), ("a", 0.8, True), ("a", 0.9, True), ("b", 0.7, True)]
    asked = [(m, s) for m in ("a", "b", "c") for s in (0.1, 0.3, 0.4, 0.5, 0.55, 0.6, 0.7, 0.8, 1.0)]
    got = calibrate_scores(spark.createDataFrame(asked, "model_ref string, score double"),
                           spark.createDataFrame(known, "model_ref string, score double, right boolean")).collect()
    fits = {m: rising_fit([(s, r) for k, s, r in known if k == m]) for m in ("a", "b")}
    assert fits["a"][0.5] == fits["a"][0.6] == pytest.approx(1 / 3)
    assert {(r.model_ref, r.score): r.probability for r in got} == {
        (m, s): pytest.approx(curve_at(fits[m], s)) if m in fits else None for m, s in asked}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calibrated_tables_rise_and_are_whole(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = runs.calibrate_model_scores(spark, data).collect()
    valid = runs.span_consistency_check(spark, data).where("valid").select("span_id")
    assert sorted(r.span_id for r in got) == sorted(
        r.span_id for r in runs.dedupe_span_retries(spark, data).join(valid, "span_id", "left_semi").collect())
    for model in {r.model_ref for r in got}:
        curve = [r.probability for r in sorted(got, key=lambda r: r.score) if r.model_ref == model]
        assert set(curve) == {None} or curve == sorted(curve)


def test_wordings_are_ranked(spark):
    gold = [(1, 0, 4, "symptom"), (1, 9, 12, "symptom"), (2, 0, 4, "drug")]
    found = [("m", "effect", 1, 0, 4), ("m", "effect", 2, 0, 4), ("m", "Effect", 1, 0, 4), ("m", "Effect", 2, 0, 4),
             ("m", "symptom", 1, 0, 4), ("m", "maker", 1, 0, 5)]
    got = rank_wordings(spark.createDataFrame(found, "model_ref string, wording string, post_id int, start int, end int"),
                        spark.createDataFrame(gold, "post_id int, start int, end int, label string"))
    assert [tuple(r) for r in got.orderBy("label", "rank").collect()] == [
        ("m", "drug", "Effect", 1, 1, 0, pytest.approx(2 / 3), 1), ("m", "drug", "effect", 1, 1, 0, pytest.approx(2 / 3), 2),
        ("m", "symptom", "symptom", 1, 0, 1, pytest.approx(2 / 3), 1), ("m", "symptom", "Effect", 1, 1, 1, 0.5, 2),
        ("m", "symptom", "effect", 1, 1, 1, 0.5, 3)]
