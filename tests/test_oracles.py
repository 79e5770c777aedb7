"""Jobs whose result SQL can state, checked against DuckDB on the same tables."""

import os

import pytest

from sample_tables import data_root
from tagweave.plans import  runs, texts


from collections import defaultdict

from oracle import duck, norm


def _kept_spans(folder):
    con = duck(folder)
    return con.execute(runs.CLEAN_SPANS_SQL_PREFIX + " SELECT * FROM kept").fetchall(), con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resolve_span_overlaps_greedy(spark, folder):
    d = os.path.join(data_root(), folder)
    kept, _ = _kept_spans(d)
    groups = defaultdict(list)
    for run_id, post_id, start, end, label, span_id, text, score, threshold in kept:
        groups[(run_id, post_id)].append((span_id, start, end, label, score))
    want = set()
    for (run_id, post_id), spans in groups.items():
        order = sorted(spans, key=lambda s: (-s[4], -(s[2] - s[1]), s[1], s[3].encode("utf-8"), s[0]))
        chosen = []
        for s in order:
            if all(s[2] <= c[1] or c[2] <= s[1] for c in chosen):
                chosen.append(s)
        want |= {(s[0], run_id, post_id, s[1], s[2], s[3], round(s[4], 9)) for s in chosen}
    got = {tuple(norm(x) for x in r) for r in runs.resolve_span_overlaps(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spans_by_label_maps(spark, folder):
    d = os.path.join(data_root(), folder)
    kept, con = _kept_spans(d)
    ok = con.execute(runs.CLEAN_SPANS_SQL_PREFIX + " SELECT run_id, post_id FROM ok").fetchall()
    labels = defaultdict(list)
    for run_id, pos, label in con.execute(
            "SELECT r.run_id, l.position, l.label FROM ner_runs r JOIN label_sets l ON l.set_id = r.label_set_id "
            "ORDER BY r.run_id, l.position").fetchall():
        if label is not None and label.strip() and label not in labels[run_id]:
            labels[run_id].append(label)
    texts = defaultdict(list)
    for run_id, post_id, start, end, label, span_id, text, score, threshold in kept:
        texts[(run_id, post_id, label)].append((start, end, text))
    want = {}
    for run_id, post_id in ok:
        want[(run_id, post_id)] = {l: [t for _, _, t in sorted(texts[(run_id, post_id, l)],
                                                              key=lambda x: (x[0], x[1], x[2]))]
                                   for l in labels[run_id]}
    got = {(r.run_id, r.post_id): r.entities for r in runs.spans_by_label(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_threshold_calibration_matches_sweep_of_evaluation(spark, folder):
    d = os.path.join(data_root(), folder)
    con = duck(d)
    base = runs.GOLD_EVALUATION_SQL.replace("FROM kept k", "FROM clean k")
    preds = con.execute(base.split("SELECT run_id, label, tp, fp, fn")[0]
                        .replace("SELECT k.run_id, k.label, g.post_id IS NOT NULL AS hit",
                                 "SELECT k.run_id, k.label, k.score, g.post_id IS NOT NULL AS hit")
                        + " SELECT p.label, p.score, p.hit FROM preds p").fetchall()
    n_gold = dict(con.execute(base.split("SELECT run_id, label, tp, fp, fn")[0]
                              + " SELECT label, sum(n_gold) FROM g_runs GROUP BY label").fetchall())
    labels = {r[0] for r in con.execute(base.split("SELECT run_id, label, tp, fp, fn")[0]
                                        + " SELECT DISTINCT label FROM labs").fetchall()}
    want = {}
    for label in labels:
        best = None
        ng = int(n_gold.get(label, 0))
        for k in range(1, 20):
            t = round(0.05 * k, 2)
            tp = sum(1 for l, s, h in preds if l == label and s > t and h)
            fp = sum(1 for l, s, h in preds if l == label and s > t and not h)
            p = tp / (tp + fp) if tp + fp else None
            r = tp / ng if ng else None
            f1 = 2 * p * r / (p + r) if p is not None and r is not None and p + r > 0 else None
            if f1 is not None and (best is None or f1 > best[1] + 1e-12):
                best = (t, f1)
        want[label] = (best[0] if best else None, round(best[1], 9) if best else None, ng)
    got = {r.label: (r.best_threshold, norm(r.f1), r.n_gold) for r in runs.threshold_calibration(spark, d).collect()}
    assert got == want


def test_quarantine_holds_the_invalid_spans(spark, scratch):
    d = os.path.join(data_root(), "odd")
    checked = runs.span_consistency_check(spark, d, quarantine_path=scratch + "/check")
    bad = {r.span_id: r.reason for r in checked.where("NOT valid").collect()}
    quarantined = spark.read.parquet(scratch + "/check/valid=false")
    assert {r.span_id: r.reason for r in quarantined.collect()} == bad
    assert {"text", "label", "score", "start", "end"} <= set(quarantined.columns)
    assert bad
