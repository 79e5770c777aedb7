"""Annotation reports checked against plain-Python versions computed from the same tables."""

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from bruteforce import lexicon_entities, pattern_entities
from sample_tables import data_root
from tagweave.plans import annotation as A
from tagweave.plans import texts as TX
from tagweave.plans import validation as V

PATTERN_LABELS = A.PATTERN_LABELS
LEXICON_LABELS = A.LEXICON_LABELS
FOLDERS = ["odd", "sf0.01"]


def _utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


class Data:
    def __init__(self, folder):
        self.dir = os.path.join(data_root(), folder)
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        p = os.path.join(self.dir, "posts.parquet")
        cols = "post_id, source_file, row_num, author, channel, lang, topic, likes, posted_at, ingested_at, text"
        self.posts = [tuple(_utc(x) for x in r) for r in con.execute(f"SELECT {cols} FROM '{p}'").fetchall()]
        self.cols = cols.split(", ")
        self.rules = [tuple(r) for r in con.execute(
            f"SELECT rule_id, label, pattern, score FROM '{self.dir}/regex_rules.parquet'").fetchall()
            if r[2] != "(unclosed"]
        self.terms = [tuple(r) for r in con.execute(
            f"SELECT term_id, term, label, score FROM '{self.dir}/lexicon.parquet'").fetchall()]

    def row(self, r):
        return dict(zip(self.cols, r))

    def latest(self):
        best = {}
        for r in self.posts:
            d = self.row(r)
            k = d["post_id"]
            if k not in best or d["ingested_at"] > best[k]["ingested_at"]:
                best[k] = d
        return list(best.values())

    def pattern(self, text, threshold=0.4, labels=PATTERN_LABELS):
        return pattern_entities(text, self.rules, labels, threshold)

    def lexicon(self, text, threshold=0.4, labels=LEXICON_LABELS):
        return lexicon_entities(text, self.terms, labels, threshold)


_CACHE = {}


def data(folder):
    if folder not in _CACHE:
        _CACHE[folder] = Data(folder)
    return _CACHE[folder]


def col(label):
    return label.replace(" ", "_")


@pytest.mark.parametrize("folder", FOLDERS)
def test_annotate_table_wide(spark, folder):
    d = data(folder)
    got = Counter(tuple(r) for r in A.annotate_table_wide(spark, d.dir).collect())
    want = Counter()
    rx = re.compile("quorvex|port velane", re.IGNORECASE)
    for r in d.posts:
        text = d.row(r)["text"]
        if text is None or not rx.search(text):
            continue
        ents = d.pattern(text)
        want[r + tuple(", ".join(e[2] for e in ents if e[3] == l) for l in PATTERN_LABELS)] += 1
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_error_tolerant_and_summary(spark, folder):
    d = data(folder)
    got = Counter(tuple(r) for r in A.error_tolerant_extract(spark, d.dir).collect())
    want = Counter()
    failed = with_ent = n_ent = null_empty = 0
    for r in d.posts:
        x = d.row(r)
        text = x["text"]
        null_empty += text is None or text == ""
        if text is not None and len(text) > 20000:
            failed += 1
            want[(x["post_id"], x["ingested_at"], "error", "input too long") + ("",) * 6] += 1
            continue
        ents = d.pattern(text)
        with_ent += bool(ents)
        n_ent += len(ents)
        want[(x["post_id"], x["ingested_at"], "ok", None)
             + tuple(", ".join(e[2] for e in ents if e[3] == l) for l in PATTERN_LABELS)] += 1
    assert got == want
    s = A.run_summary(spark, d.dir).first()
    distinct = len({d.row(r)["text"] for r in d.posts if d.row(r)["text"] is not None})
    assert (s.rows_in, s.rows_failed, s.rows_null_or_empty, s.rows_with_entity, s.entities, s.distinct_texts) == (
        len(d.posts), failed, null_empty, with_ent, n_ent, distinct)
    assert s.elapsed_seconds >= 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_label_arrays_one_label_and_distinct(spark, folder):
    d = data(folder)
    versions = {}
    for r in d.posts:
        x = d.row(r)
        versions[(x["post_id"], x["ingested_at"])] = x["text"]
    arrays = {(r.post_id, r.ingested_at): r for r in A.annotate_label_arrays(spark, d.dir).collect()}
    assert set(arrays) == set(versions)
    one = {(r.post_id, r.ingested_at): r.symptoms for r in A.entities_of_one_label(spark, d.dir).collect()}
    for k, text in versions.items():
        ents = d.lexicon(text)
        for l in LEXICON_LABELS:
            assert arrays[k][col(l)] == [e[2] for e in ents if e[3] == l]
        assert one[k] == [e[2] for e in ents if e[3] == "symptom"]
    got = Counter(tuple(r) for r in A.annotate_distinct_texts(spark, d.dir).collect())
    want = Counter()
    for r in d.posts:
        x = d.row(r)
        ents = d.lexicon(x["text"], threshold=0.3)
        want[(x["post_id"], x["ingested_at"], x["text"])
             + tuple(", ".join(e[2] for e in ents if e[3] == l) for l in LEXICON_LABELS)] += 1
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_entity_aggregates(spark, folder):
    d = data(folder)
    # per file, every row
    per_file = defaultdict(lambda: [0, 0] + [0] * len(PATTERN_LABELS))
    for r in d.posts:
        x = d.row(r)
        ents = d.pattern(x["text"])
        acc = per_file[x["source_file"]]
        acc[0] += 1
        acc[1] += bool(ents)
        for i, l in enumerate(PATTERN_LABELS):
            acc[2 + i] += sum(1 for e in ents if e[3] == l)
    got = {r[0]: list(r[1:]) for r in A.entity_counts_per_file(spark, d.dir).collect()}
    assert got == dict(per_file)
    # latest versions
    latest = d.latest()
    day = defaultdict(lambda: [0, set()])
    author = defaultdict(lambda: [0, set()])
    mentions = defaultdict(lambda: [0, set()])
    nodes_per_post = {}
    for x in latest:
        if x["posted_at"] is not None:
            for e in d.pattern(x["text"]):
                acc = day[(x["posted_at"].date(), e[3])]
                acc[0] += 1
                acc[1].add(x["post_id"])
        lx = d.lexicon(x["text"])
        if x["author"] is not None:
            for e in lx:
                acc = author[(x["author"], e[3])]
                acc[0] += 1
                acc[1].add(x["post_id"])
        for e in lx:
            acc = mentions[(e[3], e[2].lower())]
            acc[0] += 1
            acc[1].add(x["post_id"])
        nodes_per_post[x["post_id"]] = {(e[3], e[2].lower()) for e in lx}
    got = {(r.day, r.label): (r.mentions, r.posts) for r in A.entity_daily_trend(spark, d.dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in day.items()}
    got = {(r.author, r.label): (r.mentions, r.posts) for r in A.author_entity_counts(spark, d.dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in author.items()}
    want_top = []
    for l in sorted({k[0] for k in mentions}):
        ranked = sorted(((k[1], v[0], len(v[1])) for k, v in mentions.items() if k[0] == l),
                        key=lambda t: (-t[1], t[0].encode("utf-8")))[:10]
        want_top += [(l, i + 1, e, m, p) for i, (e, m, p) in enumerate(ranked)]
    got = sorted(tuple(r) for r in A.top_entities_per_label(spark, d.dir).collect())
    assert got == sorted(want_top)
    pairs = Counter()
    for nodes in nodes_per_post.values():
        ordered = sorted(nodes, key=lambda n: (n[0].encode("utf-8"), n[1].encode("utf-8")))
        for i in range(len(ordered)):
            for j in range(i + 1, len(ordered)):
                pairs[(ordered[i], ordered[j])] += 1
    want_pairs = {(a[0], a[1], b[0], b[1], n) for (a, b), n in pairs.items() if n >= 2}
    got_pairs = {tuple(r) for r in A.entity_cooccurrence_pairs(spark, d.dir).collect()}
    assert got_pairs == want_pairs
    # components by union-find
    parent = {}

    def find(n):
        while parent.setdefault(n, n) != n:
            n = parent[n]
        return n

    for a, b, *_ in [((p[0], p[1]), (p[2], p[3])) for p in want_pairs]:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    want_cc = set()
    for members in groups.values():
        smallest = min(members, key=lambda n: (n[0].encode("utf-8"), n[1].encode("utf-8")))
        for n in members:
            want_cc.add((n[0], n[1], f"{smallest[0]}|{smallest[1]}", len(members)))
    got_cc = {tuple(r) for r in A.entity_cooccurrence_components(spark, d.dir).collect()}
    assert got_cc == want_cc


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_entities_bounds(spark, folder):
    d = data(folder)
    counts = Counter()
    for r in d.posts:
        for e in d.lexicon(d.row(r)["text"]):
            counts[(e[3], e[2].lower())] += 1
    total = sum(counts.values())
    got = {(r.label, r.entity): r.approx_mentions for r in A.approx_top_entities(spark, d.dir).collect()}
    for k, n in counts.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.005 * total:
            assert k not in got
    for k, v in got.items():
        assert abs(v - counts[k]) <= 0.01 * counts[k]


WHITE = set("\t\n\x0b\x0c\r \x85\xa0     　") | {chr(c) for c in range(0x2000, 0x200B)}


def _words(text):
    out, start = [], None
    for i, ch in enumerate(text):
        if ch in WHITE:
            if start is not None:
                out.append((start, i))
                start = None
        elif start is None:
            start = i
    if start is not None:
        out.append((start, len(text)))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_long_text_windows(spark, folder):
    d = data(folder)
    want = set()
    for r in d.posts:
        x = d.row(r)
        if not x["text"]:
            continue
        w = _words(x["text"])
        if not w:
            continue
        n = 1 + math.ceil(max(0, len(w) - 384) / 320)
        for k in range(n):
            lo, hi = 320 * k, min(320 * k + 384, len(w))
            want.add((x["post_id"], x["ingested_at"], k, w[lo][0], w[hi - 1][1], hi - lo))
    got = [tuple(r) for r in TX.long_text_windows(spark, d.dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_text_profiles(spark, folder):
    d = data(folder)
    prof = defaultdict(lambda: [0] * 8 + [None])
    lens = defaultdict(list)
    for r in d.posts:
        x = d.row(r)
        t = x["text"]
        a = prof[x["source_file"]]
        a[0] += 1
        a[1] += t is None
        if t is None:
            continue
        lens[x["lang"]].append(len(t))
        a[2] += t == ""
        a[3] += t != "" and all(c in WHITE for c in t)
        a[4] += len(t) > 32767
        a[5] += "\n" in t or "\r" in t
        a[6] += any(ord(c) > 127 for c in t)
        a[7] += any(ord(c) > 0xFFFF for c in t)
        a[8] = len(t) if a[8] is None else max(a[8], len(t))
    got = {r[0]: list(r[1:]) for r in TX.text_quality_profile(spark, d.dir).collect()}
    assert got == dict(prof)
    q = {r.lang: r for r in TX.approx_text_length_quantiles(spark, d.dir).collect()}
    assert set(q) == set(lens)
    for lang, ls in lens.items():
        ls.sort()
        n = len(ls)
        assert q[lang].n_texts == n
        for p, v in ((0.5, q[lang].p50), (0.9, q[lang].p90), (0.99, q[lang].p99)):
            lo = ls[max(1, math.ceil(max(p - 0.01, 1e-9) * n)) - 1]
            hi = ls[min(n, math.ceil(min(p + 0.01, 1.0) * n)) - 1]
            assert lo <= v <= hi
    approx = {r.source_file: r.approx_distinct for r in TX.approx_distinct_texts(spark, d.dir).collect()}
    exact = defaultdict(set)
    for r in d.posts:
        x = d.row(r)
        exact[x["source_file"]]
        if x["text"] is not None:
            exact[x["source_file"]].add(x["text"])
    for f, s in exact.items():
        assert abs(approx[f] - len(s)) <= 0.05 * len(s)


@pytest.mark.parametrize("folder", FOLDERS)
def test_validations(spark, folder):
    d = data(folder)
    sets = defaultdict(list)
    con = duckdb.connect()
    for set_id, pos, label in con.execute(
            f"SELECT set_id, position, label FROM '{d.dir}/label_sets.parquet' ORDER BY set_id, position").fetchall():
        sets[set_id].append(label)
    columns = {c.lower() for c in d.cols}
    got = {r.set_id: r for r in V.label_set_validation(spark, d.dir).collect()}
    for set_id, labels in sets.items():
        distinct = []
        for l in labels:
            if l is not None and l not in distinct:
                distinct.append(l)
        norm = [l.strip().lower() for l in distinct]
        if any(l is None for l in labels):
            reason = "null label"
        elif any(not l.strip() for l in distinct):
            reason = "blank label"
        elif len(set(norm)) < len(norm):
            reason = "case clash"
        elif any(n in columns for n in norm):
            reason = "column clash"
        else:
            reason = None
        g = got[set_id]
        assert (g.n_labels, g.labels, g.status, g.reason) == (
            len(labels), distinct, "ok" if reason is None else "invalid", reason)
    got = {r.term_id: r.issues for r in V.lexicon_validation(spark, d.dir).collect()}
    for tid, term, label, score in d.terms:
        issues = []
        if term != term.strip():
            issues.append("surrounding space")
        if re.search(r"&([A-Za-z]+|#[0-9]+);", term):
            issues.append("html entity")
        if sum(1 for t in d.terms if t[1] == term and t[2] == label) > 1:
            issues.append("repeated pair")
        if any(t[1] == term and t[2] != label for t in d.terms):
            issues.append("several labels")
        if any(t[1] != term and t[1].lower() == term.lower() for t in d.terms):
            issues.append("case variant")
        assert got[tid] == issues
    rules = {r.rule_id: (r.valid, r.matches_empty) for r in V.regex_rule_validation(spark, d.dir).collect()}
    for rid, label, pattern, score in con.execute(
            f"SELECT rule_id, label, pattern, score FROM '{d.dir}/regex_rules.parquet'").fetchall():
        try:
            compiled = re.compile(pattern)
        except re.error:
            assert rules[rid] == (False, None)
            continue
        assert rules[rid] == (True, compiled.fullmatch("") is not None)


def test_table_wide_job_writes_files(spark, scratch):
    d = data("odd")
    report = A.annotate_table_wide_to_files(spark, d.dir, scratch)
    wide = A.annotate_table_wide(spark, d.dir)
    assert report.rows_processed == wide.count() and report.rows_failed == 0
    written = spark.read.parquet(scratch + "/table").drop("status", "error")
    assert Counter(tuple(r) for r in written.collect()) == Counter(tuple(r) for r in wide.collect())
    assert os.path.isdir(scratch + "/csv") and os.path.isdir(scratch + "/xlsx")
