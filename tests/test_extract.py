import os

import pytest
from pyspark.sql import functions as F

from bruteforce import lexicon_entities, pattern_entities
from sample_tables import data_root
from tagweave.operators.annotate import annotate, extract_entities
from tagweave.operators.extractors import LexiconExtractor, PatternExtractor
from tagweave.operators.labels import LabelError, normalize_labels
from tagweave.plans import annotation as A
from tagweave.sources.tables import read_table

PATTERN_LABELS = ["email", "ip address", "phone number", "license", "url", "dosage"]
LEXICON_LABELS = ["drug name", "manufacturer", "symptom", "agency"]


def _rows(spark, folder, name):
    return read_table(spark, folder, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pattern_long_matches_bruteforce(spark, folder):
    d = os.path.join(data_root(), folder)
    got = A.pattern_entities_long(spark, d).collect()
    rules = [tuple(r) for r in _rows(spark, d, "regex_rules").collect()]
    rules = [r for r in rules if r[2] != "(unclosed"]
    posts = _rows(spark, d, "posts").select("post_id", "ingested_at", "text").distinct().collect()
    want = set()
    for p in posts:
        for s, e, t, l, sc in pattern_entities(p.text, rules, PATTERN_LABELS, 0.4):
            want.add((p.post_id, p.ingested_at, s, e, t, l, sc))
    have = [(r.post_id, r.ingested_at, r.start, r.end, r.text, r.label, r.score) for r in got]
    assert len(have) == len(set(have))
    assert set(have) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lexicon_long_matches_bruteforce(spark, folder):
    d = os.path.join(data_root(), folder)
    got = A.lexicon_entities_long(spark, d).collect()
    terms = [tuple(r) for r in _rows(spark, d, "lexicon").select("term_id", "term", "label", "score").collect()]
    posts = _rows(spark, d, "posts").select("post_id", "ingested_at", "text").distinct().collect()
    want = set()
    for p in posts:
        for s, e, t, l, sc in lexicon_entities(p.text, terms, LEXICON_LABELS, 0.4):
            want.add((p.post_id, p.ingested_at, s, e, t, l, sc))
    have = [(r.post_id, r.ingested_at, r.start, r.end, r.text, r.label, r.score) for r in got]
    assert len(have) == len(set(have))
    assert set(have) == want


def test_hand_made_gazetteer_fixture(spark):
    # Invented terms and texts, made up for this test.
    terms = [(1, "Pfizer", "company name", 0.9), (2, "Moderna", "company name", 0.8),
             (3, "Acme, Inc.", "company name", 0.7), (4, "Acme", "organization", 0.5),
             (5, "ÉMA", "organization", 0.6), (6, "fever", "side effects", 0.6),
             (7, "fatigue", "side effects", 0.4)]
    rows = [(1, "Pfizer and Moderna caused fever, then fever again."), (2, "No names here."),
            (3, "Pfizer and Moderna caused fever, then fever again."), (4, None), (5, ""),
            (6, 'ÉMA approved\n"Moderna".'), (7, "Acme, Inc. reported fatigue."), (8, "😀 Pfizer")]
    df = spark.createDataFrame(rows, "id long, text string")
    labels = ["company name", "side effects", "organization"]
    ext = LexiconExtractor(terms)
    wide = {r.id: r for r in annotate(df, "text", labels, ext, 0.4).collect()}
    assert wide[1]["company_name"] == "Pfizer, Moderna" and wide[1]["side_effects"] == "fever, fever"
    assert wide[2]["company_name"] == "" and wide[4]["company_name"] == "" and wide[5]["side_effects"] == ""
    assert wide[3]["company_name"] == wide[1]["company_name"]
    assert wide[6]["company_name"] == "Moderna" and wide[6]["organization"] == "ÉMA"
    assert wide[7]["company_name"] == "Acme, Inc." and wide[7]["side_effects"] == ""
    assert wide[8]["company_name"] == "Pfizer"
    low = annotate(df, "text", labels, ext, 0.3).where("id = 7").first()
    assert low["side_effects"] == "fatigue"
    long = annotate(df, "text", labels, ext, 0.4, form="long")
    spans = sorted((r.start, r.end) for r in long.where("id = 1").collect())
    assert spans == [(0, 6), (11, 18), (26, 31), (38, 43)]
    assert [(r.start, r.end) for r in long.where("id = 8").collect()] == [(2, 8)]
    dedup = {r.id: r for r in annotate(df, "text", labels, ext, 0.4, dedupe=True).collect()}
    assert all(dedup[i].asDict() == wide[i].asDict() for i in wide)


def test_pattern_offsets_astral_and_empty_matches(spark):
    # Made-up texts with an emoji before the match and a pattern that can match empty.
    df = spark.createDataFrame([("😀 a@b.co x a@b.co",), ("baa",), (None,), ("",), ("\x00 a@b.co\x01",)],
                               "text string")
    ext = PatternExtractor([(1, "email", r"[a-z]+@[a-z]+\.[a-z]+", 0.9), (2, "as", "a*", 0.5)])
    got = extract_entities(df, "text", ext, ["email", "as"], 0.4).collect()
    by_text = {r.text: [(e.start, e.end, e.text, e.label) for e in r.entities] for r in got}
    assert by_text["😀 a@b.co x a@b.co"] == [(2, 8, "a@b.co", "email"), (11, 17, "a@b.co", "email")]
    assert by_text["baa"] == [(1, 3, "aa", "as")]
    assert by_text[None] == [] and by_text[""] == []
    assert by_text["\x00 a@b.co\x01"] == [(2, 8, "a@b.co", "email")]


def test_one_extractor_evaluation_in_plan(spark, small_dir):
    df = A.lexicon_entities_long(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_pattern_engines_plans_and_results(spark, small_dir):
    posts = read_table(spark, small_dir, "posts").select("post_id", "ingested_at", "text")
    rules = read_table(spark, small_dir, "regex_rules")
    jvm = PatternExtractor.from_table(rules, engine="jvm")
    auto = PatternExtractor.from_table(rules)
    a = extract_entities(posts, "text", jvm, PATTERN_LABELS, 0.4)
    b = extract_entities(posts, "text", auto, PATTERN_LABELS, 0.4)
    assert "Python" not in a._jdf.queryExecution().executedPlan().toString()
    assert b._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(a.collect()) == sorted(b.collect())


def test_label_validation():
    assert normalize_labels(["a", "b", "a"]) == ["a", "b"]
    for bad in ([], None, ["a", None], ["a", " "], ["Text", "text"]):
        with pytest.raises(LabelError):
            normalize_labels(bad)


def test_invalid_rule_refused(spark):
    df = spark.createDataFrame([("x",)], "text string")
    ext = PatternExtractor([(1, "broken", "(unclosed", 0.5)])
    with pytest.raises(ValueError):
        annotate(df, "text", ["broken"], ext, 0.4)


def test_threshold_never_adds(spark, small_dir):
    posts = read_table(spark, small_dir, "posts").select("text")
    ext = LexiconExtractor.from_table(read_table(spark, small_dir, "lexicon"))
    lo = extract_entities(posts, "text", ext, LEXICON_LABELS, 0.3).select(F.size("entities").alias("n"))
    hi = extract_entities(posts, "text", ext, LEXICON_LABELS, 0.6).select(F.size("entities").alias("n"))
    assert hi.agg(F.sum("n")).first()[0] <= lo.agg(F.sum("n")).first()[0]


def test_merge_pivot_and_fail_policy(spark):
    from tagweave.operators.annotate import merge_annotations
    from tagweave.operators.reshape import pivot_long

    # Made-up rows and dictionary for the test.
    terms = [(1, "Pfizer", "company", 0.9), (2, "fever", "symptom", 0.6)]
    ext = LexiconExtractor(terms)
    df = spark.createDataFrame([(1, "Pfizer fever", "old"), (2, "nothing", "keep"), (3, None, None)],
                               "id long, text string, company string")
    results = annotate(df.select("text").where("id = 1").distinct(), "text", ["company", "symptom"], ext, 0.4)
    merged = {r.id: r for r in merge_annotations(df, results, "text", ["company", "symptom"]).collect()}
    assert merged[1]["company"] == "Pfizer" and merged[1]["symptom"] == "fever"
    assert merged[2]["company"] == "keep" and merged[2]["symptom"] is None
    assert merged[3]["company"] is None
    long = annotate(df, "text", ["company", "symptom"], ext, 0.4, form="long")
    wide = {r.id: r for r in pivot_long(long, ["id"], ["company", "symptom"]).collect()}
    assert wide[1]["company"] == "Pfizer" and wide[1]["symptom"] == "fever" and set(wide) == {1}
    bounded = LexiconExtractor(terms, max_chars=5)
    with pytest.raises(Exception):
        annotate(df, "text", ["company"], bounded, 0.4, on_error="fail").collect()


class SmallPassLexicon(LexiconExtractor):
    """The dictionary extractor with tiny bounds, to exercise the split and broadcast paths."""

    TERMS_PER_PASS = 3
    BROADCAST_FROM = 2


def test_lexicon_split_into_passes_gives_same_entities(spark, small_dir):
    posts = read_table(spark, small_dir, "posts").select("post_id", "ingested_at", "text")
    lexicon = read_table(spark, small_dir, "lexicon")
    whole = extract_entities(posts, "text", LexiconExtractor.from_table(lexicon), LEXICON_LABELS, 0.4)
    split = extract_entities(posts, "text", SmallPassLexicon.from_table(lexicon), LEXICON_LABELS, 0.4)
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert plan.count("match_terms(") >= 2
    assert sorted(whole.collect()) == sorted(split.collect())


def test_configuration_tables_are_bounded(spark):
    rules = spark.createDataFrame([(i, "x", "a", 0.5) for i in range(5)], "rule_id long, label string, pattern string, score double")
    with pytest.raises(ValueError):
        PatternExtractor.from_table(rules, max_rules=4)
    assert len(PatternExtractor.from_table(rules, max_rules=5).rules) == 5


def test_shared_syntax_check():
    from tagweave.operators.extractors import python_equivalent

    same = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
            r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}", "Apache License|MIT License", r"https?://[^\s\"'()<>]+",
            r"(?i)sore (?:arm|throat)", r"[0-9]++x", r"(?<=a)b"]
    differ = ["a.b", "^a", "a$", r"\bword", r"\p{L}+", r"\Qa.b\E", "(?x) a b", "(?u)x", "(?U)x",
              "[a-z&&[^b]]", "[a[b]]", "a*", "(unclosed", "a(?i)b", r"\x{41}", r"\Aa", "(?<n>a)"]
    assert all(python_equivalent(p) for p in same)
    assert not any(python_equivalent(p) for p in differ)


def test_spread_only_when_splits_are_few(spark):
    from tagweave.operators.annotate import spread

    many = spark.range(1000).repartition(64)
    assert spread(many).rdd.getNumPartitions() == 64
    one = spark.range(1000).coalesce(1)
    assert spread(one).rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
