"""Entity extractors.

An extractor turns a text column into a column of
``struct<entities: array<entity>, error: string>`` for a label list and a
confidence threshold.  Spans use code-point offsets from 0, end exclusive,
and are returned in order of start without overlaps.

* :class:`PatternExtractor` — regular-expression rules (Java syntax), each with
  a label and a score.  Rules whose syntax means the same to Python's ``re``
  run together in one Arrow-batched Python pass, which scans them far faster
  than Java's engine; the others run in the JVM (``regexp_replace`` frames
  the matches and a literal ``split`` gives the text between them, whose
  lengths give the offsets).  Overlaps are resolved in the JVM.
* :class:`LexiconExtractor` — a term dictionary matched as exact,
  case-sensitive substrings, overlaps included.  Spark has no multi-pattern
  substring matcher, so an Aho-Corasick automaton runs in an Arrow-batched
  pandas UDF, built once per Python worker from a size-checked term list.
* :class:`ModelExtractor` — a user-supplied model object with the
  ``predict_entities(text, labels, threshold)`` method, loaded once per Python
  worker, fed in size-bounded mini-batches, with optional word windows for
  models of bounded input and per-row error capture.
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pandas as pd
from pyspark import cloudpickle
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.functions.regex import InvalidPatternError, check_patterns
from tagweave.functions.text import as_col, evaluate_once
from tagweave.operators.entities import (
    ENTITIES,
    ENTITY,
    candidate,
    empty_candidates,
    empty_entities,
    keep_all,
    resolve_overlaps,
)
from tagweave.operators.labels import distinct_labels, label_ranks
from tagweave.operators.windows import text_windows
from tagweave.session import ship_folder, ship_package

RESULT = T.StructType([
    T.StructField("entities", ENTITIES),
    T.StructField("error", T.StringType()),
])

INPUT_TOO_LONG = "input too long"


def _result(entities: Column, text: Column, max_chars: int | None) -> Column:
    """Wrap entities as a result; texts over ``max_chars`` fail with an error."""
    if max_chars is None:
        return F.struct(F.coalesce(entities, empty_entities()).alias("entities"),
                        F.lit(None).cast("string").alias("error"))
    too_long = F.coalesce(F.length(text) > F.lit(max_chars), F.lit(False))
    return F.struct(
        F.when(too_long, empty_entities()).otherwise(F.coalesce(entities, empty_entities())).alias("entities"),
        F.when(too_long, F.lit(INPUT_TOO_LONG)).alias("error"),
    )


def _collect_bounded(df: DataFrame, limit: int | None, what: str) -> list:
    """All rows of a configuration table; an error beyond the caller's limit, if there is one."""
    rows = df.collect() if limit is None else df.limit(limit + 1).collect()
    if limit is not None and len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; raise the bound explicitly if intended")
    return rows


# --------------------------------------------------------------------------
# Pattern rules
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class Rule:
    rule_id: int
    label: str
    pattern: str
    score: float


def rule_matches(text: Column, pattern: str) -> Column:
    """All non-overlapping matches of a Java regex, left to right, with offsets.

    Returns ``array<struct<start, end, text>>`` with empty matches removed.
    As a single expression it evaluates the regex more than once; extraction
    over a DataFrame uses :meth:`PatternExtractor.extract_frame`, which runs
    each regex pass once.
    """
    return matches_from(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1))


def matches_from(found: Column, pieces: Column) -> Column:
    """Offsets of matches from ``regexp_extract_all`` and ``split`` of one regex.

    Both drive the same ``Matcher.find`` loop, so the i-th match starts after
    the first i pieces and the first i-1 matches.  ``split`` drops an empty
    match at position 0; the pieces are re-aligned when that happened.
    """
    pieces = F.when(F.size(pieces) == F.size(found), F.concat(F.array(F.lit("")), pieces)).otherwise(pieces)
    pairs = F.zip_with(found, pieces, lambda m, p: F.struct(
        F.length(p).alias("pl"), F.length(m).alias("ml"), m.alias("m")))
    span_t = T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
        T.StructField("text", T.StringType())]))
    zero = F.struct(F.lit(0).alias("pos"), F.array().cast(span_t).alias("out"))

    def step(acc, x):
        start = acc["pos"] + x["pl"]
        end = start + x["ml"]
        span = F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"), x["m"].alias("text"))
        return F.struct(
            end.cast("int").alias("pos"),
            F.when(x["ml"] > 0, F.concat(acc["out"], F.array(span))).otherwise(acc["out"]).alias("out"))

    return F.aggregate(pairs, zero, step, lambda acc: acc["out"])


# Marker characters framing each match in a single regexp_replace pass.  A
# text that already holds either one takes the two-pass path instead.
_OPEN, _CLOSE = "\u0000", "\u0001"


def marked_matches(parts: Column) -> Column:
    """Offsets of matches from a text whose matches were framed by markers.

    ``parts`` is the marked text split at the closing marker: every part but
    the last is the text before a match, the opening marker and the match.
    """
    framed = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    pairs = F.transform(framed, lambda p: F.struct(
        (F.instr(p, _OPEN) - 1).alias("pl"), (F.length(p) - F.instr(p, _OPEN)).alias("ml"),
        F.substring_index(p, _OPEN, -1).alias("m")))
    span_t = T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
        T.StructField("text", T.StringType())]))
    zero = F.struct(F.lit(0).alias("pos"), F.array().cast(span_t).alias("out"))

    def step(acc, x):
        start = acc["pos"] + x["pl"]
        end = start + x["ml"]
        span = F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"), x["m"].alias("text"))
        return F.struct(
            end.cast("int").alias("pos"),
            F.when(x["ml"] > 0, F.concat(acc["out"], F.array(span))).otherwise(acc["out"]).alias("out"))

    return F.aggregate(pairs, zero, step, lambda acc: acc["out"])


def _meta_candidate(z, meta: Column, text: Column) -> Column:
    m = F.element_at(meta, z["r"] + 1)
    return candidate(z["s"], z["e"], F.substring(text, z["s"] + 1, z["e"] - z["s"]), m["label"], m["score"],
                     m["rank"], m["id"])


def _rule_candidate(rule: Rule, rank: int):
    def make(m):
        return candidate(m["start"], m["end"], m["text"], F.lit(rule.label), F.lit(float(rule.score)),
                         F.lit(rank), F.lit(rule.rule_id))
    return make


# Pattern syntax that means the same to Java's regex engine and to Python's
# ``re`` with the ASCII flag: literal characters, escaped punctuation, \t \n
# \r \f, the ASCII classes \d \w \s, simple bracket classes, groups,
# lookarounds, alternation and quantifiers.  Dot, anchors, word boundaries,
# Unicode properties, quoting, inline flags other than a leading (?i), and
# nested or intersected classes are left to the JVM.
_SHARED_SYNTAX = re.compile(r"""
    \A(?:\(\?i\))?
    (?: [^\\.^$\[\]]
      | \\[\\.+*?()\[\]{}|^$/@\#&~\-'"!%=<>:,;` ]
      | \\[dDwWsStnrf]
      | \[\^?(?:[^\\\[\]&^]|\\[\\\[\]^\-dDwWsStnrf.'"()<>/@\#&~!%=:,;`+*?{}|$])+\]
    )*\Z""", re.VERBOSE)


def python_equivalent(pattern: str) -> bool:
    """True when ``pattern`` matches exactly the same way in Java and in Python ``re``.

    Patterns that can match the empty string are excluded as well, since the
    two engines resume differently after an empty match.
    """
    if not _SHARED_SYNTAX.match(pattern) or re.search(r"\(\?[a-zA-Z]", pattern[4:] if pattern.startswith("(?i)")
                                                       else pattern):
        return False
    try:
        compiled = re.compile(pattern, re.ASCII)
    except re.error:
        return False
    return compiled.search("") is None


_COMPILED: dict[str, list] = {}

_RULE_HITS_T = T.StructType([
    T.StructField("start", T.ArrayType(T.IntegerType())),
    T.StructField("end", T.ArrayType(T.IntegerType())),
    T.StructField("rule", T.ArrayType(T.IntegerType())),
])


def _rule_hits_udf(patterns: list[str]):
    """All non-overlapping matches of each pattern, left to right, as parallel arrays."""
    key = "\u0000".join(patterns)

    @F.pandas_udf(_RULE_HITS_T)
    def rule_hits(texts: pd.Series) -> pd.DataFrame:
        compiled = _COMPILED.get(key)
        if compiled is None:
            compiled = [re.compile(p, re.ASCII) for p in patterns]
            _COMPILED[key] = compiled
        starts, ends, rules = [], [], []
        for t in texts:
            s, e, r = [], [], []
            if isinstance(t, str) and t:
                for i, rx in enumerate(compiled):
                    for m in rx.finditer(t):
                        if m.end() > m.start():
                            s.append(m.start())
                            e.append(m.end())
                            r.append(i)
            starts.append(s)
            ends.append(e)
            rules.append(r)
        return pd.DataFrame({"start": starts, "end": ends, "rule": rules})

    return rule_hits.asNondeterministic()


def _label_texts_udf(patterns: list[str]):
    """Texts of all non-overlapping, non-empty matches of each pattern, one array per pattern."""
    key = "\u0001".join(patterns)
    schema = T.StructType([T.StructField(f"l{i}", T.ArrayType(T.StringType())) for i in range(len(patterns))])

    @F.pandas_udf(schema)
    def label_texts(texts: pd.Series) -> pd.DataFrame:
        compiled = _COMPILED.get(key)
        if compiled is None:
            compiled = [re.compile(p, re.ASCII) for p in patterns]
            _COMPILED[key] = compiled
        cols = [[] for _ in patterns]
        for t in texts:
            for i, rx in enumerate(compiled):
                cols[i].append([m.group(0) for m in rx.finditer(t) if m.end() > m.start()]
                               if isinstance(t, str) else [])
        return pd.DataFrame({f"l{i}": c for i, c in enumerate(cols)})

    return label_texts.asNondeterministic()


class PatternExtractor:
    """Regular-expression rules (Java syntax), each with a label and a score.

    For a run, rules whose label equals a requested label exactly and whose
    score is above the threshold take part.  Each rule yields all its
    non-overlapping, non-empty matches; overlaps between rules are resolved by
    rank (higher score, longer span, earlier start, earlier label, lower
    rule_id).  ``engine="auto"`` matches rules of shared syntax (see
    :func:`python_equivalent`) in one Python pass and the rest in the JVM;
    ``engine="jvm"`` keeps every rule in the JVM.  Both give the same spans.
    """

    def __init__(self, rules: Iterable[Rule | tuple], max_chars: int | None = None, engine: str = "auto"):
        if engine not in ("auto", "jvm"):
            raise ValueError("engine must be 'auto' or 'jvm'")
        self.rules = [r if isinstance(r, Rule) else Rule(*r) for r in rules]
        self.max_chars = max_chars
        self.engine = engine

    @classmethod
    def from_table(cls, rules: DataFrame, max_rules: int | None = None, **kw) -> PatternExtractor:
        """Rules from a ``(rule_id, label, pattern, score)`` table; ``max_rules`` refuses larger ones."""
        rows = _collect_bounded(rules.select("rule_id", "label", "pattern", "score"), max_rules, "rule table")
        return cls([Rule(int(r.rule_id), r.label, r.pattern, float(r.score)) for r in rows], **kw)

    @classmethod
    def from_patterns(cls, patterns: dict[str, str], score: float = 1.0, **kw) -> PatternExtractor:
        return cls([Rule(i + 1, label, p, score) for i, (label, p) in enumerate(patterns.items())], **kw)

    def with_max_chars(self, max_chars: int | None) -> PatternExtractor:
        return PatternExtractor(self.rules, max_chars=max_chars, engine=self.engine)

    def active_rules(self, labels: Sequence[str], threshold: float) -> list[Rule]:
        wanted = set(labels)
        return [r for r in self.rules if r.label in wanted and r.score > threshold]

    def check(self, spark: SparkSession, labels: Sequence[str], threshold: float) -> None:
        """Refuse a run whose requested labels use a rule that does not compile."""
        check_patterns(spark, sorted({r.pattern for r in self.active_rules(labels, threshold)}))

    def candidates(self, text: Column, labels: Sequence[str], threshold: float) -> Column:
        ranks = label_ranks(labels)
        parts = []
        for r in self.active_rules(labels, threshold):
            parts.append(F.transform(rule_matches(text, r.pattern), _rule_candidate(r, ranks[r.label])))
        if not parts:
            return empty_candidates()
        return F.coalesce(F.concat(*parts) if len(parts) > 1 else parts[0], empty_candidates())

    def extract(self, text, labels: Sequence[str], threshold: float, resolve: bool = True) -> Column:
        text = as_col(text)
        cands = self.candidates(text, labels, threshold)
        ents = resolve_overlaps(cands) if resolve else keep_all(cands)
        return _result(ents, text, self.max_chars)

    def extract_frame(self, df: DataFrame, text_col: str, labels: Sequence[str], threshold: float,
                      out: str, resolve: bool = True) -> DataFrame:
        """Adds ``out`` (the result struct), running each regex pass exactly once.

        The matches and the pieces between them are projected first; the
        optimizer keeps that projection apart because its columns are used
        several times, so no regex is evaluated twice.
        """
        ranks = label_ranks(labels)
        text = F.col(text_col)
        if self.max_chars is not None:
            text = F.when(F.coalesce(F.length(text) <= F.lit(self.max_chars), F.lit(True)), text)
        rules = self.active_rules(labels, threshold)
        fast = [r for r in rules if self.engine == "auto" and python_equivalent(r.pattern)]
        rules = [r for r in rules if r not in fast]
        fast_parts = []
        if fast:
            # Rules whose syntax reads the same in both engines run together in
            # one Arrow-batched pass of Python's regex engine, which scans these
            # patterns far faster than Java's; offsets are code points in both.
            ship_package(df.sparkSession)
            hits = _rule_hits_udf([r.pattern for r in fast])(text)
            df = df.withColumn("_rx_h", evaluate_once(hits))
            meta = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(float(r.score)).alias("score"),
                                      F.lit(ranks[r.label]).alias("rank"), F.lit(r.rule_id).alias("id"))
                             for r in fast])
            zipped = F.arrays_zip(F.col("_rx_h.start").alias("s"), F.col("_rx_h.end").alias("e"),
                                  F.col("_rx_h.rule").alias("r"))
            fast_parts.append(F.transform(zipped, lambda z: _meta_candidate(z, meta, F.col(text_col))))
        # One regexp_replace pass frames every match with marker characters;
        # texts already holding a marker take the split/extract pair instead.
        plain = ~(text.contains(_OPEN) | text.contains(_CLOSE))
        passes = {}
        for i, r in enumerate(rules):
            marked = F.regexp_replace(text, r.pattern, _OPEN + "$0" + _CLOSE)
            passes[f"_rx_k{i}"] = evaluate_once(F.when(plain, F.split(marked, _CLOSE, -1)))
            passes[f"_rx_m{i}"] = evaluate_once(F.when(~plain, F.regexp_extract_all(text, F.lit(r.pattern), F.lit(0))))
            passes[f"_rx_p{i}"] = evaluate_once(F.when(~plain, F.split(text, r.pattern, -1)))
        staged = df.withColumns(passes) if passes else df
        parts = fast_parts + [F.transform(F.coalesce(marked_matches(F.col(f"_rx_k{i}")),
                                                     matches_from(F.col(f"_rx_m{i}"), F.col(f"_rx_p{i}"))),
                                          _rule_candidate(r, ranks[r.label]))
                              for i, r in enumerate(rules)]
        if not parts:
            cands = empty_candidates()
        else:
            cands = F.coalesce(F.concat(*parts) if len(parts) > 1 else parts[0], empty_candidates())
        staged = staged.withColumn("_rx_c", cands).drop(*passes.keys())
        if fast:
            staged = staged.drop("_rx_h")
        ents = resolve_overlaps(F.col("_rx_c")) if resolve else keep_all(F.col("_rx_c"))
        return staged.withColumn(out, _result(ents, F.col(text_col), self.max_chars)).drop("_rx_c")

    def label_matches_frame(self, df: DataFrame, text_col: str, labels: Sequence[str],
                            out_names: Sequence[str]) -> DataFrame:
        """Adds one ``array<string>`` column per label: its matches on their own, left to right.

        Labels are independent (matches of different labels may overlap).
        When every label's pattern reads the same in Java and Python, one
        Arrow-batched pass of Python's regex engine finds them all;
        otherwise each label is one ``regexp_extract_all``.
        """
        pats = []
        for label in labels:
            own = [r.pattern for r in self.rules if r.label == label]
            pats.append(own[0] if len(own) == 1 else "|".join(f"(?:{p})" for p in own) if own else None)
        if self.engine == "auto" and pats and all(p is not None and python_equivalent(p) for p in pats):
            ship_package(df.sparkSession)
            found = evaluate_once(_label_texts_udf(pats)(F.col(text_col)))
            staged = df.withColumn("_lm", found)
            return staged.withColumns({n: F.col(f"_lm.l{i}") for i, n in enumerate(out_names)}).drop("_lm")
        return df.withColumns({n: self.label_matches(text_col, l) for n, l in zip(out_names, labels)})

    def label_matches(self, text, label: str) -> Column:
        """Matches of one label's rules on their own, joined left to right.

        The fast path for independent labels: no offsets, no resolution, one
        ``regexp_extract_all`` per label.  Several rules of a label become one
        alternation.
        """
        pats = [r.pattern for r in self.rules if r.label == label]
        if not pats:
            return F.array().cast("array<string>")
        pattern = pats[0] if len(pats) == 1 else "|".join(f"(?:{p})" for p in pats)
        found = F.regexp_extract_all(as_col(text), F.lit(pattern), F.lit(0))
        return F.coalesce(F.filter(found, lambda m: F.length(m) > 0), F.array().cast("array<string>"))


# --------------------------------------------------------------------------
# Term dictionary
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class Term:
    term_id: int
    term: str
    label: str
    score: float


_AUTOMATA: dict[str, object] = {}

_MATCH_T = T.StructType([
    T.StructField("start", T.ArrayType(T.IntegerType())),
    T.StructField("end", T.ArrayType(T.IntegerType())),
    T.StructField("rank", T.ArrayType(T.IntegerType())),
    T.StructField("score", T.ArrayType(T.DoubleType())),
    T.StructField("id", T.ArrayType(T.LongType())),
])


def _automaton(key: str, entries):
    """Aho-Corasick automaton over (term, rank, score, term_id), cached per worker."""
    auto = _AUTOMATA.get(key)
    if auto is None:
        import ahocorasick

        by_term: dict[str, list] = {}
        for term, rank, score, term_id in entries:
            if term:
                by_term.setdefault(term, []).append((rank, score, term_id))
        auto = ahocorasick.Automaton()
        for term, vals in by_term.items():
            auto.add_word(term, (len(term), tuple(vals)))
        auto.make_automaton()
        _AUTOMATA[key] = auto
    return auto


def find_terms(auto, text) -> tuple[list, list, list, list, list]:
    """Every occurrence of every term in ``text``, overlapping ones included."""
    s, e, r, sc, i = [], [], [], [], []
    if isinstance(text, str) and text:
        for last, (n, vals) in auto.iter(text):
            for rank, score, term_id in vals:
                s.append(last - n + 1)
                e.append(last + 1)
                r.append(rank)
                sc.append(score)
                i.append(term_id)
    return s, e, r, sc, i


def _term_udf(entries, key: str):
    @F.pandas_udf(_MATCH_T)
    def match_terms(texts: pd.Series) -> pd.DataFrame:
        auto = _automaton(key, entries.value)
        cols = ([], [], [], [], [])
        for t in texts:
            for acc, vals in zip(cols, find_terms(auto, t)):
                acc.append(vals)
        return pd.DataFrame({"start": cols[0], "end": cols[1], "rank": cols[2], "score": cols[3], "id": cols[4]})

    return match_terms.asNondeterministic()


class LexiconExtractor:
    """Dictionary terms matched as exact, case-sensitive substrings.

    Every occurrence of every term whose label is requested and whose score is
    above the threshold is a candidate, overlapping occurrences included; no
    word boundaries, trimming or normalisation.  The term list travels to the
    executors as broadcast variables of ``TERMS_PER_PASS`` entries each, with
    one automaton per variable; their candidates are concatenated before
    resolution.  A worker keeps all automata of a job, so the dictionary has to
    fit into its memory.
    """

    TERMS_PER_PASS = 2_000_000

    def __init__(self, terms: Iterable[Term | tuple], max_chars: int | None = None):
        self.terms = [t if isinstance(t, Term) else Term(*t) for t in terms]
        self.max_chars = max_chars

    @classmethod
    def from_table(cls, lexicon: DataFrame, max_terms: int | None = None, **kw) -> LexiconExtractor:
        rows = _collect_bounded(lexicon.select("term_id", "term", "label", "score"), max_terms, "lexicon")
        return cls([Term(int(r.term_id), r.term, r.label, float(r.score)) for r in rows], **kw)

    def with_max_chars(self, max_chars: int | None) -> LexiconExtractor:
        return LexiconExtractor(self.terms, max_chars=max_chars)

    def active_terms(self, labels: Sequence[str], threshold: float) -> list[tuple]:
        ranks = label_ranks(labels)
        return [(t.term, ranks[t.label], float(t.score), int(t.term_id)) for t in self.terms
                if t.label in ranks and t.score > threshold and t.term]

    def matches(self, text: Column, labels: Sequence[str], threshold: float, spark: SparkSession) -> list[Column]:
        """One column of term matches per pass over the dictionary."""
        entries = self.active_terms(labels, threshold)
        ship_package(spark)
        passes = []
        for lo in range(0, len(entries), self.TERMS_PER_PASS):
            chunk = entries[lo:lo + self.TERMS_PER_PASS]
            key = hashlib.sha1(repr(chunk).encode("utf-8")).hexdigest()
            passes.append(_term_udf(spark.sparkContext.broadcast(chunk), key)(text))
        return passes

    def candidates(self, text: Column, labels: Sequence[str], matches: Sequence[Column]) -> Column:
        label_arr = F.array(*[F.lit(label) for label in labels])
        parts = []
        for m in matches:
            zipped = F.arrays_zip(m["start"].alias("s"), m["end"].alias("e"), m["rank"].alias("r"),
                                  m["score"].alias("sc"), m["id"].alias("i"))
            parts.append(F.transform(zipped, lambda z: candidate(
                z["s"], z["e"], F.substring(text, z["s"] + 1, z["e"] - z["s"]),
                F.element_at(label_arr, z["r"] + 1), z["sc"], z["r"], z["i"])))
        if not parts:
            return empty_candidates()
        return F.coalesce(F.concat(*parts) if len(parts) > 1 else parts[0], empty_candidates())

    def extract(self, text, labels: Sequence[str], threshold: float, resolve: bool = True,
                spark: SparkSession | None = None) -> Column:
        text = as_col(text)
        matches = self.matches(text, labels, threshold, spark or SparkSession.getActiveSession())
        cands = self.candidates(text, labels, matches)
        ents = resolve_overlaps(cands) if resolve else keep_all(cands)
        return _result(ents, text, self.max_chars)

    def extract_frame(self, df: DataFrame, text_col: str, labels: Sequence[str], threshold: float,
                      out: str, resolve: bool = True) -> DataFrame:
        """Adds ``out`` (the result struct), matching every text once.

        The matches are projected first: an expression that reads several of
        their fields would otherwise run the matcher once for each.
        """
        text = F.col(text_col).cast("string")
        matches = self.matches(text, labels, threshold, df.sparkSession)
        names = [f"_terms_{i}" for i in range(len(matches))]
        df = df.withColumns({n: evaluate_once(m) for n, m in zip(names, matches)})
        cands = self.candidates(text, labels, [F.col(n) for n in names])
        ents = resolve_overlaps(cands) if resolve else keep_all(cands)
        return df.withColumn(out, _result(ents, text, self.max_chars)).drop(*names)


# --------------------------------------------------------------------------
# User-supplied model
# --------------------------------------------------------------------------

_MODELS: dict[str, object] = {}

# Models that a Python worker keeps loaded at once; jobs with several models take turns.
MODELS_PER_WORKER = 2


def _load_model(key: str, loader: Callable[[], object]):
    model = _MODELS.get(key)
    if model is None:
        while len(_MODELS) >= MODELS_PER_WORKER:
            del _MODELS[next(iter(_MODELS))]
        model = loader()
        _MODELS[key] = model
    return model


def _pieces(text: str, window: tuple[int, int] | None) -> list[tuple[int, int]]:
    """(start, end) of the parts of a text handed to the model: whole, or word windows."""
    if window is None:
        return [(0, len(text))]
    return [(s, e) for s, e, _ in text_windows(text, *window)]


def _collect(found: dict, text: str, lo: int, ents, wanted: set, threshold: float) -> None:
    """Shift a piece's entities back to the text; keep the best score per span and label."""
    for ent in ents or []:
        label = ent.get("label")
        score = float(ent.get("score", 1.0))
        if label not in wanted or not score > threshold:
            continue
        start = int(ent["start"]) + lo
        end = int(ent["end"]) + lo
        key = (start, end, label)
        rank = float(ent.get("rank", score))
        if key not in found or found[key]["rank"] < rank:
            found[key] = {"start": start, "end": end, "text": text[start:end], "label": label, "score": score, "rank": rank}


def _resolve_py(ents: list[dict], ranks: dict[str, int]) -> list[dict]:
    """Entities of highest rank (or score) that share no character, in order of start."""
    ents = sorted(ents, key=lambda e: (-e["rank"], e["start"] - e["end"], e["start"], ranks[e["label"]]))
    starts: list[int] = []
    kept: list[dict] = []
    for e in ents:
        at = bisect.bisect_left(starts, e["end"])  # the entities before this place begin before e ends
        if at == 0 or kept[at - 1]["end"] <= e["start"]:
            starts.insert(at, e["start"])
            kept.insert(at, e)
    return [{name: value for name, value in e.items() if name != "rank"} for e in kept]


def run_model_batch(model, texts: list, labels: list[str], threshold: float, window, batch_size: int,
                    batch_chars: int) -> tuple[list, list]:
    """Entities and errors for a batch of texts.

    Pieces (whole texts or word windows) go to the model in mini-batches of
    at most ``batch_size`` pieces and ``batch_chars`` characters when it has
    ``batch_predict_entities``, else one at a time.  When a mini-batch
    fails, its pieces are retried one by one, so a failing text loses only
    itself and keeps its error message.
    """
    wanted = set(labels)
    ranks = label_ranks(labels)
    found = [dict() for _ in texts]
    errors: list = [None] * len(texts)
    work = []
    for i, t in enumerate(texts):
        if isinstance(t, str) and t:
            work += [(i, lo, hi) for lo, hi in _pieces(t, window)]
    batched = hasattr(model, "batch_predict_entities")

    def one(i, lo, hi):
        try:
            _collect(found[i], texts[i], lo, model.predict_entities(texts[i][lo:hi], labels, threshold=threshold),
                     wanted, threshold)
        except Exception as exc:
            errors[i] = f"{type(exc).__name__}: {exc}"

    k = 0
    while k < len(work):
        if not batched:
            one(*work[k])
            k += 1
            continue
        group, size = [], 0
        while k < len(work) and len(group) < batch_size and (not group or size + work[k][2] - work[k][1] <= batch_chars):
            group.append(work[k])
            size += work[k][2] - work[k][1]
            k += 1
        try:
            outs = model.batch_predict_entities([texts[i][lo:hi] for i, lo, hi in group], labels, threshold=threshold)
            for (i, lo, hi), ents in zip(group, outs):
                _collect(found[i], texts[i], lo, ents, wanted, threshold)
        except Exception:
            for piece in group:
                one(*piece)
    ents_out = [[] if errors[i] else _resolve_py(list(found[i].values()), ranks) for i in range(len(texts))]
    return ents_out, errors


class ModelExtractor:
    """A user-supplied entity model, run in Arrow-batched pandas UDFs.

    ``loader`` is a picklable zero-argument callable returning an object with
    ``predict_entities(text, labels, threshold=...)`` (and optionally
    ``batch_predict_entities(texts, labels, threshold=...)``) returning dicts
    with ``start``, ``end``, ``label`` and ``score`` (code-point offsets), and
    optionally ``rank``, by which entities compete instead of by score.
    The model is loaded once per Python worker.  ``window=(size, stride)``
    cuts long texts into overlapping word windows whose spans are shifted
    back; mini-batches are bounded by ``batch_size`` pieces and
    ``batch_chars`` characters.  With ``one_label`` the model is asked for each
    label alone, and entities of different labels may overlap.  A text whose call raises gets no entities
    and its error message; the job goes on.
    """

    def __init__(self, loader: Callable[[], object], name: str | None = None,
                 window: tuple[int, int] | None = None, batch_size: int = 8, batch_chars: int = 100_000,
                 max_chars: int | None = None, one_label: bool = False):
        self.loader = loader
        self.name = name or getattr(loader, "__qualname__", repr(loader))
        self.window = window
        self.batch_size = batch_size
        self.batch_chars = batch_chars
        self.max_chars = max_chars
        self.one_label = one_label

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, load: Callable[[str], object], **options) -> ModelExtractor:
        """A model whose files lie in ``folder``, such as one fine-tuned earlier.

        Spark copies the folder to every worker, where ``load(path)`` makes the
        model from its local copy; ``load`` also chooses the device.  On a
        cluster the folder is on shared storage, or on the driver's disk.
        """
        name = ship_folder(spark, folder)
        return cls(lambda: load(SparkFiles.get(name)), **options)

    def _udf(self, labels: list[str], threshold: float):
        loader, window, max_chars = self.loader, self.window, self.max_chars
        # Loaders can share a name and differ in what they close over.
        key = hashlib.sha256(cloudpickle.dumps(loader)).hexdigest()
        batch_size, batch_chars = self.batch_size, self.batch_chars
        questions = [[label] for label in labels] if self.one_label else [labels]

        @F.pandas_udf(RESULT)
        def run_model(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = _load_model(key, loader)
            for texts in batches:
                values = [t if isinstance(t, str) and (max_chars is None or len(t) <= max_chars) else None
                          for t in texts]
                answers = [run_model_batch(model, values, asked, threshold, window, batch_size, batch_chars) for asked in questions]
                ents = [list(chain(*found)) for found in zip(*[a[0] for a in answers], strict=True)]
                errs = [next(filter(None, errors), None) for errors in zip(*[a[1] for a in answers], strict=True)]
                for i, t in enumerate(texts):
                    if isinstance(t, str) and max_chars is not None and len(t) > max_chars:
                        errs[i] = INPUT_TOO_LONG
                yield pd.DataFrame({"entities": ents, "error": errs})

        return run_model.asNondeterministic()

    def extract(self, text, labels: Sequence[str], threshold: float, resolve: bool = True,
                spark: SparkSession | None = None) -> Column:
        labels = distinct_labels(labels)
        ship_package(spark or SparkSession.getActiveSession())
        return self._udf(list(labels), float(threshold))(as_col(text))

    def extract_frame(self, df: DataFrame, text_col: str, labels: Sequence[str], threshold: float,
                      out: str, resolve: bool = True) -> DataFrame:
        """Adds ``out`` (the result struct) using the DataFrame's own session."""
        return df.withColumn(out, self.extract(F.col(text_col).cast("string"), labels, threshold, resolve,
                                               spark=df.sparkSession))


def check_extractor(spark: SparkSession, extractor, labels: Sequence[str], threshold: float) -> None:
    """Validate an extractor for a run before any data is read."""
    if isinstance(extractor, PatternExtractor):
        extractor.check(spark, labels, threshold)


__all__ = [
    "ENTITY",
    "InvalidPatternError",
    "LexiconExtractor",
    "ModelExtractor",
    "PatternExtractor",
    "RESULT",
    "Rule",
    "Term",
    "check_extractor",
    "find_terms",
    "rule_matches",
]
