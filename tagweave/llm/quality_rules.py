"""Quality rules: text measures and a threshold table, evaluated as Spark column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.functions.text import evaluate_once
from tagweave.llm.rows import SPACE_CLASS

#: Languages whose function words are known.
LANGUAGES = ("en", "fr", "de", "es")

#: Frequent function words of these languages.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "is", "in", "for", "was",
    "le", "la", "les", "de", "des", "et", "est", "un", "une", "que", "dans", "pour",
    "der", "die", "das", "und", "ist", "nicht", "von", "mit", "den", "ein", "zu", "auf",
    "el", "los", "las", "y", "en", "es", "por", "con", "para", "una", "del", "se",
)


@dataclass(frozen=True)
class Rule:
    """A document passes if ``low <= measure <= high`` or the measure is null; ``measure`` is SQL over the measured columns."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        value = F.expr(self.measure)
        bounds = [value >= self.low] if self.low is not None else []
        bounds += [value <= self.high] if self.high is not None else []
        return reduce(Column.__and__, [F.coalesce(b, F.lit(True)) for b in bounds], F.lit(True))


#: The thresholds: length, repetition, symbols, word length, lines and stop words.
RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_words", "n_repeat_words / greatest(n_words, 1)", high=0.5),
    Rule("symbols", "n_symbols / greatest(n_words, 1)", high=0.6),
    Rule("word_length", "word_chars / greatest(n_words, 1)", low=2, high=15),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", high=0.5),
    Rule("stop_words", "n_stop_words", low=2),
)

#: Columns that ``measure_quality`` adds.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")

# Three-word windows of one text as sorted numbers, hash * n_words + position: equal windows become
# neighbours.  Neighbours with equal hashes are then compared word by word.
_WINDOW_KEYS = """
    if(n < 3, array(), array_sort(transform(sequence(0L, n - 3L),
        i -> pmod(xxhash64(words[i], words[i + 1], words[i + 2]), 4611686018427387904L div n) * n + i)))"""
_SAME_WINDOW = """(k div n = {other} div n and words[k % n] = words[{other} % n]
    and words[k % n + 1] = words[{other} % n + 1] and words[k % n + 2] = words[{other} % n + 2])"""
_REPEATED_STARTS = f"""
    array_sort(transform(filter(window_keys, (k, i) ->
        coalesce({_SAME_WINDOW.format(other="get(window_keys, i - 1)")}, false)
        or coalesce({_SAME_WINDOW.format(other="get(window_keys, i + 1)")}, false)), k -> k % n))"""
_COVERED_WORDS = """
    aggregate(transform(repeated, (p, i) -> least(3L, coalesce(get(repeated, i + 1) - p, 3L))), 0L, (a, b) -> a + b)"""


def _language_is_known(docs: DataFrame, text: Column, lang_col: str) -> Column:
    """False if the tag names another language, or if most letters take several bytes, so the script isn't Latin."""
    latin = 2 * F.octet_length(text) <= 3 * F.length(text)
    if lang_col not in docs.columns:
        return latin
    tag = F.regexp_replace(F.lower(F.trim(F.coalesce(F.col(lang_col), F.lit("")))), "(?s)[-_].*", "")
    return latin & tag.isin("", "und", *LANGUAGES)


def measure_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add the columns of MEASURES (all long) to every document, in one pass without a shuffle.

    n_words: runs of characters other than white space; word_chars: their
    characters; n_symbols: characters of ``#*$%&|<>``; n_lines: lines with a
    word; n_dup_lines: those equal to an earlier line; n_repeat_words: words
    inside three-word windows that occur at least twice in the text;
    n_stop_words: words of STOP_WORDS, whatever their case; null for a text in another language than
    LANGUAGES, by its tag (en-GB is en) and script.

    A null or empty text has 0 everywhere.  Columns of ``docs`` that share a
    measure's name are replaced.
    """
    own = [c for c in docs.columns if c not in MEASURES]
    stop_words = ", ".join(f"'{w}'" for w in STOP_WORDS)
    text = F.coalesce(F.col(text_col), F.lit(""))
    doc = F.struct(*own).alias("doc")
    return (
        docs.select(doc, text.alias("text"), _language_is_known(docs, text, lang_col).alias("known"), F.split(text, f"{SPACE_CLASS}+").alias("pieces"))
        .select("doc", "text", "known", evaluate_once(F.expr("filter(pieces, w -> w != '')")).alias("words"))
        .select("*", F.size("words").cast("long").alias("n"),
                F.expr(r"filter(split(text, '\n'), l -> l rlike '[^ \t-\r]')").alias("lines"))
        .select("*", evaluate_once(F.expr(_WINDOW_KEYS)).alias("window_keys"))
        .select("*", evaluate_once(F.expr(_REPEATED_STARTS)).alias("repeated"))
        .select(
            "doc.*",
            F.col("n").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            evaluate_once(F.expr(_COVERED_WORDS)).alias("n_repeat_words"),
            F.expr(f"if(known, size(filter(words, w -> lower(w) in ({stop_words}))), null)").cast("long").alias("n_stop_words"),
        )
    )


def verdict(rules: Sequence[Rule] = RULES) -> Column:
    """True where every rule passes."""
    return reduce(Column.__and__, [r.passes() for r in rules], F.lit(True))


def failed_rules(rules: Sequence[Rule] = RULES) -> Column:
    """Names of the rules that a document fails."""
    return F.array_compact(F.array(*[F.when(~r.passes(), r.name) for r in rules]))


def keep_good_documents(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES,
                        lang_col: str = "lang") -> DataFrame:
    """The documents that pass every rule, with their own columns only."""
    lang = [F.col(lang_col).alias("lang")] if lang_col in docs.columns else []
    kept = measure_quality(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), *lang))
    return kept.where(verdict(rules)).select("row.*")
