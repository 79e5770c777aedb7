"""Regular-expression helpers with Java regex semantics.

Patterns are checked in the JVM (``try_reflect`` on ``java.util.regex.Pattern``)
so validation and matching agree on one dialect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.functions.text import as_col


class InvalidPatternError(ValueError):
    """A regular expression that Java's regex engine cannot compile."""


def pattern_is_valid(pattern) -> Column:
    """True when the pattern column compiles as a Java regex, false otherwise."""
    return _compiles(as_col(pattern))


def _compiles(p: Column) -> Column:
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), p).isNotNull()


def pattern_matches_empty(pattern) -> Column:
    """True when the pattern matches the empty string; null when it does not compile."""
    p = as_col(pattern)
    res = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("matches"), p, F.lit(""))
    return F.when(_compiles(p), res == F.lit("true"))


def check_patterns(spark: SparkSession, patterns: list[str]) -> None:
    """Raise InvalidPatternError before any data is read if a pattern does not compile."""
    if not patterns:
        return
    df = spark.createDataFrame([(p,) for p in patterns], "pattern string")
    bad = [r.pattern for r in df.where(~_compiles(F.col("pattern"))).collect()]
    if bad:
        raise InvalidPatternError(f"invalid regular expression(s): {bad!r}")


def literal_pattern(text: str) -> str:
    """A Java regex matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def case_insensitive(pattern: str) -> str:
    """Case-insensitive with Unicode case folding, as Java's (?iu) flags give."""
    return "(?iu)" + pattern


def contains_match(text, pattern: str, ignore_case: bool = True) -> Column:
    """Unanchored match of ``pattern`` anywhere in the text; null text gives null."""
    p = case_insensitive(pattern) if ignore_case else pattern
    return as_col(text).rlike(p)


def valid_patterns_frame(df: DataFrame, pattern_col: str = "pattern") -> DataFrame:
    """Adds ``valid`` and ``matches_empty`` columns for a table of patterns."""
    return df.withColumn("valid", _compiles(F.col(pattern_col))).withColumn(
        "matches_empty", pattern_matches_empty(F.col(pattern_col)))
