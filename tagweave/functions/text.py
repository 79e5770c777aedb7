"""Text column predicates and measures.

Spark's ``length`` counts Unicode code points, which is the unit every offset
in this library uses (from 0, end exclusive).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_empty(text) -> Column:
    return as_col(text) == F.lit("")


def is_blank(text) -> Column:
    """Non-empty text made only of Unicode white space."""
    return as_col(text).rlike(r"^[\p{IsWhite_Space}]+$")


def has_line_break(text) -> Column:
    return as_col(text).rlike("[\r\n]")


def has_non_ascii(text) -> Column:
    return as_col(text).rlike("[^\\x00-\\x7F]")


def has_astral(text) -> Column:
    """Contains a code point above U+FFFF (stored as a surrogate pair in Java)."""
    return as_col(text).rlike("[\\x{10000}-\\x{10FFFF}]")


def microseconds(ts) -> Column:
    """Integer microseconds since 1970-01-01 UTC, independent of the session zone."""
    return F.unix_micros(as_col(ts))


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def evaluate_once(c: Column) -> Column:
    """Mark an expensive column so the optimizer evaluates it exactly once.

    The optimizer pushes filters through projections by copying the
    expressions they use (for instance the ``size(x) > 0`` filter it infers
    for ``explode``), which would run an extraction twice, the second time
    before any repartition.  Guarding the value with a condition on the
    partition id (always true, but not deterministic to the optimizer) keeps
    the projection in place; filters on the input still run first when they
    are written before it.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), c)
