"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighing as much as it occurs.  Every slot of the
fingerprint draws one word from the bag: each word gets a value from two gamma
variates and a uniform one, which depend on the word and the slot alone, and the
word with the smallest value wins.  Two bags draw the same word at the same
weight level with a probability equal to their generalised Jaccard similarity,
the sum of the smaller weights over the sum of the larger ones.  So the share of
equal slots estimates that similarity, with a deviation of at most
``0.5 / sqrt(slots)``.

All of it is Spark expressions.  Words are counted inside their row, and the
slots are minima, so texts never leave their partition and only slots are
shuffled, or nothing if the rows are already partitioned by some of their keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.functions.text import evaluate_once
from tagweave.llm.rows import SPACE_CLASS

SLOTS = 32

#: A bag of weight W has a value above NEVER / W as its smallest with a chance of exp(-NEVER), about 2e-9.
NEVER = 20.0


def _uniform(bits: Column, place: int) -> Column:
    """A number between 0 and 1 from the 16 bits at a place (0 to 3) of a hash."""
    return (F.shiftrightunsigned(bits, 16 * place).bitwiseAND(F.lit(0xFFFF)) + F.lit(0.5)) * F.lit(2.0**-16)


def _value(slot: int) -> Column:
    """Logarithm of a word's value in a slot; null if it is too large to be the smallest of its bag.

    r and c are gamma variates of shape 2, minus the logarithms of products of two uniform
    numbers.  The value is at least ``(1 - product of c) * product of r / weight``, so for
    most words no logarithm is needed.
    """
    bits = F.xxhash64("word", F.lit(slot))
    of_r, of_c = _uniform(bits, 0) * _uniform(bits, 1), _uniform(bits, 2) * _uniform(bits, 3)
    r, shift = -F.ln(of_r), _uniform(F.xxhash64(F.lit(slot), "word"), 0)
    level = F.floor(F.col("ln_weight") / r + shift)
    return F.when((1 - of_c) * of_r <= F.col("limit"), F.ln(-F.ln(of_c)) - r * (level - shift + 1))


def fingerprints(texts: DataFrame, keys: Sequence[str] = ("doc_id",), text_col: str = "text",
                 slots: int = SLOTS) -> DataFrame:
    """(keys, fingerprint): an array of ``slots`` numbers of 16 bits for each key.

    Words are runs of characters other than white space, compared unchanged.
    Equal texts have equal fingerprints.  Null, empty and blank texts have no
    words and share a fingerprint of their own.  Repeated rows count once.
    Of different texts with equal keys, which may be null, every slot keeps the
    smaller value: the fingerprint of their union.
    """
    hashes = F.expr(f"transform(filter(split(`{text_col}`, '{SPACE_CLASS}+'), w -> w != ''), w -> xxhash64(w))")
    # In the sorted words, a word's last place minus that of the word before it is its count.
    last_places = F.expr("filter(sequence(1, size(words)), i -> not words[i - 1] <=> get(words, i))")
    words = (
        texts.select(*keys, evaluate_once(F.sort_array(F.coalesce(hashes, F.array().cast("array<bigint>")))).alias("words"))
        .select(*keys, "words", evaluate_once(F.when(F.size("words") > 0, last_places)).alias("last"))
        .select(*keys, "words", "last", F.posexplode_outer("last").alias("nth", "place"))
        .select(*keys, F.expr("words[place - 1]").alias("word"), F.size("words").alias("total"),
                F.expr("place - if(nth = 0, 0, last[nth - 1])").alias("weight"))
        .select(*keys, "word", F.ln("weight").alias("ln_weight"), (NEVER * F.col("weight") / F.col("total")).alias("limit"))
    )
    smallest = words.groupBy(*keys).agg(*[F.min(_value(k)).alias(f"slot_{k}") for k in range(slots)])
    numbers = [F.xxhash64(f"slot_{k}").bitwiseAND(F.lit(0xFFFF)).cast("int") for k in range(slots)]
    return smallest.select(*keys, F.array(*numbers).alias("fingerprint"))


def likeness(one: str, other: str) -> Column:
    """Share of equal slots of two fingerprint columns, 0 to 1; null if either is null."""
    return F.expr(f"size(filter(zip_with({one}, {other}, (a, b) -> a = b), same -> same)) / size({one})")


def as_text(fingerprint: str) -> Column:
    """A fingerprint as four hexadecimal digits a slot."""
    return F.expr(f"lower(array_join(transform({fingerprint}, n -> lpad(hex(n), 4, '0')), ''))")
