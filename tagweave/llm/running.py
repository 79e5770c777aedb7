"""Running totals in groups of any size: no group has to fit into one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagweave.session import staged

PART = "_part"

#: How the totals of two neighbouring stretches of rows combine.
_COMBINED = {F.sum: Column.__add__, F.bit_xor: Column.bitwiseXOR}


def in_parts(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """The rows, staged, in parts of about equal size that follow each other in the given order."""
    return staged(rows.repartitionByRange(*order).withColumn(PART, F.spark_partition_id()), name)


def running(rows: DataFrame, group: str, order: Sequence[str], values: dict[str, Column],
            total: Callable[[Column], Column] = F.sum, backwards: bool = False) -> DataFrame:
    """Add for each value its total over the rows of the group up to this one, and in ``<name>_all`` over all of them.

    rows: from ``in_parts``, whose order begins with the group.  Each part makes its own totals; then every
    group combines those of its parts, one row each.  backwards: start from the last row.
    """
    direction = F.desc if backwards else F.asc
    combine = _COMBINED[total]
    here = Window.partitionBy(group, PART).orderBy(*map(direction, order)).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    earlier = whole.orderBy(direction(PART)).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns(values)
    parts = rows.groupBy(group, PART).agg(*[total(F.col(n)).alias(n) for n in values]).select(
        group, PART, *[F.coalesce(total(F.col(n)).over(earlier), F.lit(0)).alias(f"_before_{n}") for n in values],
        *[total(F.col(n)).over(whole).alias(f"{n}_all") for n in values])
    return (rows.withColumns({n: total(F.col(n)).over(here) for n in values}).join(parts, [group, PART])
            .withColumns({n: combine(F.col(n), F.col(f"_before_{n}")) for n in values})
            .drop(*[f"_before_{n}" for n in values]))
