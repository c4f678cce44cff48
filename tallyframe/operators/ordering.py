"""Ordering: global sorts, top-k, first and last rows, and values at a position.

Sort keys are ``SortKey`` values so that an ordering can be reversed exactly
(direction and NULL placement), which is how a position counted from the end
becomes a position from the start.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TIE = "__tie_breaker"


@dataclass(frozen=True)
class SortKey:
    """One sort key. NULL placement defaults to Spark's: first ascending, last descending."""

    column: str
    descending: bool = False
    nulls_first: bool | None = None

    @property
    def nulls_go_first(self) -> bool:
        return (not self.descending) if self.nulls_first is None else self.nulls_first

    def expr(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_go_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_go_first else c.asc_nulls_last()

    def reversed(self) -> SortKey:
        return SortKey(self.column, not self.descending, not self.nulls_go_first)


def asc(column: str, nulls_first: bool | None = None) -> SortKey:
    return SortKey(column, False, nulls_first)


def desc(column: str, nulls_first: bool | None = None) -> SortKey:
    return SortKey(column, True, nulls_first)


def _exprs(order: Sequence[SortKey | str]) -> list[Column]:
    return [(k if isinstance(k, SortKey) else asc(k)).expr() for k in order]


def _keys(order: Sequence[SortKey | str]) -> list[SortKey]:
    return [k if isinstance(k, SortKey) else asc(k) for k in order]


def sort_rows(df: DataFrame, order: Sequence[SortKey | str], split_ties: bool = True) -> DataFrame:
    """A global sort by ``order``; the order among equal keys is left open.

    A global sort range-partitions on its keys, and every row with one key value
    lands in one range. With ``split_ties`` a per-row id is appended as the last
    key, so a value shared by a third of the table is spread over many ranges
    instead of one task. The id is dropped from the output.
    """
    if not split_ties:
        return df.orderBy(*_exprs(order))
    return (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .orderBy(*_exprs(order), F.col(_TIE))
        .drop(_TIE)
    )


TOP_K_POSITIONS = 10_000


def top_rows(df: DataFrame, order: Sequence[SortKey | str], n: int) -> DataFrame:
    """The first ``n`` rows of ``order``, returned in that order.

    Up to ``TOP_K_POSITIONS`` rows this plans as ``TakeOrderedAndProject``: each task
    keeps its own top ``n`` and only those are merged. For larger ``n`` the table is
    numbered in range slices and the first ``n`` positions are kept, so no task holds
    more than its slice.
    """
    if n <= TOP_K_POSITIONS:
        return df.orderBy(*_exprs(order)).limit(n)
    from tallyframe.operators.windows import number_within

    numbered = number_within(df, [], _keys(order), output="__position")
    return numbered.where(F.col("__position") <= n).orderBy("__position").drop("__position")


def first_row(df: DataFrame, order: Sequence[SortKey | str]) -> DataFrame:
    """At most one row: the first of ``order`` (no row for an empty table)."""
    return top_rows(df, order, 1)


def row_at(df: DataFrame, order: Sequence[SortKey | str], position: int) -> DataFrame:
    """At most one row: the one at ``position`` of ``order``; negative counts from the end.

    Near either end this is a bounded top-k (each task keeps ``position + 1`` rows).
    Deeper positions number the whole table in range slices instead, so no task
    holds more than its slice.
    """
    keys = _keys(order)
    if position < 0:
        keys = [k.reversed() for k in keys]
        position = -position - 1
    if position >= TOP_K_POSITIONS:
        from tallyframe.operators.windows import number_within

        numbered = number_within(df, [], keys, output="__position")
        return numbered.where(F.col("__position") == position + 1).drop("__position")
    ordered = df.orderBy(*[k.expr() for k in keys])
    if position:
        ordered = ordered.offset(position)
    return ordered.limit(1)


def value_at(
    df: DataFrame,
    order: Sequence[SortKey | str],
    position: int,
    columns: Sequence[str],
) -> DataFrame:
    """Exactly one row with ``columns`` of the row at ``position``; NULLs if there is none."""
    picked = row_at(df, order, position)
    return picked.agg(*[F.first(F.col(c)).alias(c) for c in columns])


def extreme_rows(
    df: DataFrame,
    order: Sequence[str],
    columns: Sequence[str],
    side_name: str = "side",
) -> DataFrame:
    """The first row and the last row of an ascending ``order`` over non-NULL keys.

    Rows with a NULL in any order column are left out. Ties on the later keys are
    broken by the same keys, so the first row has the smallest keys and the last the
    largest. Both ends come from one aggregate (``min_by`` / ``max_by`` on a struct
    key), one scan with a partial aggregate per task; no global sort. An input with
    no qualifying row gives no rows.
    """
    complete = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in order)) if order else F.lit(True))
    key = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in columns])
    ends = complete.agg(
        F.min_by(payload, key).alias("__first"),
        F.max_by(payload, key).alias("__last"),
    )
    sides = F.array(
        F.struct(F.lit("first").alias(side_name), F.col("__first").alias("row")),
        F.struct(F.lit("last").alias(side_name), F.col("__last").alias("row")),
    )
    return (
        ends.select(F.inline(sides))
        .where(F.col("row").isNotNull())
        .select(side_name, *[F.col(f"row.{c}").alias(c) for c in columns])
    )
