"""Exact medians and quantiles per group, without sorting any group in one task.

Rows are first counted per distinct value. A value then covers a stretch of places in
its group's order, and a quantile is the smallest value whose stretch reaches its place.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS, attach, fits_broadcast, materialize
from tallyframe.operators.ordering import asc
from tallyframe.operators.windows import running_count

COPIES = "__copies"
UPTO = "__upto"
TOTAL = "__total"


def value_places(
    rows: DataFrame, groups: Sequence[str], value: str, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """One row per group and distinct non-NULL ``value``, with the places it covers.

    ``__copies`` is how many rows hold the value, ``__upto`` how many hold it or a smaller
    one. Up to ``max_rows`` distinct values (checked) a window adds the counts up; beyond
    that range slices do, so no task holds a whole group.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias(COPIES))
    counts, _ = materialize(counts)
    if fits_broadcast(counts, max_rows):
        return counts.withColumn(UPTO, F.sum(COPIES).over(Window.partitionBy(*groups).orderBy(value)))
    return running_count(counts, groups, [asc(value)], UPTO, weight=COPIES)


def values_at(
    rows: DataFrame,
    groups: Sequence[str],
    value: str,
    places: Mapping[str, Callable[[Column], Column]],
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Per group: ``n`` non-NULL values, and for each name in ``places`` the value at that place.

    A place is a function of ``n``, counted from 1 in ascending order; fractions stand
    for the next whole place. Groups without a value are absent.
    """
    placed = value_places(rows, groups, value, max_rows)
    totals = placed.groupBy(*groups).agg(F.max(UPTO).alias(TOTAL))
    at = {name: F.min(F.when(F.col(UPTO) >= place(F.col(TOTAL)), F.col(value))) for name, place in places.items()}
    return (
        attach(placed, totals, groups, how="inner", max_broadcast_rows=max_rows)
        .groupBy(*groups)
        .agg(F.max(TOTAL).alias("n"), *[chosen.alias(name) for name, chosen in at.items()])
    )


def medians(
    rows: DataFrame, groups: Sequence[str], value: str, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Per group: ``n`` non-NULL values and their ``median``, the mean of the middle two if ``n`` is even."""
    middle = {"__low": lambda n: n / 2, "__high": lambda n: F.floor(n / 2) + 1}
    found = values_at(rows, groups, value, middle, max_rows)
    median = (F.col("__low").cast("double") + F.col("__high").cast("double")) / 2
    return found.select(*groups, "n", median.alias("median"))
