"""Tables built from values the caller holds: integer ranges, row tuples and scalar lists.

These are the edges where data crosses from the Python process into Spark. Inputs
that came from a table are gathered with a row cap first, so nothing unbounded
passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyframe.operators.sinks import DEFAULT_COLLECT_CAP, collect_capped


def integer_range(
    spark: SparkSession,
    start: int,
    end: int | None = None,
    step: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """One non-null ``bigint`` column ``id`` from ``start`` (inclusive) to ``end`` (exclusive).

    With one argument the range is ``0 .. start - 1``. The rows are generated on the
    executors; nothing is built on the driver.
    """
    if end is None:
        start, end = 0, start
    return spark.range(start, end, step, num_partitions)


def rows_to_table(
    spark: SparkSession,
    rows: Iterable[Sequence[Any]],
    columns: Sequence[str] | T.StructType | str,
    fallback_schema: T.StructType | str | None = None,
) -> DataFrame:
    """Build a table from row tuples and column names, inferring types from every row.

    Inference cannot work on an empty input, a column that is NULL in every row, or
    ints mixed with floats. Pass a ``StructType`` or DDL string instead of names to
    skip it, or a ``fallback_schema`` to use only when inference fails.
    """
    data = [tuple(r) for r in rows]
    if isinstance(columns, (T.StructType, str)):
        return spark.createDataFrame(data, columns)
    try:
        return spark.createDataFrame(data, list(columns))
    except (TypeError, ValueError):
        if fallback_schema is None:
            raise
        return spark.createDataFrame(data, fallback_schema)


def values_to_table(
    spark: SparkSession,
    values: Iterable[Any],
    element_type: T.DataType | str | None = None,
    column: str = "value",
) -> DataFrame:
    """Distribute a list of scalars as a one-column table, repeats kept."""
    data = [(v,) for v in values]
    if element_type is None:
        return spark.createDataFrame(data, [column])
    if isinstance(element_type, str):
        return spark.createDataFrame(data, f"`{column}` {element_type}")
    return spark.createDataFrame(data, T.StructType([T.StructField(column, element_type, True)]))


def gather_tuples(df: DataFrame, cap: int = DEFAULT_COLLECT_CAP) -> list[tuple]:
    """Bring the rows of ``df`` to the caller as plain tuples, refusing above ``cap`` rows."""
    return [tuple(r) for r in collect_capped(df, cap)]


def gather_values(df: DataFrame, column: str, cap: int = DEFAULT_COLLECT_CAP) -> list[Any]:
    """Bring one column's values to the caller as a plain list, refusing above ``cap``."""
    return [r[0] for r in collect_capped(df.select(column), cap)]
