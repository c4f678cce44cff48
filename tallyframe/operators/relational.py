"""Row-preserving operators: projection, filtering, derived columns and dealing by key.

All but the last are single narrow transformations. Projections and comparisons against
literals reach the Parquet scan as ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.windows import slice_count


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Keep the named columns in the given order (a name given twice appears twice)."""
    return df.select(*[F.col(n) for n in names])


def keep_greater(df: DataFrame, column: str, bound: Any) -> DataFrame:
    """Rows whose ``column`` is strictly greater than ``bound``.

    A row equal to the bound is dropped, and so is a NULL, since ``NULL > k`` is not true.
    """
    return df.where(F.col(column) > F.lit(bound))


def keep_where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows for which ``predicate`` is true (false and NULL are dropped)."""
    return df.where(predicate)


def derive(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append derived columns, keeping the others, in one projection."""
    return df.withColumns(dict(columns))


#: Rows that make a further task worth while, and rows that one task holds at most, on average.
ROWS_PER_TASK, MAX_ROWS_PER_TASK = 100_000, 1_000_000


def dealt_by_key(
    key: str, *tables: DataFrame, rows_per_task: int = ROWS_PER_TASK, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> list[DataFrame]:
    """``tables`` dealt over tasks by ``key``, all in the same way, in parts of bounded size.

    Joins and groupings by the key then need no further shuffle. There are up to as many
    tasks as the session has shuffle partitions, and more only where the largest table
    would overfill them, so the memory of one task does not grow with the tables.
    """
    rows = max(table.count() for table in tables)
    parts = max(min(-(-rows // rows_per_task), slice_count(tables[0].sparkSession)), -(-rows // max_rows_per_task), 1)
    return [table.repartition(parts, key) for table in tables]
