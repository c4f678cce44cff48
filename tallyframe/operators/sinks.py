"""Result sinks at the caller's edge: bounded collection, previews and schema listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from tallyframe.operators.ordering import SortKey, top_rows

DEFAULT_COLLECT_CAP = 100_000


class TooManyRowsError(RuntimeError):
    """Raised when a result is larger than the caller allowed to bring back."""


def collect_capped(df: DataFrame, cap: int = DEFAULT_COLLECT_CAP) -> list[Row]:
    """Return every row of ``df`` to the caller, or raise if there are more than ``cap``.

    Only ``cap + 1`` rows ever leave the executors, so an oversized table fails fast
    instead of filling the driver; the result is never silently truncated.
    """
    if cap < 0:
        raise ValueError("cap must be non-negative")
    rows = df.limit(cap + 1).collect()
    if len(rows) > cap:
        raise TooManyRowsError(f"result has more than {cap} rows; refusing to collect it")
    return rows


def collect_rows(df: DataFrame, cap: int = DEFAULT_COLLECT_CAP) -> DataFrame:
    """Collect ``df`` under ``cap`` and hand the rows back as a table with the same schema."""
    rows = collect_capped(df, cap)
    return df.sparkSession.createDataFrame(rows, df.schema)


def preview(df: DataFrame, order: Sequence[SortKey | str] = (), n: int = 20) -> DataFrame:
    """The leading ``n`` rows, in ``order`` when given (see ``ordering.top_rows``)."""
    if order:
        return top_rows(df, order, n)
    return df.limit(n)


SCHEMA_LISTING = T.StructType(
    [
        T.StructField("position", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ]
)


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: position from 0, name, short SQL type name, nullability.

    Reads the schema only; no rows of ``df`` are scanned.
    """
    rows = [
        (i, field.name, field.dataType.simpleString(), field.nullable)
        for i, field in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, SCHEMA_LISTING)
