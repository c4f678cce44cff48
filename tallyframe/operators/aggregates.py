"""Aggregations: counts, means, grouped reports and column profiles.

Every aggregate here is algebraic (count, sum, mean, central moments, min, max), so
Spark plans it as a partial ``HashAggregate`` in each task before the shuffle. A hot
group therefore sends one partial row per task, never its rows, which keeps a key
holding a third of the table from landing on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
# Column types with a natural order, profiled when no columns are named.
_ORDERED = (*_NUMERIC, T.StringType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """Exactly one row: the number of rows, copies and NULL-bearing rows included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def global_mean(df: DataFrame, column: str, name: str = "mean") -> DataFrame:
    """Exactly one row (also for an empty table): the mean of the non-NULL values, as double."""
    return df.agg(F.avg(F.col(column)).cast("double").alias(name))


def grouped_mean(df: DataFrame, keys: Sequence[str], column: str, name: str = "mean") -> DataFrame:
    """One row per distinct key (NULL is its own group): mean of ``column``."""
    return df.groupBy(*keys).agg(F.avg(F.col(column)).cast("double").alias(name))


def grouped_stats(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    mean_name: str = "mean",
    count_name: str = "n",
) -> DataFrame:
    """Mean of ``column`` and row count per key, in one pass.

    The count includes rows whose ``column`` is NULL; the mean skips them.
    """
    return df.groupBy(*keys).agg(
        F.avg(F.col(column)).cast("double").alias(mean_name),
        F.count(F.lit(1)).alias(count_name),
    )


def ranked_report(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    mean_name: str = "mean",
    count_name: str = "n",
) -> DataFrame:
    """``grouped_stats`` ordered by the mean, highest first, NULL means last."""
    return grouped_stats(df, keys, column, mean_name, count_name).orderBy(F.col(mean_name).desc_nulls_last())


def numeric_profile(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    rows_name: str = "rows",
) -> DataFrame:
    """Per key: rows, non-NULL count, mean, sample stddev, min and max of ``column``.

    ``stddev`` divides by n-1 and is NULL below two values; mean, min and max are NULL
    when there are no values.
    """
    c = F.col(column)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(rows_name),
        F.count(c).alias("n"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).cast("double").alias("stddev"),
        F.min(c).alias(f"min_{column}"),
        F.max(c).alias(f"max_{column}"),
    )


def _as_text(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, _INTEGRAL):
        return value.cast("bigint").cast("string")
    return value.cast("string")


def _shifts(df: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """The mean of each named column, to centre it on; 0 for a column without values."""
    if not names:
        return {}
    means = df.agg(*[F.avg(F.col(name).cast("double")) for name in names]).first()
    return {name: mean or 0.0 for name, mean in zip(names, means)}


def describe_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    include_rows: bool = False,
) -> DataFrame:
    """A typed ``describe``: one row per column with n, mean, stddev, min and max.

    Without ``columns``, every column of an ordered type (numbers, text, booleans,
    dates, timestamps) is profiled; nested and binary columns are skipped. Numeric
    columns get mean and sample standard deviation; every other column gets NULL
    there. ``min_value`` and ``max_value`` are text: integers written in decimal,
    strings compared by code point. All statistics for all columns come from one
    aggregate, then its single result row is unpivoted into one row per column.

    The standard deviation is taken over values shifted by the column's mean, which an
    earlier pass over the whole table gives. The shift does not change the result but
    keeps the running moments small: for large values with a small spread, such as
    13-digit employee numbers, unshifted double-precision moments lose about seven
    significant digits.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if columns is None:
        names = [f.name for f in df.schema.fields if isinstance(f.dataType, _ORDERED)]
    else:
        names = list(columns)
    numeric_names = [n for n in names if isinstance(types[n], _NUMERIC)]
    shifts = _shifts(df, numeric_names)
    stats: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, name in enumerate(names):
        c = F.col(name)
        numeric = name in shifts
        if numeric:
            centred = c.cast("double") - F.lit(shifts[name])
            spread = F.stddev_samp(centred).cast("double")
        stats += [
            F.count(c).alias(f"__n{i}"),
            (F.avg(c).cast("double") if numeric else F.lit(None).cast("double")).alias(f"__mean{i}"),
            (spread if numeric else F.lit(None).cast("double")).alias(f"__sd{i}"),
            _as_text(F.min(c), types[name]).alias(f"__lo{i}"),
            _as_text(F.max(c), types[name]).alias(f"__hi{i}"),
        ]
    wide = df.agg(*stats)
    entries = [
        F.struct(
            F.lit(name).alias("summary_column"),
            F.col("__rows").alias("rows"),
            F.col(f"__n{i}").alias("n"),
            F.col(f"__mean{i}").alias("mean"),
            F.col(f"__sd{i}").alias("stddev"),
            F.col(f"__lo{i}").alias("min_value"),
            F.col(f"__hi{i}").alias("max_value"),
        )
        for i, name in enumerate(names)
    ]
    long = wide.select(F.inline(F.array(*entries)))
    out = ["summary_column"] + (["rows"] if include_rows else []) + ["n", "mean", "stddev", "min_value", "max_value"]
    return long.select(*out)
