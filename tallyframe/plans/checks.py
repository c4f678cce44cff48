"""Declarative checks on tables and a runner that reports every result.

Each ``expect_*`` function returns a small DataFrame that ends in a boolean
``passed`` column; it states one fact about a table and is evaluated on Spark like
any other query (one scan, partial aggregates, no rows brought back beyond the
outcome). A NULL outcome never counts as a pass.

``run_checks`` evaluates a named list of checks and reports one row per check in
declaration order. A check that cannot even be planned (a missing column, say) or
that fails while running is reported as failed with its error message, and the
remaining checks still run. All checks that plan are first evaluated together in
one job; only if that job fails are they rerun one by one to isolate the failure.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators.ordering import SortKey, value_at


def _passed(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).alias("passed")


def expect_count(df: DataFrame, expected: int, where: Column | str | None = None) -> DataFrame:
    """One row ``(actual, passed)``: rows of ``df`` (meeting ``where``, if given) equal ``expected``.

    Rows where ``where`` is false or NULL do not count; copies do.
    """
    counted = (df if where is None else df.where(where)).agg(F.count(F.lit(1)).alias("actual"))
    return counted.select("actual", _passed(F.col("actual") == F.lit(expected)))


def expect_columns(spark: SparkSession, df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row ``(passed)``: the column names equal ``names`` exactly, in order.

    Reads the schema only.
    """
    passed = list(df.columns) == list(names)
    return spark.createDataFrame([(passed,)], "passed boolean")


def expect_columns_include(spark: SparkSession, df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per name ``(column_name, present, passed)``; ``passed`` when all are present.

    Names are compared case-sensitively. Reads the schema only.
    """
    have = set(df.columns)
    present = [(n, n in have) for n in names]
    everything = all(p for _, p in present)
    rows = [(n, p, everything) for n, p in present]
    return spark.createDataFrame(rows, "column_name string, present boolean, passed boolean")


def expect_aggregate(df: DataFrame, aggregate: Column, value: float, tolerance: float = 0.0) -> DataFrame:
    """One row ``(actual, passed)``: ``aggregate`` is within ``tolerance`` of ``value``."""
    measured = df.agg(aggregate.cast("double").alias("actual"))
    return measured.select("actual", _passed(F.abs(F.col("actual") - F.lit(value)) <= F.lit(tolerance)))


def expect_value_at(
    df: DataFrame,
    order: Sequence[SortKey],
    position: int,
    column: str,
    value: Any,
    also: Sequence[str] = (),
) -> DataFrame:
    """One row: the ``column`` value at ``position`` of ``order`` equals ``value``.

    Negative positions count from the end. The row is found with a bounded top-k,
    not a full sort. Output columns: ``also`` (taken from the same row), ``actual``,
    ``passed``.
    """
    picked = value_at(df, order, position, [*also, column])
    return picked.select(
        *[F.col(c) for c in also],
        F.col(column).alias("actual"),
        _passed(F.col(column) == F.lit(value)),
    )


def expect_contains(
    df: DataFrame,
    column: str,
    values: Sequence[Any],
    where: Column | str | None = None,
) -> DataFrame:
    """One row per distinct value ``(value, found, passed)``: some row meeting ``where`` has it.

    Values are taken in the column's type; one that does not fit it is not found. The
    values present are gathered by one aggregate, at most one entry per listed value. The
    column and condition reach the scan.
    """
    kind = df.select(column).schema[0].dataType
    wanted = [F.lit(v).try_cast(kind) for v in dict.fromkeys(values)]
    scoped = (df if where is None else df.where(where)).select(F.col(column).alias("value"))
    present = scoped.where(F.col("value").isin(wanted) if wanted else F.lit(False)).agg(F.collect_set("value").alias("present"))
    listed = F.transform(
        F.array(*wanted).cast(T.ArrayType(kind)),
        lambda v: F.struct(v.alias("value"), F.coalesce(F.array_contains("present", v), F.lit(False)).alias("found")),
    )
    flagged = present.select(listed.alias("listed"))
    return flagged.select(F.inline("listed"), F.forall("listed", lambda entry: entry["found"]).alias("passed"))


CheckBuilder = Callable[[SparkSession], DataFrame]


@dataclass(frozen=True)
class Check:
    """A named check: builds its outcome frame (with a ``passed`` column) for a session."""

    name: str
    build: CheckBuilder


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("passed", T.BooleanType(), False),
        T.StructField("error", T.StringType(), True),
    ]
)


class ChecksFailed(AssertionError):
    """Raised by ``run_checks(..., raise_on_failure=True)`` when any check fails."""


def _outcome(frame: DataFrame, position: int) -> DataFrame:
    return frame.agg(F.coalesce(F.bool_and(F.col("passed")), F.lit(False)).alias("passed")).select(
        F.lit(position).alias("position"), "passed"
    )


def _message(error: BaseException) -> str:
    text = str(error).strip() or type(error).__name__
    return text.splitlines()[0][:1000]


def run_checks(spark: SparkSession, checks: Sequence[Check], raise_on_failure: bool = False) -> DataFrame:
    """Evaluate every check and return the report ``(position, name, passed, error)``.

    Positions count from 1 in declaration order. ``error`` is NULL when the check
    ran and holds the failure message when it could not be planned or run.
    """
    outcome: dict[int, tuple[bool, str | None]] = {}
    planned: dict[int, DataFrame] = {}

    def plan(position: int, check: Check) -> tuple[int, DataFrame | None, str | None]:
        try:
            return position, _outcome(check.build(spark), position), None
        except Exception as error:
            return position, None, _message(error)

    # Planning a check is driver-side analysis; the checks are planned side by side.
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(checks)))) as pool:
        for position, frame, error in pool.map(lambda pc: plan(*pc), enumerate(checks, start=1)):
            if frame is None:
                outcome[position] = (False, error)
            else:
                planned[position] = frame
    if planned:
        try:
            together = reduce(DataFrame.unionByName, planned.values())
            for row in together.collect():
                outcome[row["position"]] = (bool(row["passed"]), None)
        except Exception:
            for position, frame in planned.items():
                try:
                    row = frame.first()
                    outcome[position] = (bool(row["passed"]) if row else False, None)
                except Exception as error:
                    outcome[position] = (False, _message(error))
    rows = [
        (position, check.name, outcome[position][0], outcome[position][1])
        for position, check in enumerate(checks, start=1)
    ]
    if raise_on_failure:
        failed = [name for _, name, passed, _ in rows if not passed]
        if failed:
            raise ChecksFailed(f"{len(failed)} of {len(rows)} checks failed: {', '.join(failed)}")
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def summarize(report: DataFrame) -> DataFrame:
    """One row ``(passed, failed, total, all_passed)`` from a check report."""
    return report.agg(
        F.count_if(F.col("passed")).alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"),
        F.count(F.lit(1)).alias("total"),
    ).select("passed", "failed", "total", (F.col("failed") == 0).alias("all_passed"))
