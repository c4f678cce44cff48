"""Naming tables for SQL and running SQL text over them.

A temporary view is a named logical plan in the session catalog: registering one
copies no data, and a query over it is optimised together with the plan it names,
so filters and projections in the SQL still reach the underlying scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` for SQL in its session, replacing any view of that name."""
    df.createOrReplaceTempView(name)
    return df


def run_sql(spark: SparkSession, text: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run one SQL statement; ``args`` binds named parameters (``:name``) as literals."""
    if args:
        return spark.sql(text, args=dict(args))
    return spark.sql(text)
