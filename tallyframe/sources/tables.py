"""Table sources: stored tables by name, and any Spark data source chosen by format name."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir`` (one ``<name>.parquet`` each)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored Parquet table lazily.

    Column pruning and filter pushdown reach the scan through Catalyst, so callers
    select and filter on the returned frame rather than narrowing it here.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def load_by_format(
    spark: SparkSession,
    fmt: str,
    path: str,
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load ``path`` with the data source named ``fmt`` (``json``, ``parquet``, ``csv`` ...).

    A declared ``schema`` skips inference, which otherwise costs a full pass over
    text formats. ``spark.read.format("json").load(p)`` and ``spark.read.json(p)``
    share one reader, so both give the same rows.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**dict(options))
    return reader.load(path)
