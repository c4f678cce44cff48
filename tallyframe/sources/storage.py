"""Tables that jobs write, on storage shared by the whole cluster."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


@functools.cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="run-")


def new_folder(spark: SparkSession) -> str:
    """A new, unused path below ``spark.checkpoint.dir``.

    A session that runs on this machine alone and has no such setting gets a temporary
    folder; on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = _local_folder()
    return f"{base.rstrip('/')}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, which must not exist yet, and return it as stored."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
