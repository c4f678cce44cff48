"""Joining a derived lookup table back onto the rows it was computed from.

The lookup side (per-group ranks, per-partition offsets) is an aggregate whose
size is not known when the plan is built. It is materialised once into the
cluster's checkpoint folder (``spark.checkpoint.dir``), which also cuts its
lineage, and measured. Only when its rows and bytes are within limits is it broadcast, so the large side is joined in place without a shuffle. Otherwise the
join is left to a shuffle join, where adaptive execution splits skewed keys.

Without a configured checkpoint folder nothing is materialised and the join
strategy is left to adaptive execution, which broadcasts at run time when the
measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def materialize(df: DataFrame) -> tuple[DataFrame, bool]:
    """Write ``df`` to the checkpoint folder when one is configured.

    Returns the (possibly) checkpointed frame and whether it was written.
    """
    if checkpoint_folder(df.sparkSession) is None:
        return df, False
    try:
        return df.checkpoint(eager=True), True
    except Exception as error:
        # A folder named only after the context started is unknown to it; fall back.
        if "checkpoint directory" not in str(error).lower():
            raise
        return df, False


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``df`` is within both limits; text counts with its length, other values with 8 bytes."""
    wide = [
        F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0))
        for f in df.schema.fields
        if not isinstance(f.dataType, (NumericType, BooleanType, DateType, TimestampType))
    ]
    row_bytes = sum(wide, F.lit(8 * len(df.columns)).cast("bigint"))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(row_bytes)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    bounded: bool = False,
) -> DataFrame:
    """Join ``lookup`` onto ``rows`` on ``keys``, matching NULL to NULL.

    ``lookup`` must hold each key at most once. Its non-key columns are appended.
    Pass ``bounded=True`` only when the lookup's row count is bounded by
    construction (for example one row per Spark partition); it is then broadcast
    without a count.
    """
    renamed = {k: f"__lookup_{i}" for i, k in enumerate(keys)}
    side = lookup.select(
        *[F.col(k).alias(renamed[k]) for k in keys],
        *[F.col(c) for c in lookup.columns if c not in renamed],
    )
    if bounded:
        side = F.broadcast(side)
    else:
        side, written = materialize(side)
        if written and fits_broadcast(side, max_broadcast_rows):
            side = F.broadcast(side)
    condition = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    joined = rows.join(side, condition, how)
    return joined.drop(*renamed.values())
