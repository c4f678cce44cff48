"""Arithmetic column expressions that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_square(col: Column | str) -> Column:
    """``x * x`` as an exact 64-bit integer; NULL for NULL input or when it overflows.

    ``try_multiply`` on ``bigint`` yields NULL instead of wrapping or raising, so the
    job never fails on extreme values. ``pow`` is not used: it returns a double and
    loses exactness above 2**53.
    """
    x = F.col(col).cast("bigint") if isinstance(col, str) else col.cast("bigint")
    return F.try_multiply(x, x)
