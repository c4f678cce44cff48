"""Applying user-written Python functions to columns and collections.

This is the slow path: prefer built-in expressions (see ``arithmetic``). When a
caller's own function must run, it runs on the executors over Arrow batches, with
two guards the plain ``udf`` lacks:

* NULL input gives NULL output without calling the function;
* a result outside the declared integer type gives NULL instead of wrapping
  silently (pickled UDFs) or failing the job (Arrow UDFs).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_BOUNDS: dict[type, tuple[int, int]] = {
    T.ByteType: (-(2**7), 2**7 - 1),
    T.ShortType: (-(2**15), 2**15 - 1),
    T.IntegerType: (-(2**31), 2**31 - 1),
    T.LongType: (-(2**63), 2**63 - 1),
}


def guarded(fn: Callable[[Any], Any], return_type: T.DataType) -> Callable[[Any], Any]:
    """Wrap ``fn`` so NULL passes through and out-of-range integers become NULL."""
    bounds = _INTEGER_BOUNDS.get(type(return_type))

    def call(value: Any) -> Any:
        if value is None:
            return None
        result = fn(value)
        if result is None or bounds is None:
            return result
        lo, hi = bounds
        if isinstance(result, float) and not result.is_integer():
            return None
        return int(result) if lo <= result <= hi else None

    return call


def scalar_udf(fn: Callable[[Any], Any], return_type: T.DataType) -> Callable[[Column | str], Column]:
    """A column function that applies ``fn`` to each value, batched through Arrow."""
    return F.udf(guarded(fn, return_type), return_type, useArrow=True)


def apply_scalar(
    df: DataFrame,
    fn: Callable[[Any], Any],
    column: str,
    output: str,
    return_type: T.DataType,
) -> DataFrame:
    """Append ``output = fn(column)`` to ``df``, keeping every other column."""
    return df.withColumns({output: scalar_udf(fn, return_type)(F.col(column))})


def map_elements(
    df: DataFrame,
    column: str,
    fn: Callable[[Any], Any],
    return_type: T.DataType,
    output: str = "value",
) -> DataFrame:
    """Map ``fn`` over every element of one column, like a map over a distributed collection.

    Runs per partition with ``mapInArrow``: each Arrow batch is converted once, the
    function is applied element by element, and the results go back as one Arrow
    array. The output has the single column ``output``.
    """
    call = guarded(fn, return_type)
    out_schema = T.StructType([T.StructField(output, return_type, True)])
    arrow_type = _arrow_type(return_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_pylist()
            mapped = [call(v) for v in values]
            array = pa.array(mapped, type=arrow_type) if arrow_type else pa.array(mapped)
            yield pa.RecordBatch.from_arrays([array], names=[output])

    return df.select(column).mapInArrow(run, out_schema)


def _arrow_type(dtype: T.DataType) -> pa.DataType | None:
    return {
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.ShortType: pa.int16(),
        T.ByteType: pa.int8(),
        T.DoubleType: pa.float64(),
        T.FloatType: pa.float32(),
        T.BooleanType: pa.bool_(),
        T.StringType: pa.string(),
    }.get(type(dtype))
