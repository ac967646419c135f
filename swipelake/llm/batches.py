"""Handing columns to Python functions inside tasks."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Hold the session's Arrow batches to 8 MB, unless it has a limit of its own.

    Whole texts fill Spark's default of 64 MB, which every task then holds several times over,
    outside the heap and in Python. The setting stays, since results are computed lazily.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "8m")


def readable(text: Column | str) -> Column:
    """`text` as Python can take it: null becomes empty, and broken UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def batched_udf(function: Callable, returns: str) -> Callable[[Column], Column]:
    """Apply `function` to a column in Arrow batches, unpacking one value at a time."""
    use_small_batches(SparkSession.active())
    data_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(data_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in values], arrow_type)

    apply.__name__ = function.__name__
    return arrow_udf(apply, data_type)
