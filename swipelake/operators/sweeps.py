"""Parameter sweeps: compute the same aggregates for several values of one parameter."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def sweep_parameter(
    df: DataFrame,
    param_name: str,
    values: Iterable[float],
    build_aggregates: Callable[[float], Mapping[str, Column]],
) -> DataFrame:
    """Return one row for each of `values`, with `build_aggregates(value)` evaluated over `df`.

    All aggregates are computed in a single pass, so no input row is replicated and an empty input
    still produces a row for every value.
    """

    def build_result_struct(value: float) -> Column:
        fields = {param_name: lit(value), **build_aggregates(value)}
        return struct(*(expr.alias(name) for name, expr in fields.items()))

    return df.agg(array(*map(build_result_struct, values)).alias("outcomes")).select(
        inline("outcomes")
    )
