"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, from_json, get, lit, transform, when


def literal(value: Sequence, data_type: str) -> Column:
    """Build a literal of any size in one JVM call, whereas `F.lit` makes one call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it repeatedly."""
    return transform(array(value), lambda bound: body(bound))[0]


def rank_among(value: Column, sorted_values: Sequence, element_type: str) -> Column:
    """Count the elements <= `value` by binary search. `sorted_values` must be ascending."""
    if not sorted_values:
        return lit(0)
    sorted_array = literal(sorted_values, f"array<{element_type}>")
    steps = [2**bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(rank: Column, step: Column) -> Column:
        return when(get(sorted_array, rank + step - 1) <= value, rank + step).otherwise(
            rank
        )

    return aggregate(literal(steps, "array<int>"), lit(0), advance)
