"""Measures shared by all payment summaries.

Totals are additive across rows, batches and periods. Approval rate is not, so it is derived last.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from swipelake.schemas import POSITION, TOTALS


def is_approved() -> Column:
    return col("status").eqNullSafe("APPROVED")


def is_declined() -> Column:
    return col("status").eqNullSafe("DECLINED")


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def has_multiple_log_positions() -> Column:
    """Return an aggregate that is true if a group spans multiple (partition, offset) pairs."""
    partitions_differ, offsets_differ = (
        F.min(name) != F.max(name) for name in POSITION
    )
    return partitions_differ | offsets_differ


def payment_totals() -> list[Column]:
    """Return the count, amount and approved-count aggregates over payments of any status."""
    return [
        count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        count_if(is_approved()).alias("approved_count"),
    ]


def rollup_totals() -> list[Column]:
    """Return aggregates that roll up rows produced by `payment_totals`."""
    return [F.sum(name).alias(name) for name in TOTALS.names]


def published_measures() -> list[Column]:
    """Return the count, amount and approval rate columns from aggregated totals."""
    rate = col("approved_count") / col("transaction_count")
    return [col("transaction_count"), col("total_amount"), rate.alias("approval_rate")]
