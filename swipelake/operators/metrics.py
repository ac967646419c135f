"""Windowed payment aggregations for both batch and watermarked streaming DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from swipelake.functions.clock import DAY, HOUR, to_interval_string, shift_timestamp
from swipelake.functions.measures import payment_totals, published_measures
from swipelake.functions.rules import DEFAULT_RULES, Rule, is_late, is_valid

METRIC_WINDOW = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(minutes=10)
DAILY_GROUPS = ("country", "channel")


def apply_watermark(
    df: DataFrame, time: str = "kafka_timestamp", delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Set a watermark that finalizes windows ending at least `delay` before the latest `time`."""
    return df.withWatermark(time, to_interval_string(delay))


def final_watermark(payments: DataFrame, delay: timedelta = WATERMARK_DELAY) -> Column:
    """Return the watermark, the cutoff for closed windows, after a stream reads all `payments`."""
    return payments.agg(shift_timestamp(F.max("kafka_timestamp"), -delay)).scalar()


def window_bounds(prefix: str = "window") -> list[Column]:
    return [
        col(f"window.{bound}").alias(f"{prefix}_{bound}") for bound in ("start", "end")
    ]


def aggregate_merchant_totals(
    payments: DataFrame, size: timedelta = METRIC_WINDOW, time: str = "kafka_timestamp"
) -> DataFrame:
    """Compute additive totals per merchant and tumbling window."""
    totals = payments.groupBy(
        window(time, to_interval_string(size)), "merchant_id"
    ).agg(*payment_totals())
    return totals.select(*window_bounds(), *totals.columns[1:])


def merchant_metrics(
    payments: DataFrame, size: timedelta = METRIC_WINDOW, time: str = "kafka_timestamp"
) -> DataFrame:
    """Compute payment count, amount and approval rate per merchant and tumbling window."""
    totals = aggregate_merchant_totals(payments, size, time)
    return totals.select(
        "window_start", "window_end", "merchant_id", *published_measures()
    )


def aggregate_daily_totals(
    payments: DataFrame, by: Sequence[str] = DAILY_GROUPS, time: str = "kafka_timestamp"
) -> DataFrame:
    """Compute additive totals grouped by UTC day and the `by` columns."""
    day = window(time, to_interval_string(DAY))
    totals = payments.groupBy(day, *by).agg(*payment_totals())
    return totals.select(*window_bounds("day"), *totals.columns[1:])


def daily_summary(
    payments: DataFrame, by: Sequence[str] = DAILY_GROUPS, time: str = "kafka_timestamp"
) -> DataFrame:
    """Compute payment count, amount and approval rate grouped by UTC day and the `by` columns."""
    totals = aggregate_daily_totals(payments, by, time)
    return totals.select("day_start", "day_end", *by, *published_measures())


def count_merchant_deliveries(
    bronze: DataFrame, size: timedelta = METRIC_WINDOW
) -> DataFrame:
    """Count raw deliveries per merchant and window, including invalid rows and duplicates."""
    counts = bronze.groupBy(
        window("kafka_timestamp", to_interval_string(size)), "merchant_id"
    ).count()
    return counts.select(
        *window_bounds(), "merchant_id", col("count").alias("delivery_count")
    )


def hourly_reject_rates(
    bronze: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return total, rejected and valid-but-late delivery counts and the reject rate per UTC hour."""
    counts = bronze.groupBy(window("kafka_timestamp", to_interval_string(HOUR))).agg(
        count("*").alias("deliveries"),
        count_if(~is_valid(rules)).alias("rejected"),
        count_if(is_valid(rules) & is_late()).alias("late"),
    )
    return counts.select(
        col("window.start").alias("hour_start"),
        *counts.columns[1:],
        (col("rejected") / col("deliveries")).alias("reject_rate"),
    )
