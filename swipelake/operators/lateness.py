"""Late-arrival statistics and the impact of late payments on windowed aggregates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, try_divide, when, zeroifnull

from swipelake.functions.clock import (
    event_delay,
    floor_div,
    floor_timestamp,
    seconds_between,
    shift_timestamp,
)
from swipelake.functions.measures import payment_totals, published_measures, sum_or_zero
from swipelake.functions.rules import LATE_AFTER_SECONDS
from swipelake.operators.log_health import summarize_ingestion_batches
from swipelake.operators.metrics import METRIC_WINDOW, WATERMARK_DELAY
from swipelake.operators.ordered import add_preceding_aggregates
from swipelake.operators.skew import join_dimension
from swipelake.operators.sweeps import sweep_parameter
from swipelake.sources.scratch import stored

_DELAY_BLOCK_SECONDS = 2**16


def lateness_profile(
    payments: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return late and early payment counts and exact delay percentiles per channel.

    Delays are whole seconds, so percentiles are computed from a histogram without sorting payments.
    """
    histogram = stored(
        payments.groupBy("channel", event_delay().alias("delay")).count()
    )
    delay, count = col("delay"), col("count")
    non_null_count = when(delay.isNotNull(), count)
    block = floor_div(zeroifnull(delay), _DELAY_BLOCK_SECONDS)
    cumulative = add_preceding_aggregates(
        histogram,
        ["channel"],
        [delay],
        block,
        bounded=True,
        below=(F.sum, non_null_count),
    )

    # Wrap the nullable channel in a struct to get a null-safe join key.
    cumulative = cumulative.withColumn("group", struct("channel"))
    totals = histogram.groupBy(struct("channel").alias("group")).agg(
        F.sum(non_null_count).alias("known")
    )

    def percentile(percent: int) -> Column:
        reaches_rank = 100 * (zeroifnull("below") + count) >= percent * col("known")
        return F.min(when(reaches_rank, delay)).alias(f"p{percent}_seconds")

    return (
        cumulative.join(totals, "group")
        .groupBy("channel")
        .agg(
            F.sum(count).alias("payments"),
            sum_or_zero(when(delay.isNull(), count)).alias("unknown_count"),
            sum_or_zero(when(delay > LATE_AFTER_SECONDS, count)).alias("late_count"),
            sum_or_zero(when(delay < 0, count)).alias("early_count"),
            *map(percentile, percents),
            F.max(delay).alias("max_seconds"),
        )
    )


def watermark_losses(
    payments: DataFrame, delays_minutes: Sequence[int] = (1, 10, 60, 360, 1440, 2880)
) -> DataFrame:
    """Measure the late payments the five-minute Gold windows would drop at each watermark delay."""

    def build_loss_metrics(minutes: int) -> dict[str, Column]:
        is_dropped = col("late_seconds") >= 60 * minutes
        return {
            "lost_payments": count_if(is_dropped),
            "lost_amount": sum_or_zero(when(is_dropped, col("amount"))),
            "lost_share": try_divide(count_if(is_dropped), F.count("*")),
        }

    with_lateness = _add_lateness_columns(
        payments.select("ingested_at", "kafka_timestamp", "amount")
    )
    return sweep_parameter(
        with_lateness, "delay_minutes", delays_minutes, build_loss_metrics
    )


def late_corrections(
    payments: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return corrected merchant metrics for windows a stream undercounted or never emitted."""
    projected = payments.select(
        "ingested_at", "kafka_timestamp", "merchant_id", "amount", "status"
    )
    is_dropped = col("late_seconds") >= delay.total_seconds()
    windows = (
        _add_lateness_columns(projected)
        .groupBy("window_end", "merchant_id")
        .agg(*payment_totals(), count_if(is_dropped).alias("missed_count"))
    )
    return windows.where(col("missed_count") > 0).select(
        shift_timestamp("window_end", -METRIC_WINDOW).alias("window_start"),
        "window_end",
        "merchant_id",
        *published_measures(),
        "missed_count",
    )


def _add_lateness_columns(payments: DataFrame) -> DataFrame:
    """Add each payment's five-minute `window_end`, and the `late_seconds` since that window ended.

    Lateness is measured against the maximum broker timestamp of all earlier batches, so
    `late_seconds` is null in the first batch.
    """
    window_end = shift_timestamp(
        floor_timestamp("kafka_timestamp", METRIC_WINDOW), METRIC_WINDOW
    )
    batch_progress = stored(
        summarize_ingestion_batches(payments).select("ingested_at", "seen_until")
    )
    with_progress = join_dimension(payments, batch_progress, "ingested_at")
    return with_progress.withColumn("window_end", window_end).withColumn(
        "late_seconds", seconds_between("window_end", "seen_until")
    )
