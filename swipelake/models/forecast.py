"""Forecast hourly payment volume per channel from daily and weekly seasonality."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from swipelake.functions.clock import (
    HOUR,
    floor_div,
    timestamp_literal,
    period_number,
    period_start,
)
from swipelake.operators.synthetic import CHANNELS

# Multiplicative seasonal factors, fitted in this order. Each entry holds the grouping columns and
# a pseudocount that shrinks the factor towards 1 when data is sparse.
_FACTORS = (
    (("hour_of_day",), 5),
    (("weekday",), 20),
    (("channel", "hour_of_day"), 200),
    (("channel", "weekday"), 2_000),
)


def forecast_volume(
    payments: DataFrame,
    cutoff: datetime,
    hours: int = 168,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Return forecast and actual counts for the `hours` from `cutoff`, trained on earlier data.

    Payments are aggregated to one row per channel and hour before the model is fitted.
    """
    hour = period_number("kafka_timestamp", HOUR)
    cutoff_hour = period_number(timestamp_literal(cutoff), HOUR)
    hour_range = sequence(least(F.min(hour), cutoff_hour), cutoff_hour + hours - 1)
    grid = (
        payments.agg(hour_range.alias("hours"))
        .select(explode("hours").alias("hour"))
        .withColumn("channel", explode(lit(list(channels))))
    )
    grouped = payments.where(col("channel").isin(*channels)).groupBy(
        hour.alias("hour"), "channel"
    )

    is_training = col("hour") < cutoff_hour
    training_count = when(is_training, col("actual_count"))
    fitted = grid.join(grouped.count(), ["hour", "channel"], "left").withColumns(
        {
            "actual_count": zeroifnull("count"),
            "hour_of_day": pmod("hour", 24),
            "weekday": pmod(floor_div(col("hour"), 24), 7),
        }
    )
    baseline = zeroifnull(avg(training_count).over(Window.partitionBy("channel")))
    fitted = fitted.withColumn("forecast_count", baseline)

    forecast = col("forecast_count")
    for group_cols, prior in _FACTORS:
        window = Window.partitionBy(*group_cols)
        actual = zeroifnull(F.sum(training_count).over(window))
        expected = zeroifnull(F.sum(when(is_training, forecast)).over(window))
        fitted = fitted.withColumn(
            "forecast_count", forecast * (actual + prior) / (expected + prior)
        )

    hour_start = period_start(col("hour"), HOUR).alias("hour_start")
    return fitted.where(~is_training).select(
        hour_start, "channel", "actual_count", forecast
    )
