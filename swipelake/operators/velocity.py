"""Sliding-window card velocity alerts, their underlying payments and merged episodes."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)

from swipelake.functions.clock import to_interval_string, period_number, period_start
from swipelake.operators.metrics import window_bounds
from swipelake.operators.skew import join_dimension
from swipelake.sources.scratch import stored

_WINDOWS_PER_BLOCK = 10


@dataclass(frozen=True)
class VelocityRule:
    """Alert on at least `min_count` payments in a window of `size` that starts every `slide`."""

    min_count: int = 5
    size: timedelta = timedelta(minutes=5)
    slide: timedelta = timedelta(minutes=1)

    def __post_init__(self):
        if self.min_count < 1:
            raise ValueError("min_count must be positive")
        if not timedelta(0) < self.slide <= self.size or self.size % self.slide:
            raise ValueError("size must be a whole number of slides")

    def steps(self, start_col: str, end_col: str) -> Column:
        """Return the slide indices from `start_col` (inclusive) to `end_col` (exclusive)."""
        return sequence(self.step(start_col), self.step(end_col) - 1)

    def step(self, time: str = "kafka_timestamp") -> Column:
        return period_number(time, self.slide)


DEFAULT_RULE = VelocityRule()


def velocity_alerts(
    payments: DataFrame, rule: VelocityRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per card and sliding window that violates `rule`, without merging overlaps."""
    counts_df = (
        _count_windows_streaming if payments.isStreaming else _count_windows_by_block
    )(payments, rule)
    return counts_df.where(col("txn_count_in_window") >= rule.min_count)


def _count_windows_streaming(payments: DataFrame, rule: VelocityRule) -> DataFrame:
    window = F.window(
        "kafka_timestamp", to_interval_string(rule.size), to_interval_string(rule.slide)
    )
    counts_df = payments.groupBy(window, "card_id").count()
    return counts_df.select(
        *window_bounds(), "card_id", col("count").alias("txn_count_in_window")
    )


def _count_windows_by_block(payments: DataFrame, rule: VelocityRule) -> DataFrame:
    """Count payments per card and sliding window, aggregating ten consecutive windows per row.

    `F.window` would shuffle a row for each window that contains a payment. With the default rule,
    this shuffles 1.4 rows per payment instead of 5. It is batch-only because a streaming query
    must finalize each window separately.
    """
    slides_per_window = rule.size // rule.slide
    last_step = rule.step()
    first_step = last_step - (slides_per_window - 1)
    block_starts = sequence(
        first_step - pmod(first_step, _WINDOWS_PER_BLOCK),
        last_step,
        lit(_WINDOWS_PER_BLOCK),
    )
    offset = col("step") - col("block")
    count_cols = [
        count_if(offset.between(i, i + slides_per_window - 1))
        for i in range(_WINDOWS_PER_BLOCK)
    ]
    start_step = col("block") + col("pos")
    return (
        payments.select(
            "card_id", last_step.alias("step"), explode(block_starts).alias("block")
        )
        .groupBy("card_id", "block")
        .agg(array(*count_cols).alias("counts"))
        .where(array_max("counts") >= rule.min_count)
        .select(
            "card_id", "block", posexplode("counts").alias("pos", "txn_count_in_window")
        )
        .select(
            period_start(start_step, rule.slide).alias("window_start"),
            period_start(start_step + slides_per_window, rule.slide).alias(
                "window_end"
            ),
            "card_id",
            "txn_count_in_window",
        )
    )


def alerted_payments(
    payments: DataFrame, rule: VelocityRule = DEFAULT_RULE
) -> DataFrame:
    """Return payments in their card's alert windows, with `alert_count` and `first_window_start`."""
    intervals_df = (
        velocity_alerts(payments, rule)
        .withColumn("step", explode(rule.steps("window_start", "window_end")))
        .groupBy("card_id", "step")
        .agg(
            count("*").alias("alert_count"),
            F.min("window_start").alias("first_window_start"),
        )
    )
    return _join_payments_to_intervals(intervals_df, payments, rule)


def velocity_episodes(
    payments: DataFrame, rule: VelocityRule = DEFAULT_RULE
) -> DataFrame:
    """Merge each card's overlapping or adjacent alerts into episodes with payment totals."""
    # A card has at most one alert per slide, so window partitions stay small even for hot keys.
    card_window = Window.partitionBy("card_id").orderBy("window_start")
    is_same_episode = lag("window_end").over(card_window) >= col("window_start")
    episodes_df = (
        velocity_alerts(payments, rule)
        .withColumn(
            "opening", when(is_same_episode, None).otherwise(col("window_start"))
        )
        .withColumn("episode_start", F.max("opening").over(card_window))
        .groupBy("card_id", "episode_start")
        .agg(
            F.max("window_end").alias("episode_end"),
            count("*").alias("alert_count"),
            F.max("txn_count_in_window").alias("peak_count"),
        )
    )
    intervals_df = episodes_df.withColumn(
        "step", explode(rule.steps("episode_start", "episode_end"))
    )
    return (
        _join_payments_to_intervals(
            intervals_df, payments.select("card_id", "amount", "kafka_timestamp"), rule
        )
        .groupBy(*episodes_df.columns)
        .agg(count("*").alias("payment_count"), F.sum("amount").alias("total_amount"))
    )


def _join_payments_to_intervals(
    intervals_df: DataFrame, payments: DataFrame, rule: VelocityRule
) -> DataFrame:
    """Join payments to time intervals that have been exploded to one row per card and `step`.

    This turns a range join into an equi-join and reduces skew by splitting hot cards across steps.
    Bursts are rare, so the join seldom needs to shuffle the payments.
    """
    binned_df = payments.withColumn("step", rule.step())
    return join_dimension(
        binned_df, stored(intervals_df), "card_id", "step", how="inner"
    ).drop("step")
