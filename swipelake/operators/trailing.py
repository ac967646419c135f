"""Exact trailing-window velocity metrics per card, computed at each payment."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    pmod,
    unix_micros,
    when,
    zeroifnull,
)

from swipelake.functions.clock import DAY, SECOND, floor_div, to_micros
from swipelake.operators.skew import HotKeys

_SHORT_WINDOW = timedelta(minutes=5)


def trailing_velocity(payments: DataFrame) -> DataFrame:
    """Add each payment's `count_5m`, `count_24h`, `amount_24h` and `seconds_since_previous`.

    Each window ends at the payment's timestamp and includes all of the card's payments with that
    timestamp.
    """
    hot_keys = HotKeys.find(payments, "card_id")
    timestamped_df = payments.withColumn("_time", unix_micros("kafka_timestamp"))
    if not hot_keys.is_complete:
        trailing_df = _compute_trailing_for_hot_cards(timestamped_df)
    elif hot_keys:
        trailing_df = _compute_trailing_with_frames(
            hot_keys.without(timestamped_df)
        ).unionByName(_compute_trailing_for_hot_cards(hot_keys.only(timestamped_df)))
    else:
        trailing_df = _compute_trailing_with_frames(timestamped_df)
    gap_seconds = (col("_time") - col("_previous")) / to_micros(SECOND)
    metric_cols = (
        "count_5m",
        "count_24h",
        "amount_24h",
        gap_seconds.alias("seconds_since_previous"),
    )
    return trailing_df.select(*payments.columns, *metric_cols)


def _compute_trailing_with_frames(timestamped_df: DataFrame) -> DataFrame:
    """Compute trailing metrics with sliding window frames.

    The cost is quadratic in the number of rows per card, so this is unsuitable for hot keys.
    """
    card_window = Window.partitionBy("card_id").orderBy("_time")
    window_24h = card_window.rangeBetween(1 - to_micros(DAY), 0)
    return timestamped_df.withColumns(
        {
            "count_5m": count("*").over(
                card_window.rangeBetween(1 - to_micros(_SHORT_WINDOW), 0)
            ),
            "count_24h": count("*").over(window_24h),
            "amount_24h": F.sum("amount").over(window_24h),
            "_previous": F.max("_time").over(
                card_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        }
    )


def _compute_trailing_for_hot_cards(timestamped_df: DataFrame) -> DataFrame:
    """Compute trailing metrics once per card and timestamp, then join them back to the payments.

    A card's payments with the same timestamp have identical metrics, so they can be pre-aggregated.
    """
    join_keys = ("card_id", "_time")
    totals_df = timestamped_df.groupBy(*join_keys).agg(
        count("*").alias("n"), F.sum("amount").alias("amount")
    )
    return HotKeys.find(timestamped_df, *join_keys).join(
        timestamped_df, _compute_trailing_by_block(totals_df)
    )


def _compute_trailing_by_block(totals_df: DataFrame) -> DataFrame:
    """Compute trailing metrics in linear time, partitioning by card and five-minute block.

    A row's 24-hour window consists of a prefix of its own block, the full blocks before that, and
    a suffix of the block one day earlier. Its five-minute window is the same prefix plus a suffix
    of the previous block. Each block therefore gets one summary row for the full blocks and a copy
    of the rows from the two blocks whose suffixes it needs. Avoiding subtraction preserves
    precision and stops a NaN from affecting sums after it leaves the window.
    """
    blocks_per_day = DAY // _SHORT_WINDOW
    block_rows_df = totals_df.withColumns(
        {
            "block": floor_div(col("_time"), to_micros(_SHORT_WINDOW)),
            "place": pmod("_time", to_micros(_SHORT_WINDOW)),
            "own": lit(True),
        }
    )

    card_window = Window.partitionBy("card_id").orderBy("block")
    full_blocks_window = card_window.rangeBetween(1 - blocks_per_day, -1)
    summaries_df = block_rows_df.groupBy("card_id", "block").agg(
        lit(-1).alias("place"),
        F.sum(F.sum("n")).over(full_blocks_window).alias("n"),
        F.sum(F.sum("amount")).over(full_blocks_window).alias("amount"),
        lag(F.max("_time")).over(card_window).alias("_time"),
    )
    block_lag = col("age")
    replicated_df = block_rows_df.withColumn(
        "age", explode(lit([1, blocks_per_day]))
    ).select(
        "card_id",
        (col("block") + block_lag).alias("block"),
        "place",
        when(block_lag == 1, col("n")).alias("recent_n"),
        when(block_lag > 1, col("n")).alias("old_n"),
        when(block_lag > 1, col("amount")).alias("old_amount"),
    )

    block_window = Window.partitionBy("card_id", "block")
    prefix_window = block_window.orderBy("place").rangeBetween(
        Window.unboundedPreceding, 0
    )
    preceding_window = block_window.orderBy("place").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("place")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def sum_trailing(prefix_col: Column | str, suffix_col: str) -> Column:
        return F.sum(prefix_col).over(prefix_window) + zeroifnull(
            F.sum(suffix_col).over(suffix_window)
        )

    metric_cols = {
        "count_5m": sum_trailing(when(col("own"), col("n")), "recent_n"),
        "count_24h": sum_trailing("n", "old_n"),
        "amount_24h": sum_trailing("amount", "old_amount"),
        "_previous": F.max("_time").over(preceding_window),
    }
    return (
        block_rows_df.unionByName(summaries_df, allowMissingColumns=True)
        .unionByName(replicated_df, allowMissingColumns=True)
        .withColumns(metric_cols)
        .where("own")
        .select("card_id", "_time", *metric_cols)
    )
