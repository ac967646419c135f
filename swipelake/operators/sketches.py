"""Bounded-size sketches for approximate distinct counts, quantiles, heavy hitters and membership."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

from swipelake.functions.clock import utc_date
from swipelake.operators import bloom
from swipelake.schemas import BINARY, DATE, LONG, TEXT, columns

CARD_SKETCH = columns(payment_date=DATE, country=TEXT, payments=LONG, cards=BINARY)
# 2**15 registers: at most 32 KB per sketch, with a standard error of 0.6 percent.
_REGISTER_BITS = 15

HEAVY_HITTER_SUMMARY = columns(merchant_id=TEXT, estimated_count=LONG, total_rows=LONG)
HEAVY_HITTER_COUNTERS = 2_500


def build_card_sketches(payments: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of card ids per UTC date and country."""
    # Hash the id first, because the sketch ignores empty strings.
    card_sketch = hll_sketch_agg(xxhash64("card_id"), _REGISTER_BITS)
    grouped = payments.groupBy(
        utc_date("kafka_timestamp").alias("payment_date"), "country"
    )
    return grouped.agg(F.count("*").alias("payments"), card_sketch.alias("cards"))


def estimate_active_cards(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct cards per date and country, for that date and the trailing `window_days`.

    A date may have several sketches, for example when late rows are summarised in a later run.
    """
    is_same_day = col("age") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch))

    return (
        sketches.withColumn("age", explode(lit(list(range(window_days)))))
        .groupBy(date_add("payment_date", col("age")).alias("payment_date"), "country")
        .agg(
            F.sum(when(is_same_day, col("payments"))).alias("payments"),
            estimate_distinct(when(is_same_day, col("cards"))).alias("day_cards"),
            estimate_distinct(col("cards")).alias("week_cards"),
        )
        .dropna(subset="payments")
    )


def amount_quantiles(
    payments: DataFrame, percents: Sequence[int] = (50, 95, 99), accuracy: int = 1_000
) -> DataFrame:
    """Estimate percentiles per merchant, as observed amounts with rank error up to `1 / accuracy`."""
    # NaN would break the sketch's ordering, so use infinity as a sentinel and restore NaN later.
    infinity = lit(float("inf"))
    fractions = [percent / 100 for percent in percents]
    per_merchant = payments.groupBy("merchant_id").agg(
        F.count("*").alias("payments"),
        count_if(col("amount") <= infinity).alias("numbers"),
        bool_or(col("amount") == infinity).alias("has_infinity"),
        percentile_approx(least("amount", infinity), fractions, accuracy).alias(
            "found"
        ),
    )

    def extract_quantile(index: int, percent: int) -> Column:
        estimate = col("found")[index]
        in_nan_range = percent * col("payments") > 100 * col("numbers")
        is_sentinel = (estimate == infinity) & (in_nan_range | ~col("has_infinity"))
        return when(is_sentinel, float("nan")).otherwise(estimate).alias(f"p{percent}")

    quantiles = [
        extract_quantile(index, percent) for index, percent in enumerate(percents)
    ]
    return per_merchant.select("merchant_id", "payments", *quantiles)


def update_heavy_hitters(
    summary: DataFrame, payments: DataFrame, num_counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Add `payments` to a Misra-Gries `summary` of at most `num_counters` merchants.

    The batch is counted exactly, on the cluster. If every counter is then in use, the minimum is
    subtracted from all. Estimates never overcount, and undercount by at most
    `total_rows / num_counters`.
    """
    count = col("estimated_count")
    increments = payments.select("merchant_id", lit(1).alias("estimated_count"))
    grouped = increments.unionByName(summary.drop("total_rows")).groupBy("merchant_id")
    candidates = grouped.agg(F.sum(count).alias("estimated_count"))
    candidates = candidates.orderBy(count.desc(), "merchant_id").limit(num_counters)

    global_window = Window.partitionBy()
    decrement = when(
        F.count("*").over(global_window) == num_counters,
        F.min(count).over(global_window),
    )
    previous_total = zeroifnull(summary.agg(F.max("total_rows")).scalar())
    return candidates.select(
        "merchant_id",
        (count - zeroifnull(decrement)).alias("estimated_count"),
        (previous_total + payments.agg(F.count("*")).scalar()).alias("total_rows"),
    )


def heavy_merchants(
    summary: DataFrame,
    min_share: float = 0.002,
    num_counters: int = HEAVY_HITTER_COUNTERS,
) -> DataFrame:
    """Return merchants that may have at least `min_share` of payments, with no false negatives."""
    return summary.where(
        col("estimated_count") >= (min_share - 1 / num_counters) * col("total_rows")
    )


def build_id_filter(payments: DataFrame) -> DataFrame:
    """Build a Bloom filter of the transaction ids, with schema `bloom.FILTER_SCHEMA`."""
    return bloom.build(
        payments.select("transaction_id"), bloom.required_block_count(payments.count())
    )


def probe_id_filter(id_filter: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Flag each distinct id in `deliveries` with `maybe_stored`, which is false only for new ids."""
    first_block = id_filter.select("block_count").first()
    ids = deliveries.select("transaction_id").dropna().distinct()
    probed = bloom.probe(
        ids, ids.columns, id_filter, first_block.block_count if first_block else 1
    )
    return probed.withColumnRenamed("maybe_held", "maybe_stored")
