"""Analytical views of Silver: rollups, subtotals, rankings, approval drops and restatements."""

from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    date_add,
    explode,
    inline,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from swipelake.functions.clock import (
    DAY,
    HOUR,
    business_time,
    floor_timestamp,
    to_micros,
    utc_date,
)
from swipelake.functions.measures import (
    payment_totals,
    published_measures,
    sum_or_zero,
    rollup_totals,
)
from swipelake.operators.metrics import aggregate_merchant_totals
from swipelake.schemas import TOTALS
from swipelake.sources.scratch import stored

GRAINS = {"hour": HOUR, "day": DAY}
SUBTOTAL_FLAGS = {
    "payment_date": "by_date",
    "country": "by_country",
    "channel": "by_channel",
}


def category_rollup(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Roll up five-minute merchant metrics to hourly and daily grains by merchant category."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            floor_timestamp("window_start", size).alias("period_start"),
        )
        for grain, size in GRAINS.items()
    ]
    # After window aggregation, even a hot merchant has at most 288 rows per day. One shuffle by
    # merchant then serves both the period aggregation and the join.
    per_merchant = (
        aggregate_merchant_totals(payments)
        .repartition("merchant_id")
        .select("merchant_id", *TOTALS.names, inline(array(*periods)))
        .groupBy("merchant_id", "grain", "period_start")
        .agg(*rollup_totals(), F.max("transaction_count").alias("peak"))
    )
    keys = ["grain", "period_start", "category"]
    return (
        per_merchant.join(merchants, "merchant_id", "left")
        .groupBy(*keys)
        .agg(
            *rollup_totals(),
            F.count("*").alias("active_merchants"),
            F.max("peak").alias("peak_window_count"),
        )
        .select(*keys, *published_measures(), "active_merchants", "peak_window_count")
    )


def subtotals(payments: DataFrame) -> DataFrame:
    """Compute measures and exact distinct cards for every grouping set of date, country and channel.

    Rows are repartitioned by card before being expanded to the eight grouping sets, so the expanded
    rows are aggregated within each partition. A cube with a distinct count would shuffle them all.
    """
    flags = list(SUBTOTAL_FLAGS.values())
    grouping_sets = [
        struct(
            *(
                lit(enabled).alias(flag)
                for flag, enabled in zip(flags, mask, strict=True)
            )
        )
        for mask in product([True, False], repeat=len(flags))
    ]
    keys = [*flags, *SUBTOTAL_FLAGS]
    return (
        payments.withColumn("payment_date", utc_date("kafka_timestamp"))
        .groupBy("card_id", *SUBTOTAL_FLAGS)
        .agg(*payment_totals())
        .repartition("card_id")
        .select("*", inline(array(*grouping_sets)))
        .withColumns({n: when(col(flag), col(n)) for n, flag in SUBTOTAL_FLAGS.items()})
        .groupBy("card_id", *keys)
        .agg(*rollup_totals())
        .groupBy(*keys)
        .agg(*rollup_totals(), F.count("card_id").alias("distinct_cards"))
        .select(*keys, *published_measures(), "distinct_cards")
    )


def top_merchants(payments: DataFrame, places: int = 10) -> DataFrame:
    """Return each UTC date's top merchants by count, with their share and previous day's count."""
    daily_totals = stored(
        payments.groupBy(
            utc_date("kafka_timestamp").alias("payment_date"), "merchant_id"
        ).agg(
            F.count("*").alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
        )
    )
    count = col("transaction_count")
    # The rank limit is also applied before the shuffle, so no task receives a whole day's rows.
    rank_window = Window.partitionBy("payment_date").orderBy(
        count.desc(), "merchant_id"
    )
    top_ranked = daily_totals.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= places
    )
    day_counts = daily_totals.groupBy("payment_date").agg(
        F.sum(count).alias("day_count")
    )
    previous_day = daily_totals.select(
        date_add("payment_date", 1).alias("payment_date"),
        "merchant_id",
        count.alias("before"),
    )
    return (
        top_ranked.join(day_counts, "payment_date")
        .join(previous_day, ["payment_date", "merchant_id"], "left")
        .select(
            "payment_date",
            "place",
            "merchant_id",
            count,
            "total_amount",
            (count / col("day_count")).alias("share_of_day"),
            zeroifnull("before").alias("previous_day_count"),
        )
    )


def approval_drops(
    payments: DataFrame, baseline: timedelta = timedelta(days=7), min_payments: int = 5
) -> DataFrame:
    """Find windows where a merchant's approval rate is below half its trailing `baseline` rate."""
    # A merchant has at most 288 windows per day. Subtracting two cumulative frames takes linear
    # time, whereas a sliding frame would be recomputed for every row.
    merchant_window = Window.partitionBy("merchant_id").orderBy("start")
    preceding_frame = merchant_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_frame = merchant_window.rangeBetween(
        Window.unboundedPreceding, -to_micros(baseline) - 1
    )
    baseline_sources = {
        "baseline_count": "transaction_count",
        "baseline_approved": "approved_count",
    }
    window_totals = (
        aggregate_merchant_totals(payments)
        .withColumn("start", unix_micros("window_start"))
        .withColumns(
            {
                name: F.sum(source).over(preceding_frame)
                - zeroifnull(F.sum(source).over(expired_frame))
                for name, source in baseline_sources.items()
            }
        )
    )

    count = col("transaction_count")
    baseline_count = col("baseline_count")
    approved = col("approved_count")
    baseline_approved = col("baseline_approved")
    # Cross-multiply as decimals to keep the comparison exact and avoid overflow at any volume.
    decimal_type = "decimal(18, 0)"
    is_below_half = (2 * approved).cast(
        decimal_type
    ) * baseline_count < baseline_approved.cast(decimal_type) * count
    has_min_payments = (count >= min_payments) & (baseline_count >= min_payments)
    return window_totals.where(has_min_payments & is_below_half).select(
        "window_start",
        "merchant_id",
        count,
        (approved / count).alias("approval_rate"),
        baseline_count,
        (baseline_approved / baseline_count).alias("baseline_rate"),
    )


def restate_by_event_time(payments: DataFrame) -> DataFrame:
    """Compute daily totals by broker time and business time, and count payments that change date."""
    date_pair_totals = payments.groupBy(
        utc_date("kafka_timestamp").alias("broker_day"),
        utc_date(business_time()).alias("event_day"),
    ).agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    dates = explode(array_distinct(array("broker_day", "event_day")))
    is_broker_day = col("payment_date") == col("broker_day")
    is_event_day = col("payment_date") == col("event_day")
    measures = {
        "broker_count": when(is_broker_day, col("payments")),
        "broker_amount": when(is_broker_day, col("amount")),
        "event_count": when(is_event_day, col("payments")),
        "event_amount": when(is_event_day, col("amount")),
        "moved_in": when(~is_broker_day, col("payments")),
        "moved_out": when(~is_event_day, col("payments")),
    }
    return (
        date_pair_totals.withColumn("payment_date", dates)
        .groupBy("payment_date")
        .agg(*(sum_or_zero(expr).alias(name) for name, expr in measures.items()))
    )
