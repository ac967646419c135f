"""Merchant revenue metrics: daily settlement and decline recovery."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, greatest, when

from swipelake.functions.clock import shift_timestamp, utc_date
from swipelake.functions.measures import is_approved, is_declined, sum_or_zero
from swipelake.operators.ordered import minute_block, add_preceding_aggregates
from swipelake.operators.skew import HotKeys

RETRY_PERIOD = timedelta(minutes=10)


def settlement(
    payments: DataFrame, disputes: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute sales, chargebacks and the running balance per merchant and UTC date.

    A sale is an approved payment. It is charged back once, in full, on the date a dispute on it is
    first upheld. Dispute and decision timestamps may be date-only or wrong, so they never exclude
    a chargeback; it is just booked no earlier than its dispute or its sale.
    """
    sales = payments.where(is_approved())
    upheld = outcomes.where(col("outcome") == "upheld").select(
        "dispute_id", "decided_at"
    )
    decisions = (
        disputes.select("dispute_id", "transaction_id", "reported_at")
        .distinct()
        .join(upheld.distinct(), "dispute_id")
        .groupBy("transaction_id")
        .agg(F.min(greatest("decided_at", "reported_at")).alias("upheld_at"))
    )
    chargebacks = sales.join(decisions, "transaction_id").select(
        "merchant_id",
        utc_date(greatest("upheld_at", "kafka_timestamp")).alias("settlement_date"),
        col("amount").alias("chargeback"),
    )
    entries = sales.select(
        "merchant_id", utc_date("kafka_timestamp").alias("settlement_date"), "amount"
    ).unionByName(chargebacks, allowMissingColumns=True)
    daily_totals = entries.groupBy("merchant_id", "settlement_date").agg(
        count("amount").alias("sales"),
        sum_or_zero("amount").alias("sales_amount"),
        count("chargeback").alias("chargebacks"),
        sum_or_zero("chargeback").alias("chargeback_amount"),
    )
    # Each merchant has one row per day regardless of volume, so this window is not skewed.
    running_window = Window.partitionBy("merchant_id").orderBy("settlement_date")
    balance = F.sum(col("sales_amount") - col("chargeback_amount")).over(running_window)
    return daily_totals.withColumn("balance", F.round(balance, 2))


def decline_recovery(
    payments: DataFrame, within: timedelta = RETRY_PERIOD
) -> DataFrame:
    """Count each merchant's declines and those recovered by a same-card approval in `within`."""
    keys = ("card_id", "merchant_id")
    timestamp = col("kafka_timestamp")
    attempts = payments.where(is_approved() | is_declined()).select(
        *keys, timestamp, "amount", is_approved().alias("approved")
    )
    # Rows are sorted by descending time, so preceding rows have the same or a later timestamp.
    with_next_approval = add_preceding_aggregates(
        attempts,
        HotKeys.find(attempts, *keys),
        [timestamp.desc(), desc("approved")],
        -minute_block(),
        next_approval=(F.min, when(col("approved"), timestamp)),
    )
    is_recovered = (
        col("next_approval") <= shift_timestamp(timestamp, within)
    ).eqNullSafe(True)
    return (
        with_next_approval.where(~col("approved"))
        .groupBy("merchant_id")
        .agg(
            count("*").alias("declines"),
            count_if(is_recovered).alias("recovered"),
            (count_if(is_recovered) / count("*")).alias("recovery_rate"),
            sum_or_zero(when(~is_recovered, col("amount"))).alias("lost_amount"),
        )
    )
