"""Join cardholder claims to the disputed payments and compute dispute metrics."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    make_interval,
    sqrt,
    try_divide,
    when,
)

from swipelake.functions.clock import DAY, seconds_between, shift_timestamp
from swipelake.functions.measures import sum_or_zero
from swipelake.operators.skew import HotKeys, join_dimension
from swipelake.operators.sweeps import sweep_parameter
from swipelake.sources.scratch import stored

CLAIM_PERIOD = timedelta(days=14)
EXPOSURE_PERIOD = timedelta(days=7)
MATCHED_PAYMENT = (
    "transaction_id",
    "card_id",
    "merchant_id",
    "amount",
    "kafka_timestamp",
)


def with_claims(payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """Add `is_disputed` and `is_fraud`. Multiple claims on a payment do not duplicate its row."""
    fraud_labels = disputes.groupBy("transaction_id").agg(
        bool_or(col("reason").eqNullSafe("fraud")).alias("is_fraud")
    )
    is_fraud = col("is_fraud")
    return payments.join(fraud_labels, "transaction_id", "left").withColumns(
        {"is_disputed": is_fraud.isNotNull(), "is_fraud": is_fraud.eqNullSafe(True)}
    )


def fraud_payments(payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """Return the payments with at least one fraud claim."""
    fraud_ids = (
        disputes.where(col("reason") == "fraud").select("transaction_id").distinct()
    )
    return payments.join(fraud_ids, "transaction_id")


def fraud_cards(payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """Return the distinct cards that have a payment reported as fraud."""
    return fraud_payments(payments, disputes).select("card_id").distinct()


def compromise_points(
    payments: DataFrame, disputes: DataFrame, within: timedelta = EXPOSURE_PERIOD
) -> DataFrame:
    """Count, per merchant, the cards whose first fraud came at most `within` after a payment there.

    Card details leaked at one merchant are used at others, so a compromised merchant has more such
    cards than the overall rate predicts. `z_score` measures that excess in standard deviations;
    it is null if no card or every card was defrauded.
    """
    frauds = fraud_payments(payments, disputes)
    first_frauds = frauds.groupBy("card_id").agg(
        F.min("kafka_timestamp").alias("fraud_at")
    )
    card_payments = payments.select("card_id", "merchant_id", "kafka_timestamp")
    paid_at = col("kafka_timestamp")
    precedes_fraud = (paid_at < col("fraud_at")) & (
        col("fraud_at") <= shift_timestamp(paid_at, within)
    )
    merchants = stored(
        join_dimension(card_payments, stored(first_frauds), "card_id")
        .groupBy("merchant_id", "card_id")
        .agg(bool_or(precedes_fraud).alias("hit"))
        .groupBy("merchant_id")
        .agg(count("*").alias("cards"), count_if("hit").alias("defrauded_cards"))
    )
    base_rate = merchants.agg(
        try_divide(F.sum("defrauded_cards"), F.sum("cards"))
    ).scalar()
    expected = col("expected_cards")
    card_count = col("cards")
    std = sqrt(expected * (1 - expected / card_count))
    return merchants.withColumn("expected_cards", card_count * base_rate).withColumn(
        "z_score", try_divide(col("defrauded_cards") - expected, std)
    )


def dispute_rates(
    payments: DataFrame, disputes: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Compute payment, dispute and fraud totals and the dispute rate for each merchant."""
    counts = (
        with_claims(payments, disputes)
        .groupBy("merchant_id")
        .agg(
            count("*").alias("payments"),
            count_if("is_disputed").alias("disputed"),
            count_if("is_fraud").alias("fraud_payments"),
            sum_or_zero(when(col("is_fraud"), col("amount"))).alias("fraud_amount"),
        )
        .withColumn("dispute_rate", col("disputed") / col("payments"))
    )
    enriched = counts.join(merchants, "merchant_id", "left")
    return enriched.select("merchant_id", "category", *counts.columns[1:])


def claim_delays(
    payments: DataFrame,
    disputes: DataFrame,
    periods_days: Sequence[int] = (1, 3, 7, 14, 30, 60),
) -> DataFrame:
    """Count the disputed payments that each claim period would cover, based on their first claim.

    No period covers a claim timestamped before its payment, as can happen with date-only claims.
    A payment with only such claims counts as `predated`, so the three counts sum to the total.
    """
    claims = disputes.dropna(subset="transaction_id").select(
        "transaction_id", "reported_at"
    )
    payment_details = payments.select("transaction_id", "amount", "kafka_timestamp")
    delay_days = seconds_between("kafka_timestamp", "reported_at") / DAY.total_seconds()
    disputed = (
        HotKeys.find(claims, "transaction_id")
        .join(claims.distinct(), payment_details, "inner")
        .groupBy("transaction_id", "amount")
        .agg(F.min(when(delay_days >= 0, delay_days)).alias("days"))
    )

    def build_metrics(period_days: int) -> dict[str, Column]:
        is_covered = col("days") <= period_days
        return {
            "covered": count_if(is_covered),
            "missed": count_if(~is_covered),
            "missed_amount": sum_or_zero(when(~is_covered, col("amount"))),
            "predated": count_if(is_covered.isNull()),
        }

    return sweep_parameter(disputed, "period_days", periods_days, build_metrics)


def _in_claim_period(period: timedelta) -> Column:
    """Check whether a claim was reported within `period` after its payment, bounds inclusive."""
    paid_at = col("kafka_timestamp")
    # Use seconds, since an interval of days would be affected by DST in the session time zone.
    deadline = paid_at + make_interval(secs=lit(period.total_seconds()))
    return col("reported_at").between(paid_at, deadline)


def match_claims(
    payments: DataFrame,
    claims: DataFrame,
    period: timedelta = CLAIM_PERIOD,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join each claim to its payment, keeping claims reported within `period` after the payment.

    With two watermarked streams, the time bound lets Spark evict payments from state after
    `period`. Claims on a transaction id in `hot_keys` are spread across tasks to reduce skew.
    """
    hot_keys = hot_keys or HotKeys(["transaction_id"], {})
    return (
        hot_keys.join(claims, payments.select(*MATCHED_PAYMENT), "inner")
        .where(_in_claim_period(period))
        .select("dispute_id", *MATCHED_PAYMENT, "reported_at", "reason")
    )
