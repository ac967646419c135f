"""Backtest fraud rules on historical payments against reported fraud."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, try_divide, when

from swipelake.functions.clock import DAY, seconds_between
from swipelake.functions.measures import is_approved, sum_or_zero
from swipelake.operators.disputes import fraud_cards, with_claims
from swipelake.operators.skew import join_dimension
from swipelake.operators.sweeps import sweep_parameter
from swipelake.operators.velocity import DEFAULT_RULE, VelocityRule, velocity_alerts
from swipelake.sources.scratch import stored


def threshold_sweep(
    payments: DataFrame,
    disputes: DataFrame,
    thresholds: Sequence[int] = range(3, 11),
    rule: VelocityRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute alert counts and card-level precision and recall for each velocity threshold."""
    alerts = velocity_alerts(payments, replace(rule, min_count=min(thresholds)))
    fraud_labels = fraud_cards(payments, disputes).withColumn("fraud", lit(True))
    txn_count = col("txn_count_in_window")
    cards = (
        alerts.unionByName(fraud_labels, allowMissingColumns=True)
        .groupBy("card_id")
        .agg(
            bool_or("fraud").alias("fraud"),
            *(
                count_if(txn_count >= limit).alias(f"raised_at_{limit}")
                for limit in thresholds
            ),
        )
    )

    def build_metrics(threshold: int) -> dict[str, Column]:
        alert_count = col(f"raised_at_{threshold}")
        alerted_cards = count_if(alert_count > 0)
        true_positives = count_if((alert_count > 0) & col("fraud"))
        return {
            "alerts": sum_or_zero(alert_count),
            "alerted_cards": alerted_cards,
            "fraud_cards_alerted": true_positives,
            "card_precision": try_divide(true_positives, alerted_cards),
            "card_recall": try_divide(true_positives, count_if("fraud")),
        }

    return sweep_parameter(cards, "min_count", thresholds, build_metrics)


def card_blocks(
    payments: DataFrame,
    disputes: DataFrame,
    reactions_minutes: Sequence[int] = (0, 10, 60, 360),
    duration: timedelta = DAY,
    rule: VelocityRule = DEFAULT_RULE,
) -> DataFrame:
    """Total the fraudulent and legitimate approvals that blocking cards on first alert would stop.

    A block starts at the end of the alert window plus the reaction time, and lasts for `duration`.
    Early alerts allow a reaction time of 0 minutes, while the Gold table takes at least 10.
    """
    alerts = velocity_alerts(payments, rule)
    first_alerts = stored(
        alerts.groupBy("card_id").agg(F.min("window_end").alias("alerted_at"))
    )
    approved = payments.where(is_approved()).select(
        "transaction_id", "card_id", "amount", "kafka_timestamp"
    )
    elapsed = seconds_between("alerted_at", "kafka_timestamp")
    post_alert = join_dimension(approved, first_alerts, "card_id", how="inner").where(
        elapsed >= 0
    )

    def build_metrics(minutes: int) -> dict[str, Column]:
        is_blocked = (elapsed >= 60 * minutes) & (
            elapsed < 60 * minutes + duration.total_seconds()
        )
        blocked_fraud = is_blocked & col("is_fraud")
        blocked_legit = is_blocked & ~col("is_fraud")
        return {
            "fraud_stopped": count_if(blocked_fraud),
            "fraud_amount": sum_or_zero(when(blocked_fraud, col("amount"))),
            "honest_refused": count_if(blocked_legit),
            "honest_amount": sum_or_zero(when(blocked_legit, col("amount"))),
        }

    return sweep_parameter(
        with_claims(post_alert, disputes),
        "reaction_minutes",
        reactions_minutes,
        build_metrics,
    )


def evaluate_thresholds(
    scored: DataFrame,
    thresholds: Sequence[float] = (0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 0.8),
) -> DataFrame:
    """Compute flagged counts, precision and recall against `is_fraud` per `score` threshold."""

    def build_metrics(threshold: float) -> dict[str, Column]:
        is_flagged = col("score") >= threshold
        true_positives = count_if(is_flagged & col("is_fraud"))
        return {
            "flagged": count_if(is_flagged),
            "fraud_flagged": true_positives,
            "precision": try_divide(true_positives, count_if(is_flagged)),
            "recall": try_divide(true_positives, count_if("is_fraud")),
        }

    return sweep_parameter(scored, "min_score", thresholds, build_metrics)
