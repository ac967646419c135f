"""Detect suspicious payment sequences on a single card."""

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, upper, when

from swipelake.functions.clock import HOUR, MINUTE, seconds_between
from swipelake.functions.measures import is_approved, is_declined
from swipelake.operators.ordered import (
    PAYMENT_ORDER,
    minute_block,
    add_preceding_aggregates,
    add_lag_columns,
)
from swipelake.operators.skew import HotKeys

CARD_TESTING_DECLINES = 3
CARD_TESTING_WINDOW = timedelta(minutes=5)


def double_charges(payments: DataFrame, within: timedelta = MINUTE) -> DataFrame:
    """Find approvals with the same card, merchant and amount as one at most `within` earlier."""
    charge_keys = ["card_id", "merchant_id", "amount"]
    approved = payments.where(is_approved()).select(*PAYMENT_ORDER, *charge_keys)
    with_previous = add_lag_columns(
        approved, charge_keys, within, struct(*PAYMENT_ORDER), ["previous"]
    )
    return with_previous.where(col("previous").isNotNull()).select(
        "transaction_id",
        col("previous.transaction_id").alias("previous_transaction_id"),
        *charge_keys,
        seconds_between("previous.kafka_timestamp", "kafka_timestamp").alias(
            "gap_seconds"
        ),
    )


def country_hops(payments: DataFrame, within: timedelta = HOUR) -> DataFrame:
    """Find a card's consecutive card-present payments in different countries at most `within` apart."""
    card_present = payments.where(
        col("channel").isin("POS", "ATM") & (col("country") != "")
    )
    card_locations = card_present.select(
        *PAYMENT_ORDER, "card_id", upper("country").alias("country")
    )
    with_previous = add_preceding_aggregates(
        card_locations,
        HotKeys.find(card_locations, "card_id"),
        PAYMENT_ORDER,
        minute_block(),
        previous=(F.max, struct(*PAYMENT_ORDER, "country")),
    )
    payment_pairs = with_previous.select(
        "transaction_id",
        "card_id",
        "country",
        col("previous.transaction_id").alias("previous_transaction_id"),
        col("previous.country").alias("previous_country"),
        seconds_between("previous.kafka_timestamp", "kafka_timestamp").alias(
            "gap_seconds"
        ),
    )
    country_changed = col("country") != col("previous_country")
    return payment_pairs.where(
        country_changed & (col("gap_seconds") <= within.total_seconds())
    )


def card_testing(
    payments: DataFrame,
    min_declines: int = CARD_TESTING_DECLINES,
    within: timedelta = CARD_TESTING_WINDOW,
    workspace: str | None = None,
) -> DataFrame:
    """Find approvals that directly follow `min_declines` declines, and add `first_decline_at`.

    The declines must be on the same card and at most `within` before the approval.
    """
    lag_cols = [f"_declined_{offset}" for offset in range(1, min_declines)] + [
        "first_decline_at"
    ]
    declined_at = when(is_declined(), col("kafka_timestamp"))
    with_lags = add_lag_columns(
        payments, ["card_id"], within, declined_at, lag_cols, workspace
    )
    all_declined = reduce(and_, (col(name).isNotNull() for name in lag_cols))
    return with_lags.where(is_approved() & all_declined).drop(*lag_cols[:-1])
