"""Reports for inspecting a table: row previews, top cards and a single card's payments."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct

from swipelake.functions.clock import timestamp_literal
from swipelake.operators.ordered import PAYMENT_ORDER
from swipelake.schemas import POSITION

# Sort columns and row limit for each layer's report.
REPORTS = {
    "bronze": (POSITION, 20),
    "silver": (POSITION, 20),
    "quarantine": (POSITION, 20),
    "merchant_metrics": (("window_start", "merchant_id"), 30),
    "velocity_alerts": (("window_start", "card_id"), 50),
    "daily_summary": (("day_start", "country", "channel"), 50),
}


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows by `order_by`, ranked in `place`, without a global sort."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("place"), "*")


def build_layer_report(df: DataFrame, layer: str) -> DataFrame:
    """Return the first rows of `layer`, each with the table's total row count."""
    preview = rank_top_n(df, *REPORTS[layer])
    return preview.withColumn("total_rows", df.agg(count("*")).scalar())


def since(df: DataFrame, cutoff: datetime) -> DataFrame:
    return df.where(col("kafka_timestamp") >= timestamp_literal(cutoff))


def get_top_cards(payments: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top cards by payment count, each with exact `total_rows` and `distinct_cards`."""
    counts = payments.groupBy("card_id").agg(count("*").alias("txn_count"))
    totals = struct(
        F.sum("txn_count").alias("total_rows"), count("*").alias("distinct_cards")
    )
    top_cards = rank_top_n(counts, [desc("txn_count"), "card_id"], limit)
    return top_cards.withColumn("all", counts.agg(totals).scalar()).select(
        *top_cards.columns, "all.*"
    )


def card_timeline(payments: DataFrame, card_id: str, limit: int = 30) -> DataFrame:
    """Return a card's first `limit` payments, oldest first."""
    card_payments = payments.where(col("card_id") == card_id).select(
        "transaction_id", "kafka_timestamp"
    )
    return rank_top_n(card_payments, PAYMENT_ORDER, limit)
