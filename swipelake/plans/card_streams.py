"""Streaming queries that track payment activity per card."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.plans import sql
from swipelake.sources.datasets import load
from swipelake.sources.scratch import new_scratch_path
from swipelake.sources.tables import BatchTable, Table
from swipelake.streaming import cards
from swipelake.streaming.replay import slice_in_order, replay, state_store_conf_for

_ACTIVITY = ("card_id", "amount", "status", "kafka_timestamp")


def card_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize payments by card and emit each session once it closes."""
    table = Table(spark, new_scratch_path(spark, "sessions"), cards.SESSION)
    payments = load(spark, data_dir, "silver_payments").select(*_ACTIVITY)
    replay(cards.start_sessions, slice_in_order(payments, stateful=True), table=table)
    return table.read()


CARD_SESSIONS_STREAM_SQL = f"""
WITH marked AS (
    SELECT *, kafka_timestamp > INTERVAL 30 MINUTE + lag(kafka_timestamp) OVER card AS opens
    FROM silver_payments WINDOW card AS (PARTITION BY card_id ORDER BY kafka_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_id ORDER BY kafka_timestamp) AS n
    FROM marked
)
SELECT card_id, min(kafka_timestamp) AS first_at, max(kafka_timestamp) AS last_at,
    count(*) AS payment_count, sum(amount) AS total_amount,
    count(*) FILTER (status = 'DECLINED') AS declined_count
FROM numbered GROUP BY card_id, n
HAVING last_at + INTERVAL 30 MINUTE <= {sql.final_watermark("silver_payments")}
"""


def card_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each card's running totals and latest payment, processing in ingestion order."""
    table = cards.profile_table(spark, new_scratch_path(spark, "profiles"))
    payments = load(spark, data_dir, "silver_payments").select(
        *_ACTIVITY, "transaction_id", "merchant_id", "country", "ingested_at"
    )
    replay_df = slice_in_order(payments, "ingested_at", at_least=3, stateful=True)
    with state_store_conf_for(payments):
        replay(cards.start_profiles, replay_df, table=table)
    return table.read()


CARD_PROFILE_STREAM_SQL = """
SELECT card_id, count(*) AS payment_count, sum(amount) AS total_amount, max(amount) AS max_amount,
    count(*) FILTER (status = 'DECLINED') AS declined_count, min(kafka_timestamp) AS first_at,
    max(kafka_timestamp) AS last_at,
    last(merchant_id ORDER BY kafka_timestamp, transaction_id) AS last_merchant_id,
    last(country ORDER BY kafka_timestamp, transaction_id) AS last_country
FROM silver_payments GROUP BY card_id
"""


def card_testing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on card testing: three consecutive declines, then an approval, within five minutes."""
    table = BatchTable(
        spark, new_scratch_path(spark, "card-testing"), cards.CARD_TESTING_ALERT
    )
    payments = load(spark, data_dir, "silver_payments")
    projected_df = payments.select(*_ACTIVITY, "transaction_id", "merchant_id")
    replay(cards.start_card_testing, slice_in_order(projected_df), table=table)
    return table.read()


CARD_TESTING_STREAM_SQL = """
SELECT transaction_id, card_id, merchant_id, amount, kafka_timestamp,
    lag(kafka_timestamp, 3) OVER card AS first_decline_at
FROM silver_payments
WINDOW card AS (PARTITION BY card_id ORDER BY kafka_timestamp, transaction_id)
QUALIFY status = 'APPROVED' AND first_decline_at >= kafka_timestamp - INTERVAL 5 MINUTE
    AND count(*) FILTER (status = 'DECLINED') OVER (card ROWS 3 PRECEDING) = 3
"""
