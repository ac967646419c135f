"""Per-card streaming jobs: sessionization, running profiles and card testing detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    session_window,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from swipelake.functions.clock import to_interval_string
from swipelake.functions.measures import is_declined
from swipelake.operators.metrics import (
    WATERMARK_DELAY,
    final_watermark,
    apply_watermark,
)
from swipelake.operators.ordered import PAYMENT_ORDER
from swipelake.operators.patterns import (
    CARD_TESTING_DECLINES,
    CARD_TESTING_WINDOW,
    card_testing,
)
from swipelake.schemas import DOUBLE, LONG, TEXT, TIME, columns
from swipelake.session import overriding
from swipelake.sources.scratch import cached
from swipelake.sources.tables import Batch, BatchTable, StateTable, Table
from swipelake.sources.upserts import KeyedTable
from swipelake.streaming.runner import (
    CONTINUOUS_BATCH_TRIGGER,
    Trigger,
    start_appending,
    start_foreach_batch,
    start_upserting,
)

SESSION_GAP = timedelta(minutes=30)
SESSION = columns(
    card_id=TEXT,
    first_at=TIME,
    last_at=TIME,
    payment_count=LONG,
    total_amount=DOUBLE,
    declined_count=LONG,
)
PROFILE = columns(
    card_id=TEXT,
    payment_count=LONG,
    total_amount=DOUBLE,
    max_amount=DOUBLE,
    declined_count=LONG,
    first_at=TIME,
    last_at=TIME,
    last_merchant_id=TEXT,
    last_country=TEXT,
)
CARD_TESTING_ALERT = columns(
    transaction_id=TEXT,
    card_id=TEXT,
    merchant_id=TEXT,
    amount=DOUBLE,
    kafka_timestamp=TIME,
    first_decline_at=TIME,
)
RECENT_PAYMENT = columns(
    transaction_id=TEXT, card_id=TEXT, kafka_timestamp=TIME, status=TEXT
)

# Also merge sessions before the shuffle, reducing a hot card to a few partial sessions.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_sessions(
    payments: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
    gap: timedelta = SESSION_GAP,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each card's closed sessions. Inactivity longer than `gap` closes a session."""
    sessions = (
        apply_watermark(payments, delay=delay)
        .groupBy("card_id", session_window("kafka_timestamp", to_interval_string(gap)))
        .agg(
            F.min("kafka_timestamp").alias("first_at"),
            F.max("kafka_timestamp").alias("last_at"),
            count("*").alias("payment_count"),
            F.sum("amount").alias("total_amount"),
            count_if(is_declined()).alias("declined_count"),
        )
    )
    with overriding(payments.sparkSession, _LOCAL_SESSION_MERGE_CONF):
        return start_appending(sessions, table, checkpoint, trigger)


def profile_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, PROFILE, ["card_id"])


def start_profiles(
    payments: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
) -> StreamingQuery:
    """Maintain each card's running totals and latest payment, regardless of arrival order."""
    latest_payment = F.max(struct(*PAYMENT_ORDER, "merchant_id", "country"))
    profiles = payments.groupBy("card_id").agg(
        count("*").alias("payment_count"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        count_if(is_declined()).alias("declined_count"),
        F.min("kafka_timestamp").alias("first_at"),
        latest_payment["kafka_timestamp"].alias("last_at"),
        latest_payment["merchant_id"].alias("last_merchant_id"),
        latest_payment["country"].alias("last_country"),
    )
    return start_upserting(profiles, table, checkpoint, trigger)


def recent_payments_table(spark: SparkSession, checkpoint: str) -> StateTable:
    """Return the state table used by `start_card_testing`."""
    return StateTable(spark, f"{checkpoint}/recent-payments", RECENT_PAYMENT)


def start_card_testing(
    payments: DataFrame,
    table: BatchTable,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Alert immediately on an approval that follows three rapid declines, even across batches.

    Per-key state would send all of a hot card's rows in a batch to one task. Instead, the last
    three payments of each recently active card are saved and unioned with the next batch. State is
    retained for the detection window plus `delay`. A late payment is evaluated against those three
    payments, so it raises no alert if its card already has a newer payment.
    """
    state_table = recent_payments_table(payments.sparkSession, checkpoint)
    recency_window = Window.partitionBy("card_id").orderBy(*map(desc, PAYMENT_ORDER))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df), state_table.files.temporary(
            f"{checkpoint}/work-"
        ) as workspace:
            combined_df = batch_df.withColumn("is_new", lit(True)).unionByName(
                state_table.read(), allowMissingColumns=True
            )
            table.append(
                card_testing(combined_df, workspace=workspace).where("is_new"), batch
            )
            retention_cutoff = final_watermark(combined_df, CARD_TESTING_WINDOW + delay)
            next_state_df = (
                combined_df.where(col("kafka_timestamp") >= retention_cutoff)
                .withColumn("age", row_number().over(recency_window))
                .where(col("age") <= CARD_TESTING_DECLINES)
            )
            state_table.hand_over(next_state_df, batch)

    input_df = payments.select(*RECENT_PAYMENT.names, "merchant_id", "amount")
    return start_foreach_batch(input_df, process_batch, checkpoint, trigger)
