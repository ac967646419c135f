"""Encode and decode keyed payment messages, and assign their log partitions and offsets."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit, pmod, xxhash64

from swipelake.functions.clock import floor_div, period_number
from swipelake.functions.payload import event_json
from swipelake.operators.ordered import add_preceding_aggregates
from swipelake.operators.skew import HotKeys, join_dimension
from swipelake.schemas import ORIGIN

# Block sizes that limit how much of a log partition one task numbers or scans at a time.
NUMBERING_BLOCK = timedelta(seconds=30)
OFFSET_BLOCK = 2**16


def decode(messages: DataFrame) -> DataFrame:
    """Cast message keys and values to strings."""
    string_cols = [
        col(name).cast("string").alias(name) for name in ("kafka_key", "kafka_value")
    ]
    return messages.select(*string_cols, *ORIGIN.names)


def extract_transaction_id() -> Column:
    """Extract the transaction ID from a log row's payload without parsing the other fields."""
    payload = col("kafka_value").cast("string")
    return from_json(payload, "transaction_id string")["transaction_id"]


def encode(payments: DataFrame) -> DataFrame:
    """Serialize each payment as a JSON message keyed by card ID."""
    return payments.select(
        "transaction_id",
        col("card_id").alias("message_key"),
        event_json().alias("payload"),
        col("kafka_timestamp").alias("sent_at"),
    )


def assign_positions(
    messages: DataFrame, partitions: int, existing_log: DataFrame | None = None
) -> DataFrame:
    """Convert `messages` to log rows, hash-partitioned by key with offsets in send order.

    Offsets are contiguous per partition. They start at 0, or continue from `existing_log`.
    """
    if partitions < 1:
        raise ValueError("a log needs at least one partition")
    partition = pmod(xxhash64("message_key"), lit(partitions)).cast("int")
    numbered = add_preceding_aggregates(
        messages.withColumn("kafka_partition", partition),
        ["kafka_partition"],
        ["sent_at", "transaction_id", "payload"],
        period_number("sent_at", NUMBERING_BLOCK),
        sent_before=(F.sum, lit(1)),
    )
    offset = coalesce("sent_before", lit(0))
    if existing_log is not None:
        end_offsets = existing_log.groupBy("kafka_partition").agg(
            (F.max("kafka_offset") + 1).alias("log_end")
        )
        numbered = join_dimension(numbered, end_offsets, "kafka_partition")
        offset += coalesce("log_end", lit(0))
    return numbered.select(
        col("message_key").cast("binary").alias("kafka_key"),
        col("payload").cast("binary").alias("kafka_value"),
        "kafka_partition",
        offset.alias("kafka_offset"),
        col("sent_at").alias("kafka_timestamp"),
    )


def assign_key_sequence_numbers(log: DataFrame) -> DataFrame:
    """Return each message's log position and 1-based sequence number per key, in offset order."""
    messages = decode(log).select(
        extract_transaction_id().alias("transaction_id"),
        col("kafka_key").alias("message_key"),
        col("kafka_timestamp").alias("sent_at"),
        col("kafka_partition").alias("log_partition"),
        col("kafka_offset").alias("log_offset"),
    )
    numbered = add_preceding_aggregates(
        messages,
        HotKeys.find(messages, "message_key"),
        ["log_offset", "log_partition"],
        floor_div(col("log_offset"), OFFSET_BLOCK),
        bounded=True,
        key_sequence=(F.sum, lit(1)),
    )
    return numbered.withColumn("key_sequence", coalesce("key_sequence", lit(0)) + 1)
