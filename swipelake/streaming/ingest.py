"""Streaming ingestion from the message log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swipelake.operators.cleaning import to_bronze
from swipelake.operators.messages import decode
from swipelake.schemas import ORIGIN, TEXT, columns
from swipelake.sources.tables import Table
from swipelake.streaming.runner import (
    CONTINUOUS_BATCH_TRIGGER,
    Trigger,
    start,
    start_appending,
)

DECODED = columns(columns(kafka_key=TEXT, kafka_value=TEXT), ORIGIN)


def start_ingestion(
    messages: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
) -> StreamingQuery:
    """Append every message to Bronze, with its parsed fields, raw text and log position."""
    return start_appending(to_bronze(messages), table, checkpoint, trigger)


def start_decoding(
    messages: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
) -> StreamingQuery:
    """Append every message to `table`, with its key and value decoded as strings."""
    return start_appending(decode(messages), table, checkpoint, trigger)


def start_preview(
    messages: DataFrame, checkpoint: str, trigger: Trigger = CONTINUOUS_BATCH_TRIGGER
) -> StreamingQuery:
    """Print the first messages of each batch, untruncated, to verify that the log is readable."""
    writer = decode(messages).writeStream.format("console").option("truncate", False)
    return start(writer, checkpoint, trigger)
