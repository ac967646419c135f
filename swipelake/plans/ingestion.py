"""Queries that read the raw message log."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import cleaning, drift, reconcile
from swipelake.plans import sql
from swipelake.schemas import BRONZE, EVENT
from swipelake.sources.datasets import load, table_path
from swipelake.sources.message_log import FolderLog
from swipelake.sources.scratch import new_scratch_path, temporary_folder
from swipelake.sources.tables import Table
from swipelake.streaming.ingest import DECODED, start_decoding, start_ingestion
from swipelake.streaming.replay import replay_in_place
from swipelake.streaming.runner import AVAILABLE_NOW_TRIGGER, await_all


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log from its earliest offset, restarting mid-stream, and return Bronze."""
    bronze_table = Table(spark, new_scratch_path(spark, "bronze"), BRONZE)
    message_log = FolderLog(spark, table_path(data_dir, "payment_messages"))
    replay_in_place(start_ingestion, message_log.table, table=bronze_table)
    return bronze_table.read()


# Omits `ingested_at` because processing time is non-deterministic.
PARSED_MESSAGES_SQL = f"SELECT * EXCLUDE (doc) FROM {sql.PARSED}"


def reconcile_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log and check that Bronze contains every message exactly once, unmodified."""
    bronze_df = bronze_ingest_stream(spark, data_dir)
    return reconcile.reconcile_with_log(
        load(spark, data_dir, "payment_messages"), bronze_df
    )


RECONCILE_INGESTION_SQL = """
SELECT count(*) AS messages, count(*) AS bronze_rows, 0::BIGINT AS missing, 0::BIGINT AS repeated,
    0::BIGINT AS altered, true AS passed
FROM payment_messages
"""


def decode_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log, decoding keys and values to strings and keeping the Kafka metadata."""
    message_log = FolderLog(spark, table_path(data_dir, "payment_messages"))
    sink = Table(spark, new_scratch_path(spark, "decoded"), DECODED)
    with temporary_folder(spark, "checkpoint") as checkpoint:
        await_all(
            start_decoding(
                message_log.stream(checkpoint), sink, checkpoint, AVAILABLE_NOW_TRIGGER
            )
        )
    return sink.read()


DECODE_LOG_STREAM_SQL = f"""
SELECT decode(kafka_key) AS kafka_key, decode(kafka_value) AS kafka_value, {sql.KAFKA_METADATA}
FROM payment_messages
"""


def validate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each message's rejection reason under the strict and default validation rules."""
    return cleaning.compare_rule_sets(load(spark, data_dir, "payment_messages"))


VALIDATE_STRICT_SQL = f"""
SELECT kafka_partition, kafka_offset, transaction_id, {sql.REJECTION_REASON} AS default_reason,
    CASE
        WHEN doc IS NULL
            OR (amount IS NULL AND json_type(doc, 'amount') <> 'NULL')
            OR (schema_version IS NULL AND json_type(doc, 'schema_version') <> 'NULL')
            THEN 'unparseable_json'
        WHEN card_id IS NULL THEN 'missing_card_id'
        WHEN merchant_id IS NULL THEN 'missing_merchant_id'
        WHEN transaction_id IS NULL THEN 'missing_transaction_id'
        WHEN amount IS NULL THEN 'missing_amount'
        WHEN NOT isfinite(amount) THEN 'non_finite_amount'
        WHEN amount <= 0 THEN 'non_positive_amount'
        WHEN currency IS DISTINCT FROM 'INR' THEN 'invalid_currency'
        WHEN {sql.EVENT_AT} IS NULL THEN 'invalid_event_time'
    END AS strict_reason
FROM {sql.PARSED}
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields and types observed in payloads, including undeclared fields."""
    return drift.schema_drift(load(spark, data_dir, "payment_messages"))


SCHEMA_DRIFT_SQL = f"""
SELECT entry.key AS field_name,
    CASE WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.type)
    END AS json_kind,
    entry.key IN {tuple(EVENT.names)} AS declared,
    count(DISTINCT (kafka_partition, kafka_offset)) AS message_count,
    min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM {sql.PARSED} AS message, json_each(message.doc) AS entry
GROUP BY ALL
"""
