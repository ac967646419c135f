"""Queries that validate and deduplicate deliveries, writing to Silver and Quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from swipelake.jobs import upkeep
from swipelake.lake import Lake
from swipelake.operators.cleaning import to_quarantine
from swipelake.plans import sql
from swipelake.schemas import (
    BRONZE,
    DEAD_LETTER,
    ENRICHED,
    EVENT,
    ORIGIN,
    PAYMENT,
    POSITION,
)
from swipelake.sources.datasets import load, table_path
from swipelake.sources.scratch import new_scratch_path
from swipelake.sources.tables import Batch, BatchTable, Table
from swipelake.streaming import clean
from swipelake.streaming.replay import slice_in_order, replay, replay_in_place

_CHARGE = ("transaction_id", "card_id", "merchant_id", "amount")
_CLEANED_SQL = f"{sql.EVENT_FIELDS}, raw_json, {sql.KAFKA_METADATA}, ingested_at, rejection_reason, is_late"


def silver_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean Bronze as a stream and return Silver, keeping each transaction's first valid delivery."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    batches = slice_in_order(load(spark, data_dir, "bronze_deliveries"))
    replay(
        clean.start_cleaning, batches, silver=lake.silver, quarantine=lake.quarantine
    )
    return lake.silver.read()


SILVER_MERGE_STREAM_SQL = f"SELECT {_CLEANED_SQL} FROM {sql.silver()}"


def quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every invalid delivery to Quarantine, with the first validation rule it fails."""
    quarantine_table = Lake(spark, new_scratch_path(spark, "lake")).quarantine
    bronze_table = Table(spark, table_path(data_dir, "bronze_deliveries"), BRONZE)
    replay_in_place(clean.start_quarantine, bronze_table, table=quarantine_table)
    return quarantine_table.read()


QUARANTINE_STREAM_SQL = f"SELECT {_CLEANED_SQL} FROM {sql.quarantine()}"


def silver_enriched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log directly into a Silver table enriched with merchant attributes."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    silver_table = lake.batch_table("silver", ENRICHED)
    replay(
        clean.start_enriched_cleaning,
        slice_in_order(load(spark, data_dir, "payment_messages")),
        merchants=lambda: load(spark, data_dir, "merchants"),
        silver=silver_table,
        quarantine=lake.quarantine,
    )
    return silver_table.read().select(
        *_CHARGE,
        "kafka_timestamp",
        "is_late",
        "merchant_name",
        "category",
        "merchant_known",
    )


SILVER_ENRICHED_STREAM_SQL = f"""
SELECT transaction_id, card_id, merchant_id, amount, kafka_timestamp, is_late, merchant_name,
    category, merchants.merchant_id IS NOT NULL AS merchant_known
FROM {sql.silver(sql.PARSED)} LEFT JOIN merchants USING (merchant_id)
"""


def dedup_bounded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate within a 10-minute watermark and count how many times each ID was emitted."""
    deduped_table = Table(spark, new_scratch_path(spark, "passed"), BRONZE)
    batches = slice_in_order(
        load(spark, data_dir, "bronze_deliveries"), at_least=3, stateful=True
    )
    replay(clean.start_bounded_dedup, batches, table=deduped_table)
    return (
        deduped_table.read()
        .groupBy("transaction_id")
        .agg(count("*").alias("times_emitted"))
    )


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver and Quarantine from the raw log in one batch run, and return Silver."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    upkeep.rebuild(load(spark, data_dir, "payment_messages"), lake)
    return lake.silver.read().select(*EVENT.names, *ORIGIN.names, "is_late")


SILVER_REBUILD_SQL = f"""
SELECT {sql.EVENT_FIELDS}, {sql.KAFKA_METADATA}, is_late FROM {sql.silver(sql.PARSED)}
"""


def silver_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the Bronze backlog into a copy of Silver and flag the inserted rows."""
    silver_table = BatchTable(spark, new_scratch_path(spark, "silver"), PAYMENT)
    silver_table.replace(load(spark, data_dir, "silver_payments"))
    backlog_batch = Batch("backlog")
    upkeep.merge_backlog(
        load(spark, data_dir, "bronze_deliveries"), silver_table, backlog_batch
    )
    is_inserted = (col("batch") == backlog_batch.label).alias("inserted")
    return silver_table.read_labelled().select(
        *_CHARGE, "status", *ORIGIN.names, is_inserted
    )


SILVER_INSERT_NEW_SQL = f"""
SELECT transaction_id, card_id, merchant_id, amount, status, {sql.KAFKA_METADATA}, false AS inserted
FROM silver_payments
UNION ALL
SELECT transaction_id, card_id, merchant_id, amount, status, {sql.KAFKA_METADATA}, true
FROM {sql.silver()} ANTI JOIN silver_payments USING (transaction_id)
"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair formatting errors in quarantined rows and return the payments added to Silver."""
    lake = build_cleaned_lake(spark, table_path(data_dir, "bronze_deliveries"))
    recovery_batch = Batch("recovery")
    upkeep.replay_quarantine(lake, recovery_batch)
    recovered_df = lake.silver.read_labelled().where(
        col("batch") == recovery_batch.label
    )
    return recovered_df.select(*_CHARGE, "currency", *POSITION)


QUARANTINE_REPLAY_SQL = rf"""
WITH repaired AS (
    SELECT * REPLACE (
        upper(trim(currency, ' ')) AS currency,
        coalesce(amount, CASE
            WHEN json_type(doc, 'amount') = 'VARCHAR'
                AND regexp_full_match(doc ->> 'amount', '[0-9]+(\.[0-9]+)?')
            THEN (doc ->> 'amount')::DOUBLE
        END) AS amount
    )
    FROM (SELECT *, {sql.json_object("raw_json")} AS doc FROM bronze_deliveries)
    WHERE NOT {sql.IS_VALID}
)
SELECT transaction_id, card_id, merchant_id, amount, currency, kafka_partition, kafka_offset
FROM {sql.silver("repaired")} ANTI JOIN {sql.silver()} USING (transaction_id)
"""


def dead_letter_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rejected payloads to a dead-letter table and read them back as strings."""
    dlq_table = BatchTable(spark, new_scratch_path(spark, "dead-letters"), DEAD_LETTER)
    upkeep.publish_dead_letters(
        to_quarantine(load(spark, data_dir, "bronze_deliveries")), dlq_table
    )
    string_casts = {
        name: col(name).cast("string") for name in ("message_key", "message_value")
    }
    return dlq_table.read().withColumns(string_casts)


DEAD_LETTER_PUBLISH_SQL = f"""
SELECT DISTINCT kafka_partition AS source_partition, kafka_offset AS source_offset,
    transaction_id AS message_key, raw_json AS message_value, rejection_reason
FROM {sql.quarantine()}
"""


def build_cleaned_lake(spark: SparkSession, bronze_path: str) -> Lake:
    """Create a scratch lake over an existing Bronze table and populate Silver and Quarantine."""
    lake = Lake(spark, new_scratch_path(spark, "lake"), {"bronze": bronze_path})
    upkeep.reprocess_bronze(lake)
    return lake
