"""Queries that generate payments, inject faults and publish messages for load tests and drills."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.jobs import drills
from swipelake.lake import Lake
from swipelake.operators import faults, messages, synthetic
from swipelake.schemas import EVENT
from swipelake.sources.datasets import load
from swipelake.sources.ledger import read_ledger
from swipelake.sources.message_log import DEFAULT_PARTITIONS, FolderLog, Outbox
from swipelake.sources.scratch import new_scratch_path


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise the payments as JSON messages keyed by card."""
    return messages.encode(load(spark, data_dir, "silver_payments")).drop("sent_at")


def publish_keyed_log(
    spark: SparkSession, data_dir: str, partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Publish the payments to a log partitioned by card, preserving per-card order."""
    log = FolderLog(spark, new_scratch_path(spark, "log"), partitions)
    log.publish(messages.encode(load(spark, data_dir, "silver_payments")))
    return messages.assign_key_sequence_numbers(log.read())


def generate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate valid synthetic events, matching the Silver row count."""
    return synthetic.generate_payments(
        spark, load(spark, data_dir, "silver_payments").count()
    )


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate 5% of the payments, delivering each duplicate 30 seconds later."""
    deliveries_df = faults.inject_duplicates(load(spark, data_dir, "silver_payments"))
    return deliveries_df.select(*EVENT.names, "copy_no", "sent_at")


def inject_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backdate 5% of the payments by 2 to 15 minutes."""
    backdated_df = faults.inject_late(load(spark, data_dir, "silver_payments"))
    return backdated_df.select(
        "transaction_id", "kafka_timestamp", "minutes_back", "event_time"
    )


def inject_corruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the payments, corrupting 3% of the messages in one of four ways."""
    encoded_df = faults.inject_corruption(load(spark, data_dir, "silver_payments"))
    return encoded_df.select("transaction_id", "corruption", "message_key", "payload")


def fault_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payments with injected faults and reconcile them against the fault ledger."""
    output_dir = new_scratch_path(spark, "faulty")
    outbox = Outbox(spark, f"{output_dir}/messages")
    drills.send_with_faults(
        load(spark, data_dir, "silver_payments"), outbox, f"{output_dir}/ledger"
    )
    return drills.reconcile_sent_messages(
        outbox.read(), read_ledger(spark, f"{output_dir}/ledger")
    )


def fault_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject known faults, ingest and clean the messages, and reconcile every fault."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    return drills.run_fault_drill(load(spark, data_dir, "silver_payments"), lake)
