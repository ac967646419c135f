"""Sync the merchant table from a CDC feed of inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from swipelake.operators.keyed import first_per_key
from swipelake.operators.merchants import is_delete, latest_update_order
from swipelake.schemas import MERCHANT, MERCHANT_UPDATE
from swipelake.sources.tables import Batch
from swipelake.sources.upserts import KeyedTable
from swipelake.streaming.runner import (
    CONTINUOUS_BATCH_TRIGGER,
    Trigger,
    start_foreach_batch,
)


def merchant_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each merchant's latest update.

    Deletes are retained as tombstones so that an older update cannot undo them.
    """
    return KeyedTable(spark, path, MERCHANT_UPDATE, ["merchant_id"])


def current_merchants(table: KeyedTable) -> DataFrame:
    """Return the non-deleted merchants, each with its `last_update_id`, if any."""
    current_df = table.read().where(~is_delete())
    return current_df.select(*MERCHANT.names, col("update_id").alias("last_update_id"))


def apply_updates(
    table: KeyedTable, updates: DataFrame, batch: Batch | None = None
) -> None:
    """Upsert updates newer than the stored rows. Duplicate and out-of-order updates are safe."""
    incoming_df = first_per_key(updates, table.keys, latest_update_order())
    candidates_df = incoming_df.withColumn("is_new", lit(True)).unionByName(
        table.matching(incoming_df).withColumn("is_new", lit(False))
    )
    latest_df = first_per_key(
        candidates_df, table.keys, [*latest_update_order(), "is_new"]
    )
    table.upsert(latest_df.where("is_new"), batch)


def start_merchant_sync(
    updates: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
) -> StreamingQuery:
    """Merge each batch of the CDC feed into `table`."""
    return start_foreach_batch(
        updates,
        lambda batch_df, batch: apply_updates(table, batch_df, batch),
        checkpoint,
        trigger,
    )
