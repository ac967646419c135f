"""Queries for the merchant dimension: CDC upserts, history and payment enrichment."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import merchants
from swipelake.sources.datasets import load
from swipelake.sources.scratch import new_scratch_path
from swipelake.streaming.merchants import (
    current_merchants,
    merchant_table,
    start_merchant_sync,
)
from swipelake.streaming.replay import slice_in_order, replay

# All versions of each merchant. Initial snapshot rows are treated as upserts that predate any change.
_STATES_SQL = """(
    SELECT * FROM (
        SELECT * FROM merchant_updates
        UNION ALL BY NAME
        SELECT *, 'upsert' AS change_type, TIMESTAMPTZ '0001-01-01 00:00:00+00' AS changed_at
        FROM merchants
    )
    QUALIFY row_number() OVER (PARTITION BY merchant_id, changed_at ORDER BY update_id DESC) = 1
)"""


def merchant_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the merchant's name, category and home country to every payment."""
    silver_df = load(spark, data_dir, "silver_payments")
    payments_df = silver_df.select("transaction_id", "merchant_id", "amount")
    return merchants.enrich_with_merchants(
        payments_df, load(spark, data_dir, "merchants")
    )


MERCHANT_ENRICH_SQL = """
SELECT transaction_id, merchant_id, amount, merchant_name, category, home_country,
    merchants.merchant_id IS NOT NULL AS merchant_known
FROM silver_payments LEFT JOIN merchants USING (merchant_id)
"""


def merchant_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the merchant table in micro-batches ordered by `update_id`."""
    table = merchant_table(spark, new_scratch_path(spark, "merchants"))
    table.upsert(merchants.to_baseline_updates(load(spark, data_dir, "merchants")))
    batches = slice_in_order(
        load(spark, data_dir, "merchant_updates"), "update_id", at_least=3
    )
    replay(start_merchant_sync, batches, table=table)
    return current_merchants(table)


MERCHANT_UPSERT_SQL = f"""
SELECT merchant_id, merchant_name, category, home_country, update_id AS last_update_id
FROM {_STATES_SQL}
QUALIFY changed_at = max(changed_at) OVER (PARTITION BY merchant_id) AND change_type <> 'delete'
"""


def merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of merchant attributes, for replaying historical payments."""
    updates_df = load(spark, data_dir, "merchant_updates")
    return merchants.merchant_history(load(spark, data_dir, "merchants"), updates_df)


MERCHANT_HISTORY_SQL = f"""
WITH turns AS (
    SELECT *, CASE WHEN change_type <> 'delete' THEN [merchant_name, category, home_country] END
        AS state
    FROM {_STATES_SQL}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY merchant_id ORDER BY changed_at)
)
SELECT merchant_id, CASE WHEN update_id IS NOT NULL THEN changed_at END AS valid_from,
    lead(changed_at) OVER (PARTITION BY merchant_id ORDER BY changed_at) AS valid_to,
    merchant_name, category, home_country
FROM turns QUALIFY state IS NOT NULL
"""


def merchant_enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its merchant's attributes as of the payment's Kafka timestamp."""
    payments_df = load(spark, data_dir, "silver_payments")
    return merchants.enrich_as_of(
        payments_df.select("transaction_id", "merchant_id", "kafka_timestamp"),
        load(spark, data_dir, "merchants"),
        load(spark, data_dir, "merchant_updates"),
    )


MERCHANT_ENRICH_AS_OF_SQL = f"""
SELECT transaction_id, payment.merchant_id, kafka_timestamp,
    CASE WHEN change_type <> 'delete' THEN merchant_name END AS merchant_name,
    CASE WHEN change_type <> 'delete' THEN category END AS category,
    CASE WHEN change_type <> 'delete' THEN home_country END AS home_country,
    coalesce(change_type <> 'delete', false) AS merchant_known
FROM silver_payments AS payment ASOF LEFT JOIN {_STATES_SQL} AS state
    ON payment.merchant_id = state.merchant_id AND kafka_timestamp >= changed_at
"""
