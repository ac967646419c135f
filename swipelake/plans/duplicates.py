"""Queries that analyze duplicate payment deliveries."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import resends
from swipelake.plans import sql
from swipelake.sources.datasets import load


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs redelivered with a different payload, which the insert-only merge ignores."""
    return resends.conflicting_duplicates(load(spark, data_dir, "bronze_deliveries"))


_VARYING_SQL = (
    f"CASE WHEN count(DISTINCT [{field}]) > 1 THEN '{field}' END"
    for field in resends.CONTENT_FIELDS
)
CONFLICTING_DUPLICATES_SQL = f"""
SELECT transaction_id, count(DISTINCT (kafka_partition, kafka_offset)) AS deliveries,
    count(DISTINCT ({", ".join(resends.CONTENT_FIELDS)})) AS versions,
    concat_ws(',', {", ".join(_VARYING_SQL)}) AS differing_fields
FROM bronze_deliveries WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING versions > 1
"""


def redelivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure redelivery delays to choose a state retention period for streaming deduplication."""
    return resends.redelivery_delays(load(spark, data_dir, "bronze_deliveries"))


REDELIVERY_DELAYS_SQL = f"""
WITH resends AS (
    SELECT transaction_id,
        {sql.seconds_between("min(kafka_timestamp) OVER copies", "kafka_timestamp")} AS delay
    FROM (SELECT DISTINCT * FROM bronze_deliveries WHERE {sql.IS_VALID})
    WINDOW copies AS (PARTITION BY transaction_id ORDER BY {sql.ARRIVAL_ORDER})
    QUALIFY row_number() OVER copies > 1
)
SELECT horizon_minutes, count(*) FILTER (delay <= 60 * horizon_minutes) AS caught,
    count(*) FILTER (delay > 60 * horizon_minutes) AS escaped,
    count(DISTINCT transaction_id) FILTER (delay > 60 * horizon_minutes) AS escaped_ids
FROM (VALUES (1), (10), (60), (1440)) AS horizons (horizon_minutes) LEFT JOIN resends ON true
GROUP BY ALL
"""


def amendment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how daily sales would change if redeliveries updated the stored amount and status."""
    return resends.amendment_impact(load(spark, data_dir, "bronze_deliveries"))


AMENDMENT_IMPACT_SQL = f"""
WITH payments AS (
    SELECT {sql.utc_date("min(kafka_timestamp)")} AS payment_date,
        first(approved ORDER BY {sql.ARRIVAL_ORDER}) AS was_sale,
        last(approved ORDER BY {sql.ARRIVAL_ORDER}) AS is_sale,
        first(amount ORDER BY {sql.ARRIVAL_ORDER}) AS first_amount,
        last(amount ORDER BY {sql.ARRIVAL_ORDER}) AS last_amount,
        was_sale <> is_sale OR first_amount <> last_amount AS differs
    FROM (SELECT *, status IS NOT DISTINCT FROM 'APPROVED' AS approved FROM bronze_deliveries)
    WHERE {sql.IS_VALID} GROUP BY transaction_id
)
SELECT payment_date, count(*) AS payments, count(*) FILTER (differs) AS amended,
    count(*) FILTER (was_sale AND NOT is_sale) AS reversed,
    coalesce(sum(first_amount) FILTER (differs AND was_sale), 0) AS stored_amount,
    coalesce(sum(last_amount) FILTER (differs AND is_sale), 0) AS latest_amount
FROM payments GROUP BY ALL
"""


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's outcome for producers: `kept`, `rejected` or `resend`.

    Rejections include the reason. Resends include the partition and offset of the retained record.
    """
    bronze_df = load(spark, data_dir, "bronze_deliveries")
    return resends.delivery_outcomes(
        bronze_df, load(spark, data_dir, "silver_payments")
    )


DELIVERY_OUTCOMES_SQL = f"""
WITH merged (id, kept_partition, kept_offset) AS (
    SELECT transaction_id, kafka_partition, kafka_offset FROM silver_payments
    UNION ALL
    SELECT transaction_id, kafka_partition, kafka_offset
    FROM {sql.silver()} ANTI JOIN silver_payments USING (transaction_id)
)
SELECT DISTINCT kafka_partition, kafka_offset, transaction_id,
    CASE WHEN NOT {sql.IS_VALID} THEN 'rejected'
        WHEN kept_partition = kafka_partition AND kept_offset = kafka_offset THEN 'kept'
        ELSE 'resend'
    END AS outcome,
    {sql.REJECTION_REASON} AS rejection_reason, kept_partition, kept_offset
FROM bronze_deliveries LEFT JOIN merged ON id = CASE WHEN {sql.IS_VALID} THEN transaction_id END
"""
