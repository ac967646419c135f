"""Health checks for the message log and ingestion."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import log_health
from swipelake.plans import sql
from swipelake.sources.datasets import load


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of log offsets missing from Bronze."""
    return log_health.offset_gaps(load(spark, data_dir, "bronze_deliveries"))


OFFSET_GAPS_SQL = """
SELECT kafka_partition,
    lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) + 1 first_missing,
    kafka_offset - 1 AS last_missing, kafka_offset - first_missing AS missing_count
FROM bronze_deliveries QUALIFY missing_count > 0
"""


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly load, skew and ingestion lag for each log partition."""
    return log_health.partition_health(load(spark, data_dir, "bronze_deliveries"))


PARTITION_HEALTH_SQL = f"""
SELECT hour_start, kafka_partition, count(*) AS deliveries,
    coalesce(sum(strlen(raw_json)), 0)::BIGINT AS payload_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share_of_hour,
    avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM (
    SELECT DISTINCT *, {sql.floor_timestamp("ingested_at", 3600)} AS hour_start,
        {sql.seconds_between("kafka_timestamp", "ingested_at")} AS lag
    FROM bronze_deliveries
)
GROUP BY hour_start, kafka_partition
"""


def card_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each card's messages stay in one partition and in timestamp order."""
    return log_health.card_order_audit(load(spark, data_dir, "bronze_deliveries"))


CARD_ORDER_AUDIT_SQL = """
SELECT card_id, count(*) AS deliveries, count(DISTINCT kafka_partition) AS partition_count,
    count(*) FILTER (kafka_timestamp < latest) AS out_of_order,
    partition_count = 1 AND out_of_order = 0 AS order_kept
FROM (
    SELECT *, max(kafka_timestamp) OVER (
        PARTITION BY card_id, kafka_partition ORDER BY kafka_offset
    ) AS latest
    FROM (SELECT DISTINCT * FROM bronze_deliveries WHERE card_id IS NOT NULL)
)
GROUP BY card_id
"""


def ingestion_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages where ingestion stalled while messages were pending."""
    return log_health.ingestion_stalls(load(spark, data_dir, "bronze_deliveries"))


INGESTION_STALLS_SQL = f"""
WITH batches AS (
    SELECT ingested_at AS resumed_at, lag(ingested_at) OVER (ORDER BY ingested_at) AS stalled_at
    FROM bronze_deliveries GROUP BY ingested_at
)
SELECT stalled_at, resumed_at, count(*) AS waiting_deliveries,
    max({sql.seconds_between("kafka_timestamp", "resumed_at")}) AS longest_wait_seconds
FROM (SELECT DISTINCT * FROM bronze_deliveries) JOIN batches ON ingested_at = resumed_at
WHERE kafka_timestamp > stalled_at
GROUP BY ALL HAVING longest_wait_seconds >= 15 * 60
"""
