"""Queries for late-arriving payments: delay statistics, impact on Gold and restatement."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipelake.functions.clock import DAY
from swipelake.jobs.restate import diff_gold_table, restate_gold_table, read_restated
from swipelake.lake import Lake
from swipelake.operators import lateness
from swipelake.plans import sql
from swipelake.sources.datasets import load
from swipelake.sources.scratch import new_scratch_path
from swipelake.streaming.gold import start_merchant_metrics
from swipelake.streaming.replay import slice_by_period, replay, state_store_conf_for


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay from event time to broker time per channel, with exact percentiles."""
    return lateness.lateness_profile(load(spark, data_dir, "silver_payments"))


LATENESS_PROFILE_SQL = f"""
SELECT * EXCLUDE (delays), delays[(50 * len(delays) + 99) // 100] AS p50_seconds,
    delays[(95 * len(delays) + 99) // 100] AS p95_seconds,
    delays[(99 * len(delays) + 99) // 100] AS p99_seconds, delays[-1] AS max_seconds
FROM (
    SELECT channel, count(*) AS payments, count(*) - count(delay) AS unknown_count,
        count(*) FILTER (delay > 120) AS late_count, count(*) FILTER (delay < 0) AS early_count,
        list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM (SELECT channel, {sql.DELAY_SECONDS} AS delay FROM silver_payments)
    GROUP BY channel
)
"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the late data that Gold would drop under each candidate watermark delay."""
    return lateness.watermark_losses(load(spark, data_dir, "silver_payments"))


_ARRIVALS_SQL = f"""(
    SELECT *, {sql.floor_timestamp("kafka_timestamp", 300)} + INTERVAL 5 MINUTE AS window_end,
        max(kafka_timestamp) OVER (
            ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS seen_until
    FROM silver_payments
)"""
WATERMARK_DELAY_SWEEP_SQL = f"""
SELECT delay_minutes, count(amount) AS lost_payments, coalesce(sum(amount), 0) AS lost_amount,
    lost_payments / nullif((SELECT count(*) FROM silver_payments), 0) AS lost_share
FROM (SELECT unnest([1, 10, 60, 360, 1440, 2880]) AS delay_minutes)
LEFT JOIN {_ARRIVALS_SQL} ON window_end + to_minutes(delay_minutes) <= seen_until
GROUP BY delay_minutes
"""


def merchant_metrics_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected metrics for the merchant windows that missed late payments."""
    return lateness.late_corrections(load(spark, data_dir, "silver_payments"))


MERCHANT_METRICS_CORRECTIONS_SQL = f"""
SELECT window_end - INTERVAL 5 MINUTE AS window_start, window_end, merchant_id, {sql.MEASURES},
    count(*) FILTER (window_end + INTERVAL 10 MINUTE <= seen_until) AS missed_count
FROM {_ARRIVALS_SQL} GROUP BY window_end, merchant_id HAVING missed_count > 0
"""


def merchant_metrics_restated(
    spark: SparkSession, data_dir: str, run_period: timedelta = DAY
) -> DataFrame:
    """Stream merchant metrics in ingestion order, then restate them and flag corrected rows.

    Each micro-batch covers one `run_period` of ingestion time, which determines what arrives late.
    """
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    table_name = "merchant_metrics"
    payments_df = load(spark, data_dir, "silver_payments").select(
        "merchant_id", "amount", "status", "kafka_timestamp", "ingested_at"
    )
    with state_store_conf_for(payments_df):
        batches = slice_by_period(payments_df, "ingested_at", run_period)
        replay(start_merchant_metrics, batches, table=lake.gold(table_name))
    restate_gold_table(payments_df, lake, table_name)
    diff_df = diff_gold_table(
        lake.gold(table_name).read(), read_restated(lake, table_name), table_name
    )
    return diff_df.select("new.*", (col("change") != "unchanged").alias("corrected"))


MERCHANT_METRICS_RESTATED_SQL = f"""
SELECT window_end - INTERVAL 5 MINUTE AS window_start, window_end, merchant_id, {sql.MEASURES},
    coalesce(bool_or(window_end + INTERVAL 10 MINUTE <= seen_until), false) AS corrected
FROM (
    SELECT *, {sql.floor_timestamp("kafka_timestamp", 300)} + INTERVAL 5 MINUTE AS window_end,
        max(kafka_timestamp) OVER (
            ORDER BY epoch_us(ingested_at) // 86400000000
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS seen_until
    FROM silver_payments
)
WHERE window_end <= {sql.final_watermark("silver_payments")} GROUP BY window_end, merchant_id
"""
