"""Batch backfills and streaming queries that build the Gold tables."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.jobs.upkeep import IncrementalDailySummary
from swipelake.operators import cleaning, metrics, velocity
from swipelake.plans import sql
from swipelake.schemas import DAILY_SUMMARY, MERCHANT_METRICS, VELOCITY_ALERTS
from swipelake.sources.datasets import load
from swipelake.sources.scratch import new_scratch_path
from swipelake.sources.tables import Batch, Table
from swipelake.streaming import gold
from swipelake.streaming.monitors import DELIVERY_COUNT, start_delivery_counts
from swipelake.streaming.replay import (
    slice_by_period,
    slice_in_order,
    replay,
    replay_in_runs,
    state_store_conf_for,
)


def merchant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each merchant's five-minute metrics, including the latest windows."""
    return metrics.merchant_metrics(load(spark, data_dir, "silver_payments"))


MERCHANT_METRICS_SQL = f"SELECT * FROM {sql.merchant_metrics()}"


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for cards with at least five payments in a sliding five-minute window."""
    return velocity.velocity_alerts(load(spark, data_dir, "silver_payments"))


VELOCITY_ALERTS_SQL = f"SELECT * FROM {sql.velocity_alerts()}"


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily summary by country and channel, including the latest day."""
    return metrics.daily_summary(load(spark, data_dir, "silver_payments"))


DAILY_SUMMARY_SQL = f"SELECT * FROM {sql.daily_summary()}"


def merchant_metrics_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, clean and aggregate the raw log in one plan to validate Gold without stored layers."""
    bronze_df = cleaning.to_bronze(load(spark, data_dir, "payment_messages"))
    return metrics.merchant_metrics(cleaning.to_silver(bronze_df))


MERCHANT_METRICS_FROM_LOG_SQL = (
    f"SELECT * FROM {sql.merchant_metrics(sql.silver(sql.PARSED))}"
)


def _load_replay_payments(
    spark: SparkSession, data_dir: str, *needed: str, stateful: bool
) -> DataFrame:
    payments = load(spark, data_dir, "silver_payments").select(
        "kafka_timestamp", *needed
    )
    return slice_in_order(payments, stateful=stateful)


def merchant_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merchant metrics from the Silver stream, emitting each window once it closes."""
    table = Table(spark, new_scratch_path(spark, "merchant-metrics"), MERCHANT_METRICS)
    replay_df = _load_replay_payments(
        spark, data_dir, "merchant_id", "amount", "status", stateful=True
    )
    replay(gold.start_merchant_metrics, replay_df, table=table)
    return table.read()


MERCHANT_METRICS_STREAM_SQL = f"SELECT * FROM {sql.gold('merchant_metrics')}"


def velocity_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity alerts from the Silver stream, emitting each once its window closes."""
    table = Table(spark, new_scratch_path(spark, "velocity-alerts"), VELOCITY_ALERTS)
    replay_df = _load_replay_payments(spark, data_dir, "card_id", stateful=True)
    replay(gold.start_velocity_alerts, replay_df, table=table)
    return table.read()


VELOCITY_ALERTS_STREAM_SQL = f"SELECT * FROM {sql.gold('velocity_alerts')}"


def velocity_early_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each velocity alert on the fifth payment, without waiting for its window to close."""
    table = gold.early_alerts_table(spark, new_scratch_path(spark, "early-alerts"))
    replay_df = _load_replay_payments(spark, data_dir, "card_id", stateful=True)
    replay(gold.start_early_alerts, replay_df, table=table)
    return table.read()


VELOCITY_EARLY_ALERTS_STREAM_SQL = VELOCITY_ALERTS_SQL


def daily_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed days in incremental runs, each processing only new Silver rows."""
    table = Table(spark, new_scratch_path(spark, "daily-summary"), DAILY_SUMMARY)
    replay_df = _load_replay_payments(
        spark, data_dir, "country", "channel", "amount", "status", stateful=False
    )
    replay_in_runs(gold.start_daily_summary, replay_df, table=table)
    return table.read()


DAILY_SUMMARY_STREAM_SQL = f"SELECT * FROM {sql.gold('daily_summary')}"


def merchant_metrics_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain merchant metrics by event time, accepting arbitrarily late payments."""
    table = gold.live_metrics_table(spark, new_scratch_path(spark, "live-metrics"))
    payments = load(spark, data_dir, "silver_payments").select(
        "merchant_id",
        "amount",
        "status",
        "event_time",
        "kafka_timestamp",
        "ingested_at",
    )
    replay(
        gold.start_live_metrics,
        slice_in_order(payments, "ingested_at", at_least=3),
        table=table,
    )
    return gold.read_live_metrics(table)


MERCHANT_METRICS_LIVE_STREAM_SQL = f"""
SELECT * FROM {sql.merchant_metrics(time=f"coalesce({sql.EVENT_AT}, kafka_timestamp)")}
"""


def daily_summary_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the daily summary from Silver, then merge new payments from the Bronze backlog."""
    silver_df = load(spark, data_dir, "silver_payments")
    summary = IncrementalDailySummary(spark, new_scratch_path(spark, "summary"))
    summary.open(silver_df)
    summary.fold(
        load(spark, data_dir, "bronze_deliveries"), silver_df, Batch("backlog")
    )
    return summary.read()


DAILY_SUMMARY_INCREMENT_SQL = f"""
SELECT {sql.floor_timestamp("kafka_timestamp", 86400)} AS day_start, country, channel, {sql.MEASURES},
    count(added) AS added_count
FROM (
    SELECT * FROM silver_payments
    UNION ALL BY NAME
    SELECT *, true AS added FROM {sql.silver()} ANTI JOIN silver_payments USING (transaction_id)
)
GROUP BY ALL
"""


def late_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries in one run per ingestion day, dropping late rows whose window has closed."""
    table = Table(spark, new_scratch_path(spark, "deliveries"), DELIVERY_COUNT)
    bronze_df = load(spark, data_dir, "bronze_deliveries")
    replay_df = slice_by_period(
        bronze_df.select("merchant_id", "kafka_timestamp", "ingested_at"), "ingested_at"
    )
    with state_store_conf_for(bronze_df):
        replay_in_runs(start_delivery_counts, replay_df, table=table)
    return table.read()


LATE_DROP_STREAM_SQL = f"""
WITH deliveries AS (
    SELECT *, {sql.utc_date("ingested_at")} AS run,
        {sql.floor_timestamp("kafka_timestamp", 300)} AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end
    FROM bronze_deliveries
), runs AS (
    SELECT run, max(max(kafka_timestamp)) OVER (
        ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 10 MINUTE AS closed_until
    FROM deliveries GROUP BY run
)
SELECT window_start, window_end, merchant_id, count(*) AS delivery_count
FROM deliveries JOIN runs USING (run)
WHERE coalesce(window_end > closed_until, true) AND window_end <= {sql.final_watermark("deliveries")}
GROUP BY ALL
"""
