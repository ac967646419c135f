"""Streaming jobs that build Gold tables from Silver payments.

The three windowed jobs append each window once, `delay` after it ends in broker time, and then
evict its state. Late payments for closed windows are dropped; `reconcile.quality_report` counts
them, and `jobs.restate` corrects the results.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from swipelake.functions.clock import business_time, utc_date
from swipelake.functions.measures import published_measures
from swipelake.operators.metrics import (
    WATERMARK_DELAY,
    daily_summary,
    merchant_metrics,
    aggregate_merchant_totals,
    apply_watermark,
)
from swipelake.operators.velocity import DEFAULT_RULE, VelocityRule, velocity_alerts
from swipelake.schemas import DATE, TEXT, TOTALS, VELOCITY_ALERTS, WINDOW, columns
from swipelake.sources.tables import Batch, Table
from swipelake.sources.upserts import KeyedTable
from swipelake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    CONTINUOUS_BATCH_TRIGGER,
    Trigger,
    every,
    start_appending,
    start_foreach_batch,
    start_upserting,
)

METRICS_TRIGGER = every(timedelta(seconds=30))
ALERTS_TRIGGER = every(timedelta(seconds=60))

_LIVE_KEY = columns(WINDOW, merchant_id=TEXT, window_date=DATE)


def start_merchant_metrics(
    payments: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = METRICS_TRIGGER,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append the payment count, amount and approval rate per merchant and five-minute window."""
    metrics = merchant_metrics(apply_watermark(payments, delay=delay))
    return start_appending(metrics, table, checkpoint, trigger)


def start_velocity_alerts(
    payments: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = ALERTS_TRIGGER,
    delay: timedelta = WATERMARK_DELAY,
    rule: VelocityRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Append an alert for each card and sliding window that violates `rule`."""
    alerts = velocity_alerts(apply_watermark(payments, delay=delay), rule)
    return start_appending(alerts, table, checkpoint, trigger)


def start_daily_summary(
    payments: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Summarize each closed day by country and channel. Open days stay in checkpointed state."""
    summary_df = daily_summary(apply_watermark(payments, delay=delay))
    return start_appending(summary_df, table, checkpoint, trigger)


GOLD_JOBS = {
    "merchant_metrics": start_merchant_metrics,
    "velocity_alerts": start_velocity_alerts,
    "daily_summary": start_daily_summary,
}


def early_alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, VELOCITY_ALERTS, ["window_start", "card_id"])


def start_early_alerts(
    payments: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
    delay: timedelta = WATERMARK_DELAY,
    rule: VelocityRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Upsert each velocity alert in the batch that first violates `rule`.

    An alert appears at least `delay` before its window closes. Its count may increase until then.
    """
    alerts = velocity_alerts(apply_watermark(payments, delay=delay), rule)
    return start_upserting(alerts, table, checkpoint, trigger)


def live_metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = columns(_LIVE_KEY, TOTALS)
    return KeyedTable(spark, path, schema, _LIVE_KEY.names, partition_by="window_date")


def read_live_metrics(table: KeyedTable) -> DataFrame:
    return table.read().select(*WINDOW.names, "merchant_id", *published_measures())


def start_live_metrics(
    payments: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: Trigger = METRICS_TRIGGER,
) -> StreamingQuery:
    """Publish merchant metrics by business time immediately, and update them for late payments.

    Windows never close, so a streaming aggregation would have unbounded state. Totals are stored
    in the table instead, and each batch reads only the date partitions it affects.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        totals = aggregate_merchant_totals(batch_df, time="paid_at")
        table.accumulate(
            totals.withColumn("window_date", utc_date(col("window_start"))), batch
        )

    input_df = payments.select(
        "merchant_id", "amount", "status", business_time().alias("paid_at")
    )
    return start_foreach_batch(input_df, process_batch, checkpoint, trigger)
