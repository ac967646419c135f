"""Queries for table previews and top-N rankings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import reports
from swipelake.operators.gold_tables import GOLD_TABLES
from swipelake.plans import sql
from swipelake.sources.datasets import load
from swipelake.sources.scratch import stored

RECENT_SINCE = datetime(2026, 10, 2, tzinfo=UTC)
WATCHED_CARD = "card_00022"


def _top_n_sql(rows: str, order: str, limit: int, extra_cols: str = "") -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY {order}))::INT AS place, *, {extra_cols}
    FROM {rows} ORDER BY place LIMIT {limit}
    """


def _report_sql(rows: str, order: str, limit: int) -> str:
    return _top_n_sql(rows, order, limit, "count(*) OVER () AS total_rows")


def top_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cards by payment count, with exact Silver row and distinct card counts."""
    top_cards_df = reports.get_top_cards(load(spark, data_dir, "silver_payments"))
    return top_cards_df.withColumnRenamed("total_rows", "silver_rows")


TOP_CARDS_SQL = _top_n_sql(
    "(SELECT card_id, count(*) AS txn_count FROM silver_payments GROUP BY ALL)",
    "txn_count DESC, card_id",
    10,
    "(sum(txn_count) OVER ())::BIGINT AS silver_rows, count(*) OVER () AS distinct_cards",
)


def top_cards_since(
    spark: SparkSession, data_dir: str, cutoff: datetime = RECENT_SINCE
) -> DataFrame:
    """Return the top 10 cards by payment count since `cutoff`, with the period's total count."""
    top_cards_df = reports.get_top_cards(
        reports.since(load(spark, data_dir, "silver_payments"), cutoff)
    )
    return top_cards_df.withColumnRenamed("total_rows", "recent_rows").drop(
        "distinct_cards"
    )


TOP_CARDS_SINCE_SQL = _top_n_sql(
    f"""(
        SELECT card_id, count(*) AS txn_count FROM silver_payments
        WHERE kafka_timestamp >= TIMESTAMPTZ '{RECENT_SINCE}' GROUP BY ALL
    )""",
    "txn_count DESC, card_id",
    10,
    "(sum(txn_count) OVER ())::BIGINT AS recent_rows",
)


def card_timeline(
    spark: SparkSession, data_dir: str, card_id: str = WATCHED_CARD
) -> DataFrame:
    """Return the first 30 payments for a card."""
    return reports.card_timeline(load(spark, data_dir, "silver_payments"), card_id)


CARD_TIMELINE_SQL = _top_n_sql(
    f"""(
        SELECT transaction_id, kafka_timestamp FROM silver_payments WHERE card_id = '{WATCHED_CARD}'
    )""",
    "kafka_timestamp, transaction_id",
    30,
)


def report_bronze_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 Bronze rows by partition and offset, with the total row count."""
    return reports.build_layer_report(
        load(spark, data_dir, "bronze_deliveries"), "bronze"
    )


REPORT_BRONZE_HEAD_SQL = _report_sql(
    f"(SELECT {sql.EVENT_FIELDS}, raw_json, {sql.KAFKA_METADATA}, ingested_at FROM bronze_deliveries)",
    "kafka_partition, kafka_offset",
    20,
)


def _gold_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    gold_df = GOLD_TABLES[name].closed(load(spark, data_dir, "silver_payments"))
    return reports.build_layer_report(stored(gold_df), name)


def report_merchant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 rows of the merchant metrics table, with the total row count."""
    return _gold_report(spark, data_dir, "merchant_metrics")


REPORT_MERCHANT_METRICS_SQL = _report_sql(
    sql.gold("merchant_metrics"), "window_start, merchant_id", 30
)


def report_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows of the velocity alerts table, with the total row count."""
    return _gold_report(spark, data_dir, "velocity_alerts")


REPORT_VELOCITY_ALERTS_SQL = _report_sql(
    sql.gold("velocity_alerts"), "window_start, card_id", 50
)


def report_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows of the daily summary table, with the total row count."""
    return _gold_report(spark, data_dir, "daily_summary")


REPORT_DAILY_SUMMARY_SQL = _report_sql(
    sql.gold("daily_summary"), "day_start, country NULLS FIRST, channel NULLS FIRST", 50
)
