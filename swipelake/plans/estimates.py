"""Approximate queries with bounded error and bounded memory use."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import bloom, sketches
from swipelake.sources.datasets import load
from swipelake.sources.scratch import new_scratch_path
from swipelake.sources.tables import BatchTable, StateTable
from swipelake.streaming.monitors import start_heavy_merchants
from swipelake.streaming.replay import slice_in_order, replay


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active cards per country from stored daily sketches."""
    table = BatchTable(
        spark, new_scratch_path(spark, "card-sketches"), sketches.CARD_SKETCH
    )
    table.append(sketches.build_card_sketches(load(spark, data_dir, "silver_payments")))
    return sketches.estimate_active_cards(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each merchant's amounts, for setting limits."""
    return sketches.amount_quantiles(load(spark, data_dir, "silver_payments"))


def heavy_merchants_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy-hitter merchants (at least 0.2% of payments) using a fixed-size summary."""
    summary_table = StateTable(
        spark, new_scratch_path(spark, "heavy-merchants"), sketches.HEAVY_HITTER_SUMMARY
    )
    payments = load(spark, data_dir, "silver_payments").select(
        "merchant_id", "ingested_at"
    )
    replay(
        start_heavy_merchants,
        slice_in_order(payments, "ingested_at", at_least=3),
        table=summary_table,
    )
    return sketches.heavy_merchants(summary_table.read())


def seen_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check Bronze transaction IDs against a stored Bloom filter of all Silver IDs."""
    table = BatchTable(spark, new_scratch_path(spark, "id-filter"), bloom.FILTER_SCHEMA)
    table.replace(sketches.build_id_filter(load(spark, data_dir, "silver_payments")))
    return sketches.probe_id_filter(
        table.read(), load(spark, data_dir, "bronze_deliveries")
    )
