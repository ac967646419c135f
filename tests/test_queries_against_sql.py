"""Tests that every query with an exact result matches its reference SQL."""

import inspect

import pytest

from swipelake.plans import ingestion
from swipelake.plans.catalog import QUERIES
from tests.comparing import assert_matches_sql

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
# Queries that report metrics even on empty input, plus the iterative queries.
EMPTY_INPUT_QUERIES = [
    "bronze_audit_totals",
    "cleaning_funnel",
    "redelivery_delays",
    "velocity_threshold_sweep",
    "watermark_delay_sweep",
    "card_block_backtest",
    "reconcile_ingestion",
    "reconcile_counts",
    "quality_report",
    "log_to_gold",
    "quarantine_stream",
    "gold_rebuild_corrections",
    "fraud_rings",
    "fraud_risk_propagation",
]
# Queries that process each key's payments in time order.
TIME_ORDERED_QUERIES = [
    "trailing_velocity",
    "double_charges",
    "country_hops",
    "decline_recovery",
    "merchant_enrich_as_of",
    "card_testing_stream",
]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), SQL_STATEMENTS[name], empty_dir)


@pytest.mark.parametrize("name", TIME_ORDERED_QUERIES)
def test_query_matches_reference_sql_on_skewed_data(
    spark, flooded_dir, cluster_plans, name
):
    assert_matches_sql(
        QUERIES[name](spark, flooded_dir), SQL_STATEMENTS[name], flooded_dir
    )


def test_ingestion_preserves_every_message(spark, data_dir):
    bronze_df = ingestion.bronze_ingest_stream(spark, data_dir)
    assert bronze_df.where("ingested_at IS NULL").isEmpty()
    assert_matches_sql(
        bronze_df.drop("ingested_at"), ingestion.PARSED_MESSAGES_SQL, data_dir
    )
