"""Tests for recovering Gold tables and downstream consumers after a Silver rebuild."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from swipelake.functions.rules import payment_rules
from swipelake.jobs import chain
from swipelake.jobs.followers import read_consumer_output, start_follower
from swipelake.jobs.gate import run_reconciliation
from swipelake.jobs.restate import restate_gold_table, read_restated
from swipelake.jobs.upkeep import reprocess_bronze, overwrite_cleaned_layers
from swipelake.operators.gold_tables import GOLD_TABLES
from swipelake.operators.reconcile import diff_silver_snapshots
from swipelake.streaming.replay import ephemeral_stream_conf
from swipelake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    CONTINUOUS_BATCH_TRIGGER,
    await_all,
    running,
)
from tests.rows import NAN, at, make_bronze_df, values


@pytest.fixture(autouse=True)
def small_streams(spark):
    with ephemeral_stream_conf(spark):
        yield


@pytest.mark.parametrize("name", GOLD_TABLES)
def test_restated_gold_reflects_silver_deletes_and_inserts(spark, lake, name):
    latest_row = {"kafka_timestamp": at(days=3)}
    overwrite_cleaned_layers(
        make_bronze_df(spark, *[{}] * 5, {"kafka_timestamp": at(days=1)}, latest_row),
        lake,
    )
    chain.run_gold_available_now(lake, [name])
    for revision, burst_size in enumerate([4, 6], start=1):
        overwrite_cleaned_layers(
            make_bronze_df(spark, *[{}] * burst_size, latest_row), lake
        )
        for _ in range(2):
            restate_gold_table(lake.silver.read(), lake, name)
        expected_df = GOLD_TABLES[name].closed(lake.silver.read())
        assert values(read_restated(lake, name), *expected_df.columns) == values(
            expected_df, *expected_df.columns
        )
        assert lake.corrections(name).batch_count() == revision


def test_restatement_corrects_changed_metrics_but_ignores_noise_and_unchanged_nan(
    spark, lake
):
    before = {"amount": 10.0, "noise": 10.0, "nan": NAN, "was_nan": NAN, "rate": 10.0}
    after = before | {"amount": 9.99, "noise": 10.001, "was_nan": 1.0}

    def make_payments_df(amounts, status):
        rows = [
            {"merchant_id": merchant_id, "amount": amount}
            for merchant_id, amount in amounts.items()
        ]
        return make_bronze_df(spark, *rows[:-1], rows[-1] | {"status": status})

    name = "merchant_metrics"
    GOLD_TABLES[name].compute(make_payments_df(before, "APPROVED")).write.parquet(
        lake.gold(name).path
    )
    restate_gold_table(make_payments_df(after, "DECLINED"), lake, name)
    assert values(lake.corrections(name).read(), "merchant_id") == [
        "amount",
        "rate",
        "was_nan",
    ]


def test_consumer_fails_on_rebuild_and_reprocesses_on_restart(spark, lake):
    name = "card_profiles"
    overwrite_cleaned_layers(make_bronze_df(spark, {}, {}), lake)
    with running() as queries:
        queries.append(start_follower(lake, name, CONTINUOUS_BATCH_TRIGGER))
        queries[0].processAllAvailable()
        assert values(read_consumer_output(lake, name), "payment_count") == [2]
        overwrite_cleaned_layers(make_bronze_df(spark, *[{}] * 4), lake)
        with pytest.raises(StreamingQueryException, match="has been rebuilt"):
            queries[0].awaitTermination(60)

    with pytest.raises(FileNotFoundError):
        read_consumer_output(lake, name)
    with pytest.raises(RuntimeError, match="has been rebuilt"):
        lake.silver.stream(lake.checkpoint(name))
    await_all(start_follower(lake, name, AVAILABLE_NOW_TRIGGER))
    assert values(read_consumer_output(lake, name), "payment_count") == [4]


def test_cleaning_after_rebuild_does_not_duplicate_quarantined_rows(spark, lake):
    make_bronze_df(spark, {}, {"amount": 0.0}).write.parquet(lake.bronze.path)
    reprocess_bronze(lake)
    new_rows_df = make_bronze_df(spark, {"amount": 0.0, "kafka_offset": 2})
    new_rows_df.write.mode("append").parquet(lake.bronze.path)
    await_all(chain.clean(lake, AVAILABLE_NOW_TRIGGER))
    assert values(lake.quarantine.read(), "kafka_offset") == [1, 2]
    assert run_reconciliation(lake, exact=True).passed


def test_currency_rule_change_adds_removes_and_replaces_payments(spark, lake):
    payments = [
        ("added", "USD"),
        ("removed", None),
        ("replaced", "USD"),
        ("replaced", "INR"),
    ]
    payments += [("unchanged", "INR"), ("unchanged", "USD"), ("never", "usd")]
    rows = (
        {"transaction_id": txn_id, "currency": currency}
        for txn_id, currency in payments
    )
    make_bronze_df(spark, *rows).write.parquet(lake.bronze.path)
    reprocess_bronze(lake)
    before_df = lake.silver.read()
    reprocess_bronze(
        replace(lake, rules=payment_rules(["INR", "USD"], currency_required=True))
    )
    changes_df = diff_silver_snapshots(before_df, lake.silver.read()).where(
        "change = transaction_id"
    )
    expected = [("added", 0), ("removed", 1), ("replaced", 2), ("unchanged", 4)]
    assert values(changes_df, "change", "kafka_offset") == expected
    assert lake.silver.read().count() == 3
