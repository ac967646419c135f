"""Tests for the quality gates on valid and corrupted layers, and for the nightly close."""

from dataclasses import replace
from datetime import timedelta

import pytest

from swipelake.jobs import chain
from swipelake.jobs.close import close_day
from swipelake.jobs.gate import (
    check_committed,
    check_quality,
    get_committed_offsets,
    run_reconciliation,
)
from swipelake.jobs.upkeep import replay_quarantine, overwrite_cleaned_layers
from swipelake.lake import Lake
from swipelake.operators import reconcile
from swipelake.operators.cleaning import to_bronze, to_quarantine, to_silver
from swipelake.plans.reconciliation import reconcile_while_running
from swipelake.session import BATCH_ROWS_PER_CORE, overriding
from swipelake.sources.datasets import load
from swipelake.streaming.replay import ephemeral_stream_conf
from swipelake.streaming.runner import AVAILABLE_NOW_TRIGGER, await_all
from tests.rows import at, make_bronze_df, make_kafka_df, collect_records, values

A = {"transaction_id": "a"}
B = {"transaction_id": "b"}
INVALID = {"amount": 0.0}


@pytest.fixture(autouse=True)
def small_streams(spark):
    with ephemeral_stream_conf(spark):
        yield


def deliver(lake, *overrides):
    make_bronze_df(lake.spark, *overrides).write.mode("append").parquet(
        lake.bronze.path
    )


def evaluate_gates(*layers):
    gates = (reconcile.by_count, reconcile.by_ownership)
    return tuple(gate(*layers).first().passed for gate in gates)


@pytest.mark.parametrize(
    ("rows", "passes_by_count"),
    [
        ([A, A, B | INVALID], True),
        ([A, B | INVALID, B | INVALID], False),
        ([A | INVALID, A], False),
        ([A, {"transaction_id": None}, {"transaction_id": None}], False),
    ],
)
def test_only_count_gate_has_false_positives(spark, rows, passes_by_count):
    bronze_df = make_bronze_df(spark, *rows)
    assert evaluate_gates(
        bronze_df, to_silver(bronze_df), to_quarantine(bronze_df)
    ) == (passes_by_count, True)


@pytest.mark.parametrize(("stored", "passes_by_count"), [([A], False), ([A, A], True)])
def test_only_exact_gate_detects_offsetting_errors(spark, stored, passes_by_count):
    bronze_df = make_bronze_df(spark, A, B)
    silver_df = make_bronze_df(spark, *stored)
    assert evaluate_gates(bronze_df, silver_df, to_quarantine(bronze_df)) == (
        passes_by_count,
        False,
    )


def test_ingestion_gate_detects_missing_duplicate_and_altered_messages(spark):
    log_df = make_kafka_df(
        spark, None, "lost", "repeated", "altered", "", first_offset=1
    )
    bronze_df = to_bronze(
        make_kafka_df(spark, "expired", None, "lost", "repeated", "other", None)
    )
    corrupted_df = bronze_df.where("kafka_offset <> 2").union(
        bronze_df.where("kafka_offset = 3")
    )
    assert tuple(reconcile.reconcile_with_log(log_df, corrupted_df).first()) == (
        5,
        6,
        1,
        1,
        2,
        False,
    )
    assert (
        reconcile.reconcile_with_log(log_df.where("kafka_offset < 4"), bronze_df)
        .first()
        .passed
    )


def test_gates_pass_after_quarantine_replay_and_rollback(lake, either_plan):
    bad_currency = {"currency": " inr"}
    deliver(lake, A | bad_currency, B, B | bad_currency, INVALID | bad_currency)
    overwrite_cleaned_layers(lake.bronze.read(), lake)
    for _ in range(2):
        replay_quarantine(lake)
    result = run_reconciliation(lake, exact=True)
    assert (result.actual_silver, result.actual_quarantine, result.passed) == (
        2,
        1,
        True,
    )
    assert check_quality(lake).where("NOT passed").isEmpty()

    overwrite_cleaned_layers(lake.bronze.read(), lake)
    result = run_reconciliation(lake, exact=True)
    assert (result.actual_silver, result.actual_quarantine, result.passed) == (
        1,
        3,
        True,
    )


def test_reconciliation_raises_when_bronze_is_missing(lake):
    with pytest.raises(FileNotFoundError):
        run_reconciliation(lake)


def test_close_day_keeps_summary_on_gate_failure_and_is_idempotent(lake):
    deliver(lake, A, B | {"kafka_timestamp": at(days=1, minutes=10)})
    overwrite_cleaned_layers(lake.bronze.read(), lake)
    deliver(lake, {"transaction_id": "not cleaned"})
    for _ in range(2):
        result = close_day(lake)
        assert (result.summary, result.gate, result.succeeded) == (
            "succeeded",
            "failed",
            False,
        )
        assert values(lake.gold("daily_summary").read(), "day_start") == [at()]


def test_gate_is_skipped_when_summary_fails(lake):
    deliver(lake, A)
    result = close_day(lake)
    assert (result.summary, result.gate) == ("failed", "skipped")
    assert isinstance(result.error, FileNotFoundError)


def publish_with_late_event(lake):
    for offset, timestamp in enumerate([at(days=2), at()]):
        kafka_metadata = {"kafka_offset": offset, "kafka_timestamp": timestamp}
        deliver(lake, {"transaction_id": str(offset), **kafka_metadata})
        await_all(chain.clean(lake, AVAILABLE_NOW_TRIGGER))
        chain.run_gold_available_now(lake, ["merchant_metrics", "daily_summary"])


def test_longer_watermark_delay_retains_late_events(lake):
    long_delay_lake = replace(lake, delay=timedelta(days=2))
    publish_with_late_event(long_delay_lake)
    assert check_quality(long_delay_lake).where("NOT passed").isEmpty()

    deliver(long_delay_lake, {"kafka_offset": 2, "kafka_timestamp": at(days=3)})
    await_all(chain.clean(long_delay_lake, AVAILABLE_NOW_TRIGGER))
    assert close_day(long_delay_lake).succeeded
    assert values(long_delay_lake.gold("daily_summary").read(), "day_start") == [at()]


def test_quality_report_flags_late_payments_dropped_from_gold(lake):
    publish_with_late_event(lake)
    assert values(
        check_quality(lake).where("NOT passed"), "check_name", "expected", "actual"
    ) == [
        ("daily_summary_total", 1, 0),
        ("merchant_metrics_total", 1, 0),
    ]


def test_check_committed_ignores_backlog_but_detects_data_loss(lake):
    deliver(lake, A, B | INVALID)
    await_all(chain.clean(lake, AVAILABLE_NOW_TRIGGER))
    deliver(lake, {"transaction_id": "waiting", "kafka_offset": 2})
    offsets = get_committed_offsets(lake)
    assert not run_reconciliation(lake, exact=True).passed
    assert values(check_committed(lake, offsets), "bronze_rows", "passed") == [
        (2, True)
    ]

    corrupted_lake = Lake(lake.spark, lake.root, {"silver": lake.path("lost")})
    assert values(check_committed(corrupted_lake, offsets), "mismatches", "passed") == [
        (1, False)
    ]


def test_checks_during_streaming_pass_and_eventually_cover_full_log(spark, sample_dir):
    checks = collect_records(
        reconcile_while_running(spark, sample_dir).orderBy("check_no")
    )
    row_counts = [check["bronze_rows"] for check in checks]
    assert all(check["passed"] for check in checks)
    assert 0 < row_counts[0] < row_counts[1] < row_counts[-1]
    assert row_counts[-1] == load(spark, sample_dir, "payment_messages").count()
    with overriding(spark, {BATCH_ROWS_PER_CORE.key: "250"}):
        assert (
            collect_records(
                reconcile_while_running(spark, sample_dir).orderBy("check_no")
            )
            == checks
        )


def test_check_committed_fails_when_no_rows_are_checked(lake):
    deliver(lake, A, B)
    result_df = check_committed(lake, get_committed_offsets(lake))
    assert values(result_df, "bronze_rows", "unchecked_rows", "passed") == [
        (0, 2, False)
    ]
