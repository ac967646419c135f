"""Tests that table maintenance jobs are idempotent and preserve existing data."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from swipelake.jobs import upkeep
from swipelake.operators.cleaning import to_quarantine
from swipelake.schemas import DEAD_LETTER, PAYMENT
from swipelake.sources.files import HadoopFileSystem
from swipelake.sources.tables import Batch, BatchTable
from tests.rows import (
    at,
    list_data_files,
    make_bronze_df,
    make_kafka_df,
    make_payload,
    values,
)


def test_rebuild_overwrites_silver_and_quarantine(spark, lake):
    upkeep.overwrite_cleaned_layers(make_bronze_df(spark, {}, {"amount": 0.0}), lake)
    log = make_kafka_df(
        spark, make_payload(amount=1), make_payload(amount=2), "made-up junk"
    )
    for _ in range(2):
        upkeep.rebuild(log, lake)
        assert values(lake.silver.read(), "transaction_id", "amount") == [("t", 1.0)]
        assert values(lake.quarantine.read(), "rejection_reason") == ["missing_card_id"]


def test_merge_backlog_is_idempotent(spark, lake, either_plan):
    upkeep.merge_backlog(make_bronze_df(spark, {"amount": 1.0}), lake.silver)
    existing_files = list_data_files(lake.silver.path)
    backlog = make_bronze_df(
        spark, {"amount": 2.0, "kafka_timestamp": at(days=-1)}, {"amount": 3.0}
    )
    for _ in range(2):
        upkeep.merge_backlog(backlog, lake.silver)
        assert values(lake.silver.read(), "amount") == [1.0, 3.0]
    assert all(file.exists() for file in existing_files)


def test_replay_quarantine_is_idempotent(spark, lake):
    bronze = make_bronze_df(
        spark,
        {"transaction_id": "stored", "currency": "inr", "amount": 1.0},
        {"transaction_id": "stored", "amount": 2.0},
        {"transaction_id": "mended", "currency": "inr", "amount": 3.0},
        {"transaction_id": "hopeless", "currency": "XXX"},
    )
    upkeep.overwrite_cleaned_layers(bronze, lake)
    for _ in range(2):
        upkeep.replay_quarantine(lake)
        assert values(lake.silver.read(), "amount") == [2.0, 3.0]
        assert values(lake.quarantine.read(), "rejection_reason") == [
            "invalid_currency"
        ]


def test_dead_letters_are_published_once_per_source_offset(spark, lake):
    dead_letter_table = lake.batch_table("dead_letters", DEAD_LETTER)
    malformed_row = {"transaction_id": None, "raw_json": "", "kafka_offset": 0}
    for rejects in (
        [malformed_row, malformed_row],
        [malformed_row, {"amount": 0.0, "transaction_id": "é", "raw_json": None}],
    ):
        upkeep.publish_dead_letters(
            to_quarantine(make_bronze_df(spark, *rejects)), dead_letter_table
        )
    published_rows = values(
        dead_letter_table.read(), "source_offset", "message_key", "message_value"
    )
    assert published_rows == [(0, None, b""), (1, "é".encode(), None)]


def test_incremental_summary_applies_backlog_once_to_affected_days_only(
    spark, tmp_path
):
    silver = make_bronze_df(spark, {}, {"kafka_timestamp": at(days=1)})
    backlog = make_bronze_df(
        spark, {"amount": 99.0}, {"transaction_id": "new", "status": "DECLINED"}
    )
    summary = upkeep.IncrementalDailySummary(spark, str(tmp_path / "summary"))
    for batch in (Batch("first"), Batch("first"), Batch("second")):
        summary.open(silver)
        summary.fold(backlog, silver, batch)
    metrics = values(
        summary.read(), "day_start", "total_amount", "approval_rate", "added_count"
    )
    assert metrics == [(at(), 20.0, 0.5, 1), (at(days=1), 10.0, 1.0, 0)]
    assert values(summary.days.revisions.read().where("revision > 0"), "day_start") == [
        at()
    ]


@pytest.fixture
def fragments(spark, sample_payments, tmp_path):
    table = BatchTable(spark, str(tmp_path / "fragments"), PAYMENT)
    for partition in range(3):
        table.append(
            sample_payments.where(col("kafka_partition") == partition).repartition(8)
        )
    return table


def test_compaction_preserves_rows_and_partitions_by_date(spark, fragments, tmp_path):
    target = upkeep.date_partitioned_table(spark, str(tmp_path / "by-day"), PAYMENT)
    file_counts = []
    for source, file_bytes in ((fragments, 20_000), (target, upkeep.TARGET_FILE_BYTES)):
        upkeep.compact(source, target, file_bytes)
        assert target.read().count() == fragments.read().count()
        assert fragments.read().exceptAll(target.read().drop("payment_date")).isEmpty()
        file_counts.append(
            set(values(upkeep.describe_date_partitions(target), "file_count"))
        )
    assert min(file_counts[0]) > 1
    assert file_counts[1] == {1}

    for file in list_data_files(target.path):
        if file.parent.name != "payment_date=2026-09-20":
            file.write_bytes(b"damaged for the test")
    assert target.read().where("payment_date = '2026-09-20'").count() > 0


def test_interrupted_compaction_leaves_table_unchanged(
    fragments, sample_payments, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(HadoopFileSystem, "rename", interrupt)
    with pytest.raises(KeyboardInterrupt):
        upkeep.compact(fragments, fragments)
    assert fragments.read().count() == sample_payments.count()
    assert [path.name for path in Path(fragments.path).iterdir()] == [
        "generation=0000000001"
    ]
