"""Tests that large backlogs merge without shuffling existing data and run in bounded batches."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, make_interval

from swipelake.jobs import chain
from swipelake.jobs.gate import check_quality
from swipelake.jobs.upkeep import compact, reprocess_bronze
from swipelake.operators.cleaning import to_bronze, to_silver
from swipelake.operators.gold_tables import GOLD_TABLES
from swipelake.schemas import LONG, columns
from swipelake.session import BATCH_ROWS_PER_CORE, overriding
from swipelake.sources.merging import indexed_matches, insert_new
from swipelake.sources.message_log import FolderLog
from swipelake.sources.tables import Batch, BatchTable
from swipelake.streaming.ingest import start_ingestion
from swipelake.streaming.replay import (
    slice_in_order,
    replay_in_place,
    replaying,
    ephemeral_stream_conf,
)
from tests.rows import list_data_files, make_kafka_df, make_payload, values

KEY_COLUMNS = ["id"]


@pytest.fixture
def table(spark, tmp_path, cluster_plans):
    return BatchTable(spark, str(tmp_path / "table"), columns(id=LONG))


@pytest.fixture
def log(spark, tmp_path):
    """Yield a four-hour log in six unordered files, with a third of the payments resent hours later."""
    messages_df = make_kafka_df(
        spark, *(make_payload(transaction_id=f"t{i % 180}") for i in range(240))
    )
    shifted_timestamp = col("kafka_timestamp") + make_interval(
        secs=col("kafka_offset") * 59
    )
    log = FolderLog(spark, str(tmp_path / "log"))
    messages_df.withColumn("kafka_timestamp", shifted_timestamp).repartition(
        6
    ).write.parquet(log.table.path)
    with ephemeral_stream_conf(spark):
        yield log


def count_batches(lake, job_name):
    return len(list(Path(lake.checkpoint(job_name), "sources", "0").glob("[0-9]*")))


def assert_gold_is_complete(lake, table_name):
    expected_df = GOLD_TABLES[table_name].closed(lake.silver.read())
    assert (
        values(lake.gold(table_name).read(), *expected_df.columns)
        == values(expected_df, *expected_df.columns)
        != []
    )


def test_bulk_merge_skips_all_existing_keys_and_indexes_each_key_once(spark, table):
    for start in (0, 50, 100, 0):
        insert_new(
            table,
            spark.range(start, start + 60).union(spark.range(3)),
            KEY_COLUMNS,
            KEY_COLUMNS,
        )
    assert values(table.read(), "id") == list(range(160))
    index_df = spark.read.parquet(
        *map(str, list_data_files(table.side_folder("keys-id")))
    )
    assert values(index_df, "id") == list(range(160))


def test_bulk_lookup_does_not_shuffle_or_sort_key_index(spark, table):
    table.append(spark.range(1_000))
    matches_df = indexed_matches(table, spark.range(998, 1_002))
    plan = matches_df._jdf.queryExecution().executedPlan().toString()
    index_plan = re.search(r"ShuffledHashJoin.*?FileScan[^\n]*", plan, re.DOTALL)[0]
    assert "Bucketed: true" in index_plan and not re.search("Exchange|Sort", index_plan)
    assert values(matches_df, "id") == [998, 999]


def test_merge_is_exactly_once_after_crash_between_index_and_table_writes(spark, table):
    def simulate_crash(_):
        raise OSError("the job dies for the test")

    table.append(spark.range(5))
    with pytest.raises(OSError):
        insert_new(
            table,
            spark.range(9),
            KEY_COLUMNS,
            KEY_COLUMNS,
            Batch("job"),
            simulate_crash,
        )
    for _ in range(2):
        insert_new(table, spark.range(9), KEY_COLUMNS, KEY_COLUMNS, Batch("job"))
    assert values(table.read(), "id") == list(range(9))


def test_rebuild_removes_deleted_keys_from_index(spark, table):
    for _ in range(2):
        insert_new(table, spark.range(4), KEY_COLUMNS, KEY_COLUMNS)
    table.rebuild(spark.range(2))
    insert_new(table, spark.range(4), KEY_COLUMNS, KEY_COLUMNS)
    assert values(table.read(), "id") == [0, 1, 2, 3]


def test_backlog_processed_in_micro_batches_matches_batch_result(lake, log):
    lake = replace(lake, batch_rows=45)
    chain.run_available_now(
        lake, log.stream(lake.checkpoint("bronze"), lake.batch_limit)
    )
    assert min(count_batches(lake, "bronze"), lake.silver.batch_count()) > 2
    assert count_batches(lake, "merchant_metrics") > 2

    expected_df = to_silver(to_bronze(log.read()))
    assert values(lake.silver.read(), "kafka_offset") == values(
        expected_df, "kafka_offset"
    )
    assert_gold_is_complete(lake, "merchant_metrics")
    assert_gold_is_complete(lake, "velocity_alerts")
    assert check_quality(lake).where("NOT passed").isEmpty()


@pytest.mark.parametrize("compacted", [False, True])
def test_batch_limit_applies_only_when_silver_is_time_ordered(
    spark, lake, log, compacted
):
    to_bronze(log.read()).write.parquet(lake.bronze.path)
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        reprocess_bronze(lake)
    lake = replace(lake, batch_rows=1)
    if compacted:
        compact(lake.silver, lake.silver, file_bytes=lake.silver.size() // 4)
    chain.run_gold_available_now(lake, ["merchant_metrics"])
    assert (count_batches(lake, "merchant_metrics") > 1) == compacted
    assert_gold_is_complete(lake, "merchant_metrics")


def test_in_place_ingestion_resumes_and_writes_each_message_once(spark, lake, log):
    with overriding(spark, {BATCH_ROWS_PER_CORE.key: "1"}):
        replay_in_place(start_ingestion, log.table, table=lake.bronze)
    assert values(lake.bronze.read(), "kafka_offset") == list(range(240))
    assert len(set(values(lake.bronze.read(), "ingested_at"))) == 6


def test_replay_writes_one_file_per_slice(log):
    with replaying(slice_in_order(log.read(), at_least=20)) as replay:
        assert (
            len(list_data_files(Path(replay.checkpoint).parent))
            == len(replay.waiting)
            == 20
        )
