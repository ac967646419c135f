"""Tests for restating Gold tables after late-arriving payments."""

import pytest

from swipelake.jobs import chain
from swipelake.jobs.gate import check_quality
from swipelake.jobs.restate import restate_gold_table, read_restated
from swipelake.lake import Lake
from swipelake.operators.gold_tables import GOLD_TABLES
from swipelake.streaming.replay import ephemeral_stream_conf
from swipelake.streaming.runner import AVAILABLE_NOW_TRIGGER, await_all
from tests.rows import at, make_bronze_df, values


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Return a lake with two late payments: one for a published window and one for a new window."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("published")))
    batches = [[at()] * 4 + [at(hours=1), at(days=3)], [at(), at(days=1)]]
    for batch_id, timestamps in enumerate(batches):
        base_row = {"kafka_partition": batch_id, "country": None}
        rows = [
            base_row
            | {"transaction_id": f"{batch_id}-{i}", "kafka_timestamp": timestamp}
            for i, timestamp in enumerate(timestamps)
        ]
        make_bronze_df(spark, *rows).write.mode("append").parquet(lake.bronze.path)
        with ephemeral_stream_conf(spark):
            await_all(chain.clean(lake, AVAILABLE_NOW_TRIGGER))
            chain.run_gold_available_now(lake, GOLD_TABLES)
    return lake


@pytest.fixture
def lake(published, tmp_path):
    """Return the published lake with empty corrections tables."""
    locations = {f"corrections/{name}": str(tmp_path / name) for name in GOLD_TABLES}
    return Lake(published.spark, published.root, locations)


@pytest.mark.parametrize(
    ("name", "corrections"),
    [("merchant_metrics", 2), ("velocity_alerts", 5), ("daily_summary", 2)],
)
def test_restatement_corrects_only_stale_rows_and_is_idempotent(
    lake, name, corrections
):
    expected_df = GOLD_TABLES[name].closed(lake.silver.read())
    assert values(read_restated(lake, name), *expected_df.columns) != values(
        expected_df, *expected_df.columns
    )
    for _ in range(2):
        restate_gold_table(lake.silver.read(), lake, name)
    assert values(read_restated(lake, name), *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )
    assert lake.corrections(name).read().count() == corrections


def test_restatement_skips_windows_starting_before_cutoff(lake):
    restate_gold_table(lake.silver.read(), lake, "daily_summary", since=at(minutes=30))
    assert values(lake.corrections("daily_summary").read(), "day_start") == [at(days=1)]


def test_quality_report_passes_after_restatement(lake):
    for name in ("merchant_metrics", "daily_summary"):
        restate_gold_table(lake.silver.read(), lake, name)
    assert check_quality(lake).where("NOT passed").isEmpty()
