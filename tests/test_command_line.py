"""End-to-end CLI tests, run sequentially against a shared lake of synthetic traffic."""

import inspect
import re
import time
from datetime import timedelta
from pathlib import Path
from threading import Thread

import pytest
from pyspark.sql import DataFrame

from swipelake.cli import main
from swipelake.cli.analyses import ANALYSES, AUDITS
from swipelake.jobs import chain
from swipelake.jobs.followers import CONSUMERS, read_consumer_output
from swipelake.lake import GOLD_SCHEMAS, Lake
from swipelake.plans.catalog import QUERIES
from swipelake.sources.datasets import load, table_path
from swipelake.sources.message_log import FolderLog
from swipelake.sources.scratch import scratch_root
from swipelake.streaming.replay import ephemeral_stream_conf
from swipelake.streaming.runner import every
from tests.rows import make_bronze_df, values

NUM_PAYMENTS = 3_000
QUERY_GUIDE = Path(__file__).parents[1] / "docs" / "queries.md"


def run(*args) -> int:
    return main([str(arg) for arg in args])


def generate_traffic(base_dir, seed, start):
    options = (
        "--count",
        NUM_PAYMENTS,
        "--cards",
        3,
        "--hours",
        30,
        "--seed",
        seed,
        "--start",
        start,
    )
    run(
        "generate",
        *options,
        "--target",
        base_dir / "log",
        "--ledger",
        base_dir / "ledger",
    )


@pytest.fixture(scope="module", autouse=True)
def small_streams(spark):
    with ephemeral_stream_conf(spark):
        yield


@pytest.fixture(scope="module")
def folder(tmp_path_factory, small_streams):
    """Return a directory with a message log, its fault ledger and an up-to-date lake."""
    folder = tmp_path_factory.mktemp("deployment")
    generate_traffic(folder, 1, "2026-10-01")
    assert (
        run("run", "--once", "--source", folder / "log", "--lake", folder / "lake") == 0
    )
    return folder


def test_quality_gates_pass_then_fail_on_unprocessed_rows(
    spark, folder, tmp_path, capsys
):
    checks = (["reconcile"], ["reconcile", "--exact"], ["close"], ["quality"])
    assert [run(*check, "--lake", folder / "lake") for check in checks] == [0] * 4
    assert f"distinct_ids={NUM_PAYMENTS}" in capsys.readouterr().out

    bronze_path = tmp_path / "bronze"
    ingested_df = Lake(spark, str(folder / "lake")).bronze.read()
    ingested_df.unionByName(
        make_bronze_df(spark, {"kafka_offset": 10**6})
    ).write.parquet(str(bronze_path))
    backlog_args = ("--lake", folder / "lake", "--bronze", bronze_path)
    assert [run(*check, *backlog_args) for check in checks] == [1] * 4
    assert run("reconcile", "--running", *backlog_args) == 0


def test_bronze_reconciles_only_with_its_source_log(folder, sample_dir):
    log_paths = (folder / "log", table_path(sample_dir, "payment_messages"))
    exit_codes = [
        run("reconcile-log", "--source", path, "--lake", folder / "lake")
        for path in log_paths
    ]
    assert exit_codes == [0, 1]


def test_gold_without_late_payments_needs_no_corrections(spark, folder):
    assert run("restate", "--since", "2026-10-01", "--lake", folder / "lake") == 0
    lake = Lake(spark, str(folder / "lake"))
    assert all(lake.corrections(name).read().isEmpty() for name in GOLD_SCHEMAS)


def test_analysis_requires_its_input_tables(folder, sample_dir, capsys):
    command = ("analyse", "settlement", "--lake", folder / "lake")
    with pytest.raises(SystemExit, match="--disputes"):
        run(*command)
    disputes_path, outcomes_path = (
        table_path(sample_dir, name) for name in ("disputes", "dispute_outcomes")
    )
    assert run(*command, "--disputes", disputes_path, "--outcomes", outcomes_path) == 0
    assert "m_00" in capsys.readouterr().out


def test_audits_and_analyses_declare_one_table_per_dataframe_parameter():
    for operator, *tables in (AUDITS | ANALYSES).values():
        parameters = inspect.signature(operator).parameters.values()
        assert len(tables) == sum(
            parameter.annotation is DataFrame for parameter in parameters
        )


def test_injected_faults_are_detected_in_stored_layers(spark, folder, tmp_path):
    output_path = tmp_path / "score"
    run(
        "faults",
        "--ledger",
        folder / "ledger",
        "--lake",
        folder / "lake",
        "--output",
        output_path,
    )
    missed = dict(values(spark.read.parquet(str(output_path)), "event_type", "missed"))
    # A payment that is backdated by exactly two minutes is not late.
    assert (missed["duplicate"], missed["corrupt"]) == (0, 0)
    assert missed["late"] < NUM_PAYMENTS * 0.01


# The excluded consumers need session gaps and consecutive declines; see `test_lake_settings`.
@pytest.mark.parametrize(
    "name", sorted(set(CONSUMERS) - {"card_sessions", "card_testing"})
)
def test_consumers_publish_from_lake(spark, folder, name):
    assert run("publish", name, "--once", "--lake", folder / "lake") == 0
    assert not read_consumer_output(Lake(spark, str(folder / "lake")), name).isEmpty()


def test_commands_clean_up_scratch_data(spark, folder):
    scratch_dir = Path(scratch_root(spark))
    paths_before = set(scratch_dir.iterdir())
    for command in (["reconcile", "--running"], ["audit", "lateness"]):
        assert run(*command, "--lake", folder / "lake") == 0
    assert set(scratch_dir.iterdir()) == paths_before


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["counts"], "late_rows"),
        (["report", "velocity_alerts"], "card_0000"),
        (["audit", "rejections"], "non_positive_amount"),
        (["audit", "outcomes"], "kept"),
        (["analyse", "episodes"], "card_0000"),
        (["cards", "--since", "2026-10-02"], "card_00003"),
        (["cards", "--card", "card_00001"], "|30 "),
        (["backfill", "daily_summary"], "ECOM"),
    ],
)
def test_reports_print_their_rows(folder, capsys, command, shown):
    assert run(*command, "--lake", folder / "lake") == 0
    assert shown in capsys.readouterr().out


def test_individual_stages_resume_after_compaction(spark, tmp_path):
    lake_args = ("--lake", tmp_path / "lake")
    for seed, start in enumerate(["2026-10-01", "2026-10-03"]):
        generate_traffic(tmp_path, seed, start)
        run("ingest", "--once", "--source", tmp_path / "log", *lake_args)
        run("clean", "--once", *lake_args)
        run("compact", "silver", *lake_args)
        run("publish", "merchant_metrics", "--once", *lake_args)
    run("dead-letters", *lake_args)
    assert (run("close", *lake_args), run("quality", *lake_args)) == (0, 0)

    lake = Lake(spark, str(tmp_path / "lake"))
    assert (
        spark.read.parquet(lake.path("dead_letters")).count()
        == lake.quarantine.read().count()
    )


def test_batch_jobs_and_auxiliary_streams_write_output(spark, sample_dir, tmp_path):
    def get_sample_path(name):
        return table_path(sample_dir, name)

    lake = Lake(spark, str(tmp_path / "lake"))
    model_path = tmp_path / "model"
    log_path = get_sample_path("payment_messages")
    commands = [
        ("rebuild", "--source", log_path),
        ("merge", "--backlog", get_sample_path("bronze_deliveries")),
        ("repair",),
        ("train", "--disputes", get_sample_path("disputes"), "--model", model_path),
        (
            "score",
            "--once",
            "--model",
            model_path,
            "--bronze",
            get_sample_path("bronze_deliveries"),
        ),
        ("match-claims", "--once", "--disputes", get_sample_path("disputes")),
        ("sync-merchants", "--once", "--updates", get_sample_path("merchant_updates")),
        ("compact", "merchants"),
        (
            "enrich",
            "--once",
            "--source",
            log_path,
            "--merchants",
            get_sample_path("merchants"),
        ),
    ]
    assert [run(*command, "--lake", lake.root) for command in commands] == [0] * len(
        commands
    )
    for table in ("silver", "fraud_scores", "merchants", "enriched/silver"):
        assert not spark.read.parquet(lake.path(table)).isEmpty()


def test_catalog_query_writes_output(spark, sample_dir, tmp_path):
    run("query", "merchant_enrich", "--data", sample_dir, "--output", tmp_path / "rows")
    output_df = spark.read.parquet(str(tmp_path / "rows"))
    assert output_df.count() == load(spark, sample_dir, "silver_payments").count()


def test_running_pipeline_processes_new_messages(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    log = FolderLog(spark, str(tmp_path / "log"))
    log.table.create()
    messages = log.stream(lake.checkpoint("bronze"))
    pipeline_thread = Thread(
        target=chain.follow, args=(lake, messages, every(timedelta(seconds=1)))
    )
    pipeline_thread.start()
    try:
        generate_traffic(tmp_path, 1, "2026-10-01")
        deadline = time.monotonic() + 120
        while lake.gold("merchant_metrics").read().isEmpty():
            assert pipeline_thread.is_alive() and time.monotonic() < deadline
            time.sleep(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        pipeline_thread.join()


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)` \|.*\|.*\|$", QUERY_GUIDE.read_text(), re.MULTILINE
    )
    assert documented == list(QUERIES)
