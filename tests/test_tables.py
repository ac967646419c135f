from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from swipelake.schemas import LONG, MESSAGE, TEXT, columns
from swipelake.sources.files import HadoopFileSystem
from swipelake.sources.message_log import FolderLog, KafkaLog, open_log
from swipelake.sources.scratch import scratch_root, stored, temporary_folder
from swipelake.sources.tables import Batch, BatchTable, StateTable, Table
from swipelake.sources.upserts import KeyedTable
from swipelake.streaming.runner import AVAILABLE_NOW_TRIGGER, await_all, start_appending
from tests.rows import list_data_files, make_df, values

ID_SCHEMA = columns(id=LONG)
COUNTS_SCHEMA = columns(key=TEXT, total=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path / "table"), ID_SCHEMA)


def make_failing_df(spark):
    df = spark.range(100, 200, numPartitions=4)
    return df.where(assert_true(col("id") < 199).isNull())


def make_counts_df(spark, *pairs):
    return make_df(
        spark, COUNTS_SCHEMA, [{"key": key, "total": total} for key, total in pairs]
    )


def test_append_is_idempotent_per_batch(spark, table):
    for batch_id in (0, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), Batch("job", batch_id))
    table.append(spark.range(1), Batch("other", 0))
    assert values(table.read(), "id") == [0, 0, 1]


def test_committed_batch_is_skipped_after_overwrite(spark, table):
    table.append(spark.range(2), Batch("job"))
    table.replace(table.read().where("id = 1"))
    table.append(spark.range(2), Batch("job"))
    assert values(table.read(), "id") == [1]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(2))
    files_before = list_data_files(table.path)
    with pytest.raises(PySparkException):
        getattr(table, write)(make_failing_df(spark))
    assert values(table.read(), "id") == [0, 1]
    assert list_data_files(table.path) == files_before


def test_task_retry_does_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost for the test")

    table.append(
        spark.range(100, numPartitions=2).mapInArrow(fail_first_attempt, ID_SCHEMA)
    )
    assert values(table.read(), "id") == list(range(100))


def test_orphaned_staging_files_are_ignored(spark, table):
    table.append(spark.range(2))
    spark.range(5).write.parquet(f"{table.path}/_staging-killed")
    assert values(table.read(), "id") == [0, 1]


def test_snapshot_remains_readable_after_overwrite(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([0, 1], [5])


def test_stream_reads_each_row_once_across_overwrite(spark, table, tmp_path):
    sink = Table(spark, str(tmp_path / "copy"), ID_SCHEMA)
    checkpoint = str(tmp_path / "checkpoint")

    def run_available_now():
        await_all(
            start_appending(
                table.stream(checkpoint), sink, checkpoint, AVAILABLE_NOW_TRIGGER
            )
        )

    table.create()
    run_available_now()
    table.append(spark.range(2))
    run_available_now()
    table.append(spark.range(2, 3))
    table.replace(table.read())
    table.append(spark.range(3, 4))
    run_available_now()
    assert values(sink.read(), "id") == [0, 1, 2, 3]


def test_missing_input_path_raises_and_is_not_created(spark, tmp_path):
    missing_path = tmp_path / "mistyped"
    log = FolderLog(spark, str(missing_path))
    for read_log in (log.read, lambda: log.stream(str(tmp_path / "checkpoint"))):
        with pytest.raises(FileNotFoundError):
            read_log()
    assert not missing_path.exists()


def test_batch_name_rejects_path_traversal():
    with pytest.raises(ValueError):
        Batch("../elsewhere")


def test_state_table_prunes_only_generations_from_current_run(spark, tmp_path):
    path = str(tmp_path / "carried")
    StateTable(spark, path, ID_SCHEMA).hand_over(spark.range(1), Batch("job", 0))
    reopened_table = StateTable(spark, path, ID_SCHEMA)
    for batch_id in (1, 2, 3, 4, 5, 5):
        reopened_table.hand_over(
            reopened_table.read().selectExpr("id + 1 AS id"), Batch("job", batch_id)
        )
    assert values(reopened_table.read(), "id") == [5]
    assert len(list(Path(path).glob("generation=*"))) == 1 + StateTable.KEPT_GENERATIONS


def test_keyed_table_upserts_and_accumulates_rows(spark, tmp_path, either_plan):
    table = KeyedTable(spark, str(tmp_path / "keyed"), COUNTS_SCHEMA, ["key"])
    table.upsert(make_counts_df(spark, ("a", 1), ("b", 1), (None, 1)))
    table.upsert(make_counts_df(spark, ("a", 5)))
    table.compact()
    for _ in range(2):
        table.accumulate(
            make_counts_df(spark, ("a", 2), (None, 2), ("c", 2)), Batch("job")
        )
    assert values(table.read(), "key", "total") == [
        (None, 3),
        ("a", 7),
        ("b", 1),
        ("c", 2),
    ]


def test_temporary_folder_is_under_checkpoint_dir_and_removed_on_exit(spark):
    with temporary_folder(spark, "work") as folder:
        assert Path(folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert stored(spark.range(3), folder).count() == 3
    assert not Path(folder).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_discard_ignores_folders_it_does_not_own(spark, tmp_path):
    HadoopFileSystem(spark, str(tmp_path)).discard(str(tmp_path))
    assert tmp_path.exists()


def test_open_log_resolves_uri_to_kafka_topic_or_folder(spark):
    kafka_log = open_log(
        spark, "kafka://one:9092,two:9092/payments?maxOffsetsPerTrigger=10"
    )
    assert kafka_log == KafkaLog(
        spark, "one:9092,two:9092", "payments", {"maxOffsetsPerTrigger": "10"}
    )
    assert isinstance(open_log(spark, "/archive/payments"), FolderLog)


def test_kafka_log_streams_messages_from_earliest_offset(spark):
    # Mock the Kafka connector with one synthetic record that matches its schema.
    record_df = spark.sql(
        "SELECT x'6b' AS key, x'7b7d' AS value, 'payments' AS topic, 2 AS partition,"
        " 9L AS offset, timestamp_seconds(0) AS timestamp, 0 AS timestampType"
    )
    reader = Mock(**{"load.return_value": record_df})
    reader.format.return_value = reader.options.return_value = reader
    log = open_log(SimpleNamespace(readStream=reader), "kafka://one:9092/payments")

    messages = log.stream("unused")
    assert messages.schema.simpleString() == MESSAGE.simpleString()
    assert values(messages, "kafka_value", "kafka_partition", "kafka_offset") == [
        (b"{}", 2, 9)
    ]
    assert {
        k: v for call in reader.options.call_args_list for k, v in call.kwargs.items()
    } == {
        "subscribe": "payments",
        "startingOffsets": "earliest",
        "kafka.bootstrap.servers": "one:9092",
    }
