"""Tests for the Kafka, Delta and console sinks. Mocks record the Kafka and Delta calls."""

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from swipelake.operators.messages import encode
from swipelake.schemas import ARRIVAL_ORDER, PAYMENT
from swipelake.sources.delta import DeltaTable
from swipelake.sources.merging import insert_new
from swipelake.sources.message_log import Outbox, open_log
from swipelake.sources.tables import Batch
from swipelake.streaming.ingest import start_preview
from tests.rows import (
    StreamingJobRunner,
    at,
    make_bronze_df,
    make_kafka_df,
    make_payload,
    get_physical_plan,
    collect_records,
    values,
)


class RecordingWriter:
    """Mock for `DataFrame.write` that records each call's arguments by method name."""

    def __init__(self, rows):
        self.rows, self.asked = rows, {}

    def __getattr__(self, name):
        assert hasattr(DataFrameWriter, name)

        def record_call(*args, **kwargs):
            self.asked |= kwargs | ({name: args} if name != "options" else {})
            return self

        return record_call


@pytest.fixture
def writes(spark, monkeypatch):
    writers = []

    def mock_write(rows):
        writers.append(RecordingWriter(rows))
        return writers[-1]

    monkeypatch.setattr(type(spark.range(0)), "write", property(mock_write))
    return writers


def test_kafka_publish_orders_messages_by_timestamp_per_key(spark, writes):
    payments_df = make_bronze_df(
        spark, *({"kafka_timestamp": at(seconds=-n)} for n in range(3))
    )
    open_log(spark, "kafka://broker:9092/payments?kafka.acks=all").publish(
        encode(payments_df)
    )
    (writer,) = writes
    assert writer.asked == {
        "format": ("kafka",),
        "mode": ("append",),
        "option": ("topic", "payments"),
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.acks": "all",
        "save": (),
    }
    messages = collect_records(
        writer.rows.selectExpr("key", "get_json_object(value, '$.transaction_id') id")
    )
    assert messages == [{"key": "card", "id": f"t000{i}"} for i in (2, 1, 0)]


def test_outbox_write_avoids_shuffle(spark, writes, tmp_path):
    Outbox(spark, str(tmp_path)).publish(encode(make_bronze_df(spark, {}, {})))
    assert "Exchange" not in get_physical_plan(writes[0].rows)


def test_delta_append_sets_idempotent_write_options(spark, writes, tmp_path):
    DeltaTable(spark, str(tmp_path), PAYMENT).append(
        make_bronze_df(spark, {}), Batch("job", 7)
    )
    expected_args = {"txnAppId": "job", "txnVersion": 7, "save": (str(tmp_path),)}
    assert writes[0].asked == {
        "format": ("delta",),
        "mode": ("append",),
        **expected_args,
    }
    assert writes[0].rows.columns == PAYMENT.names


def test_delta_merge_inserts_first_row_per_key(spark, writes, tmp_path, monkeypatch):
    merge_calls = []
    monkeypatch.setattr(
        SparkSession, "sql", lambda _, query, new: merge_calls.append((query, new))
    )
    source_df = make_bronze_df(
        spark, {"transaction_id": "a"}, {"transaction_id": "a"}, {}
    )
    insert_new(
        DeltaTable(spark, str(tmp_path), PAYMENT),
        source_df,
        ["transaction_id"],
        ARRIVAL_ORDER,
    )
    ((statement, deduplicated_df),) = merge_calls
    assert writes[0].asked["mode"] == ("ignore",) and values(
        deduplicated_df, "kafka_offset"
    ) == [0, 2]
    assert statement.endswith("= new.transaction_id WHEN NOT MATCHED THEN INSERT *")
    parser = spark._jsparkSession.sessionState().sqlParser()
    assert (
        parser.parsePlan(statement.format(new="batch")).nodeName() == "MergeIntoTable"
    )


def test_preview_writes_every_message_to_console_sink(spark, tmp_path):
    query = StreamingJobRunner(start_preview, tmp_path).run(
        make_kafka_df(spark, make_payload(), None, "made-up junk")
    )
    sink = query.lastProgress.sink
    assert "Console" in sink.description and sink.numOutputRows == 3
