"""Test data builders and helpers. All payments and payloads in the tests are synthetic."""

import json
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from swipelake.schemas import BRONZE, EVENT, MESSAGE
from swipelake.sources.tables import Table
from swipelake.streaming.replay import ephemeral_stream_conf
from swipelake.streaming.runner import AVAILABLE_NOW_TRIGGER, await_all

NAN = float("nan")
INFINITY = float("inf")
MIDNIGHT = datetime(2026, 10, 1, tzinfo=UTC)


def at(**elapsed: float) -> datetime:
    return MIDNIGHT + timedelta(**elapsed)


def make_event(**overrides) -> dict:
    defaults = {
        "schema_version": 1,
        "transaction_id": "t",
        "card_id": "card",
        "merchant_id": "shop",
        "amount": 10.0,
        "currency": "INR",
        "channel": "POS",
        "country": "IN",
        "status": "APPROVED",
        "event_time": MIDNIGHT.isoformat(),
    }
    return defaults | overrides


def make_payload(**overrides) -> str:
    return json.dumps(make_event(**overrides))


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_bronze_df(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build one Bronze row per override dict, defaulting to valid rows with unique IDs and increasing offsets."""
    rows = []
    for offset, overrides in enumerate(row_overrides):
        kafka_metadata = {
            "kafka_partition": 0,
            "kafka_offset": offset,
            "kafka_timestamp": MIDNIGHT,
        }
        row = make_event(transaction_id=f"t{offset:04}") | kafka_metadata | overrides
        raw_json = json.dumps({name: row[name] for name in EVENT.names})
        rows.append({"raw_json": raw_json, "ingested_at": row["kafka_timestamp"]} | row)
    return make_df(spark, BRONZE, rows)


def make_kafka_df(
    spark: SparkSession, *payloads: str | None, first_offset: int = 0
) -> DataFrame:
    rows = [
        {
            "kafka_value": payload if payload is None else payload.encode(),
            "kafka_partition": 0,
            "kafka_offset": offset,
            "kafka_timestamp": at(seconds=offset),
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]
    return make_df(spark, MESSAGE, rows)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns).orderBy(*columns))
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]


class StreamingJobRunner:
    """Feed input batches to a `start_*` job, restarting it from its checkpoint on each run."""

    def __init__(self, start, folder: Path, **job_kwargs):
        self.start = start
        self.folder = folder
        self.arguments = job_kwargs
        self.checkpoint = str(folder / "checkpoint")
        self.inboxes: dict[int, Table] = {}

    def run(self, *input_dfs: DataFrame) -> StreamingQuery:
        for index, df in enumerate(input_dfs):
            source = Table(
                df.sparkSession, str(self.folder / f"inbox-{index}"), df.schema
            )
            df.write.mode("append").parquet(source.path)
            self.inboxes[index] = source
        streams = [source.stream(self.checkpoint) for source in self.inboxes.values()]
        with ephemeral_stream_conf(streams[0].sparkSession):
            query = self.start(
                *streams,
                checkpoint=self.checkpoint,
                trigger=AVAILABLE_NOW_TRIGGER,
                **self.arguments,
            )
        await_all(query)
        return query

    def repeat_last_batch(self) -> None:
        """Replay the last micro-batch, simulating a crash between its write and its commit."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        assert self.run().recentProgress[0].batchId == last_batch_id


def list_data_files(folder: str | Path) -> list[Path]:
    return sorted(Path(folder).rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def state_rows(query: StreamingQuery) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
