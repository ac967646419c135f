"""A keyed, partitioned message log backed by a Kafka topic or an equivalent Parquet directory.

Both backends return `schemas.MESSAGE` rows and accept `(message_key, payload, sent_at,
transaction_id)` rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipelake.operators.messages import assign_positions
from swipelake.schemas import BINARY, MESSAGE, TIME, columns
from swipelake.sources.scratch import FAST_PARQUET_OPTIONS
from swipelake.sources.tables import BYTE_LIMIT, Table

DEFAULT_PARTITIONS = 3
# Approximate on-disk size of one message, in any layer.
_MESSAGE_BYTES = 150
_OUTGOING = columns(kafka_key=BINARY, kafka_value=BINARY, kafka_timestamp=TIME)


def batch_limit(max_messages: int | None) -> dict[str, str]:
    """Return options that limit a Kafka or file source micro-batch to about `max_messages`."""
    if not max_messages:
        return {}
    return {
        "maxOffsetsPerTrigger": str(max_messages),
        BYTE_LIMIT: str(max_messages * _MESSAGE_BYTES),
    }


class FolderLog:
    """A file-based message log for archives, replays and load tests."""

    def __init__(
        self, spark: SparkSession, path: str, partitions: int = DEFAULT_PARTITIONS
    ):
        self.table = Table(spark, path, MESSAGE)
        self.partitions = partitions

    def read(self) -> DataFrame:
        return self.table.read_existing()

    def stream(
        self, checkpoint: str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        return self.table.stream(checkpoint, options)

    def publish(self, messages_df: DataFrame) -> None:
        """Append `messages_df`, continuing from each partition's last offset."""
        existing_df = self.read() if self.table.exists() else None
        records_df = assign_positions(messages_df, self.partitions, existing_df)
        records_df.write.mode("append").parquet(self.table.path)


class Outbox:
    """Keyed message files for another system to load. Omitting offsets avoids a shuffle."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _OUTGOING)

    def read(self) -> DataFrame:
        return self.table.read_existing()

    def publish(self, messages_df: DataFrame) -> None:
        key, value = (col(name).cast("binary") for name in ("message_key", "payload"))
        records_df = messages_df.select(key, value, "sent_at").toDF(*_OUTGOING.names)
        records_df.write.options(**FAST_PARQUET_OPTIONS).mode("append").parquet(
            self.table.path
        )


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self._load(self.spark.read, {})

    def stream(
        self, checkpoint: str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Stream the topic from its earliest offsets, or resume from `checkpoint`."""
        return self._load(self.spark.readStream, options or {})

    def publish(self, messages_df: DataFrame) -> None:
        """Publish `messages_df` with at-least-once delivery.

        Kafka preserves order only per producer and partition, so all messages for a key are sent
        by a single task to a single partition.
        """
        sorted_df = messages_df.repartition("message_key").sortWithinPartitions(
            "sent_at", "transaction_id"
        )
        records_df = sorted_df.select(
            col("message_key").alias("key"), col("payload").alias("value")
        )
        writer = (
            records_df.write.format("kafka").mode("append").option("topic", self.topic)
        )
        writer.options(**self._connection()).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader, options: Mapping[str, str]) -> DataFrame:
        reader = reader.format("kafka").options(
            subscribe=self.topic, startingOffsets="earliest"
        )
        records_df = reader.options(**options).options(**self._connection()).load()
        return records_df.select(
            *(col(n.removeprefix("kafka_")).alias(n) for n in MESSAGE.names)
        )


MessageLog = FolderLog | KafkaLog


def open_log(
    spark: SparkSession, uri: str, partitions: int = DEFAULT_PARTITIONS
) -> MessageLog:
    """Open the log at `uri`: either `kafka://host:port/topic?option=value` or a directory path."""
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FolderLog(spark, uri, partitions)
    return KafkaLog(
        spark, parts.netloc, parts.path.lstrip("/"), dict(parse_qsl(parts.query))
    )
