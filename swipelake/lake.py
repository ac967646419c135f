"""The layer tables and checkpoints of one deployment."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from swipelake import schemas
from swipelake.functions.rules import DEFAULT_RULES, Rule
from swipelake.operators.metrics import WATERMARK_DELAY
from swipelake.sources.delta import DeltaTable
from swipelake.sources.message_log import batch_limit
from swipelake.sources.tables import BatchTable, Table

GOLD_SCHEMAS = {
    "merchant_metrics": schemas.MERCHANT_METRICS,
    "velocity_alerts": schemas.VELOCITY_ALERTS,
    "daily_summary": schemas.DAILY_SUMMARY,
}
LAYERS = ("bronze", "silver", "quarantine", *GOLD_SCHEMAS)

# The last offset committed by both Silver and Quarantine, per cleaned batch and log partition.
PROGRESS = schemas.columns(kafka_partition=schemas.INT, last_offset=schemas.LONG)
# Records released from Quarantine, with the repaired values that made them valid.
REPAIR = schemas.columns(
    kafka_partition=schemas.INT,
    kafka_offset=schemas.LONG,
    amount=schemas.DOUBLE,
    currency=schemas.TEXT,
)


@dataclass(frozen=True)
class Lake:
    """Lake tables and settings. Paths default to `<root>/<name>` unless overridden in `locations`.

    `delay` is the watermark delay in broker time. Cleaning, monitoring and reconciliation share the
    validation `rules`. With `batch_rows`, streams process a backlog in batches of about that size,
    and each write to Silver is sorted by time so that it can be split into batches.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)
    delta: bool = False
    delay: timedelta = WATERMARK_DELAY
    rules: Sequence[Rule] = DEFAULT_RULES
    batch_rows: int | None = None

    @property
    def batch_limit(self) -> dict[str, str]:
        return batch_limit(self.batch_rows)

    def path(self, name: str) -> str:
        return self.locations.get(name, f"{self.root}/{name}")

    def checkpoint(self, job: str) -> str:
        return f"{self.path('checkpoints')}/{job}"

    def sink_table(self, name: str, schema: StructType) -> Table:
        """Return a table that a single stream appends to."""
        return (DeltaTable if self.delta else Table)(
            self.spark, self.path(name), schema
        )

    def batch_table(self, name: str, schema: StructType) -> BatchTable | DeltaTable:
        """Return a table that is written one batch at a time."""
        return (DeltaTable if self.delta else BatchTable)(
            self.spark, self.path(name), schema
        )

    @property
    def bronze(self) -> Table:
        return self.sink_table("bronze", schemas.BRONZE)

    @property
    def silver(self) -> BatchTable | DeltaTable:
        if self.delta or not self.batch_rows:
            return self.batch_table("silver", schemas.CLEANED)
        path = self.path("silver")
        return BatchTable(self.spark, path, schemas.CLEANED, order_by="kafka_timestamp")

    @property
    def quarantine(self) -> BatchTable | DeltaTable:
        return self.batch_table("quarantine", schemas.CLEANED)

    @property
    def progress(self) -> BatchTable | DeltaTable:
        return self.batch_table("progress", PROGRESS)

    @property
    def repairs(self) -> BatchTable | DeltaTable:
        return self.batch_table("repairs", REPAIR)

    def gold(self, name: str) -> Table:
        return self.sink_table(name, GOLD_SCHEMAS[name])

    def corrections(self, name: str) -> BatchTable | DeltaTable:
        """Return the corrections table that overrides Gold table `name`; see `jobs.restate`."""
        revision_schema = schemas.columns(
            revision=schemas.LONG, retracted=schemas.BOOLEAN
        )
        return self.batch_table(
            f"corrections/{name}", schemas.columns(GOLD_SCHEMAS[name], revision_schema)
        )

    def follower(self, name: str, layer: str = "silver") -> str:
        """Return the name used for a downstream consumer's table and checkpoint.

        The name changes when `layer` is rebuilt, so the consumer starts from scratch.
        """
        edition = self.layer(layer).edition()
        return f"{name}-{edition}" if edition else name

    def layer(self, name: str) -> Table:
        """Return the table for `name`, which can be any of `LAYERS`."""
        return self.gold(name) if name in GOLD_SCHEMAS else getattr(self, name)
