"""Incremental cleaning of Bronze into Silver and Quarantine."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipelake.functions.rules import DEFAULT_RULES, Rule, is_valid
from swipelake.operators.cleaning import (
    PAYMENT_KEY,
    filter_valid,
    filter_rejected,
    to_bronze,
    validate,
)
from swipelake.operators.keyed import prefilter_by_keys
from swipelake.operators.merchants import enrich_with_merchants
from swipelake.operators.metrics import WATERMARK_DELAY, apply_watermark
from swipelake.schemas import ARRIVAL_ORDER, POSITION
from swipelake.sources.merging import insert_new
from swipelake.sources.scratch import cached
from swipelake.sources.tables import Batch, BatchTable, Table
from swipelake.streaming.repeats import deduplicate_within_watermark
from swipelake.streaming.replay import in_time_slices
from swipelake.streaming.runner import (
    CONTINUOUS_BATCH_TRIGGER,
    Trigger,
    start_appending,
    start_foreach_batch,
)


def start_cleaning(
    bronze: DataFrame,
    silver: BatchTable,
    quarantine: BatchTable,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
    rules: Sequence[Rule] = DEFAULT_RULES,
    merchants: Callable[[], DataFrame] | None = None,
    progress: BatchTable | None = None,
    batch_rows: int | None = None,
) -> StreamingQuery:
    """Write each transaction's first valid delivery to Silver, and invalid ones to Quarantine.

    One query writes both tables, so Bronze is read once and the job stops if either write fails.
    Writes are idempotent per batch, so a restart between them creates no duplicates. If given,
    `merchants` reloads the merchant list for each batch to enrich Silver rows, and `progress`
    records the offsets committed to both tables for reconciliation. A backlog larger than
    `batch_rows` is split into several Silver writes; see `in_time_slices`.
    """

    def enrich(new_df: DataFrame) -> DataFrame:
        return (
            new_df if merchants is None else enrich_with_merchants(new_df, merchants())
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with in_time_slices(batch_df, batch, batch_rows) as (validated_df, slices):
            for slice_df, slice_batch in slices:
                insert_new(
                    silver,
                    filter_valid(slice_df),
                    PAYMENT_KEY,
                    ARRIVAL_ORDER,
                    slice_batch,
                    enrich,
                )
            _append_rejects(validated_df, quarantine, batch)
            if progress is not None:
                last_offset = F.max("kafka_offset").alias("last_offset")
                progress.append(
                    validated_df.groupBy("kafka_partition").agg(last_offset), batch
                )

    silver.create()
    return start_foreach_batch(
        validate(bronze, rules), process_batch, checkpoint, trigger
    )


def start_enriched_cleaning(
    messages: DataFrame,
    merchants: Callable[[], DataFrame],
    silver: BatchTable,
    quarantine: BatchTable,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
    rules: Sequence[Rule] = DEFAULT_RULES,
    batch_rows: int | None = None,
) -> StreamingQuery:
    """Parse, clean and enrich messages in one job. `silver` uses the `schemas.ENRICHED` schema."""
    bronze = to_bronze(messages)
    return start_cleaning(
        bronze,
        silver,
        quarantine,
        checkpoint,
        trigger,
        rules,
        merchants,
        batch_rows=batch_rows,
    )


def start_quarantine(
    bronze: DataFrame,
    table: BatchTable,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> StreamingQuery:
    """Write only to Quarantine, for example to test new rules alongside the live cleaning job."""

    def process_batch(rejected_df: DataFrame, batch: Batch) -> None:
        with cached(rejected_df):
            _append_rejects(rejected_df, table, batch)

    return start_foreach_batch(
        filter_rejected(validate(bronze, rules)), process_batch, checkpoint, trigger
    )


def _append_rejects(
    validated_df: DataFrame, quarantine: BatchTable, batch: Batch
) -> None:
    rejected_df = filter_rejected(validated_df)
    if rejected_df.isEmpty():
        return
    # A rebuild may have run ahead of the stream and already written these rows.
    if (rebuilt_df := quarantine.read_rebuilt()) is not None:
        existing_df = prefilter_by_keys(
            rebuilt_df.select(*POSITION), rejected_df.select(*POSITION)
        )
        rejected_df = rejected_df.join(existing_df, list(POSITION), "left_anti")
    quarantine.append(rejected_df, batch)


def start_bounded_dedup(
    bronze: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
    delay: timedelta = WATERMARK_DELAY,
    time: str = "kafka_timestamp",
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> StreamingQuery:
    """Append valid deliveries, deduplicated by ID within the watermark `delay`.

    Unlike `start_cleaning`, this never reads its output. However, later duplicates are not
    detected, and rows more than `delay` late on column `time` are dropped. If broker timestamps
    arrive out of order, watermark on `ingested_at` instead.
    """
    valid_df = apply_watermark(bronze.where(is_valid(rules)), time, delay)
    return start_appending(
        deduplicate_within_watermark(valid_df, *PAYMENT_KEY), table, checkpoint, trigger
    )
