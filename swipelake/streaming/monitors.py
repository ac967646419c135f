"""Streaming monitors for reject rates, delivery counts and heavy-hitter merchants."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swipelake.functions.rules import DEFAULT_RULES, Rule
from swipelake.operators.metrics import (
    WATERMARK_DELAY,
    hourly_reject_rates,
    count_merchant_deliveries,
    apply_watermark,
)
from swipelake.operators.sketches import HEAVY_HITTER_COUNTERS, update_heavy_hitters
from swipelake.schemas import DOUBLE, LONG, TEXT, TIME, WINDOW, columns
from swipelake.sources.tables import Batch, StateTable, Table
from swipelake.streaming.runner import (
    CONTINUOUS_BATCH_TRIGGER,
    Trigger,
    start_appending,
    start_foreach_batch,
)

REJECT_RATE = columns(
    hour_start=TIME, deliveries=LONG, rejected=LONG, late=LONG, reject_rate=DOUBLE
)
DELIVERY_COUNT = columns(WINDOW, merchant_id=TEXT, delivery_count=LONG)


def start_reject_rates(
    bronze: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
    delay: timedelta = WATERMARK_DELAY,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> StreamingQuery:
    """Append the rejected and late delivery counts for each closed hourly window."""
    rates = hourly_reject_rates(apply_watermark(bronze, delay=delay), rules)
    return start_appending(rates, table, checkpoint, trigger)


def start_delivery_counts(
    bronze: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append delivery counts per merchant and window. Late rows for closed windows are dropped."""
    counts = count_merchant_deliveries(apply_watermark(bronze, delay=delay))
    return start_appending(counts, table, checkpoint, trigger)


def start_heavy_merchants(
    payments: DataFrame,
    table: StateTable,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
    counters: int = HEAVY_HITTER_COUNTERS,
) -> StreamingQuery:
    """Maintain a sketch of at most `counters` rows for `sketches.heavy_merchants`."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.hand_over(update_heavy_hitters(table.read(), batch_df, counters), batch)

    return start_foreach_batch(
        payments.select("merchant_id"), process_batch, checkpoint, trigger
    )
