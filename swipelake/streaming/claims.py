"""Stream-stream join of claims to payments."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swipelake.operators.disputes import CLAIM_PERIOD, match_claims
from swipelake.operators.metrics import WATERMARK_DELAY, apply_watermark
from swipelake.operators.skew import HotKeys
from swipelake.schemas import DOUBLE, LONG, TEXT, TIME, columns
from swipelake.sources.tables import BatchTable, Table
from swipelake.streaming.repeats import deduplicate_within_watermark
from swipelake.streaming.runner import (
    CONTINUOUS_BATCH_TRIGGER,
    Trigger,
    start_appending,
)

CLAIM_MATCH = columns(
    dispute_id=LONG,
    transaction_id=TEXT,
    card_id=TEXT,
    merchant_id=TEXT,
    amount=DOUBLE,
    kafka_timestamp=TIME,
    reported_at=TIME,
    reason=TEXT,
)


def get_or_create_hot_ids(disputes: DataFrame, checkpoint: str) -> HotKeys:
    """Return the hot transaction IDs in `disputes`, computed once and saved under `checkpoint`."""
    spark = disputes.sparkSession
    hot_keys_table = BatchTable(
        spark, f"{checkpoint}/flooded", columns(key_hash=LONG, ways=LONG)
    )
    if not hot_keys_table.exists():
        salt_counts = HotKeys.find(
            disputes.dropna(subset="transaction_id"), "transaction_id"
        ).ways_by_hash
        arrays = [
            pa.array(values, pa.int64())
            for values in (salt_counts.keys(), salt_counts.values())
        ]
        hot_keys_table.replace(
            spark.createDataFrame(pa.table(arrays, hot_keys_table.schema.names))
        )
    return HotKeys(["transaction_id"], dict(hot_keys_table.read().collect()))


def start_claim_matching(
    payments: DataFrame,
    disputes: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
    period: timedelta = CLAIM_PERIOD,
    delay: timedelta = WATERMARK_DELAY,
    flooded: HotKeys | None = None,
) -> StreamingQuery:
    """Join deduplicated claims to payments from the preceding `period` and append the matches.

    Either stream may be out of order by up to `delay`. `flooded` holds the hot join keys (see
    `match_claims`) and must not change while `checkpoint` is in use.
    """
    watermarked_disputes = apply_watermark(
        disputes.dropna(subset="transaction_id"), "reported_at", delay
    )
    claims = deduplicate_within_watermark(watermarked_disputes, "dispute_id")
    matches = match_claims(
        apply_watermark(payments, delay=delay), claims, period, flooded
    )
    return start_appending(matches, table, checkpoint, trigger)
