"""Log health checks on ingested rows: offset gaps, partition load, ordering and stalls."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bit_or,
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    transform,
)

from swipelake.functions.bits import WORD_BITS, bit_mask, set_bit_positions
from swipelake.functions.clock import (
    HOUR,
    floor_div,
    floor_timestamp,
    period_number,
    seconds_between,
)
from swipelake.functions.measures import sum_or_zero
from swipelake.operators.messages import OFFSET_BLOCK
from swipelake.operators.ordered import add_preceding_aggregates
from swipelake.operators.skew import HotKeys, join_dimension
from swipelake.schemas import POSITION
from swipelake.sources.scratch import stored

STALL_THRESHOLD = timedelta(minutes=15)


def offset_gaps(bronze: DataFrame) -> DataFrame:
    """Return the missing ranges between ingested offsets for each log partition.

    Offsets are first packed into 64-bit masks, which deduplicates them and reduces shuffle size.
    Only the runs of set bits are then sorted.
    """
    offset = col("kafka_offset")
    base_offset = (offset - pmod(offset, WORD_BITS)).alias("base")
    bitmaps = bronze.groupBy("kafka_partition", base_offset).agg(
        bit_or(bit_mask(offset)).alias("present")
    )

    def find_run_boundaries(shifted_mask: Column) -> Column:
        boundary_bits = col("present").bitwiseAND(bitwise_not(shifted_mask))
        return transform(
            set_bit_positions(boundary_bits), lambda bit: col("base") + bit
        )

    run_bounds = arrays_zip(
        find_run_boundaries(shiftleft("present", 1)),
        find_run_boundaries(shiftrightunsigned("present", 1)),
    )
    runs = add_preceding_aggregates(
        bitmaps.select("kafka_partition", inline(run_bounds).alias("first", "last")),
        ["kafka_partition"],
        ["first"],
        floor_div(col("first"), WORD_BITS * OFFSET_BLOCK),
        bounded=True,
        reached=(F.max, col("last")),
    )
    gaps = runs.select(
        "kafka_partition",
        (col("reached") + 1).alias("first_missing"),
        (col("first") - 1).alias("last_missing"),
        (col("first") - col("reached") - 1).alias("missing_count"),
    )
    return gaps.where(col("missing_count") > 0)


def partition_health(bronze: DataFrame) -> DataFrame:
    """Return load, traffic share and ingestion lag per log partition and ingestion hour."""
    deliveries = bronze.select(
        *POSITION,
        floor_timestamp("ingested_at", HOUR).alias("hour_start"),
        octet_length("raw_json").alias("bytes"),
        seconds_between("kafka_timestamp", "ingested_at").alias("lag"),
    ).distinct()
    hour_total = F.sum(count("*")).over(Window.partitionBy("hour_start"))
    return deliveries.groupBy("hour_start", "kafka_partition").agg(
        count("*").alias("deliveries"),
        sum_or_zero("bytes").alias("payload_bytes"),
        (count("*") / hour_total).alias("share_of_hour"),
        avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def card_order_audit(bronze: DataFrame) -> DataFrame:
    """Count the distinct log partitions and out-of-order deliveries for each card."""
    card_events = bronze.dropna(subset="card_id").select(
        "card_id", *POSITION, "kafka_timestamp"
    )
    deliveries = add_preceding_aggregates(
        card_events.distinct(),
        HotKeys.find(card_events, "card_id", "kafka_partition"),
        ["kafka_offset"],
        floor_div(col("kafka_offset"), OFFSET_BLOCK),
        bounded=True,
        latest=(F.max, col("kafka_timestamp")),
    )
    card_stats = deliveries.groupBy("card_id").agg(
        count("*").alias("deliveries"),
        count_distinct("kafka_partition").alias("partition_count"),
        count_if(col("kafka_timestamp") < col("latest")).alias("out_of_order"),
    )
    is_ordered = (col("partition_count") == 1) & (col("out_of_order") == 0)
    return card_stats.withColumn("order_kept", is_ordered)


def summarize_ingestion_batches(df: DataFrame) -> DataFrame:
    """Return one row per `ingested_at`, summarizing the batches that precede it.

    `previous_at` is the previous batch's ingestion time, and `seen_until` is the maximum broker
    timestamp of all earlier batches. Both are null for the first batch.
    """
    return add_preceding_aggregates(
        df.groupBy("ingested_at").agg(F.max("kafka_timestamp").alias("seen_until")),
        [],
        ["ingested_at"],
        period_number("ingested_at", HOUR),
        bounded=True,
        previous_at=(F.max, col("ingested_at")),
        seen_until=(F.max, col("seen_until")),
    )


def ingestion_stalls(
    bronze: DataFrame, patience: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Find ingestion pauses during which a message waited for at least `patience`.

    Only messages that reached the broker during the pause count, so idle periods and late
    records with old broker timestamps are not reported as stalls.
    """
    threshold_seconds = patience.total_seconds()
    batches = summarize_ingestion_batches(bronze).select("ingested_at", "previous_at")
    pauses = stored(
        batches.where(
            seconds_between("previous_at", "ingested_at") >= threshold_seconds
        )
    )
    deliveries = bronze.select(*POSITION, "kafka_timestamp", "ingested_at")
    return (
        join_dimension(deliveries, pauses, "ingested_at", how="inner")
        .where(col("kafka_timestamp") > col("previous_at"))
        .groupBy(
            col("previous_at").alias("stalled_at"),
            col("ingested_at").alias("resumed_at"),
        )
        .agg(
            count_distinct(*POSITION).alias("waiting_deliveries"),
            F.max(seconds_between("kafka_timestamp", "ingested_at")).alias(
                "longest_wait_seconds"
            ),
        )
        .where(col("longest_wait_seconds") >= threshold_seconds)
    )
