"""Fault injection, crash recovery and live reconciliation drills for real jobs in a scratch lake."""

from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    count,
    element_at,
    explode,
    lit,
    zeroifnull,
)

from swipelake.functions.draws import DEFAULT_SEED
from swipelake.functions.measures import sum_or_zero
from swipelake.jobs import chain
from swipelake.jobs.gate import (
    check_committed,
    get_committed_offsets,
    read_layers,
    run_reconciliation,
)
from swipelake.jobs.upkeep import overwrite_cleaned_layers
from swipelake.lake import Lake
from swipelake.operators import reconcile
from swipelake.operators.cleaning import to_bronze
from swipelake.operators.faults import DEFAULT_RATES, FAULTS, FaultRates, inject_faults
from swipelake.operators.messages import extract_transaction_id
from swipelake.sources.ledger import append_ledger, read_ledger
from swipelake.sources.message_log import FolderLog, MessageLog, Outbox
from swipelake.sources.scratch import FAST_PARQUET_OPTIONS, stored
from swipelake.sources.tables import Batch, BatchTable
from swipelake.streaming.clean import start_cleaning
from swipelake.streaming.replay import (
    compute_slice_boundaries,
    slice_in_order,
    replaying,
    assign_slices,
)
from swipelake.streaming.runner import AVAILABLE_NOW_TRIGGER, await_all, running

_LAYER_ROWS = ("bronze_rows", "silver_rows", "quarantine_rows")


class PlannedCrash(RuntimeError):
    """Raised by the crash drill to simulate a job failure."""


class _CrashingTable(BatchTable):
    """Commits a batch, then fails the job before it can write anything else."""

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        super().append(df, batch)
        raise PlannedCrash(f"after the write to {self.path}")


def run_cleaning_with_crash(lake: Lake) -> None:
    """Run the cleaning job and fail its next batch between the Silver and Quarantine writes."""
    checkpoint = lake.checkpoint("silver")
    silver = _CrashingTable(lake.spark, lake.silver.path, lake.silver.schema)
    bronze = lake.bronze.stream(checkpoint)
    try:
        await_all(
            start_cleaning(
                bronze,
                silver,
                lake.quarantine,
                checkpoint,
                AVAILABLE_NOW_TRIGGER,
                lake.rules,
            )
        )
    except StreamingQueryException as error:
        if PlannedCrash.__name__ not in str(error):
            raise
    else:
        raise RuntimeError("the cleaning had no batch to crash in")


def run_crash_drill(
    messages: DataFrame, lake: Lake, min_batches: int = 3, crash_batch: int = 2
) -> DataFrame:
    """Ingest and clean `messages`, stopping after each batch and crashing in batch `crash_batch`.

    Returns the number of copies of each log position in each layer.
    """
    with replaying(slice_in_order(messages, at_least=min_batches)) as replay:
        crash_batch = min(crash_batch, len(replay.waiting))
        for batch_no in range(1, len(replay.waiting) + 1):
            replay.deliver()
            await_all(chain.ingest(lake, *replay.streams, AVAILABLE_NOW_TRIGGER))
            if batch_no == crash_batch:
                run_cleaning_with_crash(lake)
            await_all(chain.clean(lake, AVAILABLE_NOW_TRIGGER))
    layers = {
        name: lake.layer(name).read() for name in ("bronze", "silver", "quarantine")
    }
    return reconcile.count_copies_by_position(messages, **layers)


def run_live_reconciliation_drill(
    messages: DataFrame, lake: Lake, num_checks: int = 3
) -> DataFrame:
    """Reconcile committed data while the jobs process the next slice of the log.

    The checks are evenly spaced over the log's offsets, regardless of batch boundaries, and the
    last one covers the whole log. Returns one row per check, numbered by `check_no`.
    """
    offset_range = messages.agg(
        *(zeroifnull(agg_fn("kafka_offset")) for agg_fn in (F.min, F.max))
    )
    first, last = offset_range.first()
    check_offsets = [
        first + (last - first) * check_no // num_checks
        for check_no in range(1, num_checks + 1)
    ]
    boundaries = sorted(
        {
            *check_offsets,
            *compute_slice_boundaries(messages, "kafka_offset", at_least=1),
        }
    )
    results = []
    with replaying(
        assign_slices(messages, "kafka_offset", boundaries)
    ) as replay, running() as queries:
        replay.deliver()
        queries.append(chain.ingest(lake, *replay.streams))
        queries.append(chain.clean(lake))

        def deliver_next_if_due(max_offset: int) -> bool:
            is_due = (
                bool(replay.waiting) and boundaries[replay.waiting[0]] <= max_offset
            )
            return is_due and replay.deliver()

        for check_no, (offset, next_offset) in enumerate(
            pairwise([*check_offsets, last]), start=1
        ):
            has_more = True
            while has_more:
                for query in queries:
                    query.processAllAvailable()
                has_more = deliver_next_if_due(offset)
            committed_offsets = get_committed_offsets(lake)
            deliver_next_if_due(next_offset)
            # Progress past the committed offsets depends on timing, so drop `unchecked_rows`.
            result = check_committed(lake, committed_offsets).drop("unchecked_rows")
            results.append(stored(result.select(lit(check_no).alias("check_no"), "*")))
    return reconcile.union_by_name(*results)


def send_with_faults(
    payments: DataFrame,
    message_log: MessageLog | Outbox,
    ledger_path: str,
    rates: FaultRates = DEFAULT_RATES,
    seed: int = DEFAULT_SEED,
) -> None:
    """Publish `payments` with injected faults, writing the ledger first so no fault goes unrecorded."""
    messages, ledger = inject_faults(payments, rates, seed)
    append_ledger(ledger, ledger_path)
    message_log.publish(messages)


def reconcile_sent_messages(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the fault type, message count and ledger line count for each payment."""
    message_counts = messages.groupBy(
        extract_transaction_id().alias("transaction_id")
    ).count()
    ledger_summary = ledger.groupBy("transaction_id").agg(
        F.max("event_type").alias("fault"),
        F.max("detail").alias("detail"),
        count("*").alias("lines"),
    )
    return message_counts.join(ledger_summary, "transaction_id", "full").select(
        "transaction_id",
        coalesce("fault", lit("clean")).alias("fault"),
        "detail",
        zeroifnull("count").alias("message_count"),
        zeroifnull("lines").alias("ledger_lines"),
    )


def run_fault_drill(
    payments: DataFrame,
    lake: Lake,
    rates: FaultRates = DEFAULT_RATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Send `payments` with faults, clean the messages, and count each layer's rows by fault type."""
    message_log = FolderLog(lake.spark, lake.path("log"))
    send_with_faults(payments, message_log, lake.path("ledger"), rates, seed)
    to_bronze(message_log.read()).write.options(**FAST_PARQUET_OPTIONS).parquet(
        lake.bronze.path
    )
    overwrite_cleaned_layers(lake.bronze.read(), lake)
    result = run_reconciliation(lake)

    ledger = read_ledger(lake.spark, lake.path("ledger"))
    layers = dict(zip(_LAYER_ROWS, read_layers(lake), strict=True))
    # Encode faults by list position, because max() on strings forces a sort-based aggregation.
    faults = lit(list(FAULTS))
    occurrences = reconcile.union_by_name(
        ledger.select(
            "transaction_id", array_position(faults, ledger.event_type).alias("place")
        ),
        *(
            df.select("transaction_id", lit(1).alias(count_col))
            for count_col, df in {"payments": payments, **layers}.items()
        ),
    )
    count_cols = ("payments", *_LAYER_ROWS)
    fault_index = coalesce(F.max("place").cast("int"), lit(FAULTS.index("clean") + 1))
    counts_by_payment = occurrences.groupBy("transaction_id").agg(
        element_at(faults, fault_index).alias("fault"),
        *(count(count_col).alias(count_col) for count_col in count_cols),
    )
    all_faults = lake.spark.range(1).select(explode(faults).alias("fault"))
    return (
        reconcile.union_by_name(counts_by_payment, all_faults)
        .groupBy("fault")
        .agg(*(sum_or_zero(count_col).alias(count_col) for count_col in count_cols))
        .withColumn("gate_passed", lit(result.passed))
    )
