"""Idempotent batch jobs that rebuild, backfill, repair and compact stored tables."""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, input_file_name, lit, pmod
from pyspark.sql.types import StructType

from swipelake.functions.clock import utc_date
from swipelake.functions.measures import published_measures
from swipelake.functions.rules import DEFAULT_RULES, Rule
from swipelake.lake import Lake
from swipelake.operators import cleaning
from swipelake.operators.cleaning import (
    PAYMENT_KEY,
    filter_valid,
    filter_rejected,
    validate,
)
from swipelake.operators.keyed import first_per_new_key
from swipelake.operators.metrics import aggregate_daily_totals
from swipelake.operators.skew import join_dimension
from swipelake.schemas import (
    ARRIVAL_ORDER,
    DATE,
    LONG,
    PAYMENT,
    POSITION,
    TEXT,
    TIME,
    TOTALS,
    columns,
)
from swipelake.sources.merging import insert_new
from swipelake.sources.scratch import cached
from swipelake.sources.tables import Batch, BatchTable, Table
from swipelake.sources.upserts import KeyedTable

TARGET_FILE_BYTES = 256 * 2**20


def overwrite_cleaned_layers(bronze: DataFrame, lake: Lake) -> None:
    """Overwrite Silver and Quarantine by cleaning all of `bronze`, discarding any repairs."""
    lake.silver.rebuild(cleaning.to_silver(bronze, lake.rules))
    lake.quarantine.rebuild(cleaning.to_quarantine(bronze, lake.rules))
    if lake.repairs.exists():
        lake.repairs.rebuild(lake.repairs.read().limit(0))


def reprocess_bronze(lake: Lake) -> None:
    """Reprocess all of Bronze, e.g. after the validation rules change. Bronze is not modified."""
    overwrite_cleaned_layers(lake.bronze.read_existing(), lake)


def rebuild(messages: DataFrame, lake: Lake) -> None:
    """Rebuild Silver and Quarantine from the raw message history, parsing it only once."""
    with cached(cleaning.to_bronze(messages)) as bronze:
        overwrite_cleaned_layers(bronze, lake)


def get_new_payments(
    bronze: DataFrame, existing: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the first valid delivery of each transaction ID that is not in `existing`."""
    return first_per_new_key(
        filter_valid(validate(bronze, rules)), existing, PAYMENT_KEY, ARRIVAL_ORDER
    )


def merge_backlog(
    bronze: DataFrame,
    silver: BatchTable,
    batch: Batch | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> None:
    """Insert valid payments that are not yet in Silver. Existing rows are never updated."""
    insert_new(
        silver, filter_valid(validate(bronze, rules)), PAYMENT_KEY, ARRIVAL_ORDER, batch
    )


def replay_quarantine(lake: Lake, batch: Batch | None = None) -> None:
    """Remove rows that `cleaning.repair` can fix from Quarantine and insert new ones into Silver.

    Bronze is immutable, so the repaired values are recorded for reconciliation. Quarantine is
    written last, so a rerun after an earlier crash only completes the remaining work.
    """
    with cached(cleaning.repair(lake.quarantine.read(), lake.rules)) as repaired_df:
        valid_df = filter_valid(repaired_df)
        lake.repairs.append(
            first_per_new_key(valid_df, lake.repairs.read(), POSITION, ARRIVAL_ORDER)
        )
        merge_backlog(valid_df, lake.silver, batch, lake.rules)
        lake.quarantine.rebuild(filter_rejected(repaired_df))


def publish_dead_letters(quarantine: DataFrame, dead_letters: BatchTable) -> None:
    """Insert a dead-letter record for each rejected log position that does not have one yet."""
    key_cols = ["source_partition", "source_offset"]
    insert_new(
        dead_letters, cleaning.dead_letters(quarantine), key_cols, ["rejection_reason"]
    )


def date_partitioned_table(
    spark: SparkSession, path: str, schema: StructType
) -> BatchTable:
    """Return a table with `schema`, partitioned by `payment_date` (the UTC date of broker time)."""
    return BatchTable(
        spark, path, columns(schema, payment_date=DATE), partition_by="payment_date"
    )


def compact(
    source: Table, target: BatchTable, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact `source` into large files in `target`, which may be the same table.

    Each date is split into files of about `file_bytes`, each written by its own task and sorted by
    time. Readers see the old data until the rewrite completes. If `target` defines `order_by`, its
    files are split by that sort order instead.
    """
    if target.order_by:
        target.replace(source.read(), max(1, math.ceil(source.size() / file_bytes)))
        return
    df = source.read().withColumn("payment_date", utc_date("kafka_timestamp"))
    counts_by_date = dict(df.groupBy("payment_date").count().collect())
    avg_row_bytes = source.size() / max(sum(counts_by_date.values()), 1)
    file_counts = [
        math.ceil(count * avg_row_bytes / file_bytes)
        for count in counts_by_date.values()
    ]
    *first_file_ids, total_files = accumulate(file_counts, initial=0)
    layout = pa.table(
        {
            "payment_date": pa.array(counts_by_date, pa.date32()),
            "_files": pa.array(file_counts, pa.int32()),
            "_first_file": pa.array(first_file_ids, pa.int32()),
        }
    )
    joined = join_dimension(df, source.spark.createDataFrame(layout), "payment_date")
    partition_id = col("_first_file") + pmod(F.hash(*ARRIVAL_ORDER), col("_files"))
    target.replace(
        joined.repartitionById(max(total_files, 1), partition_id).sortWithinPartitions(
            "payment_date", *ARRIVAL_ORDER
        )
    )


def describe_date_partitions(table: BatchTable) -> DataFrame:
    """Return per-date statistics for a `date_partitioned_table`.

    These are the row count, distinct ID count, total amount, time range and data file count.
    """
    df = table.read()
    partition_stats = df.groupBy("payment_date").agg(
        F.count("*").alias("row_count"),
        count_distinct("transaction_id").alias("distinct_ids"),
        F.sum("amount").alias("total_amount"),
        F.min("kafka_timestamp").alias("first_at"),
        F.max("kafka_timestamp").alias("last_at"),
    )
    files = df.select("payment_date", input_file_name().alias("file")).distinct()
    file_counts = files.groupBy("payment_date").agg(F.count("*").alias("file_count"))
    return partition_stats.join(file_counts, "payment_date")


class IncrementalDailySummary:
    """A daily summary updated incrementally from backlogs, however late their data arrives.

    Merged payments are stored in a separate table to deduplicate them across backlogs.
    """

    _KEY = columns(day_start=TIME, country=TEXT, channel=TEXT)

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        self.rules = rules
        summary_schema = columns(self._KEY, TOTALS, added_count=LONG)
        self.days = KeyedTable(spark, f"{path}/days", summary_schema, self._KEY.names)
        self.folded = BatchTable(spark, f"{path}/folded", PAYMENT)

    def open(self, silver: DataFrame) -> None:
        """Initialise the summary from `silver`. Does nothing if it is already initialised."""
        totals = aggregate_daily_totals(silver).withColumn(
            "added_count", lit(0).cast("long")
        )
        self.days.upsert(totals, Batch("opening"))

    def fold(self, backlog: DataFrame, silver: DataFrame, batch: Batch) -> None:
        """Merge payments from a Bronze `backlog` that are neither in `silver` nor already merged.

        Only summary rows that gain payments are written. Retry a failed call with the same `batch`.
        """
        existing_keys = silver.select(*PAYMENT_KEY).union(
            self.folded.read().select(*PAYMENT_KEY)
        )
        self.folded.append(get_new_payments(backlog, existing_keys, self.rules), batch)
        new_payments = self.folded.read_labelled().where(col("batch") == batch.label)
        totals = aggregate_daily_totals(new_payments).withColumn(
            "added_count", col("transaction_count")
        )
        self.days.accumulate(totals.drop("day_end"), batch)

    def read(self) -> DataFrame:
        return self.days.read().select(
            *self._KEY.names, *published_measures(), "added_count"
        )
