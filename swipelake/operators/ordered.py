"""Skew-aware window operations that avoid processing a hot key's full history in one task."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lag,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from swipelake.functions.clock import MINUTE, period_number, shift_timestamp
from swipelake.operators.skew import SALT_BUCKETS, HotKeys, content_hash
from swipelake.session import planned_cores
from swipelake.sources.scratch import stored

_BLOCK = "_block"
_PART = "_part"
_CARRIED = "_carried"
_PARTS_PER_CORE = 2

PAYMENT_ORDER = ("kafka_timestamp", "transaction_id")


def minute_block(time: str = "kafka_timestamp") -> Column:
    """Return the standard one-minute `block` for time ordering (at most 1,440 per key per day)."""
    return period_number(time, MINUTE)


def add_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str] | HotKeys,
    order_by: Sequence[Column | str],
    block: Column,
    bounded: bool = False,
    **aggregates: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add running aggregates over all preceding rows with the same key, sorted by `order_by`.

    Each aggregate is `name=(agg_fn, value)`, where `agg_fn` is `F.sum`, `F.min` or `F.max`.
    The first row of each key gets null.

    Each key's rows are partitioned by `block`, a non-null number that must be non-decreasing in
    `order_by` order. Blocks are scanned independently, each seeded with a carry-in row that
    aggregates the earlier blocks; only these summaries are shuffled to a single task. If `keys`
    is a `HotKeys`, only hot keys are split and summarized. Skewed blocks are detected and split
    further unless their size is `bounded`, as with a range of distinct offsets.
    """
    df = df.withColumns({name: value for name, (_, value) in aggregates.items()})

    def build_running_aggs(
        partition_cols: Sequence[str], *sort_cols: Column | str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
        }

    if isinstance(keys, HotKeys):
        hot_keys, keys = keys, keys.keys
        if not hot_keys:
            return df.withColumns(build_running_aggs(keys, *order_by))
        df = hot_keys.mark(df)
        block = when(col(SALT_BUCKETS).isNotNull(), block)
    df = df.withColumn(_BLOCK, block).drop(SALT_BUCKETS)
    df = _add_null_part(df) if bounded else _split_skewed_blocks(df, keys, order_by)

    carry_in_rows = (
        df.dropna(how="all", subset=[_BLOCK, _PART])
        .groupBy(*keys, _BLOCK, _PART)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns({**build_running_aggs(keys, _BLOCK, _PART), _CARRIED: lit(True)})
    )
    return (
        df.withColumn(_CARRIED, lit(False))
        .unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns(
            build_running_aggs([*keys, _BLOCK, _PART], desc(_CARRIED), *order_by)
        )
        .where(~col(_CARRIED))
        .drop(_BLOCK, _PART, _CARRIED)
    )


def add_lag_columns(
    payments: DataFrame,
    keys: Sequence[str],
    lookback: timedelta,
    value: Column,
    lag_cols: Sequence[str],
    workspace: str | None = None,
) -> DataFrame:
    """Add successive lags of `value` per key as the columns `lag_cols`, starting with lag 1.

    A lag is null if that payment is more than `lookback` earlier. This allows time blocks to be
    processed independently in a single shuffle, with payments near the end of a block replicated
    into the next. When a skewed block is split, the last few payments of each sub-partition are
    replicated likewise. Sub-partitions are materialized in scratch space, or in the `workspace`
    directory, which must outlive the result.
    """
    timestamp = col("kafka_timestamp")
    block_length = 4 * lookback
    source_block = period_number(timestamp, block_length)
    blocks = sequence(
        source_block, period_number(shift_timestamp(timestamp, lookback), block_length)
    )
    df = payments.withColumn(_BLOCK, explode(blocks))
    df = _split_skewed_blocks(df, keys, PAYMENT_ORDER, workspace)

    part_id, max_lag = col(_PART), len(lag_cols)
    window = Window.partitionBy(*keys, _BLOCK, _PART)
    overlap_rows = (
        df.where(part_id.isNotNull())
        .withColumn(
            "_age", row_number().over(window.orderBy(*map(desc, PAYMENT_ORDER)))
        )
        .where(col("_age") <= max_lag)
        .withColumn(_PART, explode(sequence(part_id + 1, part_id + max_lag)))
    )

    def build_lag(offset: int) -> Column:
        ordered_window = window.orderBy(*PAYMENT_ORDER)
        in_lookback = lag(timestamp, offset).over(ordered_window) >= shift_timestamp(
            timestamp, -lookback
        )
        return when(in_lookback, lag(value, offset).over(ordered_window))

    return (
        df.unionByName(overlap_rows, allowMissingColumns=True)
        .withColumns(
            {name: build_lag(offset) for offset, name in enumerate(lag_cols, start=1)}
        )
        .where((col(_BLOCK) == source_block) & col("_age").isNull())
        .drop(_BLOCK, _PART, "_age")
    )


def _add_null_part(df: DataFrame) -> DataFrame:
    return df.withColumn(_PART, lit(None).cast("int"))


def _split_skewed_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    workspace: str | None = None,
) -> DataFrame:
    """Range-partition skewed blocks by `order_by`, adding the ID as `_PART` (null elsewhere).

    Shorter time blocks cannot split a spike at a single timestamp. Spark picks range boundaries
    by sampling, so the result is materialized to keep partition IDs consistent across reads.
    """
    num_partitions = _PARTS_PER_CORE * planned_cores(df.sparkSession)
    skewed_blocks = HotKeys.find(df, *keys, _BLOCK, min_share=1 / num_partitions)
    if not skewed_blocks:
        return _add_null_part(df)
    partitioned = skewed_blocks.only(df).repartitionByRange(
        num_partitions, *keys, _BLOCK, *order_by, content_hash(df)
    )
    split_blocks = stored(
        partitioned.withColumn(_PART, spark_partition_id()), workspace
    )
    return _add_null_part(skewed_blocks.without(df)).unionByName(split_blocks)
