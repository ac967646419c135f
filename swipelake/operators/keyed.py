"""Deduplicate by key, within a DataFrame and against an existing table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number

from swipelake.operators import bloom
from swipelake.operators.skew import fixed_row_bytes, estimate_size
from swipelake.session import BROADCAST_BYTES

# Returns which of the given keys already exist, without shuffling the existing keys.
BulkLookup = Callable[[DataFrame], DataFrame]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Spark also applies this rank limit before the shuffle, so even a hot key shuffles only one row
    per input task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")


def first_per_new_key(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bulk_lookup: BulkLookup | None = None,
) -> DataFrame:
    """Return the first incoming row for each key not in `existing`. Keys must not be null."""
    existing_keys = prefilter_by_keys(
        existing.select(*keys), incoming.select(*keys), bulk_lookup
    )
    deduplicated = first_per_key(incoming, keys, order_by)
    return deduplicated.join(existing_keys, list(keys), "left_anti").select(
        *incoming.columns
    )


def prefilter_by_keys(
    existing: DataFrame, lookup_keys: DataFrame, bulk_lookup: BulkLookup | None = None
) -> DataFrame:
    """Filter `existing` during the scan, keeping at least every key that is in `lookup_keys`.

    The existing table is far larger than any batch, so avoid shuffling it. A small batch is
    broadcast directly, and one up to twenty times larger is broadcast as a Bloom filter. Anything
    larger uses `bulk_lookup`; without it, the caller's join has to shuffle the whole table.
    """
    keys = lookup_keys.columns
    broadcast_threshold = BROADCAST_BYTES.of(lookup_keys.sparkSession)
    size = estimate_size(lookup_keys)
    if size.bytes < broadcast_threshold:
        # The matches are a subset of `lookup_keys`, so they are also small enough to broadcast.
        return broadcast(existing.join(broadcast(lookup_keys), keys, "left_semi"))
    block_count = bloom.required_block_count(size.rows)
    if block_count * fixed_row_bytes(bloom.FILTER_SCHEMA) < broadcast_threshold:
        blocks = broadcast(bloom.build(lookup_keys.distinct(), block_count))
        return (
            bloom.probe(existing, keys, blocks, block_count)
            .where("maybe_held")
            .select(*keys)
        )
    return bulk_lookup(lookup_keys) if bulk_lookup else existing
