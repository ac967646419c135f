"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, inline, lit, pmod, struct, xxhash64

from swipelake.llm.columns import literal
from swipelake.operators import bloom
from swipelake.operators.skew import fits_broadcast
from swipelake.session import overriding
from swipelake.sources.scratch import temporary_folder

_FRUGAL = {
    # Materialized results are never recomputed, so Spark can clean up their shuffle files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_ESTIMATED_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"
_MEASURED_BROADCAST = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_RANKS = 2**62
# Maximum number of Bloom filter blocks. Caps the broadcast at about 46 MB.
_FILTER_BLOCKS = 2**19
# The false positive rate reaches one third at this many keys. Above it, the filter is not worthwhile.
_FILTER_KEYS = 2**26


@contextmanager
def workspace(
    spark: SparkSession, purpose: str, settings: Mapping[str, str] | None = None
) -> Iterator[str]:
    """Yield a shared temp directory for one operator, with skew join optimization enabled."""
    settings = _FRUGAL | dict(settings or {})
    with temporary_folder(spark, purpose) as temp_dir, overriding(spark, settings):
        yield temp_dir


def adaptive_broadcast_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that base automatic broadcast joins on AQE runtime statistics only.

    Static estimates use compressed file sizes and ignore rows added by an explode, so they can be
    far too low. The session's threshold still applies to sizes measured during a shuffle.
    """
    threshold = spark.conf.get(_MEASURED_BROADCAST, None) or spark.conf.get(
        _ESTIMATED_BROADCAST
    )
    return {_ESTIMATED_BROADCAST: "-1", _MEASURED_BROADCAST: threshold}


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Inline a small table in the query plan. `createDataFrame` would need Python on executors."""
    return spark.range(0, 1, 1, 1).select(
        inline(literal(rows, f"array<struct<{schema}>>"))
    )


def totals(rows: DataFrame, key: str, /, **aggregates: Column) -> DataFrame:
    """Aggregate by `key`, for joining back to rows that may be skewed on that key.

    Spark only optimizes a skewed join if both sides were shuffled for it. Re-deriving the key as an
    aggregate prevents the join from reusing the `groupBy` partitioning.
    """
    agg_exprs = [
        expr.alias(name) for name, expr in {key: F.min(key), **aggregates}.items()
    ]
    return rows.groupBy(col(key).alias("_group")).agg(*agg_exprs).drop("_group")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure `rows` and hint a broadcast join if it fits, or a sort-merge join otherwise."""
    return broadcast(rows) if fits_broadcast(rows) else rows.hint("merge")


def bloom_prefilter(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep `rows` whose `key` is in the single-column `keys_df`, plus some false positives.

    Does not shuffle `rows`. Use before a join that cannot be broadcast, when few rows will match.
    """
    probed = _probe_bloom_filter(rows, key, keys_df)
    return rows if probed is None else probed.where("maybe_held").select("row.*")


def anti_join_keys(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the `rows` whose `key` is null or not in the single-column `keys_df`.

    If `keys_df` is too large to broadcast, only rows that match its Bloom filter are shuffled.
    """
    key_col = unique_column_name(rows, "listed")
    keys_df = keys_df.toDF(key_col)
    join_condition = key == col(key_col)
    if fits_broadcast(keys_df):
        return rows.join(broadcast(keys_df), join_condition, "left_anti")
    hinted_keys = keys_df.hint("merge")
    if (probed := _probe_bloom_filter(rows, key, keys_df)) is None:
        return rows.join(hinted_keys, join_condition, "left_anti")
    false_positives = probed.where("maybe_held").join(
        hinted_keys, col("key") == col(key_col), "left_anti"
    )
    return probed.where("not maybe_held").union(false_positives).select("row.*")


def _probe_bloom_filter(
    rows: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame | None:
    """Return `(row, key, maybe_held)` using a Bloom filter of `keys_df`; None if too many keys."""
    if (num_keys := keys_df.count()) > _FILTER_KEYS:
        return None
    num_blocks = min(bloom.required_block_count(num_keys), _FILTER_BLOCKS)
    # Cast to the same type, since equal numbers of different types hash differently.
    key = key.cast(keys_df.schema[0].dataType).alias("key")
    bloom_filter = broadcast(bloom.build(keys_df.toDF("key"), num_blocks))
    return bloom.probe(
        rows.select(struct("*").alias("row"), key), ["key"], bloom_filter, num_blocks
    )


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct rows for model fitting, deterministically by content hash."""
    row_hash = pmod(xxhash64(*rows.columns), lit(_RANKS))
    cutoff = min(_RANKS, _RANKS * limit // max(rows.count(), 1))
    return rows.where(row_hash < cutoff).distinct().orderBy(row_hash).limit(limit)
