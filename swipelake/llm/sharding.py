"""Sharding balanced by byte size, using histogram sort (Kale and Krishnan, 1993).

Each pass counts the exact bytes below a set of candidate keys (probes) and adds probes wherever a
boundary is still out of tolerance. These passes read only keys and sizes; rows are shuffled once.
The histogram also counts rows, so a shard's partitions can be sorted and numbered in parallel.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    get,
    lit,
    octet_length,
    row_number,
    xxhash64,
    zeroifnull,
)

from swipelake.llm.columns import literal, rank_among
from swipelake.llm.frames import unique_column_name, workspace
from swipelake.session import SHUFFLE_PARTITIONS
from swipelake.sources.scratch import stored

_MIN_PROBES = 2_048
_PROBES_PER_BOUNDARY = 8
# Partitions within a shard only provide parallelism, so their sizes may be off by this fraction.
_PART_TOLERANCE = 0.5


class Splitter(NamedTuple):
    """A range's lower bound (a key or key prefix) and the number of rows below it."""

    key: tuple[int, ...]
    rows_below: int


class _Bin(NamedTuple):
    """Statistics for the rows between adjacent probes, including the range of each key column."""

    start: tuple[int, ...]
    rows: int
    bytes: int
    largest_row: int
    lows: list[int]
    highs: list[int]

    def can_be_cut(self, max_row_bytes: int) -> bool:
        is_single_group = self.lows[0] == self.highs[0]
        return self.lows != self.highs and not (
            is_single_group and self.bytes <= max_row_bytes
        )

    def probes(self, count: int) -> set[tuple[int, ...]]:
        """Return probes evenly spaced along the first key column that varies in the bin."""
        split_index = next(i for i, low in enumerate(self.lows) if low != self.highs[i])
        low = self.lows[split_index]
        width = self.highs[split_index] - self.lows[split_index]
        values = (low + 1 + width * step // (count + 1) for step in range(1, count + 1))
        return {(*self.lows[:split_index], value) for value in values}


def text_bytes(text_column: str = "text") -> Column:
    """Return a document's size in a shard: its UTF-8 bytes (0 if null) plus one separator byte."""
    return zeroifnull(octet_length(text_column)).cast("long") + 1


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    order_by: Sequence[Column] | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add `shard` and `slot`, a consecutive zero-based row number within each shard.

    Shards are range-partitioned on the integer columns `order_by`. These default to a text hash,
    which randomizes the corpus order, then the ID, then the row's position in its file. A shard's
    total `text_bytes` differs from the mean by at most `tolerance` times the mean or the size of
    the largest row, whichever is greater. Rows that share the first column, such as identical
    texts, are split only if their total size exceeds that of the largest row.

    Nulls in `order_by` sort first, and null text counts as one byte. Rows that tie on all of
    `order_by` get consecutive slots in one shard, as do duplicate rows not read from Parquet files.
    Small inputs may leave some shards empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = documents.sparkSession
    order_by = order_by or (
        xxhash64("text"),
        col("doc_id"),
        *_file_position_columns(documents),
    )
    sort_key = array(
        *(coalesce(column.cast("long"), lit(-(2**63))) for column in order_by)
    )
    partitions_per_shard = math.ceil(int(spark.conf.get(SHUFFLE_PARTITIONS)) / n_shards)
    n_partitions = n_shards * partitions_per_shard
    tolerances = [
        (
            _PART_TOLERANCE / n_partitions
            if i % partitions_per_shard
            else tolerance / n_shards
        )
        / 2
        for i in range(n_partitions)
    ]
    with workspace(spark, "sharding") as scratch_dir:
        sizes = documents.select(sort_key.alias("key"), text_bytes().alias("size"))
        splitters = find_splitters(
            stored(sizes, scratch_dir), len(order_by), tolerances
        )

    slot_offsets = [
        splitter.rows_below - splitters[index - index % partitions_per_shard].rows_below
        for index, splitter in enumerate(splitters)
    ]
    boundaries = [splitter.key for splitter in splitters[1:]]
    key_col = unique_column_name(documents, "key")
    partition_col = unique_column_name(documents, "part")
    row_index = (
        row_number().over(Window.partitionBy(partition_col).orderBy(key_col)) - 1
    )
    return (
        documents.withColumn(key_col, sort_key)
        .withColumn(partition_col, rank_among(col(key_col), boundaries, "array<long>"))
        .repartitionById(n_partitions, col(partition_col))
        .withColumn(
            "shard", floor(col(partition_col) / partitions_per_shard).cast("int")
        )
        .withColumn(
            "slot",
            get(literal(slot_offsets, "array<long>"), col(partition_col)) + row_index,
        )
        .drop(key_col, partition_col)
    )


def write_shards(documents: DataFrame, path: str, n_shards: int) -> None:
    """Write one Parquet directory `shard=N` per shard. Its file names sort in slot order."""
    sharded = assign_shards(documents, n_shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)


def find_splitters(
    sizes: DataFrame, key_length: int, tolerances: Sequence[float]
) -> list[Splitter]:
    """Split `(key, size)` rows into equal-sized ranges, one per entry in `tolerances`.

    Each range starts within its tolerance (a fraction of total bytes) of its target, or else at the
    nearest valid split key. Ranges that would start after the last row are omitted.
    """
    bins = _histogram(sizes, key_length, [])
    if not bins:
        return []
    total_bytes = bins[0].bytes
    max_row_bytes = bins[0].largest_row
    targets = [
        total_bytes * index / len(tolerances) for index in range(len(tolerances))
    ]
    while True:
        edges = list(accumulate((bin_.bytes for bin_ in bins), initial=0))
        nearest_edges, bins_to_refine = [], Counter()
        for target, tolerance in zip(targets, tolerances, strict=True):
            bin_index = bisect_right(edges, target) - 1
            edge = bin_index + (
                edges[bin_index + 1] - target < target - edges[bin_index]
            )
            nearest_edges.append(edge)
            if abs(edges[edge] - target) > tolerance * total_bytes and bins[
                bin_index
            ].can_be_cut(max_row_bytes):
                bins_to_refine[bin_index] += 1
        if not bins_to_refine:
            rows_below = list(accumulate((bin_.rows for bin_ in bins), initial=0))
            return [
                Splitter(bins[edge].start, rows_below[edge])
                for edge in nearest_edges
                if edge < len(bins)
            ]
        per_boundary = max(_PROBES_PER_BOUNDARY, _MIN_PROBES // bins_to_refine.total())
        new_probes = (
            bins[i].probes(count * per_boundary) for i, count in bins_to_refine.items()
        )
        probes = {bin_.start for bin_ in bins[1:]}.union(*new_probes)
        bins = _histogram(sizes, key_length, sorted(probes))


def _file_position_columns(df: DataFrame) -> list[Column]:
    """Return deterministic tiebreakers for duplicate rows, if `df` is read directly from files."""
    try:
        metadata = df.metadataColumn("_metadata")
        fields = df.select(metadata).schema[0].dataType.names
    except AnalysisException:
        return []
    return (
        [xxhash64(metadata["file_path"], metadata["row_index"])]
        if "row_index" in fields
        else []
    )


def _histogram(
    sizes: DataFrame, key_length: int, probes: list[tuple[int, ...]]
) -> list[_Bin]:
    """Return the non-empty bins between `probes`. Each task shuffles at most one row per bin."""
    key_columns = [col("key")[index] for index in range(key_length)]
    binned = sizes.withColumn("bin", rank_among(col("key"), probes, "array<long>"))
    bin_stats = binned.groupBy("bin").agg(
        F.count("*"),
        F.sum("size"),
        F.max("size"),
        array(*map(F.min, key_columns)),
        array(*map(F.max, key_columns)),
    )
    starts = [(), *probes]
    return [
        _Bin(starts[index], *stats) for index, *stats in sorted(bin_stats.collect())
    ]
