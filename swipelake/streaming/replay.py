"""Replay historical data through a streaming job, in order.

A table's files are unordered, so a watermarked job that read them a few at a time would drop most
rows as late, and one that read them all at once would hold the entire history in state.
A replay splits the rows into ordered slices and delivers one slice per batch.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from swipelake.functions.clock import DAY, period_number
from swipelake.schemas import TIME
from swipelake.session import (
    BATCH_ROWS_PER_CORE,
    ROCKSDB_STATE_CONF,
    SHUFFLE_PARTITIONS,
    STATE_ROWS_PER_CORE,
    overriding,
    planned_cores,
)
from swipelake.sources.files import HadoopFileSystem
from swipelake.sources.message_log import batch_limit
from swipelake.sources.scratch import (
    FAST_PARQUET_OPTIONS,
    cached,
    scratch_root,
    temporary_folder,
)
from swipelake.sources.tables import Batch, Table
from swipelake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    CONTINUOUS_BATCH_TRIGGER,
    await_all,
    every,
    running,
)

SLICE = "slice"

# On local disk, Hadoop already checksums files, and its default rename spawns a subprocess.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
# Number of slices whose state fits in the heap with headroom.
_SLICES_IN_HEAP = 4
# Each task writes one file per slice it contains. Above this threshold, a shuffle is cheaper.
_FILES_PER_TASK = 4

StreamStarter = Callable[..., StreamingQuery]


def compute_slice_boundaries(
    rows: DataFrame, order_col: str, at_least: int = 2, stateful: bool = False
) -> list[int]:
    """Return boundaries that split `order_col` into `at_least` even slices that each fit a batch.

    A `stateful` job, meaning one that keeps state for most of its rows, gets smaller slices.
    """
    spark = rows.sparkSession
    rows_per_core = (STATE_ROWS_PER_CORE if stateful else BATCH_ROWS_PER_CORE).of(spark)
    num_slices = max(
        at_least, math.ceil(rows.count() / rows_per_core / planned_cores(spark))
    )
    return _quantiles(rows, order_col, num_slices)


def _quantiles(rows: DataFrame, order_col: str, num_slices: int) -> list[int]:
    probabilities = [index / num_slices for index in range(1, num_slices)]
    if not probabilities:
        return []
    result = rows.agg(
        percentile_approx(_as_number(rows, order_col), probabilities, 100 * num_slices)
    ).collect()
    return sorted(set(result[0][0] or []))


def assign_slices(
    rows: DataFrame, order_col: str, boundaries: Sequence[int]
) -> DataFrame:
    """Add a `SLICE` column counting `boundaries` below `order_col`. Equal values share a slice."""
    value = _as_number(rows, order_col)

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        return when(value <= boundaries[mid], binary_search(low, mid)).otherwise(
            binary_search(mid + 1, high)
        )

    sliced_df = rows.withColumn(SLICE, binary_search(0, len(boundaries)))
    return (
        sliced_df
        if len(boundaries) < _FILES_PER_TASK
        else _repartition_by_slice(sliced_df)
    )


def slice_by_period(rows: DataFrame, time: str, period: timedelta = DAY) -> DataFrame:
    """Assign one slice per `period` of column `time`, for results that depend on the boundaries."""
    return _repartition_by_slice(rows.withColumn(SLICE, period_number(time, period)))


def _repartition_by_slice(rows: DataFrame) -> DataFrame:
    """Rebalance by slice, splitting large slices across multiple partitions."""
    return rows.hint("rebalance", SLICE)


def slice_in_order(
    rows: DataFrame,
    order_col: str = "kafka_timestamp",
    at_least: int = 2,
    stateful: bool = False,
) -> DataFrame:
    """Slice `rows` for a replay ordered by `order_col`; see `compute_slice_boundaries`."""
    return assign_slices(
        rows, order_col, compute_slice_boundaries(rows, order_col, at_least, stateful)
    )


def _as_number(rows: DataFrame, col_name: str) -> Column:
    return (
        unix_micros(col_name)
        if rows.schema[col_name].dataType == TIME
        else col(col_name)
    )


@contextmanager
def in_time_slices(
    rows: DataFrame, batch: Batch, max_rows: int | None
) -> Iterator[tuple[DataFrame, list[tuple[DataFrame, Batch]]]]:
    """Yield the materialized `rows` of `batch` and a `(DataFrame, Batch)` pair per slice to write.

    A source rate limit would split a backlog by file, and files are unordered: a duplicate could
    be kept instead of its original, and payments would reach Gold late. The whole backlog is
    therefore staged on disk and split by broker time. A retry may choose different boundaries, so
    slices must be merged by key.
    """
    num_slices = math.ceil(rows.count() / max_rows) if max_rows else 1
    if num_slices <= 1:
        with cached(rows):
            yield rows, [(rows, batch)]
        return
    boundaries = _quantiles(rows, "kafka_timestamp", num_slices)
    with temporary_folder(rows.sparkSession, "backlog") as folder:
        writer = assign_slices(rows, "kafka_timestamp", boundaries).write.options(
            **FAST_PARQUET_OPTIONS
        )
        writer.parquet(folder, "append", SLICE)
        staged_df = rows.sparkSession.read.parquet(folder)
        slices = [
            staged_df.where(col(SLICE) == slice_id)
            for slice_id in range(len(boundaries) + 1)
        ]
        yield staged_df.drop(SLICE), [
            (slice_df.drop(SLICE), Batch()) for slice_df in slices
        ]


class Replay:
    """Stages sliced `feeds` in `folder` and exposes a stream of delivered slices for each feed."""

    def __init__(self, folder: str, feeds: Sequence[DataFrame]):
        self.spark = feeds[0].sparkSession
        self.checkpoint = f"{folder}/checkpoint"
        self.streams: list[DataFrame] = []
        self._files = HadoopFileSystem(self.spark, folder)
        self._folders = [f"{folder}/feed-{index}" for index in range(len(feeds))]
        for feed, path in zip(feeds, self._folders, strict=True):
            feed.write.options(**FAST_PARQUET_OPTIONS).partitionBy(SLICE).parquet(
                f"{path}/waiting"
            )
            source_table = Table(self.spark, f"{path}/arrived", feed.drop(SLICE).schema)
            source_table.create()
            self.streams.append(
                source_table.stream(self.checkpoint, {"recursiveFileLookup": "true"})
            )
        slice_dirs = self._files.names(f"{folder}/feed-*/waiting/{SLICE}=*")
        self.waiting = sorted({int(name.partition("=")[2]) for name in slice_dirs})

    def deliver(self) -> bool:
        """Move each feed's next slice into its source directory. Return False if none remain."""
        if not self.waiting:
            return False
        slice_id = self.waiting.pop(0)
        for path in self._folders:
            if self._files.exists(staged_path := f"{path}/waiting/{SLICE}={slice_id}"):
                self._files.rename(staged_path, f"{path}/arrived/{slice_id}")
        return True

    def drain(self, start: StreamStarter, **kwargs) -> None:
        """Run a `start_*` job to completion on the slices delivered so far."""
        await_all(
            start(
                *self.streams,
                checkpoint=self.checkpoint,
                trigger=AVAILABLE_NOW_TRIGGER,
                **kwargs,
            )
        )

    def follow(self, start: StreamStarter, **kwargs) -> None:
        """Keep a `start_*` job running while delivering all remaining slices, one per batch."""
        if not self.deliver():
            return
        with running() as queries:
            query = start(
                *self.streams,
                checkpoint=self.checkpoint,
                trigger=CONTINUOUS_BATCH_TRIGGER,
                **kwargs,
            )
            queries.append(query)
            query.processAllAvailable()
            while self.deliver():
                query.processAllAvailable()


def ephemeral_stream_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Override the Spark config for streams with temporary checkpoints in scratch space.

    Their state does not need to allow for future growth, so it gets one partition per core. Other
    shuffles keep the session's partition count.
    """
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    settings = {
        SHUFFLE_PARTITIONS: str(planned_cores(spark)),
        initial_partitions_key: spark.conf.get(initial_partitions_key, None)
        or spark.conf.get(SHUFFLE_PARTITIONS),
    }
    if HadoopFileSystem(spark, scratch_root(spark)).is_local():
        settings |= _LOCAL_CHECKPOINT_CONF
    return overriding(spark, settings)


def state_store_conf_for(rows: DataFrame) -> AbstractContextManager[None]:
    """Use the RocksDB state store within the context, unless all `rows` fit in the heap.

    Use this when slicing does not bound state: it accumulates, or slice sizes cannot be controlled.
    """
    spark = rows.sparkSession
    max_heap_rows = (
        _SLICES_IN_HEAP * STATE_ROWS_PER_CORE.of(spark) * planned_cores(spark)
    )
    return overriding(spark, ROCKSDB_STATE_CONF if rows.count() > max_heap_rows else {})


@contextmanager
def replaying(*feeds: DataFrame) -> Iterator[Replay]:
    """Yield a manually controlled `Replay`. Its slices and checkpoint are deleted on exit."""
    spark = feeds[0].sparkSession
    with temporary_folder(spark, "replay") as folder:
        replayer = Replay(folder, feeds)
        with ephemeral_stream_conf(spark):
            yield replayer


def replay(start: StreamStarter, *feeds: DataFrame, **kwargs) -> None:
    """Run a `start_*` job over sliced `feeds`, passing it one stream per feed and `kwargs`.

    The job is restarted after the first slice, so a job that cannot resume from its checkpoint
    fails fast. It then runs to completion.
    """
    with replaying(*feeds) as replayer:
        if replayer.deliver():
            replayer.drain(start, **kwargs)
        replayer.follow(start, **kwargs)


def replay_in_runs(start: StreamStarter, *feeds: DataFrame, **kwargs) -> None:
    """Like `replay`, but for scheduled jobs: process each slice in a separate run."""
    with replaying(*feeds) as replayer:
        while replayer.deliver():
            replayer.drain(start, **kwargs)


def replay_in_place(start: StreamStarter, source: Table, **kwargs) -> None:
    """Like `replay`, but for order-independent jobs: read the source files without staging them."""
    spark = source.spark
    read_options = batch_limit(BATCH_ROWS_PER_CORE.of(spark) * planned_cores(spark))
    with temporary_folder(spark, "checkpoint") as checkpoint, ephemeral_stream_conf(
        spark
    ):
        stream_df = source.stream(checkpoint, read_options)
        with running() as queries:
            queries.append(
                start(stream_df, checkpoint=checkpoint, trigger=every(DAY), **kwargs)
            )
            while queries[0].lastProgress is None:
                queries[0].awaitTermination(0.02)
        await_all(
            start(
                stream_df,
                checkpoint=checkpoint,
                trigger=AVAILABLE_NOW_TRIGGER,
                **kwargs,
            )
        )
