"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swipelake.functions.clock import to_interval_string
from swipelake.sources.tables import Batch, Table
from swipelake.sources.upserts import KeyedTable

# The keyword arguments of `DataStreamWriter.trigger`.
Trigger = Mapping[str, str | bool]


def every(interval: timedelta) -> Trigger:
    return {"processingTime": to_interval_string(interval)}


# Start each batch as soon as the previous one finishes.
CONTINUOUS_BATCH_TRIGGER = every(timedelta(0))
# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def start(
    writer: DataStreamWriter, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Start or resume a query named after its checkpoint, which must be unique to the query."""
    configured_writer = writer.queryName(checkpoint).option(
        "checkpointLocation", checkpoint
    )
    return configured_writer.trigger(**trigger).start()


def start_appending(
    stream_df: DataFrame, table: Table, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Append `stream_df` to `table` with exactly-once semantics across restarts."""
    table.create()
    return start(table.sink(stream_df), checkpoint, trigger)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` on each batch of `stream_df`. The last may be retried after a crash.

    A retry receives the same `Batch`, which includes the query ID. That ID is tied to the
    checkpoint, so a run with a new checkpoint is never mistaken for a retry.
    """
    query_id: Future[str] = Future()
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, batch_id: process_batch(
            batch_df, Batch(query_id.result(), batch_id)
        )
    )
    query = start(writer, checkpoint, trigger)
    query_id.set_result(query.id)
    return query


def start_upserting(
    aggregated_df: DataFrame, table: KeyedTable, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Keep `table` in sync with the stream `aggregated_df` by upserting only changed rows."""

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        # These are full totals, so retries are idempotent; skipping one would leave state unsaved.
        table.upsert(batch_df)

    return start_foreach_batch(
        aggregated_df, process_batch, checkpoint, trigger, mode="update"
    )


@contextmanager
def running() -> Iterator[list[StreamingQuery]]:
    """Yield a list for tracking started queries, and stop them on exit, even after an error."""
    queries: list[StreamingQuery] = []
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with running() as active_queries:
        active_queries.extend(queries)
        while active_queries:
            active_queries[:] = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
