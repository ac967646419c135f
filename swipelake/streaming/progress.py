"""Per-batch progress logging for all streaming queries, so rows are never dropped silently."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

log = logging.getLogger(__name__)


def log_batch(progress: StreamingQueryProgress) -> None:
    """Log a batch's row count, duration and state size, and warn if the watermark dropped rows."""
    batch_label = f"{progress.name} batch {progress.batchId}"
    state_rows = sum(operator.numRowsTotal for operator in progress.stateOperators)
    metrics = (progress.numInputRows, progress.batchDuration / 1000, state_rows)
    log.info("%s: %d rows in %.1f s, %d rows of state", batch_label, *metrics)
    # Aggregations drop partial aggregates, so this counts window updates rather than payments.
    if num_dropped := sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    ):
        log.warning(
            "%s: dropped %d updates that came after their window closed",
            batch_label,
            num_dropped,
        )


class _ProgressLog(StreamingQueryListener):
    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("%s started as query %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        log_batch(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("query %s %s", event.id, "failed" if event.exception else "stopped")


@contextmanager
def logging_progress(spark: SparkSession) -> Iterator[None]:
    """Log streaming query progress while the context is active."""
    listener = _ProgressLog()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        spark.streams.removeListener(listener)
