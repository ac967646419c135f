"""Streaming jobs for a lake, run individually or as a pipeline from the message log to Gold.

Each stage reads the table written by the previous stage and has its own checkpoint.
"""

import logging
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swipelake.lake import LAYERS, Lake
from swipelake.operators.reconcile import layer_totals
from swipelake.streaming.clean import start_cleaning
from swipelake.streaming.gold import GOLD_JOBS
from swipelake.streaming.ingest import start_ingestion
from swipelake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    CONTINUOUS_BATCH_TRIGGER,
    Trigger,
    await_all,
    running,
)

log = logging.getLogger(__name__)


def ingest(
    lake: Lake, messages: DataFrame, trigger: Trigger = CONTINUOUS_BATCH_TRIGGER
) -> StreamingQuery:
    return start_ingestion(messages, lake.bronze, lake.checkpoint("bronze"), trigger)


def clean(lake: Lake, trigger: Trigger = CONTINUOUS_BATCH_TRIGGER) -> StreamingQuery:
    checkpoint = lake.checkpoint("silver")
    bronze = lake.bronze.stream(checkpoint)
    settings = {
        "rules": lake.rules,
        "progress": lake.progress,
        "batch_rows": lake.batch_rows,
    }
    return start_cleaning(
        bronze, lake.silver, lake.quarantine, checkpoint, trigger, **settings
    )


def publish(lake: Lake, name: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Start the job for Gold table `name`, using its default trigger unless `trigger` is given.

    The stream continues across Silver rebuilds; `jobs.restate` applies their changes to Gold.
    """
    checkpoint = lake.checkpoint(name)
    trigger_kwargs = {"trigger": trigger} if trigger else {}
    payments = lake.silver.stream(checkpoint, lake.batch_limit, across_rebuilds=True)
    return GOLD_JOBS[name](
        payments, lake.gold(name), checkpoint, delay=lake.delay, **trigger_kwargs
    )


def run_available_now(lake: Lake, messages: DataFrame) -> None:
    """Process all available messages through every layer, then stop."""
    await_all(ingest(lake, messages, AVAILABLE_NOW_TRIGGER))
    await_all(clean(lake, AVAILABLE_NOW_TRIGGER))
    run_gold_available_now(lake, GOLD_JOBS)


def run_gold_available_now(lake: Lake, names: Iterable[str]) -> None:
    """Process new Silver rows into the named Gold tables concurrently, then stop."""
    with running() as queries:
        queries.extend(publish(lake, name, AVAILABLE_NOW_TRIGGER) for name in names)
        await_all(*queries)


def run_incrementally(
    lake: Lake, messages: DataFrame, deliver_next: Callable[[], bool]
) -> None:
    """Keep all stages running and fully process each batch that `deliver_next` adds to the log."""
    if not deliver_next():
        return
    with running() as queries:
        for start_stage in (partial(ingest, lake, messages), partial(clean, lake)):
            queries.append(start_stage())
            queries[-1].processAllAvailable()
        queries.extend(
            publish(lake, name, CONTINUOUS_BATCH_TRIGGER) for name in GOLD_JOBS
        )
        has_more = True
        while has_more:
            for query in queries:
                query.processAllAvailable()
            has_more = deliver_next()


def follow(lake: Lake, messages: DataFrame, trigger: Trigger | None = None) -> None:
    """Run the continuous stages until one fails. The daily summary runs in the nightly close.

    Each stage uses its default trigger unless `trigger` overrides them all. The log's backlog is
    ingested first so that the cleaning job can order it as a whole.
    """
    await_all(ingest(lake, messages, AVAILABLE_NOW_TRIGGER))
    with running() as queries:
        queries.append(ingest(lake, messages, trigger or CONTINUOUS_BATCH_TRIGGER))
        queries.append(clean(lake, trigger or CONTINUOUS_BATCH_TRIGGER))
        for name in ("merchant_metrics", "velocity_alerts"):
            queries.append(publish(lake, name, trigger))
        log.info("following the log into %s", lake.root)
        await_all(*queries)


def get_layer_totals(lake: Lake) -> DataFrame:
    """Return row counts, payment counts and total amounts for all six stored layers."""
    return layer_totals({name: lake.layer(name).read() for name in LAYERS})
