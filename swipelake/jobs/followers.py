"""Optional downstream consumers that each stream one lake layer into their own table."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swipelake.lake import Lake
from swipelake.operators.sketches import HEAVY_HITTER_SUMMARY, heavy_merchants
from swipelake.schemas import BRONZE
from swipelake.sources.files import HadoopFileSystem
from swipelake.sources.tables import BatchTable, StateTable, Table
from swipelake.sources.upserts import KeyedTable
from swipelake.streaming import cards, clean, gold, monitors
from swipelake.streaming.runner import Trigger


class DownstreamConsumer(NamedTuple):
    """A consumer definition. `settings` lists the `Lake` attributes passed to `start`.

    Bronze files are unordered, so Bronze consumers process a backlog in a single batch.
    """

    layer: str
    start: Callable[..., StreamingQuery]
    open_table: Callable[[SparkSession, str], Table | KeyedTable]
    settings: tuple[str, ...] = ("delay",)
    view: Callable[..., DataFrame] = lambda table: table.read()


CONSUMERS = {
    "deduplicated": DownstreamConsumer(
        "bronze",
        partial(clean.start_bounded_dedup, time="ingested_at"),
        partial(Table, schema=BRONZE),
        settings=("delay", "rules"),
    ),
    "reject_rates": DownstreamConsumer(
        "bronze",
        monitors.start_reject_rates,
        partial(Table, schema=monitors.REJECT_RATE),
        settings=("delay", "rules"),
    ),
    "delivery_counts": DownstreamConsumer(
        "bronze",
        monitors.start_delivery_counts,
        partial(Table, schema=monitors.DELIVERY_COUNT),
    ),
    "heavy_merchants": DownstreamConsumer(
        "silver",
        monitors.start_heavy_merchants,
        partial(StateTable, schema=HEAVY_HITTER_SUMMARY),
        settings=(),
        view=lambda table: heavy_merchants(table.read()),
    ),
    "live_metrics": DownstreamConsumer(
        "silver",
        gold.start_live_metrics,
        gold.live_metrics_table,
        settings=(),
        view=gold.read_live_metrics,
    ),
    "early_alerts": DownstreamConsumer(
        "silver", gold.start_early_alerts, gold.early_alerts_table
    ),
    "card_sessions": DownstreamConsumer(
        "silver", cards.start_sessions, partial(Table, schema=cards.SESSION)
    ),
    "card_profiles": DownstreamConsumer(
        "silver", cards.start_profiles, cards.profile_table, settings=()
    ),
    "card_testing": DownstreamConsumer(
        "silver",
        cards.start_card_testing,
        partial(BatchTable, schema=cards.CARD_TESTING_ALERT),
    ),
}


def get_consumer_table(lake: Lake, name: str) -> Table | KeyedTable:
    """Return the output table of consumer `name` for the current edition of its source layer."""
    consumer = CONSUMERS[name]
    return consumer.open_table(
        lake.spark, lake.path(lake.follower(name, consumer.layer))
    )


def start_follower(
    lake: Lake, name: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Start consumer `name`, using its default trigger unless `trigger` is given.

    Rebuilding Silver fails its consumers. On restart, each populates a new table from scratch.
    """
    consumer = CONSUMERS[name]
    checkpoint = lake.checkpoint(lake.follower(name, consumer.layer))
    read_options = lake.batch_limit if consumer.layer == "silver" else {}
    source_df = lake.layer(consumer.layer).stream(checkpoint, read_options)
    settings = {setting: getattr(lake, setting) for setting in consumer.settings}
    trigger_kwargs = {"trigger": trigger} if trigger else {}
    return consumer.start(
        source_df,
        get_consumer_table(lake, name),
        checkpoint,
        **trigger_kwargs,
        **settings,
    )


def read_consumer_output(lake: Lake, name: str) -> DataFrame:
    """Read the output that consumer `name` has published so far."""
    consumer = CONSUMERS[name]
    checkpoint = lake.checkpoint(lake.follower(name, consumer.layer))
    if not HadoopFileSystem(lake.spark, checkpoint).exists(checkpoint):
        raise FileNotFoundError(
            f"{name} has not been published from the current {consumer.layer}"
        )
    return consumer.view(get_consumer_table(lake, name))
