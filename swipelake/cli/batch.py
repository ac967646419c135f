"""Commands that run a single batch job and exit."""

from argparse import ArgumentParser, Namespace
from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from swipelake.cli.common import (
    CommandGroup,
    output_result,
    lake_options,
    open_lake,
    option,
    output_options,
    since_option,
    source_option,
)
from swipelake.functions.clock import parse_iso
from swipelake.functions.draws import DEFAULT_SEED
from swipelake.jobs import upkeep
from swipelake.jobs.drills import send_with_faults
from swipelake.jobs.followers import get_consumer_table
from swipelake.jobs.restate import restate_gold_table
from swipelake.models import fraud
from swipelake.operators.disputes import with_claims
from swipelake.operators.faults import DEFAULT_RATES, FaultRates
from swipelake.operators.gold_tables import GOLD_TABLES
from swipelake.operators.synthetic import generate_payments
from swipelake.plans.catalog import QUERIES
from swipelake.schemas import BRONZE, DEAD_LETTER, DISPUTE
from swipelake.sources.message_log import DEFAULT_PARTITIONS, open_log
from swipelake.sources.tables import Table
from swipelake.streaming.merchants import merchant_table

commands = CommandGroup()

KEYED_FOLLOWERS = ("card_profiles", "early_alerts", "live_metrics")


def traffic_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--count", type=int, required=True, help="how many payments to make"
    )
    parser.add_argument(
        "--target", required=True, metavar="LOG", help="the log to send them to"
    )
    parser.add_argument(
        "--ledger", required=True, metavar="PATH", help="where faults are recorded"
    )
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="decides ids and faults"
    )
    parser.add_argument(
        "--start", type=datetime.fromisoformat, help="default: HOURS before now"
    )
    parser.add_argument(
        "--hours", type=float, default=24, help="the time that they span"
    )
    parser.add_argument("--cards", type=int, default=500)
    parser.add_argument("--merchants", type=int, default=100)
    parser.add_argument("--partitions", type=int, default=DEFAULT_PARTITIONS)
    for fault, rate in asdict(DEFAULT_RATES).items():
        parser.add_argument(f"--{fault}", type=float, default=rate, metavar="RATE")


@commands.add(traffic_options)
def generate(spark: SparkSession, args: Namespace) -> None:
    """Send synthetic payments with injected faults to a message log."""
    duration = timedelta(hours=args.hours)
    start = args.start or datetime.now(UTC) - duration
    events = generate_payments(
        spark, args.count, args.seed, args.cards, args.merchants, start, duration
    )
    send_with_faults(
        events.withColumn("kafka_timestamp", parse_iso(col("event_time"))),
        open_log(spark, args.target, args.partitions),
        args.ledger,
        FaultRates(args.duplicate, args.late, args.corrupt),
        args.seed,
    )


@commands.add(source_option, lake_options)
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver and Quarantine from the full message log."""
    upkeep.rebuild(open_log(spark, args.source).read(), open_lake(spark, args))


@commands.add(lake_options)
def reclean(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver and Quarantine from all of Bronze, e.g. after validation rules change."""
    upkeep.reprocess_bronze(open_lake(spark, args))


@commands.add(
    option("--backlog", required=True, metavar="PATH", help="Bronze rows"), lake_options
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Insert backlog payments that are not already in Silver."""
    lake = open_lake(spark, args)
    backlog = Table(spark, args.backlog, BRONZE).read_existing()
    upkeep.merge_backlog(backlog, lake.silver, rules=lake.rules)


@commands.add(option("table", choices=GOLD_TABLES), lake_options, output_options)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Compute a Gold table over all of Silver, including late rows and open windows."""
    output_result(
        GOLD_TABLES[args.table].compute(open_lake(spark, args).silver.read_existing()),
        args,
    )


@commands.add(since_option, lake_options)
def restate(spark: SparkSession, args: Namespace) -> None:
    """Restate the Gold tables to reflect late payments and changes from a rebuild."""
    lake = open_lake(spark, args)
    for name in GOLD_TABLES:
        restate_gold_table(lake.silver.read_existing(), lake, name, args.since)


@commands.add(lake_options)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined rows that have only formatting errors and move them to Silver."""
    upkeep.replay_quarantine(open_lake(spark, args))


@commands.add(lake_options)
def dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Publish newly quarantined payloads to LAKE/dead_letters."""
    lake = open_lake(spark, args)
    dead_letter_table = lake.batch_table("dead_letters", DEAD_LETTER)
    upkeep.publish_dead_letters(lake.quarantine.read(), dead_letter_table)


@commands.add(
    option("table", choices=["silver", "quarantine", "merchants", *KEYED_FOLLOWERS]),
    option(
        "--by-day",
        metavar="PATH",
        help="write a layer to this table, by day, not in place",
    ),
    option("--file-mb", type=float, default=upkeep.TARGET_FILE_BYTES / 2**20),
    lake_options,
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files. The stream writing to the table must be stopped first."""
    lake = open_lake(spark, args)
    if args.table == "merchants":
        return merchant_table(spark, lake.path("merchants")).compact()
    if args.table in KEYED_FOLLOWERS:
        return get_consumer_table(lake, args.table).compact()
    source = lake.layer(args.table)
    target = (
        upkeep.date_partitioned_table(spark, args.by_day, source.schema)
        if args.by_day
        else source
    )
    upkeep.compact(source, target, int(args.file_mb * 2**20))


@commands.add(
    option(
        "--disputes",
        required=True,
        metavar="PATH",
        help="the claims that label payments",
    ),
    option("--model", required=True, metavar="PATH", help="a new folder for the model"),
    lake_options,
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a fraud model on Silver and save it."""
    disputes = Table(spark, args.disputes, DISPUTE).read_existing()
    payments = open_lake(spark, args).silver.read_existing()
    fraud.train(with_claims(payments, disputes)).save(args.model)


@commands.add(
    option(
        "name", choices=QUERIES, metavar="NAME", help="one of: " + ", ".join(QUERIES)
    ),
    option("--data", required=True, metavar="PATH", help="a folder of <table>.parquet"),
    output_options,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data directory."""
    output_result(QUERIES[args.name](spark, args.data), args)
