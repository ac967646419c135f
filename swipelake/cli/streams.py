"""Commands that run streaming queries. Each resumes from its checkpoint in the lake."""

from argparse import Namespace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from swipelake.cli.common import (
    CommandGroup,
    report_check_result,
    exact_option,
    lake_options,
    open_lake,
    option,
    trigger_kwargs,
    pace_options,
    source_option,
)
from swipelake.jobs import chain
from swipelake.jobs.followers import CONSUMERS, start_follower
from swipelake.jobs.gate import run_reconciliation
from swipelake.operators.merchants import to_baseline_updates
from swipelake.schemas import CLEANED, DISPUTE, ENRICHED, MERCHANT, MERCHANT_UPDATE
from swipelake.sources.message_log import open_log
from swipelake.sources.scratch import temporary_folder
from swipelake.sources.tables import Batch, Table
from swipelake.streaming.claims import (
    CLAIM_MATCH,
    get_or_create_hot_ids,
    start_claim_matching,
)
from swipelake.streaming.clean import start_enriched_cleaning
from swipelake.streaming.gold import GOLD_JOBS
from swipelake.streaming.ingest import start_preview
from swipelake.streaming.merchants import (
    apply_updates,
    current_merchants,
    merchant_table,
    start_merchant_sync,
)
from swipelake.streaming.runner import await_all
from swipelake.streaming.scoring import SCORE, start_scoring

commands = CommandGroup()


@commands.add(source_option, pace_options)
def preview(spark: SparkSession, args: Namespace) -> None:
    """Print messages from the log as text."""
    with temporary_folder(spark, "preview") as checkpoint:
        messages = open_log(spark, args.source).stream(checkpoint)
        await_all(start_preview(messages, checkpoint, **trigger_kwargs(args)))


@commands.add(source_option, lake_options, pace_options)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append every message in the log to Bronze."""
    lake = open_lake(spark, args)
    messages = open_log(spark, args.source).stream(
        lake.checkpoint("bronze"), lake.batch_limit
    )
    await_all(chain.ingest(lake, messages, **trigger_kwargs(args)))


@commands.add(lake_options, pace_options)
def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean Bronze records and route them to Silver or Quarantine."""
    await_all(chain.clean(open_lake(spark, args), **trigger_kwargs(args)))


@commands.add(
    option("table", choices=[*GOLD_JOBS, *CONSUMERS]), lake_options, pace_options
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a Gold, monitoring or card table."""
    start_query = chain.publish if args.table in GOLD_JOBS else start_follower
    await_all(start_query(open_lake(spark, args), args.table, **trigger_kwargs(args)))


@commands.add(source_option, lake_options, pace_options, exact_option)
def run(spark: SparkSession, args: Namespace) -> bool | None:
    """Run the full pipeline from the message log to Gold. With --once, reconcile at the end."""
    lake = open_lake(spark, args)
    messages = open_log(spark, args.source).stream(
        lake.checkpoint("bronze"), lake.batch_limit
    )
    if not args.once:
        return chain.follow(lake, messages, **trigger_kwargs(args))
    chain.run_available_now(lake, messages)
    chain.get_layer_totals(lake).show()
    return report_check_result(run_reconciliation(lake, args.exact))


@commands.add(
    source_option,
    option(
        "--merchants", metavar="PATH", help="a merchant list; default: the synced one"
    ),
    lake_options,
    pace_options,
)
def enrich(spark: SparkSession, args: Namespace) -> None:
    """Clean messages from the log, join merchant data and write Silver under LAKE/enriched."""
    lake = open_lake(spark, args)
    synced_table = merchant_table(spark, lake.path("merchants"))
    if args.merchants:
        load_merchants = Table(spark, args.merchants, MERCHANT).read_existing
    elif synced_table.exists():
        load_merchants = partial(current_merchants, synced_table)
    else:
        raise SystemExit("give --merchants, or run sync-merchants first")
    checkpoint = lake.checkpoint("enriched")
    query = start_enriched_cleaning(
        open_log(spark, args.source).stream(checkpoint),
        load_merchants,
        lake.batch_table("enriched/silver", ENRICHED),
        lake.batch_table("enriched/quarantine", CLEANED),
        checkpoint,
        rules=lake.rules,
        batch_rows=lake.batch_rows,
        **trigger_kwargs(args),
    )
    await_all(query)


@commands.add(
    option(
        "--updates",
        required=True,
        metavar="PATH",
        help="the folder where updates arrive",
    ),
    option("--merchants", metavar="PATH", help="a merchant list to start from"),
    lake_options,
    pace_options,
)
def sync_merchants(spark: SparkSession, args: Namespace) -> None:
    """Merge a stream of merchant updates into LAKE/merchants."""
    lake = open_lake(spark, args)
    table = merchant_table(spark, lake.path("merchants"))
    if args.merchants:
        initial_merchants = Table(spark, args.merchants, MERCHANT).read_existing()
        apply_updates(table, to_baseline_updates(initial_merchants), Batch("list"))
    checkpoint = lake.checkpoint("merchants")
    updates = Table(spark, args.updates, MERCHANT_UPDATE).stream(
        checkpoint, lake.batch_limit
    )
    await_all(start_merchant_sync(updates, table, checkpoint, **trigger_kwargs(args)))


@commands.add(
    option(
        "--disputes",
        required=True,
        metavar="PATH",
        help="the folder where claims arrive",
    ),
    lake_options,
    pace_options,
)
def match_claims(spark: SparkSession, args: Namespace) -> None:
    """Join cardholder claims to Silver payments and write to LAKE/claim_matches."""
    lake = open_lake(spark, args)
    name = lake.follower("claim_matches")
    checkpoint = lake.checkpoint(name)
    table = lake.sink_table(name, CLAIM_MATCH)
    disputes = Table(spark, args.disputes, DISPUTE)
    streams = lake.silver.stream(checkpoint, lake.batch_limit), disputes.stream(
        checkpoint
    )
    kwargs = {
        "delay": lake.delay,
        "flooded": get_or_create_hot_ids(disputes.read(), checkpoint),
    }
    await_all(
        start_claim_matching(
            *streams, table, checkpoint, **kwargs, **trigger_kwargs(args)
        )
    )


@commands.add(
    option("--model", required=True, metavar="PATH", help="a model saved by `train`"),
    lake_options,
    pace_options,
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score new payments for fraud and write to LAKE/fraud_scores."""
    lake = open_lake(spark, args)
    checkpoint = lake.checkpoint("fraud_scores")
    bronze = lake.bronze.stream(checkpoint)
    table = lake.batch_table("fraud_scores", SCORE)
    model = PipelineModel.load(args.model)
    kwargs = {"rules": lake.rules, "batch_rows": lake.batch_rows}
    await_all(
        start_scoring(
            bronze, model, table, checkpoint, **kwargs, **trigger_kwargs(args)
        )
    )
