"""Commands that validate a lake or inspect its contents."""

from argparse import Namespace

from pyspark.sql import SparkSession

from swipelake.cli.common import (
    CommandGroup,
    report_check_result,
    output_result,
    exact_option,
    lake_options,
    open_lake,
    option,
    output_options,
    since_option,
    source_option,
)
from swipelake.jobs import gate
from swipelake.jobs.close import close_day
from swipelake.jobs.followers import CONSUMERS, read_consumer_output
from swipelake.jobs.restate import read_restated
from swipelake.lake import GOLD_SCHEMAS, LAYERS
from swipelake.operators import reports
from swipelake.operators.reconcile import (
    reconcile_with_log,
    summarize_id_outcomes,
    layer_counts,
    score_ledger,
)
from swipelake.sources.ledger import read_ledger
from swipelake.sources.message_log import open_log

commands = CommandGroup()


@commands.add(lake_options, exact_option)
def close(spark: SparkSession, args: Namespace) -> bool:
    """Run the nightly close: the daily summary, then the reconciliation gate."""
    result = close_day(open_lake(spark, args), args.exact)
    print(f"daily summary: {result.summary}\ngate: {result.gate}")
    if result.verdict:
        report_check_result(result.verdict)
    return result.succeeded


@commands.add(
    lake_options,
    exact_option,
    option(
        "--running",
        action="store_true",
        help="check only what running jobs have committed",
    ),
)
def reconcile(spark: SparkSession, args: Namespace) -> bool:
    """Reconcile Silver and Quarantine against Bronze."""
    lake = open_lake(spark, args)
    if args.running:
        return report_check_result(
            gate.evaluate_check(
                gate.check_committed(lake, gate.get_committed_offsets(lake))
            )
        )
    return report_check_result(gate.run_reconciliation(lake, args.exact))


@commands.add(source_option, lake_options)
def reconcile_log(spark: SparkSession, args: Namespace) -> bool:
    """Check that Bronze contains every message in the log exactly once and unchanged."""
    bronze = open_lake(spark, args).bronze.read_existing()
    return report_check_result(
        gate.evaluate_check(
            reconcile_with_log(open_log(spark, args.source).read(), bronze)
        )
    )


@commands.add(lake_options)
def quality(spark: SparkSession, args: Namespace) -> bool:
    """Compare counts across all layers, including Gold."""
    results = [
        report_check_result(check)
        for check in gate.check_quality(open_lake(spark, args)).collect()
    ]
    return all(results)


@commands.add(lake_options, output_options)
def counts(spark: SparkSession, args: Namespace) -> None:
    """Show row counts for Bronze, Silver and Quarantine, and the number of late payments."""
    output_result(layer_counts(*gate.read_layers(open_lake(spark, args))), args)


@commands.add(
    option("table", choices=[*LAYERS, *CONSUMERS]), lake_options, output_options
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a table."""
    lake = open_lake(spark, args)
    if args.table in CONSUMERS:
        output_result(read_consumer_output(lake, args.table), args)
        return
    df = lake.layer(args.table).read_existing()
    if args.table in GOLD_SCHEMAS:
        df = read_restated(lake, args.table)
    output_result(reports.build_layer_report(df, args.table), args)


@commands.add(
    option("--card", help="show this card's first payments instead"),
    since_option,
    lake_options,
    output_options,
)
def cards(spark: SparkSession, args: Namespace) -> None:
    """Show the most active cards in Silver."""
    payments = open_lake(spark, args).silver.read_existing()
    if args.since:
        payments = reports.since(payments, args.since)
    if args.card is None:
        output_result(reports.get_top_cards(payments), args)
    else:
        output_result(reports.card_timeline(payments, args.card), args)


@commands.add(
    option(
        "--ledger", required=True, metavar="PATH", help="the sender's JSON Lines ledger"
    ),
    lake_options,
    output_options,
)
def faults(spark: SparkSession, args: Namespace) -> None:
    """Score the stored layers against the producer's fault ledger."""
    id_outcomes = summarize_id_outcomes(*gate.read_layers(open_lake(spark, args)))
    output_result(score_ledger(read_ledger(spark, args.ledger), id_outcomes), args)
