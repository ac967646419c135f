"""Shared CLI helpers: command registration and common options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession

from swipelake.functions.clock import MINUTE
from swipelake.functions.rules import CURRENCY, payment_rules, strict_rules
from swipelake.lake import LAYERS, Lake
from swipelake.operators.metrics import WATERMARK_DELAY
from swipelake.session import STATE_ROWS_PER_CORE, planned_cores
from swipelake.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, every

Options = Callable[[ArgumentParser], object]
# Check commands return whether the check passed.
Command = Callable[[SparkSession, Namespace], bool | None]

_RELOCATABLE = (*LAYERS, "checkpoints")


class CommandGroup:
    """Subcommand registry. Names and help text come from each function's name and docstring."""

    def __init__(self):
        self._declared: list[tuple[Command, tuple[Options, ...]]] = []

    def add(self, *options: Options) -> Callable[[Command], Command]:
        def register(command: Command) -> Command:
            self._declared.append((command, options))
            return command

        return register

    def install(self, subparsers) -> None:
        for command, options in self._declared:
            name = command.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            )
            parser.set_defaults(run=command)
            for add_options in options:
                add_options(parser)


def option(*flags: str, **kwargs) -> Options:
    return lambda parser: parser.add_argument(*flags, **kwargs)


source_option = option(
    "--source",
    required=True,
    metavar="LOG",
    help="a log folder, or kafka://host:port/topic",
)
since_option = option(
    "--since",
    type=datetime.fromisoformat,
    help="an ISO-8601 time, in UTC if without zone",
)
exact_option = option(
    "--exact",
    action="store_true",
    help="reconcile by id and log position instead of by count",
)


def lake_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("lake", "Give every command of a lake the same.")
    group.add_argument(
        "--lake", required=True, metavar="PATH", help="holds tables and checkpoints"
    )
    group.add_argument(
        "--delta", action="store_true", help="keep the layers in Delta Lake"
    )
    group.add_argument(
        "--delay",
        type=float,
        default=WATERMARK_DELAY / MINUTE,
        metavar="MINUTES",
        help="how long streams wait for late payments",
    )
    group.add_argument(
        "--currencies", default=CURRENCY, metavar="A,B", help="default: %(default)s"
    )
    group.add_argument(
        "--require-currency", action="store_true", help="reject rows without one"
    )
    group.add_argument(
        "--strict", action="store_true", help="validate by the strict rules"
    )
    group.add_argument(
        "--batch-rows",
        type=int,
        metavar="N",
        help="about how much of a backlog a stream takes at once; 0: all; default: by the cores",
    )
    for name in _RELOCATABLE:
        flag = "--" + name.replace("_", "-")
        group.add_argument(
            flag, metavar="PATH", help=f"use this in place of LAKE/{name}"
        )


def open_lake(spark: SparkSession, args: Namespace) -> Lake:
    locations = {name: path for name in _RELOCATABLE if (path := getattr(args, name))}
    currencies = args.currencies.split(",")
    rules = (
        strict_rules(currencies)
        if args.strict
        else payment_rules(currencies, args.require_currency)
    )
    batch_rows = args.batch_rows
    if batch_rows is None:
        batch_rows = STATE_ROWS_PER_CORE.of(spark) * planned_cores(spark)
    return Lake(
        spark, args.lake, locations, args.delta, args.delay * MINUTE, rules, batch_rows
    )


def pace_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--once", action="store_true", help="take what has arrived, then stop"
    )
    group.add_argument(
        "--every", type=float, metavar="SECONDS", help="the time between batches"
    )


def trigger_kwargs(args: Namespace) -> dict[str, Trigger]:
    """Return the `trigger` keyword argument, or an empty dict to use the stream's default."""
    if args.once:
        return {"trigger": AVAILABLE_NOW_TRIGGER}
    return (
        {} if args.every is None else {"trigger": every(timedelta(seconds=args.every))}
    )


def output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="PATH", help="write all rows to this new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print otherwise"
    )


def output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def report_check_result(result: Row) -> bool:
    """Print a check's metrics and return whether it passed."""
    print(", ".join(f"{name}={value}" for name, value in result.asDict().items()))
    return result.passed
