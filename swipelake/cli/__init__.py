"""Command-line interface. Exits with status 1 if a check fails, and raises if a job fails."""

import argparse
import logging
from collections.abc import Sequence

from swipelake.cli import analyses, batch, checks, streams
from swipelake.session import build_session
from swipelake.sources.scratch import confined_scratch
from swipelake.streaming.progress import logging_progress


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="swipelake",
        description="Ingest, clean, summarise and check card payments on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for group in (streams, checks, analyses, batch):
        group.commands.install(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("swipelake").setLevel(logging.INFO)
    spark = build_session(f"swipelake {args.command}")
    with logging_progress(spark), confined_scratch(spark):
        passed = args.run(spark, args)
    return 1 if passed is False else 0
