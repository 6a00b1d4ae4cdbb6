"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Failed commands propagate their exception. Failed data quality checks exit with status 1.
"""

import argparse
import logging
from collections.abc import Sequence

from playmart.cli import inspection, loading, streams, upkeep
from playmart.session import build_session
from playmart.sources.scratch import scratch_scope


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="playmart",
        description="Load video hit logs into a star schema, and keep it healthy.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (loading, streams, upkeep, inspection):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        return args.run(spark, args) or 0
