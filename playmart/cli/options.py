"""Shared CLI arguments and helpers that build objects from their parsed values."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.staging import StagingRules
from playmart.schemas import RAW_HITS
from playmart.sources.dataset import read_table
from playmart.sources.hit_csv import NULL_MARKERS, FileOptions, read_hit_files
from playmart.sources.salvage import salvage_hit_files
from playmart.warehouse import MAIN_LANE, checked_name

Command = Callable[[SparkSession, Namespace], int | None]


def add_command(subparsers, run: Command, on_warehouse: bool = True) -> ArgumentParser:
    """Register a subcommand that calls ``run``, using that function's name and docstring."""
    parser = subparsers.add_parser(
        run.__name__.replace("_", "-"),
        help=get_docstring_summary(run),
        description=inspect.getdoc(run),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.set_defaults(run=run)
    if on_warehouse:
        parser.add_argument("warehouse", help="the root folder of the warehouse")
    return parser


def get_docstring_summary(func: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(func).splitlines()[0]


def add_batch_id(parser: ArgumentParser) -> None:
    """Add ``--batch-id``."""
    parser.add_argument(
        "--batch-id",
        required=True,
        type=checked_name,
        help="the name of the batch; give the same one to retry, and a new one for new data",
    )


def add_lane(parser: ArgumentParser) -> None:
    """Add ``--lane``."""
    parser.add_argument(
        "--lane",
        default=MAIN_LANE,
        type=checked_name,
        help="the staging lane; loads in different lanes stage side by side (default: %(default)s)",
    )


def add_staging_rule_options(parser: ArgumentParser) -> None:
    """Add the options used by ``rules``."""
    group = parser.add_argument_group("staging rules")
    group.add_argument(
        "--exact-code",
        action="store_true",
        help="take code 206 only, and not 1206 or 2060",
    )
    group.add_argument(
        "--require-pieces", action="store_true", help="drop titles without a '|'"
    )
    group.add_argument(
        "--blocked-text", help="drop videos whose title contains this text"
    )
    group.add_argument(
        "--keep-empty-video",
        action="store_true",
        help="stage an empty video as '', not as null",
    )
    group.add_argument(
        "--fail-on-rejects",
        action="store_true",
        help="fail the batch if any hit is unreadable",
    )


def rules(args: Namespace) -> StagingRules:
    """Build the staging rules from the parsed arguments."""
    return StagingRules(
        exact_code=args.exact_code,
        require_pieces=args.require_pieces,
        blocked_text=args.blocked_text,
        keep_empty_video=args.keep_empty_video,
        fail_on_rejects=args.fail_on_rejects,
    )


def add_file_options(parser: ArgumentParser) -> None:
    """Add the options used by ``parse_file_options``."""
    group = parser.add_argument_group("CSV files")
    group.add_argument(
        "--no-quoted-line-breaks",
        action="store_true",
        help="promise that no field holds a line break, so that large files need no shuffle",
    )
    group.add_argument(
        "--null-markers",
        nargs="+",
        default=NULL_MARKERS,
        metavar="TEXT",
        help="the texts that stand for a missing value (default: NULL, NaN, N/A and the like)",
    )


def parse_file_options(args: Namespace) -> FileOptions:
    """Build the CSV reader options from the parsed arguments."""
    return FileOptions(not args.no_quoted_line_breaks, null_markers=args.null_markers)


def add_hit_source_args(parser: ArgumentParser) -> None:
    """Add the arguments used by ``hits``."""
    parser.add_argument("hits", help="a file, folder or glob of raw hits")
    parser.add_argument(
        "--format",
        choices=["csv", "damaged-csv", "parquet"],
        default="csv",
        help="damaged-csv recovers what it can from cut off or badly quoted files (default: csv)",
    )
    add_file_options(parser)


def hits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read raw hits using the path and format from the parsed arguments."""
    if args.format == "parquet":
        return read_table(spark, args.hits, RAW_HITS)
    if args.format == "damaged-csv":
        return salvage_hit_files(spark, args.hits, parse_file_options(args))
    return read_hit_files(spark, [args.hits], parse_file_options(args))


def add_output(parser: ArgumentParser) -> None:
    """Add the options used by ``output_result``."""
    parser.add_argument(
        "--out", help="write the whole result as Parquet into this new folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="without --out, print this many rows",
    )


def output_result(df: DataFrame, args: Namespace) -> None:
    """Write the result as Parquet if ``--out`` is set; otherwise print it."""
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
