"""Commands that load a batch, either end to end or step by step."""

from argparse import Namespace

from pyspark.sql import SparkSession

from playmart.cli import options
from playmart.plans import dimensions, facts, staging
from playmart.plans.load import Load
from playmart.schemas import DIMENSIONS, STAR_TABLES
from playmart.sources.dataset import Dataset
from playmart.sources.staged_csv import read_staged_csv, write_staged_csv
from playmart.warehouse import Warehouse

_DIMENSIONS = {dimension.name: dimension for dimension in DIMENSIONS}


def init(spark: SparkSession, args: Namespace) -> None:
    """Create any missing warehouse tables, preserving the data in existing ones."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.import_from:
        source = Dataset(spark, args.import_from)
        warehouse.import_tables(**{name: source[name] for name in STAR_TABLES})
    warehouse.initialize()
    if args.database:
        warehouse.publish(args.database)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load a batch of raw hits end to end: staging, the four dimensions, then the fact table."""
    batch_load = Load(
        Warehouse(spark, args.warehouse), args.batch_id, options.rules(args), args.lane
    )
    hits_df = options.hits(spark, args)
    if args.whole_files:
        batch_load.from_whole_files(hits_df).filter("NOT accepted").show(truncate=False)
    elif args.backfill:
        batch_load.from_archive(hits_df)
    else:
        batch_load.from_hits(hits_df)


def stage(spark: SparkSession, args: Namespace) -> None:
    """Step 1 of a load: extract plays from raw hits and overwrite the staged batch."""
    warehouse = Warehouse(spark, args.warehouse)
    hits_df = options.hits(spark, args)
    warehouse.initialize()
    staging.stage_batch(
        warehouse, hits_df, args.batch_id, options.rules(args), args.lane
    )


def load_dimension(spark: SparkSession, args: Namespace) -> None:
    """Step 2 of a load: insert new members from the staged batch into one dimension."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.staged_batch(args.lane) as staged_df:
        dimensions.load_dimension(warehouse, _DIMENSIONS[args.dimension], staged_df)


def append_facts(spark: SparkSession, args: Namespace) -> None:
    """Step 3 of a load: append the staged batch to the fact table and mark it as finished."""
    warehouse = Warehouse(spark, args.warehouse)
    append_func = (
        facts.append_missing_facts if args.missing_only else facts.append_facts
    )
    with warehouse.batch_lease(args.batch_id), warehouse.staged_batch(
        args.lane
    ) as staged_df:
        append_func(warehouse, staged_df, args.batch_id)
        warehouse.mark_finished(args.batch_id)


def load_staged(spark: SparkSession, args: Namespace) -> None:
    """Steps 2 and 3 of a load: load the dimensions and facts from the staged batch."""
    Load(Warehouse(spark, args.warehouse), args.batch_id, lane=args.lane).from_staged()


def process(spark: SparkSession, args: Namespace) -> None:
    """Extract plays from raw hits and write them as headerless CSV files for bulk loading."""
    write_staged_csv(
        staging.get_staged_plays(options.hits(spark, args), options.rules(args)),
        args.out,
    )


def bulk_load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the staged batch with the headerless CSV files written by 'process'."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.initialize()
    staging.replace_staging(warehouse, read_staged_csv(spark, args.folder), args.lane)


def load_rejects(spark: SparkSession, args: Namespace) -> None:
    """Reprocess plays that an earlier batch rejected only because of their timestamp format."""
    warehouse = Warehouse.open(spark, args.warehouse)
    batch_load = Load(warehouse, args.batch_id, options.rules(args), args.lane)
    batch_load.from_rejects_of(args.earlier_batch_id)


def roll_back(spark: SparkSession, args: Namespace) -> None:
    """Delete a batch's plays and rejected hits so that a corrected batch can be loaded."""
    Load(Warehouse.open(spark, args.warehouse), args.batch_id).roll_back()


def add_commands(subparsers) -> None:
    """Add this module's commands to the parser."""
    parser = options.add_command(subparsers, init)
    parser.add_argument(
        "--import-from",
        metavar="FOLDER",
        help="first take over this star's dimensions and facts",
    )
    parser.add_argument(
        "--database", help="also offer the tables as views in this database"
    )

    parser = options.add_command(subparsers, load)
    options.add_hit_source_args(parser)
    options.add_batch_id(parser)
    options.add_lane(parser)
    options.add_staging_rule_options(parser)
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--whole-files",
        action="store_true",
        help="refuse each file that has an unreadable row",
    )
    mode_group.add_argument(
        "--backfill",
        action="store_true",
        help="give out ids as one load per day would have",
    )

    parser = options.add_command(subparsers, stage)
    options.add_hit_source_args(parser)
    options.add_batch_id(parser)
    options.add_lane(parser)
    options.add_staging_rule_options(parser)

    parser = options.add_command(subparsers, load_dimension)
    parser.add_argument("dimension", choices=list(_DIMENSIONS))
    options.add_lane(parser)

    parser = options.add_command(subparsers, append_facts)
    options.add_batch_id(parser)
    options.add_lane(parser)
    parser.add_argument(
        "--missing-only",
        action="store_true",
        help="append only the rows that the facts lack, after a stop that left no record",
    )

    parser = options.add_command(subparsers, load_staged)
    options.add_batch_id(parser)
    options.add_lane(parser)

    parser = options.add_command(subparsers, process, on_warehouse=False)
    options.add_hit_source_args(parser)
    parser.add_argument("out", help="a new folder for the processed files")
    options.add_staging_rule_options(parser)

    parser = options.add_command(subparsers, bulk_load)
    parser.add_argument("folder", help="the processed files")
    options.add_lane(parser)

    parser = options.add_command(subparsers, load_rejects)
    parser.add_argument("earlier_batch_id", help="the batch whose rejects are repaired")
    options.add_batch_id(parser)
    options.add_lane(parser)
    options.add_staging_rule_options(parser)

    options.add_batch_id(options.add_command(subparsers, roll_back))
