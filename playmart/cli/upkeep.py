"""Maintenance commands that repair, compact, aggregate or export a loaded star schema."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from playmart.cli import options
from playmart.plans import exports, fact_upkeep, repairs, video_upkeep
from playmart.plans.cycle import run_cycle
from playmart.plans.summary import DailySummary
from playmart.schemas import NAMED_DIMENSIONS
from playmart.warehouse import Warehouse


def restate_days(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the facts for each day in the staged batch with the staged rows."""
    warehouse = Warehouse.open(spark, args.warehouse)
    with warehouse.batch_lease(args.batch_id), warehouse.staged_batch(
        args.lane
    ) as staged_df:
        fact_upkeep.restate_days(warehouse, staged_df, args.batch_id)
        warehouse.mark_finished(args.batch_id)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the date dimension and add inferred dimension members for orphaned facts."""
    warehouse = Warehouse.open(spark, args.warehouse)
    repairs.repair_dates(warehouse)
    for dimension in NAMED_DIMENSIONS:
        repairs.add_inferred_members(warehouse, dimension)


def merge_videos(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the video dimension by title and remap plays to the surviving member."""
    video_upkeep.merge_duplicate_videos(Warehouse.open(spark, args.warehouse))


def prune_videos(spark: SparkSession, args: Namespace) -> None:
    """Remove video dimension members that are not referenced by any play or staged batch."""
    video_upkeep.prune_videos(Warehouse.open(spark, args.warehouse))


def purge_videos(spark: SparkSession, args: Namespace) -> None:
    """Delete videos whose title contains the given text, along with all their plays."""
    video_upkeep.purge_videos(Warehouse.open(spark, args.warehouse), args.text)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Roll up old plays into monthly totals and remove them from the fact table."""
    fact_upkeep.archive_old_plays(
        Warehouse.open(spark, args.warehouse), args.keep_months
    )


def cycle(spark: SparkSession, args: Namespace) -> None:
    """Load the staged batch, update the summary, archive old months and reconcile the totals."""
    warehouse = Warehouse.open(spark, args.warehouse)
    reconciliation_df = run_cycle(warehouse, args.batch_id, args.lane, args.keep_months)
    options.output_result(reconciliation_df.sort(F.desc("month_start")), args)


def merge_batches(spark: SparkSession, args: Namespace) -> None:
    """Compact the fact table's finished batch directories into one directory per month."""
    fact_upkeep.merge_batch_folders(Warehouse.open(spark, args.warehouse))


def repair_fanout(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate plays caused by join fan-out across video members with the same title."""
    video_upkeep.remove_fanned_out_plays(Warehouse.open(spark, args.warehouse))


def rebuild_summary(spark: SparkSession, args: Namespace) -> None:
    """Recompute play counts by day, platform and site for all months that are not archived."""
    DailySummary(Warehouse.open(spark, args.warehouse)).refresh()


def merge_summary(spark: SparkSession, args: Namespace) -> None:
    """Merge the staged batch into the daily summary, unless it has already been merged."""
    warehouse = Warehouse.open(spark, args.warehouse)
    with warehouse.staged_batch(args.lane) as staged_df:
        DailySummary(warehouse).merge(staged_df, args.batch_id)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Write the facts partitioned by month, aggregating identical rows into one with a count."""
    fact_upkeep.compact_facts(
        Warehouse.open(spark, args.warehouse).facts.read(), args.out
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export a denormalized table of plays with readable names, partitioned by month."""
    warehouse = Warehouse.open(spark, args.warehouse)
    exports.export_flat(warehouse.facts.read(), warehouse.members(), args.out)


def extract(spark: SparkSession, args: Namespace) -> None:
    """Create a small development warehouse from a sample of the videos and all their plays."""
    source = Warehouse.open(spark, args.warehouse)
    target = Warehouse(spark, args.out)
    exports.extract_sample(source.facts.read(), source.members(), target, args.share)
    target.initialize()


def add_commands(subparsers) -> None:
    """Add this module's commands to the parser."""
    for command in (restate_days, merge_summary):
        parser = options.add_command(subparsers, command)
        options.add_batch_id(parser)
        options.add_lane(parser)

    simple_commands = (
        rebuild_summary,
        merge_batches,
        repair,
        repair_fanout,
        merge_videos,
        prune_videos,
    )
    for command in simple_commands:
        options.add_command(subparsers, command)

    parser = options.add_command(subparsers, purge_videos)
    parser.add_argument("text", help="the blocked text; case matters")

    _add_keep_months_option(options.add_command(subparsers, archive))
    parser = options.add_command(subparsers, cycle)
    for add_option in (
        options.add_batch_id,
        options.add_lane,
        _add_keep_months_option,
        options.add_output,
    ):
        add_option(parser)

    for command in (compact, export):
        parser = options.add_command(subparsers, command)
        parser.add_argument(
            "out", help="the table to write; an earlier one there is replaced"
        )

    parser = options.add_command(subparsers, extract)
    parser.add_argument("out", help="the root folder of the new warehouse")
    parser.add_argument(
        "--share", type=float, default=0.1, help="(default: %(default)s)"
    )


def _add_keep_months_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--keep-months",
        type=int,
        default=6,
        help="full months before that of the latest play that stay (default: %(default)s)",
    )
