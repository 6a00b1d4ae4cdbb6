"""Commands that run a streaming job."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from playmart.cli import options
from playmart.schemas import DIM_VIDEO, FILE_NOTICES, RAW_HITS, STAGED_HITS
from playmart.sources.arrivals import make_folder_store, stream_file_names
from playmart.sources.dataset import read_table, stream_table
from playmart.sources.hit_csv import stream_hit_files
from playmart.streaming import bursts, counters, dedupe, lateness, loads, rejects
from playmart.streaming.runner import StreamRun
from playmart.warehouse import Warehouse


def watch(spark: SparkSession, args: Namespace) -> None:
    """Watch a directory and load each incoming CSV file exactly once."""
    file_names_df = stream_file_names(spark, args.inbox, args.files_per_batch)
    warehouse = Warehouse(spark, args.warehouse)
    rules = options.rules(args)
    loads.load_on_arrival(
        file_names_df,
        warehouse,
        _run(args),
        rules,
        args.lane,
        options.parse_file_options(args),
    ).awaitTermination()


def watch_objects(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV object named in each notification exactly once and record it in a ledger."""
    notifications_df = stream_table(spark, args.inbox, FILE_NOTICES)
    store = make_folder_store(spark, args.store)
    warehouse = Warehouse(spark, args.warehouse)
    rules = options.rules(args)
    loads.load_objects_on_notice(
        notifications_df,
        store,
        warehouse,
        _run(args),
        rules,
        args.lane,
        options.parse_file_options(args),
    ).awaitTermination()


def watch_notices(spark: SparkSession, args: Namespace) -> None:
    """Load the file named in each notification exactly once and record it in a ledger."""
    notifications_df = stream_table(spark, args.inbox, FILE_NOTICES)
    warehouse = Warehouse(spark, args.warehouse)
    rules = options.rules(args)
    query = loads.load_on_notice(
        notifications_df, args.hits, warehouse, _run(args), rules, args.lane
    )
    query.awaitTermination()


def track_hourly_plays(spark: SparkSession, args: Namespace) -> None:
    """Maintain play counts by hour, platform and site from a stream of raw hits."""
    table = counters.hourly_plays_table(spark, args.table)
    counters.count_hourly_plays(
        _read_raw_hits_stream(spark, args), table, _run(args)
    ).awaitTermination()


def track_distinct_hits(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a stream of raw hits, appending each distinct hit once."""
    table = dedupe.distinct_hits_table(spark, args.table)
    hits_df = _read_raw_hits_stream(spark, args, dedupe.bytes_per_batch(spark))
    dedupe.pass_hits_once(hits_df, table, _run(args)).awaitTermination()


def track_new_videos(spark: SparkSession, args: Namespace) -> None:
    """Track videos in a stream of raw hits that are missing from the video dimension."""
    hits_df = _read_raw_hits_stream(spark, args)
    dim_video_df = read_table(spark, args.known, DIM_VIDEO.schema)
    table = counters.new_videos_table(spark, args.table)
    counters.track_new_videos(
        hits_df, dim_video_df, table, _run(args)
    ).awaitTermination()


def track_rejects(spark: SparkSession, args: Namespace) -> None:
    """Track malformed records per hour in incoming hit files, with an alert flag."""
    file_names_df = stream_file_names(spark, args.inbox)
    table = rejects.reject_rates_table(spark, args.table)
    query = rejects.monitor_rejects(
        file_names_df, table, _run(args), options=options.parse_file_options(args)
    )
    query.awaitTermination()


def track_late_plays(spark: SparkSession, args: Namespace) -> None:
    """Track late-arriving plays per day from Parquet streams of raw hits and notifications."""
    hits_df = stream_table(spark, args.inbox, RAW_HITS)
    notifications_df = stream_table(spark, args.notices, FILE_NOTICES)
    table = lateness.lateness_table(spark, args.table)
    lateness.track_lateness(
        hits_df, notifications_df, table, _run(args)
    ).awaitTermination()


def track_trending(spark: SparkSession, args: Namespace) -> None:
    """Track the top five videos per hour from a Parquet stream of staged plays."""
    plays_df = stream_table(spark, args.inbox, STAGED_HITS)
    table = counters.trending_table(spark, args.table)
    counters.rank_trending_videos(plays_df, table, _run(args)).awaitTermination()


def track_bursts(spark: SparkSession, args: Namespace) -> None:
    """Track play bursts per video from a Parquet stream of staged plays."""
    plays_df = stream_table(spark, args.inbox, STAGED_HITS)
    table = bursts.bursts_table(spark, args.table)
    bursts.track_bursts(plays_df, table, _run(args)).awaitTermination()


def add_commands(subparsers) -> None:
    """Add this module's commands to the parser."""
    parser = _add_loader_command(subparsers, watch)
    options.add_file_options(parser)
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in loads of this many files",
    )
    parser = _add_loader_command(subparsers, watch_objects)
    options.add_file_options(parser)
    parser.add_argument(
        "--store", required=True, help="the folder in which object keys are paths"
    )
    parser = _add_loader_command(subparsers, watch_notices)
    parser.add_argument(
        "--hits", required=True, help="the Parquet table of the files' raw hits"
    )

    _add_tracker_command(subparsers, track_hourly_plays, reads_csv=True)
    _add_tracker_command(subparsers, track_distinct_hits, reads_csv=True)
    parser = _add_tracker_command(subparsers, track_new_videos, reads_csv=True)
    parser.add_argument(
        "--known", required=True, help="the Parquet table of the video dimension"
    )
    options.add_file_options(_add_tracker_command(subparsers, track_rejects))
    parser = _add_tracker_command(subparsers, track_late_plays)
    parser.add_argument(
        "--notices", required=True, help="the folder in which notices arrive"
    )
    _add_tracker_command(subparsers, track_trending)
    _add_tracker_command(subparsers, track_bursts)


def _add_loader_command(subparsers, run: options.Command) -> ArgumentParser:
    parser = options.add_command(subparsers, run)
    _add_stream_options(parser)
    options.add_lane(parser)
    options.add_staging_rule_options(parser)
    return parser


def _add_tracker_command(
    subparsers, run: options.Command, reads_csv: bool = False
) -> ArgumentParser:
    parser = options.add_command(subparsers, run, on_warehouse=False)
    parser.add_argument("table", help="the folder of the table that is kept current")
    _add_stream_options(parser)
    if reads_csv:
        parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    return parser


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("inbox", help="the folder in which the input arrives")
    parser.add_argument(
        "--checkpoint", required=True, help="a shared folder for this stream's progress"
    )
    parser.add_argument(
        "--interval",
        help="keep running and look for input this often, such as '1 minute'; "
        "without it, end when all that has arrived is done",
    )


def _run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.interval)


def _read_raw_hits_stream(
    spark: SparkSession, args: Namespace, bytes_per_batch: int | None = None
) -> DataFrame:
    if args.format == "csv":
        return stream_hit_files(spark, args.inbox, bytes_per_batch)
    return stream_table(spark, args.inbox, RAW_HITS, bytes_per_batch)
