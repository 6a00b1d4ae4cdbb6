"""Stateful streaming aggregations, each persisted to a table for downstream readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import drop_null_timestamps, hour_of
from playmart.operators.ranking import top_n_per_group
from playmart.plans.dimensions import find_missing_values
from playmart.plans.staging import get_parseable_plays
from playmart.schemas import DIM_VIDEO, INTEGER, LONG, TEXT, TIMESTAMP_NTZ, columns
from playmart.sources.change_log import ChangeLog
from playmart.sources.scratch import snapshot
from playmart.sources.table import BY_MONTH, Table
from playmart.streaming.runner import StreamRun


def hourly_plays_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``count_hourly_plays``."""
    schema = columns(
        hour_start=TIMESTAMP_NTZ, platform=TEXT, site_name=TEXT, plays=LONG
    )
    return Table(spark, path, schema, BY_MONTH, time_column="hour_start")


def count_hourly_plays(hits: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    """Maintain play counts per event-time hour, platform and site, including late plays."""
    key_columns = ["hour_start", "platform", "site_name"]
    plays = get_parseable_plays(hits).withColumn("hour_start", hour_of("date_time"))
    return run.mirror(
        plays.groupBy(key_columns).agg(F.count("*").alias("plays")), table, key_columns
    )


def new_videos_table(spark: SparkSession, path: str) -> ChangeLog:
    """Return the output table for ``track_new_videos``."""
    schema = columns(
        video=TEXT, first_seen=TIMESTAMP_NTZ, last_seen=TIMESTAMP_NTZ, plays=LONG
    )
    return ChangeLog(spark, path, schema, ["video"])


def track_new_videos(
    hits: DataFrame, known_videos: DataFrame, table: ChangeLog, run: StreamRun
) -> StreamingQuery:
    """Maintain first and last play times and play counts for videos not in ``known_videos``.

    Plays are aggregated before the dimension join, so each video is joined once and a micro-batch
    writes only the videos it changed.
    """
    plays = get_parseable_plays(hits).filter(F.col("video").isNotNull())
    video_stats = plays.groupBy("video").agg(
        F.min("date_time").alias("first_seen"),
        F.max("date_time").alias("last_seen"),
        F.count("*").alias("plays"),
    )

    def write_new_videos(batch_df: DataFrame, batch_number: int) -> None:
        table.write(
            find_missing_values(snapshot(batch_df), known_videos, DIM_VIDEO),
            batch_number,
        )

    return run.start(video_stats, write_new_videos)


def trending_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``rank_trending_videos``."""
    schema = columns(window_start=TIMESTAMP_NTZ, place=INTEGER, video=TEXT, plays=LONG)
    return Table(spark, path, schema, BY_MONTH, time_column="window_start")


def rank_trending_videos(
    plays: DataFrame, table: Table, run: StreamRun, count: int = 5
) -> StreamingQuery:
    """Maintain the most played videos per one-hour window, sliding every 15 minutes.

    Counts only increase, so a window's new top N comes from its stored top N and the top N of the
    videos updated in the micro-batch. The long tail is never reranked.
    """
    counts = (
        drop_null_timestamps(plays)
        .filter(F.col("video").isNotNull())
        .groupBy(F.window("date_time", "60 minutes", "15 minutes"), "video")
        .agg(F.count("*").alias("plays"))
        .select(F.col("window.start").alias("window_start"), "video", "plays")
    )

    def get_top_videos(videos: DataFrame) -> DataFrame:
        return top_n_per_group(
            videos, ["window_start"], [F.desc("plays"), "video"], count
        )

    def update_rankings(batch_df: DataFrame, _: int) -> None:
        batch_top_videos = snapshot(get_top_videos(batch_df))
        affected_partitions = table.partitions_of(batch_top_videos)
        candidates = (
            table.read(affected_partitions)
            .unionByName(batch_top_videos)
            .groupBy("window_start", "video")
            .agg(F.max("plays").alias("plays"))
        )
        table.replace(get_top_videos(candidates), affected_partitions)

    return run.start(counts, update_rankings)
