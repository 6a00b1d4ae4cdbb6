"""Deduplication and deletion jobs for the video dimension.

Each job updates the facts before deleting dimension members, so an interrupted run leaves no
orphaned facts and a rerun completes the work. Only partitions with affected plays are rewritten.
Archived aggregates are handled like the facts they were computed from.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.lookup import lookup_join
from playmart.plans.dimensions import remove_members
from playmart.schemas import DIM_VIDEO, FACT_PLAYS
from playmart.sources.scratch import scratch_scope, snapshot
from playmart.warehouse import Warehouse


def group_videos_by_title(videos: DataFrame) -> DataFrame:
    """Return the ``members`` count and lowest id (``survivor_id``) per title, including null."""
    return videos.groupBy("video").agg(
        F.min("video_id").alias("survivor_id"), F.count("*").alias("members")
    )


def merge_duplicate_videos(warehouse: Warehouse) -> None:
    """Deduplicate videos by title, keeping the lowest id and remapping plays to it."""
    with warehouse.star_lease(), scratch_scope(warehouse.spark):
        videos = warehouse.dimensions[DIM_VIDEO].read()
        duplicate_titles = group_videos_by_title(videos).filter(F.col("members") > 1)
        # Wrap the join key in a struct to make the join null-safe.
        title_key = F.struct("video").alias("title")
        survivors = duplicate_titles.select(title_key, "survivor_id")
        matched = lookup_join(
            videos.select(title_key, "video_id"), survivors, "title", "inner"
        )
        id_mapping = snapshot(
            matched.filter(F.col("video_id") != F.col("survivor_id")).drop("title")
        )

        def remap_video_ids(plays: DataFrame) -> DataFrame:
            joined = lookup_join(plays, id_mapping, "video_id")
            return joined.withColumn("video_id", F.coalesce("survivor_id", "video_id"))

        _delete_videos(warehouse, id_mapping.select("video_id"), remap_video_ids)


def remove_fanned_out_plays(warehouse: Warehouse) -> None:
    """Delete duplicate plays caused by join fan-out on duplicate video titles.

    Each play was stored once per matching member that existed at load time. So for each time,
    platform, site and title, keep the rows of the member with the most rows, breaking ties by
    lowest id. The job is idempotent and does not modify the dimensions.
    """
    facts = warehouse.facts
    with warehouse.star_lease(), scratch_scope(warehouse.spark):
        videos = warehouse.dimensions[DIM_VIDEO].read()
        duplicate_titles = group_videos_by_title(videos).filter(F.col("members") > 1)
        duplicate_videos = snapshot(
            lookup_join(videos, duplicate_titles, "video", "inner").drop(
                "video", "members"
            )
        )
        # Wrap the keys in structs to make the joins null-safe.
        play_key = F.struct(*FACT_PLAYS.names).alias("play")
        dedup_key = F.struct(
            "date_time", "platform_id", "site_id", "survivor_id"
        ).alias("moment")
        candidate_plays = lookup_join(
            facts.read(), duplicate_videos, "video_id", "inner"
        )
        counts = snapshot(candidate_plays.groupBy(dedup_key, play_key).count())
        canonical_play = F.min(F.struct(-F.col("count"), "play"))["play"].alias("play")
        duplicate_plays = counts.join(
            counts.groupBy("moment").agg(canonical_play), "play", "left_anti"
        )
        duplicate_plays = snapshot(duplicate_plays.select("play"))

        affected = lookup_join(
            facts.scan().select("*", play_key), duplicate_plays, "play", "left_semi"
        )
        if partitions := facts.partitions_of(affected):
            deduplicated = lookup_join(
                facts.scan(partitions).select("*", play_key),
                duplicate_plays,
                "play",
                "left_anti",
            )
            facts.replace(deduplicated, partitions)


def purge_videos(warehouse: Warehouse, blocked_text: str) -> None:
    """Delete the videos whose title contains ``blocked_text``, with all their plays."""
    if not blocked_text:
        raise ValueError("Every title contains the empty text; name the text to purge")
    with warehouse.star_lease(), scratch_scope(warehouse.spark):
        videos = warehouse.dimensions[DIM_VIDEO].read()
        blocked_ids = snapshot(
            videos.filter(F.col("video").contains(blocked_text)).select("video_id")
        )
        _delete_videos(
            warehouse,
            blocked_ids,
            lambda plays: lookup_join(plays, blocked_ids, "video_id", "left_anti"),
        )


def get_video_usage(warehouse: Warehouse) -> DataFrame:
    """Return each video with ``kept_by``: 'fact' if played, else 'staging' if staged, else null."""
    plays = warehouse.facts.read().select("video_id")
    played_ids = plays.union(warehouse.archive.read().select("video_id")).distinct()
    staged_titles = warehouse.staging.read().select("video").distinct()
    videos = warehouse.dimensions[DIM_VIDEO].read()
    return (
        lookup_join(
            videos, staged_titles.withColumn("by_staging", F.lit("staging")), "video"
        )
        .join(played_ids.withColumn("by_fact", F.lit("fact")), "video_id", "left")
        .select(
            "video_id", "video", F.coalesce("by_fact", "by_staging").alias("kept_by")
        )
    )


def prune_videos(warehouse: Warehouse) -> None:
    """Delete the videos that are not referenced by any play or staged batch."""
    with warehouse.star_lease(), scratch_scope(warehouse.spark):
        usage = get_video_usage(warehouse)
        unused_ids = snapshot(
            usage.filter(F.col("kept_by").isNull()).select("video_id")
        )
        if not unused_ids.isEmpty():
            remove_members(warehouse, DIM_VIDEO, unused_ids)


def _delete_videos(
    warehouse: Warehouse, ids: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite the partitions that reference ``ids`` with ``transform``, then delete the members."""
    if ids.isEmpty():
        return
    for table in (warehouse.facts, warehouse.archive):
        partitions = table.partitions_of(
            lookup_join(table.scan(), ids, "video_id", "left_semi")
        )
        if partitions:
            table.replace(transform(table.scan(partitions)), partitions)
    remove_members(warehouse, DIM_VIDEO, ids)
