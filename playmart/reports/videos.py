"""Video-level reports. Videos are identified by title: dimension rows sharing a title are combined.

Facts are pre-aggregated by id and period before joining titles. This avoids skew from the live
channel, which has a large share of all plays: every video has one row per period, so per-video
window partitions are bounded by the number of periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.counting import total
from playmart.functions.times import (
    drop_null_timestamps,
    extract_date,
    month_of,
    week_of,
)
from playmart.functions.titles import (
    MOBILE_PLATFORMS,
    DEFAULT_PLATFORM,
    folded_spelling,
)
from playmart.operators.components import connected_components
from playmart.operators.lookup import lookup_join
from playmart.operators.near_copies import build_single_edit_edges
from playmart.operators.ranking import with_running_totals, top_n_per_group
from playmart.sources.scratch import snapshot


def filter_titled_videos(videos: DataFrame) -> DataFrame:
    """Return the video dimension rows with a non-null title."""
    return videos.filter(F.col("video").isNotNull())


def rank_daily_top_videos(
    facts: DataFrame, videos: DataFrame, platforms: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most played videos per day and platform, with their share of that group's plays."""
    group_cols = ["play_day", "platform"]
    play_day = extract_date("date_time").alias("play_day")
    counts_by_id = (
        drop_null_timestamps(facts).groupBy(play_day, "platform_id", "video_id").count()
    )
    enriched = lookup_join(counts_by_id, platforms, "platform_id", traffic=facts).join(
        filter_titled_videos(videos), "video_id"
    )
    counts = enriched.groupBy(*group_cols, "video").agg(F.sum("count").alias("plays"))

    # A struct key makes the join null-safe, so rows with a null platform still match.
    join_key = F.struct(*group_cols).alias("chart")
    totals = counts.groupBy(join_key).agg(F.sum("plays").alias("chart_plays"))
    top_videos = top_n_per_group(
        counts, group_cols, [F.desc("plays"), "video"], top_n
    ).select("*", join_key)
    share = (F.col("plays") / F.col("chart_plays")).alias("share")
    return top_videos.join(totals, "chart").select(
        *group_cols, "place", "video", "plays", share
    )


def rank_weekly_risers(
    facts: DataFrame, videos: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each week's videos with the largest week-over-week increase in plays."""
    weekly_plays = _count_plays_per_period(
        facts, videos, week_of("date_time"), "week_start"
    )
    video_window = Window.partitionBy("video").orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(video_window)) == 7
    )
    previous_plays = F.when(
        is_consecutive, F.lag("plays").over(video_window)
    ).otherwise(0)
    risers = (
        weekly_plays.withColumn("previous_plays", previous_plays)
        .withColumn("gain", F.col("plays") - F.col("previous_plays"))
        .filter(F.col("gain") > 0)
    )
    top_risers = top_n_per_group(
        risers, ["week_start"], [F.desc("gain"), "video"], top_n
    )
    return top_risers.select(
        "week_start", "place", "video", "plays", "previous_plays", "gain"
    )


def compute_platform_mix(
    facts: DataFrame, videos: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Pivot each video's play counts by platform and compute its mobile share."""
    counts_by_id = facts.groupBy("video_id", "platform_id").count()
    enriched = lookup_join(counts_by_id, platforms, "platform_id", traffic=facts).join(
        filter_titled_videos(videos), "video_id"
    )
    known_platforms = [*MOBILE_PLATFORMS, DEFAULT_PLATFORM]

    def sum_platform_plays(*platform_names: str) -> Column:
        return total("count", where=F.col("platform").isin(*platform_names))

    return enriched.groupBy("video").agg(
        total("count").alias("plays"),
        *[
            sum_platform_plays(name).alias(f"{name.lower()}_plays")
            for name in known_platforms
        ],
        (total("count") - sum_platform_plays(*known_platforms)).alias("other_plays"),
        (sum_platform_plays(*MOBILE_PLATFORMS) / total("count")).alias("mobile_share"),
    )


def compute_play_concentration(facts: DataFrame, videos: DataFrame) -> DataFrame:
    """Rank all videos by plays, including unplayed ones, and add the cumulative share of plays."""
    counts = (
        filter_titled_videos(videos)
        .join(facts.groupBy("video_id").count(), "video_id", "left")
        .groupBy("video")
        .agg(total("count").alias("plays"))
    )
    running_total_exprs = {"place": F.lit(1), "running_plays": F.col("plays")}
    ranked = with_running_totals(
        counts, [F.desc("plays"), "video"], running_total_exprs
    )
    total_plays = ranked.agg(F.sum("plays")).scalar()
    return ranked.withColumn(
        "running_share", F.try_divide("running_plays", total_plays)
    )


def compute_cohort_decay(facts: DataFrame, videos: DataFrame) -> DataFrame:
    """Count plays and active videos by cohort (month of first play) and age in weeks."""
    daily_plays = _count_plays_per_period(
        facts, videos, extract_date("date_time"), "day"
    )
    age_weeks = F.floor(F.datediff("day", "first_day") / 7).cast("int")
    cohort_activity = (
        daily_plays.withColumn(
            "first_day", F.min("day").over(Window.partitionBy("video"))
        )
        .groupBy(
            "video",
            month_of("first_day").alias("cohort_month"),
            age_weeks.alias("age_weeks"),
        )
        .agg(F.sum("plays").alias("plays"))
        .groupBy("cohort_month", "age_weeks")
        .agg(F.sum("plays").alias("plays"), F.count("*").alias("active_videos"))
    )
    # Every video is active in its first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_videos").over(Window.partitionBy("cohort_month"))
    with_cohort_size = cohort_activity.withColumn("cohort_videos", cohort_size)
    return with_cohort_size.withColumn(
        "active_share", F.col("active_videos") / F.col("cohort_videos")
    )


def compute_lifecycles(facts: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute each video's first, last and median play time, and its peak day.

    The median is exact but avoids sorting all of a video's plays: daily counts identify the day
    that contains it, and only that day's distinct timestamps are sorted.
    """
    plays = drop_null_timestamps(facts).withColumn("day", extract_date("date_time"))
    summaries = snapshot(_summarize_daily_counts(plays, videos))
    median_days = snapshot(
        lookup_join(videos, summaries.select("video", "day"), "video", "inner")
    )
    timestamp_counts = (
        lookup_join(plays, median_days, ["video_id", "day"], "inner")
        .groupBy("video", "date_time")
        .count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy("video").orderBy("date_time")
    )
    median_rank = F.col("place_in_day")
    max_rank = F.col("reached")
    return (
        summaries.join(timestamp_counts.withColumn("reached", running_count), "video")
        .filter((max_rank >= median_rank) & (max_rank - F.col("count") < median_rank))
        .withColumnRenamed("date_time", "half_play")
        .drop("day", "place_in_day", "count", "reached")
    )


def _summarize_daily_counts(plays: DataFrame, videos: DataFrame) -> DataFrame:
    """Summarize daily counts per video, including the median play's ``day`` and rank in that day."""
    time_bounds = [F.min("date_time").alias("first"), F.max("date_time").alias("last")]
    daily_counts = (
        plays.groupBy("video_id", "day")
        .agg(F.count("*").alias("count"), *time_bounds)
        .join(filter_titled_videos(videos), "video_id")
        .groupBy("video", "day")
        .agg(
            F.sum("count").alias("count"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    video_window = Window.partitionBy("video")
    before_median_expr = 2 * F.sum("count").over(video_window.orderBy("day")) < F.sum(
        "count"
    ).over(video_window)
    median_rank = F.shiftright(F.sum("count") + 1, 1)
    is_before_median = F.col("before_half")
    return (
        daily_counts.withColumn("before_half", before_median_expr)
        .groupBy("video")
        .agg(
            F.sum("count").alias("plays"),
            F.min("first").alias("first_play"),
            F.max("last").alias("last_play"),
            F.count("*").alias("active_days"),
            F.min(F.struct(-F.col("count"), "day"))["day"].alias("peak_day"),
            F.max("count").alias("peak_plays"),
            F.min(F.when(~is_before_median, F.col("day"))).alias("day"),
            (median_rank - total("count", where=is_before_median)).alias(
                "place_in_day"
            ),
        )
    )


def group_spelling_variants(videos: DataFrame, min_length: int = 12) -> DataFrame:
    """Assign each titled video to a group of spelling variants.

    Two titles match if, after normalizing ASCII case and repeated spaces, they are either equal or
    at edit distance 1 and at least ``min_length`` long. Groups are the connected components.
    """
    normalized = filter_titled_videos(videos).withColumn(
        "text", folded_spelling(F.col("video"))
    )
    nodes = snapshot(
        normalized.groupBy("text").agg(
            F.min("video_id").alias("node"), F.count("*").alias("members")
        )
    )
    edges = build_single_edit_edges(
        nodes.filter(F.length("text") >= min_length).select("node", "text")
    )
    # Most groups are singletons, so exclude them from the aggregation and lookup below.
    grouped_nodes = snapshot(
        nodes.join(connected_components(edges), "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("members") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = grouped_nodes.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("members").alias("group_size")
    )
    group_lookup = lookup_join(grouped_nodes, groups, "component").select(
        "text", "group_id", "group_size"
    )
    return lookup_join(normalized, snapshot(group_lookup), "text").select(
        "video_id",
        "video",
        F.coalesce("group_id", "video_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _count_plays_per_period(
    facts: DataFrame, videos: DataFrame, period: Column, period_name: str
) -> DataFrame:
    counts_by_id = (
        drop_null_timestamps(facts)
        .groupBy("video_id", period.alias(period_name))
        .count()
    )
    enriched = counts_by_id.join(filter_titled_videos(videos), "video_id")
    return enriched.groupBy("video", period_name).agg(F.sum("count").alias("plays"))
