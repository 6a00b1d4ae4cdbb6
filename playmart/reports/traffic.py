"""Traffic reports by time, platform and site. Facts are aggregated by id before dimension joins."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.counting import bitmap_bit_mask, total, bitmap_word_index
from playmart.functions.times import (
    drop_null_timestamps,
    extract_date,
    iso_weekday,
    month_of,
)
from playmart.operators.combine import build_date_spine, union_all
from playmart.plans.facts import with_dimension_values
from playmart.schemas import DIM_PLATFORM, DIM_SITE, NAMED_DIMENSIONS, DimensionFrames
from playmart.sources.scratch import snapshot

_NAME_COLUMNS = ["platform", "site_name"]


def denormalize_plays(facts: DataFrame, dimension_dfs: DimensionFrames) -> DataFrame:
    """Replace foreign keys with dimension values and aggregate identical rows into ``plays``."""
    counts_by_id = facts.groupBy(facts.columns).count()
    denormalized = with_dimension_values(counts_by_id, dimension_dfs).drop(
        "platform_id", "site_id", "video_id"
    )
    return denormalized.groupBy(denormalized.drop("count").columns).agg(
        F.sum("count").alias("plays")
    )


def add_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Return each distinct timestamp in the date dimension with calendar attributes for reporting."""
    timestamp = F.col("date_time")
    return dates.distinct().select(
        timestamp,
        extract_date(timestamp).alias("calendar_day"),
        F.year(timestamp).alias("calendar_year"),
        F.quarter(timestamp).alias("calendar_quarter"),
        F.month(timestamp).alias("calendar_month"),
        F.date_part(F.lit("YEAROFWEEK"), extract_date(timestamp)).alias("iso_year"),
        F.weekofyear(timestamp).alias("iso_week"),
        iso_weekday(timestamp).alias("iso_weekday"),
        F.hour(timestamp).alias("hour_of_day"),
        (iso_weekday(timestamp) > 5).alias("is_weekend"),
    )


def build_monthly_cube(
    facts: DataFrame, platforms: DataFrame, sites: DataFrame
) -> DataFrame:
    """Count plays and exact distinct videos by month, platform and site, with all subtotals.

    ``rolled_up`` is a grouping id bitmask that distinguishes subtotals from real nulls: 4 for
    month, 2 for platform and 1 for site.
    """
    month = month_of("date_time").alias("month_start")
    word_index = bitmap_word_index("video_id").alias("word")
    partial_aggregates = facts.groupBy(month, "platform_id", "site_id", word_index).agg(
        F.count("*").alias("plays"), F.bit_or(bitmap_bit_mask("video_id")).alias("seen")
    )
    group_keys = ["month_start", *_NAME_COLUMNS]
    grouping_sets = [
        ["word", *subset]
        for size in range(4)
        for subset in combinations(group_keys, size)
    ]
    return (
        with_dimension_values(
            partial_aggregates, {DIM_PLATFORM: platforms, DIM_SITE: sites}
        )
        .groupingSets(grouping_sets, "word", *group_keys)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("plays").alias("plays"),
            F.bit_or("seen").alias("seen"),
        )
        .groupBy("rolled_up", *group_keys)
        .agg(F.sum("plays").alias("plays"), total(F.bit_count("seen")).alias("videos"))
    )


def count_plays_by_hour_of_week(
    facts: DataFrame, platforms: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return play counts and shares for all 168 hours of the week, per platform and site."""
    hour_of_week = (F.weekday("date_time") * 24 + F.hour("date_time")).alias("hour")
    counts_by_id = (
        drop_null_timestamps(facts)
        .groupBy("platform_id", "site_id", hour_of_week)
        .count()
    )
    weekly_profiles = (
        with_dimension_values(counts_by_id, {DIM_PLATFORM: platforms, DIM_SITE: sites})
        .groupBy(*_NAME_COLUMNS, "hour")
        .agg(F.sum("count").alias("plays"))
        .groupBy(_NAME_COLUMNS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "plays"))).alias(
                "by_hour"
            ),
            F.sum("plays").alias("all_plays"),
        )
    )
    plays = F.coalesce(F.try_element_at("by_hour", "hour"), F.lit(0))
    return weekly_profiles.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1)))
    ).select(
        *_NAME_COLUMNS,
        (F.floor(F.col("hour") / 24) + 1).cast("int").alias("iso_weekday"),
        (F.col("hour") % 24).alias("hour_of_day"),
        plays.alias("plays"),
        (plays / F.col("all_plays")).alias("share"),
    )


def compute_rolling_week(facts: DataFrame) -> DataFrame:
    """Return each calendar day's plays, with rolling 7-day plays and exact distinct videos.

    Each (video, day) row contributes to the distinct count until the video's next play day, for at
    most seven days. Each window therefore counts a video once, without exploding the video-level
    rows into seven windows.
    """
    day = F.col("play_day")
    video_days = (
        drop_null_timestamps(facts)
        .groupBy(extract_date("date_time").alias("play_day"), "video_id")
        .count()
    )
    next_play_day = F.lead(day).over(Window.partitionBy("video_id").orderBy(day))
    counts_by_span = snapshot(
        video_days.withColumn("span", F.least(F.datediff(next_play_day, day), F.lit(7)))
        .groupBy(day, "span")
        .agg(F.sum("count").alias("count"), F.count("video_id").alias("videos"))
    )
    age_days = F.col("age")
    rolling_counts = (
        counts_by_span.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add(day, age_days).alias("play_day"))
        .agg(
            total("count", where=age_days == 0).alias("plays"),
            total("count").alias("plays_7d"),
            total("videos", where=age_days < F.col("span")).alias("videos_7d"),
        )
    )
    return (
        build_date_spine(counts_by_span, "play_day")
        .join(rolling_counts, "play_day", "left")
        .fillna(0)
    )


def detect_daily_anomalies(
    facts: DataFrame, high_ratio: float = 1.5, low_ratio: float = 0.5
) -> DataFrame:
    """Classify each day's plays against the median for that weekday over the previous four weeks."""
    day = extract_date("date_time").alias("play_day")
    daily_counts = snapshot(
        drop_null_timestamps(facts).groupBy(day).agg(F.count("*").alias("plays"))
    )
    daily_series = (
        build_date_spine(daily_counts, "play_day")
        .join(daily_counts, "play_day", "left")
        .fillna(0)
    )

    weekday_window = Window.partitionBy(F.weekday("play_day")).orderBy("play_day")
    prior_counts = F.sort_array(
        F.collect_list("plays").over(weekday_window.rowsBetween(-4, -1))
    )
    plays = F.col("plays")
    baseline = (F.col("earlier")[1] + F.col("earlier")[2]) / 2
    status = F.when(plays > high_ratio * baseline, "high").when(
        plays < low_ratio * baseline, "low"
    )
    return (
        daily_series.withColumn("earlier", prior_counts)
        .filter(F.size("earlier") == 4)
        .withColumns({"baseline": baseline, "status": status.otherwise("normal")})
        .drop("earlier")
    )


def compute_daily_growth(facts: DataFrame) -> DataFrame:
    """Count fact rows and first-seen members of each dimension per day."""
    first_day = extract_date(F.min("date_time")).alias("hit_day")
    one = F.lit(1)
    by_timestamp = drop_null_timestamps(facts).groupBy("date_time")
    first_seen_dfs = [
        by_timestamp.agg(
            first_day, F.count("*").alias("fact_rows"), one.alias("new_dates")
        )
    ]
    for dimension in NAMED_DIMENSIONS:
        by_member = drop_null_timestamps(facts).groupBy(dimension.key)
        first_seen_dfs.append(
            by_member.agg(first_day, one.alias(f"new_{dimension.name}s"))
        )
    count_cols = ["fact_rows", "new_dates", "new_platforms", "new_sites", "new_videos"]
    return (
        union_all(first_seen_dfs)
        .groupBy("hit_day")
        .agg(*[total(name).alias(name) for name in count_cols])
    )
