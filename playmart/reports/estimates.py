"""Approximate aggregations using single-pass, mergeable sketches that shuffle kilobytes per task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from playmart.functions.codes import mentions_play
from playmart.functions.counting import total
from playmart.functions.times import (
    drop_null_timestamps,
    extract_date,
    epoch_second,
    month_of,
    week_of,
)
from playmart.functions.titles import video_of
from playmart.operators.combine import union_all
from playmart.operators.lookup import lookup_join
from playmart.plans.staging import get_parseable_plays
from playmart.quality.deliveries import get_first_notifications
from playmart.schemas import DATE, LONG, columns

DAILY_REACH_SCHEMA = columns(
    play_day=DATE, platform_id=LONG, plays=LONG, videos=BinaryType()
)

# 2**14 HyperLogLog buckets give a standard error of 0.8%, in at most 16 KB.
_HLL_BITS = 14
# With this many counters, the count error is at most 0.022% of the total row count.
_MAX_TRACKED_VIDEOS = 10_000
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def estimate_dimension_cardinality(hits: DataFrame) -> DataFrame:
    """Estimate distinct play timestamps and videos per day and overall (null ``hit_day``)."""
    daily_sketches = (
        get_parseable_plays(hits)
        .withColumns(
            {"hit_day": extract_date("date_time"), "second": F.xxhash64("date_time")}
        )
        .groupBy("hit_day")
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("second", _HLL_BITS).alias("seconds"),
            F.hll_sketch_agg("video", _HLL_BITS).alias("videos"),
        )
    )
    overall_sketches = daily_sketches.agg(
        total("plays").alias("plays"),
        F.hll_union_agg("seconds").alias("seconds"),
        F.hll_union_agg("videos").alias("videos"),
    )
    return union_all([daily_sketches, overall_sketches]).select(
        "hit_day",
        "plays",
        F.hll_sketch_estimate("seconds").alias("est_seconds"),
        F.hll_sketch_estimate("videos").alias("est_videos"),
    )


def find_frequent_videos(hits: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find videos with at least ``min_share`` of all plays using a frequent-items sketch.

    The threshold is 10% below ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    plays = hits.filter(mentions_play(F.col("events")))
    sketch = plays.select(video_of(F.col("title")).alias("video")).agg(
        F.expr(
            f"approx_top_k(video, {int(1 / threshold) + 2}, {_MAX_TRACKED_VIDEOS})"
        ).alias("top"),
        F.count("video").alias("total_plays"),
    )
    estimated_counts = sketch.select(
        F.inline("top").alias("video", "est_plays"), "total_plays"
    )
    is_frequent = F.col("est_plays") >= threshold * F.col("total_plays")
    return estimated_counts.filter(F.col("video").isNotNull() & is_frequent)


def estimate_delay_quantiles(hits: DataFrame, notifications: DataFrame) -> DataFrame:
    """Estimate delay quantiles per platform, in seconds from a play to its file's first notification."""
    plays = get_parseable_plays(hits).select("file_id", "date_time", "platform")
    notified_at = epoch_second("first_notice_at").alias("noticed")
    first_notifications = get_first_notifications(notifications).select(
        "file_id", notified_at
    )
    matched_plays = lookup_join(
        plays, first_notifications, "file_id", "inner", traffic=hits
    )
    delays = matched_plays.withColumn(
        "delay", F.col("noticed") - epoch_second("date_time")
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "delay", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return delays.groupBy("platform").agg(
        F.count("*").alias("plays"),
        *[
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ],
    )


def build_daily_reach_sketches(facts: DataFrame) -> DataFrame:
    """Return the play count and a HyperLogLog sketch of video ids per day and platform id."""
    return (
        drop_null_timestamps(facts)
        .groupBy(extract_date("date_time").alias("play_day"), "platform_id")
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("video_id", _HLL_BITS).alias("videos"),
        )
    )


def estimate_period_reach(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into weekly and monthly plays and estimated distinct videos.

    Only the output of ``build_daily_reach_sketches`` is needed.
    """
    periods = F.create_map(
        F.lit("week"), week_of("play_day"), F.lit("month"), month_of("play_day")
    )
    return (
        daily_sketches.select(
            "*", F.explode(periods).alias("period_type", "period_start")
        )
        .groupBy("period_type", "period_start", "platform_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.hll_sketch_estimate(F.hll_union_agg("videos")).alias("est_videos"),
        )
    )
