"""Predict a video's four-week plays from its first-day plays (Szabo and Huberman, CACM 2010)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import drop_null_timestamps
from playmart.operators.lookup import lookup_join
from playmart.reports.videos import filter_titled_videos
from playmart.sources.scratch import snapshot


def predict_popularity(
    facts: DataFrame, videos: DataFrame, early_days: int = 1, total_days: int = 28
) -> DataFrame:
    """Return ``early_plays``, ``total_plays`` and ``predicted_plays`` for each played video.

    Fits a log-log least-squares regression of total plays on early plays, using videos old enough
    to have both counts. ``total_plays`` is null for newer videos.
    """
    counts = snapshot(
        _count_early_and_total_plays(facts, videos, early_days, total_days)
    )
    x, y = F.log("early_plays"), F.log("total_plays")
    has_variance = F.min("early_plays") < F.max("early_plays")
    slope_expr = F.when(has_variance, F.regr_slope(y, x)).otherwise(0.0)
    training_df = counts.filter(F.col("total_plays").isNotNull())
    intercept, slope = training_df.agg(
        F.avg(y) - slope_expr * F.avg(x), slope_expr
    ).first()
    return counts.withColumn(
        "predicted_plays", F.exp(F.lit(intercept).cast("double") + slope * x)
    )


def _count_early_and_total_plays(
    facts: DataFrame, videos: DataFrame, early_days: int, total_days: int
) -> DataFrame:
    plays = drop_null_timestamps(facts).select("video_id", "date_time")
    time_ranges = snapshot(
        plays.groupBy("video_id")
        .agg(F.min("date_time").alias("first"), F.max("date_time").alias("last"))
        .join(filter_titled_videos(videos), "video_id")
    )
    first_play_by_title = time_ranges.groupBy("video").agg(
        F.min("first").alias("debut")
    )
    # Keep the lookup table narrow (id and timestamp only); titles are joined back after aggregation.
    first_play_by_id = snapshot(
        lookup_join(time_ranges, first_play_by_title, "video").select(
            "video_id", "debut"
        )
    )

    def cutoff_after(days: int) -> Column:
        return F.col("debut") + F.make_dt_interval(F.lit(days))

    counts_by_id = (
        lookup_join(plays, first_play_by_id, "video_id", "inner")
        .groupBy("video_id", "debut")
        .agg(
            F.count_if(F.col("date_time") < cutoff_after(early_days)).alias("early"),
            F.count_if(F.col("date_time") < cutoff_after(total_days)).alias("total"),
        )
    )
    counts_by_title = (
        counts_by_id.join(time_ranges, "video_id")
        .groupBy("video", "debut")
        .agg(F.sum("early").alias("early_plays"), F.sum("total").alias("total"))
    )
    is_period_complete = time_ranges.agg(F.max("last")).scalar() >= cutoff_after(
        total_days
    )
    observed_total = F.when(is_period_complete, F.col("total")).alias("total_plays")
    return counts_by_title.select("video", "early_plays", observed_total)
