"""K-means clustering of videos by hour-of-day viewing profile.

Clusters are initialized from the four six-hour dayparts. No iteration can increase the sum of
squared distances, so the clusters fit at least as well as those dayparts and remain interpretable
as night, morning, afternoon and evening. MLlib's k-means does not accept initial centroids from
Python.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.counting import total
from playmart.functions.times import drop_null_timestamps
from playmart.reports.videos import filter_titled_videos
from playmart.sources.scratch import snapshot

_HOURS_PER_DAY = 24
_BLOCK_HOURS = 6

# Maps each cluster label to its mean hourly profile.
Centroids = dict[int, list[float]]


def cluster_by_daypart(
    facts: DataFrame, videos: DataFrame, min_plays: int = 20, tolerance: float = 0.01
) -> DataFrame:
    """Return each video's ``cluster`` and squared ``distance`` from its centroid.

    Videos with fewer than ``min_plays`` plays are excluded. Iterates until no centroid moves by
    more than ``tolerance``.
    """
    profiles = snapshot(_build_hourly_profiles(facts, videos, min_plays))
    cluster = F.col("busiest_block")
    centroids = _compute_centroids(profiles, cluster)
    while centroids:
        cluster, prev_centroids = _nearest_cluster(centroids), centroids
        centroids = _compute_centroids(profiles, cluster)
        if all(
            math.dist(centroids[label], prev_centroids[label]) <= tolerance
            for label in centroids
        ):
            break

    distances = [
        F.when(F.col("cluster") == label, _squared_distance(centroids[label]))
        for label in centroids
    ]
    assigned_distance = F.coalesce(*distances, F.lit(0.0)).alias("distance")
    return profiles.withColumn("cluster", cluster).select(
        "video", "plays", "cluster", assigned_distance
    )


def _build_hourly_profiles(
    facts: DataFrame, videos: DataFrame, min_plays: int
) -> DataFrame:
    """Return each video's ``plays``, ``profile`` (24 hourly play shares) and ``busiest_block``."""
    hourly_plays = [
        total("count", where=F.col("hour") == hour) for hour in range(_HOURS_PER_DAY)
    ]
    block_plays = F.array(
        *[
            sum(hourly_plays[start : start + _BLOCK_HOURS])
            for start in range(0, _HOURS_PER_DAY, _BLOCK_HOURS)
        ]
    )
    counts_by_id = (
        drop_null_timestamps(facts)
        .groupBy("video_id", F.hour("date_time").alias("hour"))
        .count()
    )
    return (
        counts_by_id.join(filter_titled_videos(videos), "video_id")
        .groupBy("video")
        .agg(
            F.sum("count").alias("plays"),
            F.array(*hourly_plays).alias("profile"),
            (F.array_position(block_plays, F.array_max(block_plays)) - 1)
            .cast("int")
            .alias("busiest_block"),
        )
        .filter(F.col("plays") >= min_plays)
        .withColumn(
            "profile", F.transform("profile", lambda count: count / F.col("plays"))
        )
    )


def _compute_centroids(profiles: DataFrame, cluster: Column) -> Centroids:
    """Compute the mean profile of each cluster.

    Decimal sums do not depend on row order, which keeps the result deterministic.
    """
    shares = profiles.withColumn("cluster", cluster).select(
        "cluster", F.posexplode("profile").alias("hour", "share")
    )
    means = shares.groupBy("cluster", "hour").agg(
        F.avg(F.col("share").cast("decimal(18, 16)"))
    )
    centroids: Centroids = {}
    for label, _, mean in sorted(means.collect()):
        centroids.setdefault(label, []).append(float(mean))
    return centroids


def _squared_distance(centroid: list[float]) -> Column:
    centroid_sql = ", ".join(f"{share!r}D" for share in centroid)
    squared_diffs_sql = (
        f"zip_with(profile, array({centroid_sql}), (a, b) -> (a - b) * (a - b))"
    )
    return F.expr(
        f"aggregate({squared_diffs_sql}, 0D, (so_far, square) -> so_far + square)"
    )


def _nearest_cluster(centroids: Centroids) -> Column:
    candidates = [
        F.struct(
            _squared_distance(centroid).alias("distance"), F.lit(label).alias("label")
        )
        for label, centroid in centroids.items()
    ]
    return F.array_min(F.array(*candidates))["label"]
