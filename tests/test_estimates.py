"""Tests comparing approximate aggregates with exact results, and models with naive baselines."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.queries import traffic
from playmart.queries.staging import FROM_RAW_HITS_SQL
from playmart.queries.videos import video_daypart_clusters
from playmart.reports import estimates
from playmart.reports.dayparts import cluster_by_daypart
from playmart.reports.forecast import backtest
from playmart.reports.popularity import predict_popularity
from playmart.schemas import DIM_PLATFORM, DIM_VIDEO, FACT_PLAYS
from playmart.sources.dataset import Dataset
from tests.support import NOON, to_multiset, make_df, sql_rows


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def squared_centroid_distances(profiles, labels):
    """Return each profile's squared distance from its cluster centroid."""
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    return np.array(
        [((p - centroids[label]) ** 2).sum() for p, label in zip(profiles, labels)]
    )


def test_approx_dimension_sizes_within_tolerance(spark, data_dir):
    query = f"""{FROM_RAW_HITS_SQL}
        SELECT date_time::DATE AS day, count(*), count(DISTINCT date_time), count(DISTINCT video)
        FROM plays GROUP BY ROLLUP (day)"""
    result = traffic.approx_dimension_sizes(spark, data_dir).collect()
    assert {day: sizes for day, *sizes in result} == {
        day: [plays, approx_count(seconds), approx_count(videos)]
        for day, plays, seconds, videos in sql_rows(data_dir, query)
    }


def test_approx_heavy_videos_within_tolerance(spark, data_dir):
    query = f"""{FROM_RAW_HITS_SQL}
        SELECT video, count(*) FROM parsed WHERE has_code AND video IS NOT NULL GROUP BY video"""
    exact_counts = dict(sql_rows(data_dir, query))
    exact_total = sum(exact_counts.values())
    result = traffic.approx_heavy_videos(spark, data_dir).collect()
    assert {row.video for row in result} >= {
        v for v in exact_counts if exact_counts[v] >= 0.005 * exact_total
    }
    for video, estimate, total_plays in result:
        assert exact_counts[video] >= 0.004 * exact_total
        assert abs(estimate - exact_counts[video]) <= 0.001 * exact_total
        assert total_plays == exact_total


def test_sketches_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    title_expr = (
        "if(id % 1000 < 5, 'heavy', if(id % 10000 > 9960, 'light', '#' || id)) AS title"
    )
    hits_df = spark.range(1_000_000).selectExpr(
        "'2024-03-05T' AS date_time", title_expr, "'206' AS events"
    )
    (heavy_hitter,) = estimates.find_frequent_videos(hits_df).collect()
    assert tuple(heavy_hitter) == ("heavy", pytest.approx(5000, abs=1000), 1_000_000)
    assert estimates.estimate_dimension_cardinality(
        hits_df
    ).first().est_videos == approx_count(991_102)


def test_approx_delay_quantiles_within_tolerance(spark, data_dir):
    query = f"""{FROM_RAW_HITS_SQL},
        announced AS (SELECT file_id, min(received_at) AS noticed FROM file_notices GROUP BY ALL)
        SELECT platform, list_sort(list(date_diff('second', date_time, noticed)))
        FROM plays JOIN announced USING (file_id) GROUP BY platform"""
    exact_delays = dict(sql_rows(data_dir, query))
    result = traffic.approx_delay_quantiles(spark, data_dir).collect()
    assert {row.platform: row.plays for row in result} == {
        p: len(exact_delays[p]) for p in exact_delays
    }
    for platform, plays, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert delay in exact_delays[platform]
            assert (
                bisect_left(exact_delays[platform], delay)
                <= (probability + 0.002) * plays + 1
            )
            assert (
                bisect_right(exact_delays[platform], delay)
                >= (probability - 0.002) * plays - 1
            )


def test_approx_video_reach_within_tolerance(spark, data_dir):
    query = """
        SELECT period, date_trunc(period, date_time)::DATE, platform_id, count(*),
            count(DISTINCT video_id)
        FROM (SELECT *, unnest(['week', 'month']) AS period FROM fact_plays)
        WHERE date_time IS NOT NULL GROUP BY ALL"""
    result = traffic.approx_video_reach(spark, data_dir).collect()
    assert {row[:3]: row[3:] for row in result} == {
        tuple(key): (plays, approx_count(videos))
        for *key, plays, videos in sql_rows(data_dir, query)
    }


def test_forecast_returns_expected_rows_with_bounded_error(spark, data_dir):
    query = """
        SELECT platform, date_time::DATE, count(*) FROM fact_plays JOIN dim_platform
        USING (platform_id) WHERE date_time IS NOT NULL AND platform IS NOT NULL GROUP BY ALL"""
    counts = defaultdict(
        int, {(platform, day): n for platform, day, n in sql_rows(data_dir, query)}
    )
    holdout_start = max(day for _, day in counts) - timedelta(days=27)
    day_pairs = [
        (holdout_start + timedelta(days=n), holdout_start + timedelta(days=n % 7 - 7))
        for n in range(28)
    ]
    expected = [
        (platform, day, counts[platform, day], counts[platform, baseline_day])
        for platform in {platform for platform, day in counts if day < holdout_start}
        for day, baseline_day in day_pairs
    ]
    result = traffic.daily_plays_forecast(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in result) == to_multiset(expected)
    assert all(0 <= row.forecast < float("inf") for row in result)
    forecast_error = sum(abs(row.forecast - row.actual) for row in result)
    assert forecast_error <= 1.25 * sum(
        abs(row.baseline - row.actual) for row in result
    )


def test_forecast_does_not_leak_holdout_data(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    facts_df = dataset["fact_plays"]
    original_df = backtest(facts_df, dataset["dim_platform"])
    holdout_df = facts_df.filter(
        F.to_date("date_time") >= original_df.agg(F.min("play_day")).first()[0]
    )
    perturbed_df = backtest(
        facts_df.union(holdout_df).repartition(5), dataset["dim_platform"]
    )
    assert sorted(perturbed_df.drop("actual").collect()) == sorted(
        original_df.drop("actual").collect()
    )


def test_forecast_uses_full_training_history(spark):
    def forecast_total(early_plays):
        counts = [early_plays] * 200 + [5] * 220
        timestamps = [
            NOON + timedelta(days=day) for day, n in enumerate(counts) for _ in range(n)
        ]
        facts_df = make_df(spark, FACT_PLAYS, [(ts, 1, 1, 1) for ts in timestamps])
        result_df = backtest(
            facts_df, make_df(spark, DIM_PLATFORM.schema, [(1, "iPad")])
        )
        return result_df.agg(F.sum("forecast")).first()[0]

    assert forecast_total(early_plays=1) > forecast_total(early_plays=5)


def test_forecast_fits_trend_and_seasonality_despite_outliers(spark):
    counts = [(100 + day) * (2 if day % 7 < 2 else 1) for day in range(140)]
    counts[106], counts[110] = 0, 2 * counts[110]
    timestamps = [
        NOON + timedelta(days=day)
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    facts_df = make_df(spark, FACT_PLAYS, [(ts, 1, 1, 1) for ts in timestamps])
    result = backtest(
        facts_df, make_df(spark, DIM_PLATFORM.schema, [(1, "iPad")])
    ).collect()
    assert len(result) == 28
    assert all(row.forecast == pytest.approx(row.actual, rel=0.05) for row in result)


@pytest.mark.parametrize(("last_day", "predicted"), [(27, None), (28, 2.0)])
def test_popularity_with_insufficient_data_for_regression(spark, last_day, predicted):
    plays = [(0, 1), (1, 1), (last_day, 2), (last_day, 2)]
    facts_df = make_df(
        spark,
        FACT_PLAYS,
        [(NOON + timedelta(days=n), 1, 1, video_id) for n, video_id in plays],
    )
    result_df = predict_popularity(
        facts_df, make_df(spark, DIM_VIDEO.schema, [(1, "old"), (2, "new")])
    )
    assert to_multiset(result_df) == to_multiset(
        [("old", 1, predicted, predicted), ("new", 2, None, predicted)]
    )


def test_clusters_fit_at_least_as_well_as_peak_daypart_baseline(spark, data_dir):
    query = """
        SELECT video, list(hour(date_time)) FROM fact_plays JOIN dim_video USING (video_id)
        WHERE video IS NOT NULL AND date_time IS NOT NULL GROUP BY video HAVING count(*) >= 20"""
    play_hours = dict(sql_rows(data_dir, query))
    result = video_daypart_clusters(spark, data_dir).collect()
    assert {row.video: row.plays for row in result} == {
        video: len(play_hours[video]) for video in play_hours
    }

    hourly_counts = np.array(
        [np.bincount(play_hours[row.video], minlength=24) for row in result]
    )
    profiles = hourly_counts / hourly_counts.sum(axis=1, keepdims=True)
    clusters = np.array([row.cluster for row in result])
    peak_dayparts = hourly_counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    assert set(clusters) <= {0, 1, 2, 3}
    assert [row.distance for row in result] == pytest.approx(
        squared_centroid_distances(profiles, clusters)
    )
    assert (
        squared_centroid_distances(profiles, clusters).sum()
        <= squared_centroid_distances(profiles, peak_dayparts).sum() + 1e-9
    )


def test_clustering_deterministically_finds_patterns_across_daypart_boundaries(spark):
    rng = random.Random(11)
    peak_hours = [[5, 6], [11, 12], [17, 18], [23, 0]]
    plays = [
        (NOON.replace(hour=hour), 1, 1, video_id)
        for video_id in range(80)
        for hour in rng.choices(peak_hours[video_id % 4], [0.55, 0.45], k=40)
    ]
    facts_df = make_df(spark, FACT_PLAYS, plays)
    videos_df = make_df(
        spark, DIM_VIDEO.schema, [(video_id, str(video_id)) for video_id in range(80)]
    )
    result = sorted(cluster_by_daypart(facts_df, videos_df).collect())
    assert len({(int(row.video) % 4, row.cluster) for row in result}) == 4
    assert len({row.cluster for row in result}) == 4
    assert (
        sorted(cluster_by_daypart(facts_df.repartition(3), videos_df).collect())
        == result
    )
