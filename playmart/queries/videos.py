"""Video-level reports and models."""

from pyspark.sql import DataFrame, SparkSession

from playmart.queries.facts import NAMED_FACTS_SQL
from playmart.reports import videos
from playmart.reports.dayparts import cluster_by_daypart
from playmart.reports.popularity import predict_popularity
from playmart.sources.dataset import Dataset

_TITLED_PLAYS_CTE = f"""
plays AS (
    SELECT *, date_time::DATE AS play_day FROM ({NAMED_FACTS_SQL})
    WHERE video IS NOT NULL AND date_time IS NOT NULL)
"""


def top_videos_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played videos per day and platform.

    Ties are broken by ascending title. ``share`` is the fraction of that day's plays on the platform.
    """
    data = Dataset(spark, data_dir)
    return videos.rank_daily_top_videos(
        data["fact_plays"], data["dim_video"], data["dim_platform"]
    )


DAILY_TOP_SQL = f"""
WITH {_TITLED_PLAYS_CTE}
SELECT play_day, platform, (row_number() OVER (chart ORDER BY count(*) DESC, video))::INT AS place,
    video, count(*) AS plays, count(*) / sum(count(*)) OVER chart AS share
FROM plays GROUP BY play_day, platform, video
WINDOW chart AS (PARTITION BY play_day, platform) QUALIFY place <= 10
"""


def video_weekly_risers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top twenty videos by week-over-week increase in plays.

    Weeks start on Monday. A video with no plays in the previous week is compared against 0.
    """
    data = Dataset(spark, data_dir)
    return videos.rank_weekly_risers(data["fact_plays"], data["dim_video"])


WEEKLY_RISERS_SQL = f"""
WITH {_TITLED_PLAYS_CTE},
weeks AS (
    SELECT date_trunc('week', play_day)::DATE AS week_start, video, count(*) AS plays
    FROM plays GROUP BY ALL),
gains AS (
    SELECT w.*, coalesce(p.plays, 0) AS previous_plays, w.plays - previous_plays AS gain
    FROM weeks w LEFT JOIN weeks p ON p.video = w.video AND p.week_start = w.week_start - 7)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, video))::INT AS place,
    video, plays, previous_plays, gain
FROM gains WHERE gain > 0 QUALIFY place <= 20
"""


def video_platform_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each video's plays by platform.

    Plays with an unknown platform count as ``other_plays``, so the columns add up to ``plays``.
    """
    data = Dataset(spark, data_dir)
    return videos.compute_platform_mix(
        data["fact_plays"], data["dim_video"], data["dim_platform"]
    )


PLATFORM_MIX_SQL = f"""
SELECT video, count(*) AS plays, count(*) FILTER (platform = 'iPhone') AS iphone_plays,
    count(*) FILTER (platform = 'Android') AS android_plays,
    count(*) FILTER (platform = 'iPad') AS ipad_plays,
    count(*) FILTER (platform = 'windows') AS windows_plays,
    plays - iphone_plays - android_plays - ipad_plays - windows_plays AS other_plays,
    (iphone_plays + android_plays + ipad_plays) / plays AS mobile_share
FROM ({NAMED_FACTS_SQL}) WHERE video IS NOT NULL GROUP BY video
"""


def video_play_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all videos by plays and compute their cumulative share of traffic.

    The rank at which ``running_share`` exceeds 0.5 shows how many videos account for half the plays.
    """
    data = Dataset(spark, data_dir)
    return videos.compute_play_concentration(data["fact_plays"], data["dim_video"])


CONCENTRATION_SQL = """
SELECT video, plays, row_number() OVER ranked AS place,
    (sum(plays) OVER ranked)::BIGINT AS running_plays,
    running_plays / nullif(sum(plays) OVER (), 0) AS running_share
FROM (SELECT video, count(f.video_id) AS plays
    FROM dim_video LEFT JOIN fact_plays f USING (video_id) WHERE video IS NOT NULL GROUP BY video)
WINDOW ranked AS (ORDER BY plays DESC, video)
"""


def video_cohort_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure play decay by video cohort (month of first play) and age in weeks.

    ``active_share`` is the fraction of the cohort's videos still being played at that age.
    """
    data = Dataset(spark, data_dir)
    return videos.compute_cohort_decay(data["fact_plays"], data["dim_video"])


COHORT_DECAY_SQL = f"""
WITH {_TITLED_PLAYS_CTE},
aged AS (
    SELECT video, min(play_day) OVER (PARTITION BY video) AS first_day,
        date_trunc('month', first_day)::DATE AS cohort_month,
        ((play_day - first_day) // 7)::INT AS age_weeks
    FROM plays),
cohorts AS (SELECT cohort_month, count(DISTINCT video) AS cohort_videos FROM aged GROUP BY ALL)
SELECT cohort_month, age_weeks, count(*) AS plays, count(DISTINCT video) AS active_videos,
    cohort_videos, active_videos / cohort_videos AS active_share
FROM aged JOIN cohorts USING (cohort_month) GROUP BY cohort_month, age_weeks, cohort_videos
"""


def video_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's first and last play, peak day, and when it reached half of its plays.

    An early ``half_play`` indicates news content; a late one indicates evergreen content.
    """
    data = Dataset(spark, data_dir)
    return videos.compute_lifecycles(data["fact_plays"], data["dim_video"])


LIFECYCLES_SQL = f"""
WITH {_TITLED_PLAYS_CTE}
SELECT video, count(*) AS plays, min(date_time) AS first_play, max(date_time) AS last_play,
    count(DISTINCT play_day) AS active_days,
    first(play_day ORDER BY day_plays DESC, play_day) AS peak_day, max(day_plays) AS peak_plays,
    list(date_time ORDER BY date_time)[(count(*) + 1) // 2] AS half_play
FROM (SELECT *, count(*) OVER (PARTITION BY video, play_day) AS day_plays FROM plays)
GROUP BY video
"""


def video_popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each video's four-week play count from its first-day plays.

    The model is trained on videos at least four weeks old and also scores newer ones.
    """
    data = Dataset(spark, data_dir)
    return predict_popularity(data["fact_plays"], data["dim_video"])


PREDICTED_POPULARITY_SQL = f"""
WITH {_TITLED_PLAYS_CTE},
counts AS (
    SELECT video, count(*) FILTER (date_time < debut + INTERVAL 24 HOUR) AS early_plays,
        if(latest >= debut + INTERVAL 28 DAY,
            count(*) FILTER (date_time < debut + INTERVAL 28 DAY), NULL) AS total_plays
    FROM (SELECT *, min(date_time) OVER (PARTITION BY video) AS debut,
        max(date_time) OVER () AS latest FROM plays)
    GROUP BY video, debut, latest),
fit AS (
    SELECT
        if(count(DISTINCT early_plays) > 1, regr_slope(ln(total_plays), ln(early_plays)), 0) AS b,
        avg(ln(total_plays)) - b * avg(ln(early_plays)) AS a
    FROM counts WHERE total_plays IS NOT NULL)
SELECT *, exp((SELECT a FROM fit) + (SELECT b FROM fit) * ln(early_plays)) AS predicted_plays
FROM counts
"""


def video_daypart_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster videos by their hour-of-day viewing profile.

    Intended to guide scheduling. Videos with fewer than 20 plays are excluded because their
    profiles are unreliable.
    """
    data = Dataset(spark, data_dir)
    return cluster_by_daypart(data["fact_plays"], data["dim_video"])


def video_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group video members whose titles are spelling variants of each other.

    Typos, case and whitespace split a video's plays across members; ``group_id`` links them.
    """
    return videos.group_spelling_variants(Dataset(spark, data_dir)["dim_video"])
