"""Time series traffic reports, approximate aggregations and forecasting."""

from pyspark.sql import DataFrame, SparkSession

from playmart.queries.facts import NAMED_FACTS_SQL
from playmart.queries.sandbox import sandbox
from playmart.reports import estimates, forecast, traffic
from playmart.sources.dataset import Dataset

_CALENDAR_CTE = """
days AS (
    SELECT unnest(generate_series(min(date_time)::DATE, max(date_time)::DATE, INTERVAL 1 DAY))::DATE
        AS play_day
    FROM fact_plays)
"""


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and distinct videos by month, platform and site, including all subtotals.

    Distinct counts are not additive, so each subtotal gets its own exact count.
    """
    dataset = Dataset(spark, data_dir)
    return traffic.build_monthly_cube(
        dataset["fact_plays"], dataset["dim_platform"], dataset["dim_site"]
    )


MONTHLY_CUBE_SQL = f"""
SELECT grouping(month_start, platform, site_name)::INT AS rolled_up, month_start, platform,
    site_name, count(*) AS plays, count(DISTINCT video_id) AS videos
FROM (SELECT *, date_trunc('month', date_time)::DATE AS month_start FROM ({NAMED_FACTS_SQL}))
GROUP BY CUBE (month_start, platform, site_name) HAVING plays > 0
"""


def plays_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by platform, site and hour of the week.

    Hours with no plays are included, and the shares sum to 1 for each platform and site pair.
    """
    dataset = Dataset(spark, data_dir)
    return traffic.count_plays_by_hour_of_week(
        dataset["fact_plays"], dataset["dim_platform"], dataset["dim_site"]
    )


HOURS_OF_WEEK_SQL = f"""
WITH plays AS (
    SELECT platform, site_name, (isodow(date_time) - 1) * 24 + hour(date_time) AS slot, 1 AS play
    FROM ({NAMED_FACTS_SQL}) WHERE date_time IS NOT NULL)
SELECT platform, site_name, (slot // 24 + 1)::INT AS iso_weekday, (slot % 24)::INT AS hour_of_day,
    count(play) AS plays,
    count(play) / sum(count(play)) OVER (PARTITION BY platform, site_name) AS share
FROM (FROM plays UNION ALL
    SELECT *, unnest(range(168)), NULL FROM (SELECT DISTINCT platform, site_name FROM plays))
GROUP BY platform, site_name, slot
"""


def rolling_week_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily plays with rolling seven-day play counts and exact distinct video counts.

    The seven-day window smooths out weekly seasonality. Days with no plays are included.
    """
    return traffic.compute_rolling_week(Dataset(spark, data_dir)["fact_plays"])


ROLLING_WEEK_SQL = f"""
WITH {_CALENDAR_CTE}
SELECT play_day, count(*) FILTER (date_time::DATE = play_day) AS plays,
    count(date_time) AS plays_7d, count(DISTINCT video_id) AS videos_7d
FROM days LEFT JOIN fact_plays ON date_time::DATE BETWEEN play_day - 6 AND play_day
GROUP BY play_day
"""


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with anomalous volume for their weekday, e.g. after missed or duplicate loads.

    Every day with four weeks of history gets a ``status`` of 'high', 'low' or 'normal'.
    """
    return traffic.detect_daily_anomalies(Dataset(spark, data_dir)["fact_plays"])


DAILY_ANOMALIES_SQL = f"""
WITH {_CALENDAR_CTE},
counts AS (
    SELECT play_day, count(date_time) AS plays
    FROM days LEFT JOIN fact_plays ON date_time::DATE = play_day GROUP BY play_day)
SELECT c.play_day, c.plays, median(earlier.plays) AS baseline,
    CASE WHEN c.plays > 1.5 * baseline THEN 'high' WHEN c.plays < 0.5 * baseline THEN 'low'
        ELSE 'normal' END AS status
FROM counts c JOIN counts earlier ON earlier.play_day BETWEEN c.play_day - 28 AND c.play_day - 7
WHERE (c.play_day - earlier.play_day) % 7 = 0 GROUP BY c.play_day, c.plays HAVING count(*) = 4
"""


def daily_plays_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each platform's latest four weeks and return forecast and actual daily plays.

    Those weeks are held out from training, so their errors estimate those of the next four weeks.
    """
    dataset = Dataset(spark, data_dir)
    return forecast.backtest(dataset["fact_plays"], dataset["dim_platform"])


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate date and video dimension cardinality in the raw hits, per day and overall.

    This sizes a load in one pass without a large shuffle. The row with a null day covers all days.
    """
    return estimates.estimate_dimension_cardinality(
        Dataset(spark, data_dir)["raw_hits"]
    )


def approx_heavy_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter videos in the raw feed and estimate their play counts.

    These hot keys can cause data skew. Every video with at least 0.5% of the plays is included.
    """
    return estimates.find_frequent_videos(Dataset(spark, data_dir)["raw_hits"])


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay of plays, in seconds, per platform.

    This indicates how long late-arriving data will keep changing a day's metrics.
    """
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_delay_quantiles(
        dataset["raw_hits"], dataset["file_notices"]
    )


def approx_video_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and platform, then estimate weekly and monthly distinct videos.

    Daily distinct counts are not additive, but sketches can be merged without rescanning the facts.
    """
    dataset = Dataset(spark, data_dir)
    sketch_table = sandbox(dataset).table("daily_reach", estimates.DAILY_REACH_SCHEMA)
    sketch_table.replace(estimates.build_daily_reach_sketches(dataset["fact_plays"]))
    return estimates.estimate_period_reach(sketch_table.read())
