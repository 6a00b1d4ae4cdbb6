"""Daily play forecasts per platform using a linear trend with multiplicative weekly seasonality.

Both components are estimated from medians, because missing days, double loads and traffic spikes
are common in the history. After daily aggregation, each platform has only one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.times import drop_null_timestamps, extract_date
from playmart.sources.scratch import snapshot


def backtest(
    facts: DataFrame, platforms: DataFrame, holdout_days: int = 28
) -> DataFrame:
    """Forecast the last ``holdout_days`` days from all earlier days, alongside the ``actual`` plays.

    ``baseline`` is a seasonal naive forecast: plays on the same weekday of the last training week.
    """
    series = _build_daily_series(facts, platforms, holdout_days)
    offset = F.col("offset")
    plays = F.col("plays")
    trend = F.col("trend")
    weekday_window = Window.partitionBy("platform", F.pmod(offset, 7))
    seasonal_factor = F.median(F.when(offset < 0, F.try_divide(plays, trend))).over(
        weekday_window
    )
    baseline = F.max(F.when(offset.between(-7, -1), plays)).over(weekday_window)
    forecasts = _with_trend(series).select(
        "platform",
        "play_day",
        plays.alias("actual"),
        F.coalesce(baseline, F.lit(0)).alias("baseline"),
        (trend * F.coalesce(seasonal_factor, F.lit(1.0))).alias("forecast"),
        offset,
    )
    return forecasts.filter(offset >= 0).drop("offset")


def _build_daily_series(
    facts: DataFrame, platforms: DataFrame, holdout_days: int
) -> DataFrame:
    """Build a zero-filled series of daily plays for each platform, starting at its first play.

    ``offset`` is 0 on the first holdout day.
    """
    counts_by_id = (
        drop_null_timestamps(facts)
        .groupBy("platform_id", extract_date("date_time").alias("play_day"))
        .count()
    )
    daily_counts = snapshot(
        counts_by_id.join(
            platforms.filter(F.col("platform").isNotNull()), "platform_id"
        )
        .groupBy("platform", "play_day")
        .agg(F.sum("count").alias("plays"))
    )
    cutoff = daily_counts.agg(F.date_sub(F.max("play_day"), holdout_days - 1)).scalar()
    start_offset = F.datediff("first_day", "cutoff")
    date_spine = (
        daily_counts.groupBy("platform")
        .agg(F.min("play_day").alias("first_day"))
        .withColumn("cutoff", cutoff)
        .filter(start_offset < 0)
        .withColumn(
            "offset", F.explode(F.sequence(start_offset, F.lit(holdout_days - 1)))
        )
        .select("platform", "offset", F.date_add("cutoff", "offset").alias("play_day"))
    )
    return date_spine.join(daily_counts, ["platform", "play_day"], "left").fillna(
        0, ["plays"]
    )


def _with_trend(series: DataFrame) -> DataFrame:
    """Add a linear ``trend`` through the median weekly level of each half of the training period."""
    offset = F.col("offset")
    is_training = F.col("offset") < 0
    platform_window = Window.partitionBy("platform")
    week_window = Window.partitionBy("platform", F.floor(offset / 7))
    split_series = series.withColumns(
        {
            "level": F.avg("plays").over(week_window),
            "newer": 2 * offset >= F.min(offset).over(platform_window) - 1,
            # At least four weeks are needed to separate trend from weekly seasonality.
            "has_trend": F.min(offset).over(platform_window) <= -28,
        }
    )

    def training_median(name: str, condition: Column) -> Column:
        return F.median(F.when(is_training & condition, F.col(name))).over(
            platform_window
        )

    is_newer = F.col("newer")
    rise, run = (
        training_median(name, is_newer) - training_median(name, ~is_newer)
        for name in ("level", "offset")
    )
    slope = F.when(F.col("has_trend"), rise / run).otherwise(0)
    trend = training_median("level", is_newer) + slope * (
        offset - training_median("offset", is_newer)
    )
    return split_series.withColumn("trend", F.greatest(trend, F.lit(0.0)))
