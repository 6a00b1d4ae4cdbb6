"""Dry-run checks for a staged batch, and reconciliation against the loaded facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.counting import total
from playmart.functions.times import drop_null_timestamps, extract_date
from playmart.operators.combine import count_by_key_per_table, union_all
from playmart.plans.dimensions import find_missing_values
from playmart.plans.facts import with_dimension_values
from playmart.schemas import (
    DIM_DATE,
    DIM_PLATFORM,
    DIM_VIDEO,
    TIMESTAMP_NTZ,
    Dimension,
    DimensionFrames,
)


def union_dimension_values(values: DimensionFrames) -> DataFrame:
    """Union the values of several dimensions into one DataFrame, keeping their other columns."""
    combined = union_all(
        df.withColumn("dimension", F.lit(dimension.name)).withColumnRenamed(
            dimension.value, "member_time" if dimension == DIM_DATE else "member_text"
        )
        for dimension, df in values.items()
    )
    leading_columns = ["dimension", "member_time", "member_text"]
    return combined.select(*leading_columns, *combined.drop(*leading_columns).columns)


def find_new_members(staged: DataFrame, members: DimensionFrames) -> DataFrame:
    """Return the dimension members the batch would insert, with their staged row counts."""

    def find_new_values(dimension: Dimension) -> DataFrame:
        value_counts = staged.groupBy(dimension.value).agg(
            F.count("*").alias("staged_rows")
        )
        return find_missing_values(value_counts, members[dimension], dimension)

    return union_dimension_values(
        {dimension: find_new_values(dimension) for dimension in members}
    )


def count_lookup_outcomes(staged: DataFrame, members: DimensionFrames) -> DataFrame:
    """Count the staged rows that would match zero, one or multiple members of each dimension."""

    def count_outcomes(dimension: Dimension) -> DataFrame:
        counts = count_by_key_per_table(
            [dimension.value], rows=staged, held=members[dimension]
        )
        has_value = F.col(dimension.value).isNotNull()
        match_count = F.col("held")
        is_unmatched = has_value & (match_count == 0)
        is_multi_match = has_value & (match_count > 1)
        return counts.agg(
            F.lit(dimension.name).alias("dimension"),
            total("rows", where=~has_value).alias("null_rows"),
            total("rows", where=is_unmatched).alias("missed_rows"),
            total("rows", where=has_value & (match_count == 1)).alias("single_rows"),
            total("rows", where=is_multi_match).alias("multi_rows"),
            F.count_if(is_unmatched).alias("missed_values"),
            total(F.col("rows") * (match_count - 1), where=is_multi_match).alias(
                "extra_rows"
            ),
        )

    return union_all(map(count_outcomes, members))


def reconcile(
    staged: DataFrame, facts: DataFrame, platforms: DataFrame, videos: DataFrame
) -> DataFrame:
    """Compare staged and fact row counts per batch day and platform, and count missing videos."""
    day = extract_date("date_time").alias("play_day")
    batch = drop_null_timestamps(staged).select(day, "platform", "video")
    # Safe to broadcast: one row per calendar day, regardless of batch size.
    batch_days = F.broadcast(batch.select("play_day").distinct())
    # Unlike the join, this lower bound is pushed down to the scan to skip older row groups.
    start_time = batch.agg(F.min("play_day").cast(TIMESTAMP_NTZ)).scalar()
    fact_counts = (
        facts.filter(F.col("date_time") >= start_time)
        .select(day, "platform_id", "video_id")
        .join(batch_days, "play_day", "left_semi")
        .groupBy("play_day", "platform_id", "video_id")
        .agg(F.count("*").alias("loaded"))
    )
    enriched = with_dimension_values(
        fact_counts, {DIM_PLATFORM: platforms, DIM_VIDEO: videos}
    )
    by_video = (
        union_all([batch.withColumn("staged", F.lit(1)), enriched])
        .groupBy("play_day", "platform", "video")
        .agg(total("staged").alias("staged"), total("loaded").alias("loaded"))
    )
    return by_video.groupBy("play_day", "platform").agg(
        total("staged").alias("staged_rows"),
        total("loaded").alias("fact_rows"),
        (total("staged") - total("loaded")).alias("difference"),
        F.count_if(F.col("video").isNotNull() & (F.col("loaded") == 0)).alias(
            "videos_missing"
        ),
    )
