"""Star schema exports: a denormalized table and a sampled extract for development."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import month_of
from playmart.operators.lookup import lookup_join
from playmart.plans.facts import with_dimension_values
from playmart.schemas import (
    DIM_VIDEO,
    TEXT,
    TIMESTAMP_NTZ,
    Dimension,
    DimensionFrames,
    columns,
)
from playmart.sources.table import BY_MONTH, Table
from playmart.warehouse import Warehouse

FLAT_PLAYS = columns(date_time=TIMESTAMP_NTZ, platform=TEXT, site_name=TEXT, video=TEXT)


def export_flat(facts_df: DataFrame, dim_dfs: DimensionFrames, path: str) -> Table:
    """Write one denormalized row per play, partitioned by month, overwriting any previous export."""
    # Facts are already partitioned by month, so the wide rows are written without a shuffle.
    table = Table(facts_df.sparkSession, path, FLAT_PLAYS, BY_MONTH)
    table.replace(
        with_dimension_values(facts_df, dim_dfs).withColumn(
            "month_start", month_of("date_time")
        )
    )
    return table


def is_sampled(video: Column, fraction: float) -> Column:
    """Return whether a title is in the sample. Hashing the title makes this deterministic."""
    normalized_hash = F.shiftrightunsigned(F.xxhash64(video), 11) / 2**53
    return video.isNotNull() & (normalized_hash < fraction)


def extract_sample(
    facts_df: DataFrame, dim_dfs: DimensionFrames, target: Warehouse, fraction: float
) -> None:
    """Copy a ``fraction`` of the videos and all their plays to a new warehouse, preserving ids.

    The other dimensions are filtered to the members that those plays reference.
    """
    videos_df = dim_dfs[DIM_VIDEO].filter(is_sampled(F.col("video"), fraction))
    plays_df = lookup_join(
        facts_df, videos_df.select("video_id"), "video_id", "left_semi"
    )
    target.import_tables(dim_video=videos_df, fact_plays=plays_df)

    def get_referenced_members(dimension: Dimension) -> DataFrame:
        keys_df = target.facts.read().select(dimension.key).distinct()
        return dim_dfs[dimension].join(keys_df, dimension.key, "left_semi")

    target.import_tables(
        **{
            dim.table: get_referenced_members(dim)
            for dim in dim_dfs
            if dim != DIM_VIDEO
        }
    )
