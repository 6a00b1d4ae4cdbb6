"""Sessionize each video's plays into bursts, which late plays can still extend or merge.

Spark's session windows either need a watermark, which would drop late plays, or emit every session
on every trigger. Instead, the bursts table serves as the state and each micro-batch is merged in.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from playmart.functions.times import drop_null_timestamps, extract_date
from playmart.operators.intervals import sessionize_intervals, aggregate_time_buckets
from playmart.schemas import LONG, TEXT, TIMESTAMP_NTZ, columns
from playmart.sources.scratch import snapshot
from playmart.sources.table import BY_DAY, Table
from playmart.streaming.runner import StreamRun

_BURSTS_SCHEMA = columns(
    video=TEXT, burst_start=TIMESTAMP_NTZ, burst_end=TIMESTAMP_NTZ, plays=LONG
)
_CHANGES_SCHEMA = StructType(
    [*_BURSTS_SCHEMA, *columns(absorbed_ends=ArrayType(TIMESTAMP_NTZ))]
)


def bursts_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``track_bursts``, partitioned by burst end date."""
    return Table(spark, path, _BURSTS_SCHEMA, BY_DAY, time_column="burst_end")


def track_bursts(
    plays: DataFrame, table: Table, run: StreamRun, max_gap_seconds: int = 1800
) -> StreamingQuery:
    """Maintain each video's bursts; a gap longer than ``max_gap_seconds`` starts a new burst.

    A micro-batch reads the daily partitions from its earliest play onward and writes only those it
    changes.
    """

    def merge_batch(batch_df: DataFrame, batch_number: int) -> None:
        def compute_changes() -> DataFrame:
            new_intervals = snapshot(
                aggregate_time_buckets(
                    batch_df, ["video"], "date_time", max_gap_seconds
                )
            )
            return _compute_changed_bursts(new_intervals, table, max_gap_seconds)

        changes_df = run.once(
            table.spark, batch_number, _CHANGES_SCHEMA, compute_changes
        )
        superseded_keys = changes_df.select(
            "video", F.explode("absorbed_ends").alias("burst_end")
        )
        table.upsert(changes_df, ["video", "burst_end"], drop=superseded_keys)

    return run.start(
        drop_null_timestamps(plays).filter(F.col("video").isNotNull()), merge_batch
    )


def _compute_changed_bursts(
    new_intervals: DataFrame, table: Table, max_gap_seconds: int
) -> DataFrame:
    """Return bursts containing a new interval, with the end times of stored bursts they replace."""
    lookback_start = F.min("first") - F.make_dt_interval(secs=F.lit(max_gap_seconds))
    first_day = new_intervals.agg(extract_date(lookback_start)).first()[0]
    candidate_bursts = (
        table.scan()
        .filter(F.col("day") >= first_day)
        .join(
            new_intervals.groupBy("video").agg(lookback_start.alias("reach")), "video"
        )
        .filter(F.col("burst_end") >= F.col("reach"))
        .select(
            "video",
            F.col("burst_start").alias("first"),
            F.col("burst_end").alias("last"),
            F.col("plays").alias("rows"),
            F.col("burst_end").alias("stored_end"),
        )
    )
    intervals = candidate_bursts.unionByName(new_intervals, allowMissingColumns=True)
    return (
        sessionize_intervals(intervals, ["video"], max_gap_seconds)
        .groupBy("video", "stretch")
        .agg(
            F.min("first").alias("burst_start"),
            F.max("last").alias("burst_end"),
            F.sum("rows").alias("plays"),
            F.collect_list("stored_end").alias("absorbed_ends"),
            F.bool_or(F.col("stored_end").isNull()).alias("changed"),
        )
        .filter("changed")
    )
