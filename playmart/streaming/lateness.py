"""Compute daily lateness metrics for plays from the hit and file notification streams.

A notification can arrive before or after its file's rows, and an earlier notification can arrive
out of order and change every delay for that file. A stream-stream join could neither retract
results nor evict its state. Instead, each micro-batch stores counts per file and second, bucketed
by file ID range. It then recomputes the metrics for its files and the totals for affected months.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playmart.functions.counting import total
from playmart.functions.times import drop_null_timestamps, extract_date, epoch_second
from playmart.operators.combine import union_all
from playmart.operators.lookup import lookup_join
from playmart.plans.staging import get_parseable_plays
from playmart.quality.deliveries import get_first_notifications
from playmart.schemas import DATE, LONG, TIMESTAMP_NTZ, columns
from playmart.sources.scratch import snapshot
from playmart.sources.table import BY_MONTH, Table
from playmart.streaming.runner import StreamRun

_METRICS_SCHEMA = columns(
    hit_day=DATE, plays=LONG, unannounced=LONG, late=LONG, max_delay_seconds=LONG
)
_PER_SECOND_SCHEMA = columns(
    file_id=LONG, date_time=TIMESTAMP_NTZ, plays=LONG, received_at=TIMESTAMP_NTZ
)
_PER_FILE_SCHEMA = StructType([*columns(file_id=LONG), *_METRICS_SCHEMA])
_BY_BUCKET = columns(bucket=LONG, batch=LONG)
# Files share a bucket if their IDs differ only in this many low-order bits.
_BUCKET_BITS = 8


def lateness_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``track_lateness``."""
    return Table(spark, path, _METRICS_SCHEMA, BY_MONTH, time_column="hit_day")


def track_lateness(
    hits: DataFrame,
    notifications: DataFrame,
    table: Table,
    run: StreamRun,
    late_threshold_seconds: int = 86400,
) -> StreamingQuery:
    """Maintain total, unannounced and late play counts and the maximum delay per event date."""
    per_second_table = Table(
        table.spark, f"{run.checkpoint}/per_second", _PER_SECOND_SCHEMA, _BY_BUCKET
    )
    per_file_table = Table(
        table.spark, f"{run.checkpoint}/per_file", _PER_FILE_SCHEMA, BY_MONTH, "hit_day"
    )
    arrivals = union_all(
        [
            get_parseable_plays(hits).select(
                "file_id", "date_time", F.lit(1).alias("plays")
            ),
            notifications.filter(F.col("file_id").isNotNull()).select(
                "file_id", "received_at"
            ),
        ]
    )

    def update_metrics(batch_df: DataFrame, batch_number: int) -> None:
        partition_columns = {
            "bucket": F.shiftright("file_id", _BUCKET_BITS),
            "batch": F.lit(batch_number),
        }
        batch_counts = snapshot(
            _aggregate_arrivals(batch_df).withColumns(partition_columns)
        )
        partitions = per_second_table.partitions_of(batch_counts)
        per_second_table.replace(batch_counts, partitions)

        buckets = per_second_table.read(
            [{"bucket": partition["bucket"]} for partition in partitions]
        )
        history = buckets.join(
            batch_counts.select("file_id").distinct(), "file_id", "left_semi"
        )
        plays = lookup_join(
            drop_null_timestamps(history),
            snapshot(get_first_notifications(history)),
            "file_id",
        )
        file_metrics = snapshot(
            _aggregate_metrics(
                _compute_delay_metrics(plays, late_threshold_seconds), "file_id"
            )
        )
        affected_months = per_file_table.upsert(file_metrics, ["file_id", "hit_day"])
        table.replace(
            _aggregate_metrics(per_file_table.read(affected_months)), affected_months
        )

    return run.start(arrivals, update_metrics)


def _aggregate_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("file_id", "date_time").agg(
        total("plays").alias("plays"), F.min("received_at").alias("received_at")
    )


def _compute_delay_metrics(plays: DataFrame, late_threshold_seconds: int) -> DataFrame:
    delay = epoch_second("first_notice_at") - epoch_second("date_time")
    return plays.select(
        "file_id",
        extract_date("date_time").alias("hit_day"),
        "plays",
        F.when(delay.isNull(), F.col("plays")).alias("unannounced"),
        F.when(delay > late_threshold_seconds, F.col("plays")).alias("late"),
        delay.alias("max_delay_seconds"),
    )


def _aggregate_metrics(metrics: DataFrame, *keys: str) -> DataFrame:
    return metrics.groupBy(*keys, "hit_day").agg(
        *[total(name).alias(name) for name in ("plays", "unannounced", "late")],
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )
