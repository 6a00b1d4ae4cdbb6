"""Hourly monitoring of malformed records in the CSV files of a landing directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playmart.functions.counting import total
from playmart.functions.times import hour_of
from playmart.operators.combine import union_all
from playmart.plans.staging import reject_reason
from playmart.schemas import BOOLEAN, LONG, TIMESTAMP_NTZ, columns
from playmart.sources.arrivals import list_batch_files, decode_file_uri
from playmart.sources.hit_csv import DEFAULT_OPTIONS, FileOptions, read_literal_paths
from playmart.sources.scratch import snapshot
from playmart.sources.table import BY_MONTH, Table
from playmart.streaming.runner import StreamRun

_COUNTS_SCHEMA = columns(files=LONG, records=LONG, rejected=LONG)
_RATES_SCHEMA = StructType(
    [*columns(hour_start=TIMESTAMP_NTZ), *_COUNTS_SCHEMA, *columns(alert=BOOLEAN)]
)


def reject_rates_table(spark: SparkSession, path: str) -> Table:
    """Return the hourly reject rate table maintained by ``monitor_rejects``."""
    return Table(spark, path, _RATES_SCHEMA, BY_MONTH, time_column="hour_start")


def monitor_rejects(
    file_names: DataFrame,
    table: Table,
    run: StreamRun,
    alert_percent: int = 2,
    options: FileOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Maintain file, record and reject counts per landing hour, with an ``alert`` flag.

    ``file_names`` comes from ``stream_file_names``. A file's landing time is its modification time,
    unless it is in a partition directory such as ``landed=2024-03-18T07``. Empty files count too.
    """

    def compute_rates(batch_df: DataFrame, batch_number: int) -> DataFrame:
        hits = read_literal_paths(
            table.spark, [file.path for file in batch_df.collect()], options
        )
        record_counts = hits.groupBy("file_path").agg(
            F.count("*").alias("records"),
            F.count(reject_reason(hits)).alias("rejected"),
        )
        files = list_batch_files(table.spark, run.checkpoint, batch_number).select(
            decode_file_uri("file_path").alias("path"),
            _landing_hour(),
            F.lit(1).alias("files"),
        )
        file_metrics = files.join(
            record_counts, F.col("path") == decode_file_uri("file_path"), "left"
        )
        incoming_df = snapshot(_aggregate_by_hour(file_metrics))
        existing_df = table.read(table.partitions_of(incoming_df)).join(
            incoming_df, "hour_start", "left_semi"
        )
        alert = 100 * F.col("rejected") > alert_percent * F.col("records")
        return _aggregate_by_hour(union_all([existing_df, incoming_df])).withColumn(
            "alert", alert
        )

    def upsert_rates(batch_df: DataFrame, batch_number: int) -> None:
        rates = run.once(
            table.spark,
            batch_number,
            _RATES_SCHEMA,
            lambda: compute_rates(batch_df, batch_number),
        )
        table.upsert(rates, ["hour_start"])

    return run.start(file_names, upsert_rates)


def _landing_hour() -> Column:
    partition_value = F.regexp_extract(
        "file_path", r"/landed=(\d{4}-\d\d-\d\dT\d\d)/", 1
    )
    partition_hour = F.when(
        partition_value != "",
        F.concat(partition_value, F.lit(":00:00")).try_cast(TIMESTAMP_NTZ),
    )
    return F.coalesce(
        partition_hour, hour_of(F.col("modified_at").cast(TIMESTAMP_NTZ))
    ).alias("hour_start")


def _aggregate_by_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start").agg(
        *[total(name).alias(name) for name in _COUNTS_SCHEMA.names]
    )
