"""Build and sessionize activity intervals: ``first`` and ``last`` times with a ``rows`` count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.times import epoch_second


def aggregate_time_buckets(
    df: DataFrame, keys: Sequence[str], time_col: str, bucket_seconds: int
) -> DataFrame:
    """Aggregate rows into one interval per key and fixed time bucket of ``bucket_seconds``.

    A gap longer than a bucket cannot fall inside one, so all such gaps are preserved, while
    map-side aggregation reduces even a hot key to one row per bucket before the shuffle.
    """
    bucket = F.floor(epoch_second(time_col) / bucket_seconds).alias("_slot")
    agg_exprs = [
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        F.count("*").alias("rows"),
    ]
    return df.groupBy(*keys, bucket).agg(*agg_exprs).drop("_slot")


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Assign each interval a per-key session number in the ``stretch`` column.

    A gap of more than ``max_gap`` seconds starts a new session. Intervals may overlap or be nested.
    """
    window = Window.partitionBy(*keys).orderBy("first", "last")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = F.col("first") > prev_max_end + F.make_dt_interval(
        secs=F.lit(max_gap)
    )
    flagged = intervals.withColumn("_starts", is_new_session)
    return flagged.withColumn("stretch", F.count_if("_starts").over(window)).drop(
        "_starts"
    )
