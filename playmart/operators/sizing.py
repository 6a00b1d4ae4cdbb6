"""Size-based heuristics for choosing join and partitioning strategies.

Sizes are Spark optimizer estimates based on the underlying files. They do not account for filters
or aggregations reducing the data, so materialize a derived DataFrame first if its size matters.
"""

import math

from pyspark.sql import Column, DataFrame

# With at most one full split per core, a scan runs in one wave and its largest task sets the runtime.
_SPLIT_BYTES = 128 * 1024 * 1024
# By default Spark coalesces a shuffle up to this size into one task, regardless of partitioning.
_TINY_BYTES = 1024 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _size_in_bytes(df) <= threshold


def is_tiny(df: DataFrame) -> bool:
    """Return whether ``df`` is too small to benefit from multiple partitions."""
    return fits_broadcast(df) and _size_in_bytes(df) <= _TINY_BYTES


def repartition_if_small(
    df: DataFrame, source_df: DataFrame, *keys: Column | str
) -> DataFrame:
    """Repartition ``df`` by ``keys`` across all cores if ``source_df`` is at most one split per core.

    Use this before expensive work on rows that may have fanned out from a few source rows. A source
    row is limited to 2 GB and cannot skew a large scan, so large scans are never shuffled.
    Streaming micro-batches are treated as small.
    """
    if source_df.isStreaming:
        return df.repartition(*keys)
    if bytes_per_core(source_df) > _SPLIT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def bytes_per_core(df: DataFrame) -> float:
    """Return the estimated size in bytes divided by the default parallelism."""
    return _size_in_bytes(df) / df.sparkSession.sparkContext.defaultParallelism


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count as one per split, rounded up to a multiple of the core count."""
    num_waves = max(1, math.ceil(bytes_per_core(df) / _SPLIT_BYTES))
    return num_waves * df.sparkSession.sparkContext.defaultParallelism


def _size_in_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
