"""Prefix sums within groups of any size, with a single shuffle of the rows.

Rows are range-partitioned by key into ranges of roughly equal cost, so a large group spans many
tasks. A narrow projection of the keys provides the range bounds and the sum that each range carries
over from earlier ranges. The full rows are shuffled once and never materialized.
"""

import json
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from playmart.session import get_shuffle_partitions
from playmart.sources.scratch import snapshot

# Keys sampled per range bound. This affects partition balance, never the result.
_KEYS_PER_RANGE = 32


def with_prefix_sum(
    df: DataFrame, keys: DataFrame, cost: Column | int = 1
) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the preceding rows of the same group.

    ``df`` has an integer ``amount`` and a struct sort ``key`` whose first field is ``group``. Ties
    are ordered arbitrarily. ``keys`` has these two columns for the same rows, from a source that is
    cheap to scan repeatedly. If row sizes vary widely, pass a ``cost`` expression that estimates
    the size from the key.
    """
    bounds = compute_range_bounds(keys, get_shuffle_partitions(keys.sparkSession), cost)
    if any(lower == upper for lower, upper in pairwise(bounds)):
        # A hot key fills entire ranges. Salt the keys with unique ids and materialize the rows.
        salted_key = F.col("key").withField("repeat", F.monotonically_increasing_id())
        salted = snapshot(df.withColumn("key", salted_key))
        summed = with_prefix_sum(salted, salted, cost)
        return summed.withColumn("key", F.col("key").dropFields("repeat"))

    partition_cols = {
        "range": find_range_index(F.col("key"), bounds, keys.schema["key"].dataType),
        "group": F.struct("key.group"),
    }
    subtotals = (
        keys.withColumns(partition_cols)
        .groupBy(*partition_cols)
        .agg(F.sum("amount").alias("amount"))
    )
    carry = _exclusive_prefix_sum(Window.partitionBy("group").orderBy("range"))
    # Only a range's first group can start in an earlier range, so there is at most one row per range.
    carries = subtotals.select(*partition_cols, carry.alias("carry")).filter(
        F.col("carry") != 0
    )

    partitioned = df.withColumns(partition_cols).repartitionById(
        len(bounds) + 1, "range"
    )
    local_sum = _exclusive_prefix_sum(
        Window.partitionBy(*partition_cols).orderBy("key")
    )
    summed = partitioned.withColumn("within", local_sum).join(
        F.broadcast(carries), list(partition_cols), "left"
    )
    prefix_sum = F.col("within") + F.coalesce("carry", F.lit(0))
    return summed.select(*df.columns, prefix_sum.alias("before"))


def compute_range_bounds(
    keys: DataFrame, num_ranges: int, cost: Column | int = 1
) -> list[dict]:
    """Return sorted bounds that split the ``key`` struct into about ``num_ranges`` ranges."""
    total = keys.agg(F.sum(F.lit(cost))).first()[0] or 1
    sample = keys.filter(
        F.rand(seed=0) < F.lit(cost) * (_KEYS_PER_RANGE * num_ranges / total)
    )
    sorted_keys = F.sort_array(F.collect_list("key"))
    bounds = F.filter(sorted_keys, lambda _, i: (i + 1) % _KEYS_PER_RANGE == 0)
    return json.loads(sample.agg(F.to_json(bounds)).first()[0])


def find_range_index(key: Column, bounds: list[dict], key_type: DataType) -> Column:
    """Count the bounds less than or equal to ``key`` using binary search."""
    sorted_bounds = F.sort_array(
        F.from_json(F.lit(json.dumps(bounds)), ArrayType(key_type))
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_bounds, count + step - 1) <= key, count + step
        ).otherwise(count)

    steps = [2**power for power in range(len(bounds).bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _exclusive_prefix_sum(window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("amount").over(preceding_rows), F.lit(0))
