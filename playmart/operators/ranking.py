"""Global row numbers, running totals and top-N per group.

Global operations avoid a single-task sort by range-partitioning the data and offsetting each
partition by the total of the preceding ones. Spark resamples range boundaries on every evaluation,
so the partitions are materialized before the offsets are computed.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.sizing import is_tiny
from playmart.sources.scratch import snapshot

Order = Sequence[Column | str]


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, after: Column | int = 0
) -> DataFrame:
    """Add consecutive row numbers, ordered by ``order_by`` and starting at ``after + 1``."""
    # The lower 33 bits of this id hold the row index within the partition.
    local_row_number = F.monotonically_increasing_id() % 2**33 + 1
    if is_tiny(df):
        sorted_df = df.repartitionByRange(1, *order_by).sortWithinPartitions(*order_by)
        return sorted_df.withColumn(output_col, local_row_number + after)

    partitioned_df = snapshot(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": F.spark_partition_id(), output_col: local_row_number})
    )
    offset = _compute_range_offsets(partitioned_df, {output_col: F.lit(1)})[output_col]
    return partitioned_df.withColumn(
        output_col, F.col(output_col) + offset + after
    ).drop("_range")


def with_running_totals(
    df: DataFrame, order_by: Order, measures: Mapping[str, Column]
) -> DataFrame:
    """Add a running total for each named integer measure. ``order_by`` must have no ties."""
    partitioned_df = snapshot(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    offsets = _compute_range_offsets(partitioned_df, measures)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: offsets[name] + F.sum(expr).over(window)
        for name, expr in measures.items()
    }
    return partitioned_df.withColumns(running_totals).drop("_range")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_col``.

    Spark limits each group to ``n`` rows per task before the shuffle (``WindowGroupLimit``),
    so a large group is never sent to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def _compute_range_offsets(
    partitioned_df: DataFrame, measures: Mapping[str, Column]
) -> dict[str, Column]:
    """Return each measure's sum over all preceding ranges. Collects one row per range."""
    sum_exprs = [F.sum(expr).alias(name) for name, expr in measures.items()]
    range_sums = {
        row["_range"]: row
        for row in partitioned_df.groupBy("_range").agg(*sum_exprs).collect()
    }

    def build_offset_column(name: str) -> Column:
        totals = (
            range_sums[i][name] if i in range_sums else 0
            for i in range(max(range_sums, default=0))
        )
        offsets_sql = ", ".join(
            f"{offset}L" for offset in accumulate(totals, initial=0)
        )
        return F.expr(f"array({offsets_sql})[_range]")

    return {name: build_offset_column(name) for name in measures}
