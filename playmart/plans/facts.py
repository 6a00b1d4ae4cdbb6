"""Build and load fact rows from staged plays, and resolve their keys back to dimension values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import drop_null_timestamps, month_of
from playmart.operators.combine import count_by_key_per_table, union_all
from playmart.operators.lookup import lookup_join
from playmart.operators.repeat import repeat_rows
from playmart.operators.sizing import fits_broadcast
from playmart.schemas import (
    DIM_DATE,
    DIMENSIONS,
    FACT_PLAYS,
    NAMED_DIMENSIONS,
    Dimension,
    DimensionFrames,
)
from playmart.sources.scratch import scratch_scope, snapshot
from playmart.sources.table import Partition
from playmart.warehouse import Warehouse, with_batch_id

# Materialized distinct values of a staged batch, by dimension. Not every dimension needs an entry.
Deltas = Mapping[Dimension, DataFrame]


def append_facts(
    warehouse: Warehouse, staged: DataFrame, batch_id: str, deltas: Deltas | None = None
) -> None:
    """Append a staged batch to the fact table.

    Each batch writes to its own partitions, so a retry with the same id overwrites its rows, even
    archived ones, instead of duplicating them. Batches marked as finished are skipped.
    Pass the batch's ``deltas``, if available, to avoid recomputing its distinct values.
    """
    deltas = deltas or {}
    with warehouse.star_lease(), scratch_scope(warehouse.spark):
        if not warehouse.is_finished(batch_id):
            dim_dfs = {
                dim: warehouse.members_near(dim, deltas.get(dim, staged))
                for dim in DIMENSIONS
            }
            facts_df = with_batch_id(fact_rows(staged, dim_dfs, deltas), batch_id)
            warehouse.facts.replace(facts_df, [{"batch_id": batch_id}])
            warehouse.archive.truncate({"batch_id": batch_id})


def append_missing_facts(
    warehouse: Warehouse, staged: DataFrame, batch_id: str
) -> DataFrame:
    """Complete a partial append that left no record of which rows it wrote.

    Facts have no primary key, so rows are reconciled by count. Returns the ``wanted``, ``present``
    and ``appended`` counts for each distinct fact row expected from the staged batch.
    Only the months that the batch covers are read.
    """
    with warehouse.star_lease():
        expected_df = fact_rows(staged, warehouse.members())
        expected_counts_df = snapshot(
            expected_df.groupBy(FACT_PLAYS.names).agg(F.count("*").alias("wanted"))
        )
        existing_df = warehouse.facts.read(
            require_unarchived_months(warehouse, expected_counts_df)
        )
        reconciliation_df = snapshot(
            union_all([expected_counts_df, existing_df.withColumn("present", F.lit(1))])
            .groupBy(FACT_PLAYS.names)
            .agg(F.sum("wanted").alias("wanted"), F.count("present").alias("present"))
            .filter(F.col("wanted").isNotNull())
            .withColumn(
                "appended", F.greatest(F.col("wanted") - F.col("present"), F.lit(0))
            )
        )
        missing_df = repeat_rows(
            reconciliation_df.drop("wanted", "present"), "appended"
        )
        warehouse.facts.append(with_batch_id(missing_df, batch_id))
    return reconciliation_df


def require_unarchived_months(
    warehouse: Warehouse, plays_df: DataFrame
) -> list[Partition]:
    """Return the month partitions of ``plays_df``, raising ``ValueError`` if any is archived.

    Use this in jobs that need all the row-level facts for those months.
    """
    months_df = plays_df.select(month_of("date_time").alias("month_start")).distinct()
    months = [row.asDict() for row in months_df.collect()]
    if warehouse.archive.has_rows(months):
        raise ValueError(
            "The batch covers archived months, of which only totals are kept"
        )
    return months


def fact_rows(
    staged: DataFrame, dim_dfs: DimensionFrames, deltas: Deltas | None = None
) -> DataFrame:
    """Build fact rows by looking up the existing dimension keys for the staged values.

    Rows with a null or unmatched value are kept with a null key. A value that matches multiple
    members produces one row per match.
    """
    deltas = deltas or {}
    df = staged.select([dim.value for dim in dim_dfs])
    df = _join_date_dimension(df, dim_dfs[DIM_DATE], deltas.get(DIM_DATE, df))
    for dimension in NAMED_DIMENSIONS:
        pruned_df = _prune_dimension(
            staged, dim_dfs[dimension], dimension, deltas.get(dimension)
        )
        df = lookup_join(df, pruned_df, dimension.value, traffic=staged).drop(
            dimension.value
        )
    return df.select(FACT_PLAYS.names)


def with_dimension_values(facts_df: DataFrame, dim_dfs: DimensionFrames) -> DataFrame:
    """Join in each dimension's value by surrogate key. Null or unmatched keys give a null value."""
    df = facts_df
    for dimension, dim_df in dim_dfs.items():
        if dimension.surrogate:
            df = lookup_join(df, dim_df, dimension.surrogate, traffic=facts_df)
    return df


def _join_date_dimension(
    df: DataFrame, dim_date_df: DataFrame, timestamps_df: DataFrame
) -> DataFrame:
    """Join the date dimension, nulling unmatched timestamps and repeating rows for duplicates.

    Rows with exactly one match are unchanged. If the dimension is too large to broadcast, it is
    therefore enough to join the missing and duplicate timestamps, which are rare once the dimension
    is loaded. These are found in ``timestamps_df``, which must contain every timestamp in ``df``.
    """
    if fits_broadcast(dim_date_df):
        lookup_df = dim_date_df.withColumn("held", F.lit(True))
        exists_by_default = False
    else:
        lookup_df = _find_missing_or_duplicate_times(timestamps_df, dim_date_df)
        exists_by_default = True
    exists_in_dim = F.coalesce("held", F.lit(exists_by_default))
    joined_df = lookup_join(df, lookup_df, "date_time")
    return joined_df.withColumn(
        "date_time", F.when(exists_in_dim, F.col("date_time"))
    ).drop("held")


def _find_missing_or_duplicate_times(
    df: DataFrame, dim_date_df: DataFrame
) -> DataFrame:
    """Return the timestamps in ``df`` that are missing from or duplicated in the date dimension.

    Missing timestamps get one row with ``held`` set to false. Duplicates get one row per copy.
    """
    match_count = F.col("copies")
    mismatches_df = (
        count_by_key_per_table(
            ["date_time"], used=drop_null_timestamps(df), copies=dim_date_df
        )
        .filter((F.col("used") > 0) & (match_count != 1))
        .select(
            "date_time",
            (match_count > 0).alias("held"),
            F.greatest(match_count, F.lit(1)).alias("rows"),
        )
    )
    return snapshot(repeat_rows(mismatches_df, "rows"))


def _prune_dimension(
    staged: DataFrame,
    dim_df: DataFrame,
    dimension: Dimension,
    delta_df: DataFrame | None,
) -> DataFrame:
    """Filter a dimension to the batch's values if it is too large to broadcast.

    Videos accumulate for years, but a batch references few of them. The pruned dimension is often
    small enough to broadcast, which avoids shuffling the whole batch.
    """
    if fits_broadcast(dim_df):
        return dim_df
    values_df = (
        snapshot(staged.select(dimension.value).distinct())
        if delta_df is None
        else delta_df
    )
    return snapshot(lookup_join(dim_df, values_df, dimension.value, "left_semi"))
