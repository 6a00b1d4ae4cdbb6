"""Insert-only dimension loads: new values are inserted and existing members are never updated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.ranking import with_row_number
from playmart.operators.sizing import fits_broadcast
from playmart.schemas import Dimension
from playmart.sources.scratch import scratch_scope
from playmart.warehouse import Warehouse


def load_dimension(
    warehouse: Warehouse, dimension: Dimension, staged: DataFrame
) -> None:
    """Insert the staged batch's new values into the dimension. Idempotent."""
    with warehouse.star_lease():
        add_members(warehouse, dimension, replace_delta(warehouse, dimension, staged))


def replace_delta(
    warehouse: Warehouse, dimension: Dimension, staged: DataFrame
) -> DataFrame:
    """Overwrite the dimension's delta table with the batch's distinct values, and return it."""
    delta_table = warehouse.deltas[dimension]
    with warehouse.star_lease():
        delta_table.replace(staged.select(dimension.value).distinct())
        return delta_table.read()


def add_members(
    warehouse: Warehouse,
    dimension: Dimension,
    values_df: DataFrame,
    priority: Sequence[str] = (),
) -> None:
    """Append the values missing from the dimension. ``values_df`` must be deduplicated.

    Surrogate keys continue without gaps from the highest key ever used. They are assigned in order
    of the ``priority`` columns and then the value, so they do not depend on the cluster size.
    """
    table = warehouse.dimensions[dimension]
    with warehouse.star_lease(), scratch_scope(warehouse.spark):
        dim_df = warehouse.members_near(dimension, values_df)
        new_df = find_missing_values(values_df, dim_df, dimension)
        if dimension.surrogate:
            retired_df = warehouse.retired_keys.read().filter(
                F.col("dimension") == dimension.name
            )
            used_ids_df = dim_df.select(dimension.surrogate).union(
                retired_df.select("highest_id")
            )
            order_by = [*priority, dimension.value]
            new_df = with_row_number(
                new_df, order_by, dimension.surrogate, after=get_max_id(used_ids_df)
            )
        table.append(new_df)


def remove_members(
    warehouse: Warehouse, dimension: Dimension, ids_df: DataFrame
) -> None:
    """Delete members by id, first recording a high-water mark so the ids are never reused."""
    table = warehouse.dimensions[dimension]
    with warehouse.star_lease():
        max_id_df = ids_df.agg(F.max(dimension.surrogate).alias("highest_id"))
        warehouse.retired_keys.append(
            max_id_df.withColumn("dimension", F.lit(dimension.name))
        )
        table.rewrite(table.read().join(ids_df, dimension.surrogate, "left_anti"))


def find_missing_values(
    values_df: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the rows of ``values_df``, which has one per value, with no match in ``dim_df``.

    The comparison is null-safe, so null is inserted once rather than on every load. Null is
    excluded for dimensions that use the value itself as their key.
    """
    value_col = F.col(dimension.value)
    if not dimension.surrogate:
        values_df = values_df.filter(value_col.isNotNull())
    existing_df = dim_df.select(value_col.alias("known"))
    join_cond = value_col.eqNullSafe(F.col("known"))
    if fits_broadcast(existing_df):
        return values_df.join(F.broadcast(existing_df), join_cond, "left_anti")
    if fits_broadcast(values_df):
        # Broadcast the small batch so the large dimension is scanned without being shuffled.
        existing_df = existing_df.join(F.broadcast(values_df), join_cond, "left_semi")
    return values_df.join(existing_df.distinct(), join_cond, "left_anti")


def get_max_id(ids_df: DataFrame) -> Column:
    """Return a scalar subquery for the maximum of a single-column DataFrame, or 0 if it is empty."""
    return ids_df.agg(F.coalesce(F.max(ids_df.columns[0]), F.lit(0))).scalar()
