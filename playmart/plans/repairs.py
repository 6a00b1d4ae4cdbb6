"""Restore referential integrity by repairing dimensions. Fact rows are never modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import drop_null_timestamps
from playmart.operators.combine import count_by_key_per_table, union_all
from playmart.schemas import DIM_DATE, TEXT, Dimension
from playmart.warehouse import Warehouse


def repair_dates(warehouse: Warehouse) -> None:
    """Deduplicate the date dimension and restore timestamps that appear only in the facts.

    A duplicate timestamp would fan out every play that is later joined to it during a load.
    """
    table = warehouse.dimensions[DIM_DATE]
    with warehouse.star_lease():
        fact_timestamps_df = drop_null_timestamps(warehouse.facts.read()).select(
            "date_time"
        )
        table.rewrite(table.read().union(fact_timestamps_df).distinct())


def add_inferred_members(warehouse: Warehouse, dimension: Dimension) -> None:
    """Insert an inferred member with a null value for each orphan key in the facts or archive.

    This stops inner joins from dropping those plays. It also reserves the keys: an orphan key above
    the dimension's maximum would otherwise be assigned to a new member, misattributing its plays.
    """
    table = warehouse.dimensions[dimension]
    with warehouse.star_lease():
        plays_df = union_all([warehouse.facts.read(), warehouse.archive.read()])
        orphan_keys_df = _find_orphan_keys(plays_df, table.read(), dimension.key)
        table.append(orphan_keys_df.withColumn(dimension.value, F.lit(None).cast(TEXT)))


def _find_orphan_keys(plays_df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    counts_df = count_by_key_per_table([key], plays=plays_df, members=dim_df)
    return counts_df.filter(F.col(key).isNotNull() & (F.col("members") == 0)).select(
        key
    )
