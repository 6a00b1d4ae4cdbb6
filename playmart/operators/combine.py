"""Skew-resistant helpers that compare tables and fill gaps using unions and aggregations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def count_by_key_per_table(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key, including null keys, with one count column named after each table.

    Equivalent to a full outer join of the counts, using a single shuffle with map-side aggregation.
    """
    tagged = union_all(
        table.select(*keys, F.lit(True).alias(name)) for name, table in tables.items()
    )
    return tagged.groupBy(*keys).agg(*[F.count(name).alias(name) for name in tables])


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day from the earliest to the latest value of ``date_col``, inclusive."""
    date_range = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return date_range.select(F.explode("days").alias(date_col))
