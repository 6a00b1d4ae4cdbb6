"""Expand rows with a count column into individual rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.session import get_shuffle_partitions


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    Rows with a count above ``chunk`` are first split into chunks and repartitioned, which avoids
    skewed tasks and bounds the array size. Other rows are not shuffled.
    """
    output_cols = [name for name in df.columns if name != count_col]
    repeat_count = F.col(count_col)

    def replicate(source_df: DataFrame, num_copies: Column) -> DataFrame:
        explode_expr = F.explode(F.array_repeat(F.lit(True), num_copies.cast("int")))
        return source_df.select(*output_cols, explode_expr).select(output_cols)

    chunks_df = (
        df.filter(repeat_count > chunk)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(0), repeat_count - 1, F.lit(chunk)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *output_cols, "_first")
    )
    unchunked_df = replicate(df.filter(repeat_count.between(1, chunk)), repeat_count)
    return unchunked_df.union(
        replicate(chunks_df, F.least(F.lit(chunk), repeat_count - F.col("_first")))
    )
