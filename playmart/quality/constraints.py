"""Checks for star schema constraints that Parquet cannot enforce. Failures are reported as rows.

Every check first aggregates its tables to one row per value, so skewed keys add no extra cost.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.codes import mentions_play
from playmart.functions.counting import total
from playmart.functions.times import drop_null_timestamps, extract_date
from playmart.functions.titles import video_of
from playmart.operators.combine import count_by_key_per_table, union_all
from playmart.schemas import (
    DIMENSIONS,
    FACT_PLAYS,
    MAX_TEXT_LENGTH,
    TEXT,
    Dimension,
    DimensionFrames,
)

_NOT_NULL_COLUMNS = {(dimension.table, dimension.key) for dimension in DIMENSIONS}


def count_duplicate_keys(members: DimensionFrames) -> DataFrame:
    """Count the duplicated values in each dimension's surrogate and natural key columns."""

    def check_column(dimension: Dimension, column: str) -> DataFrame:
        row_count = F.col("count")
        has_value = F.col(column).isNotNull()
        duplicate_count = F.count_if(has_value & (row_count > 1))
        counts = members[dimension].groupBy(column).count()
        return counts.agg(
            F.lit(dimension.table).alias("table_name"),
            F.lit(column).alias("column_name"),
            total(row_count).alias("table_rows"),
            F.count(column).alias("distinct_values"),
            duplicate_count.alias("repeated_values"),
            total(row_count - 1, where=has_value).alias("surplus_rows"),
            (duplicate_count == 0).alias("passed"),
        )

    return union_all(
        check_column(dim, column) for dim in members for column in dim.schema.names
    )


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls per column in one pass per table. Only dimension keys must be non-null."""

    def check_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count("*").alias("table_rows"),
                F.count_if(F.col(column).isNull()).alias("null_rows"),
                F.lit((table_name, column) in _NOT_NULL_COLUMNS).alias("required"),
            )
            for column in df.columns
        ]
        return df.agg(F.array(*column_stats).alias("findings")).select(
            F.inline("findings")
        )

    results = union_all(
        check_table(table_name, df) for table_name, df in tables.items()
    )
    return results.withColumn("passed", ~F.col("required") | (F.col("null_rows") == 0))


def find_length_violations(hits: DataFrame) -> DataFrame:
    """Find ``events`` and ``video`` values in incoming plays that exceed ``MAX_TEXT_LENGTH``."""
    lengths = F.create_map(
        F.lit("events"),
        F.length("events"),
        F.lit("video"),
        F.length(video_of(F.col("title"))),
    )
    may_exceed_limit = (
        F.greatest(F.octet_length("events"), F.octet_length("title")) > MAX_TEXT_LENGTH
    )
    return (
        hits.filter(mentions_play(F.col("events")) & may_exceed_limit)
        .select("file_id", "line_no", F.explode(lengths).alias("column_name", "chars"))
        .filter(F.col("chars") > MAX_TEXT_LENGTH)
        .distinct()
    )


def profile_text_lengths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each text column's maximum length and counts of over-limit rows and distinct values.

    Each table is scanned once, and only over-limit values get their own shuffle keys.
    """

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        text_columns = [field.name for field in df.schema if field.dataType == TEXT]
        values = df.unpivot([], text_columns, "column_name", "value").withColumn(
            "rows", F.lit(1)
        )
        # Add a placeholder row per column so that empty tables still appear in the result.
        placeholders = df.sparkSession.range(1).select(
            F.explode(F.lit(text_columns)).alias("column_name")
        )
        overlong = F.when(F.length("value") > MAX_TEXT_LENGTH, F.col("value")).alias(
            "overlong"
        )
        return (
            union_all([values, placeholders])
            .groupBy(F.lit(table_name).alias("table_name"), "column_name", overlong)
            .agg(total("rows").alias("rows"), F.max(F.length("value")).alias("chars"))
        )

    counts = union_all(
        profile_table(table_name, df) for table_name, df in tables.items()
    )
    return counts.groupBy("table_name", "column_name").agg(
        total("rows").alias("table_rows"),
        F.max("chars").alias("max_chars"),
        total("rows", where=F.col("overlong").isNotNull()).alias("long_rows"),
        F.count("overlong").alias("long_values"),
        (F.count("overlong") == 0).alias("passed"),
    )


def check_referential_integrity(
    facts: DataFrame, members: DimensionFrames
) -> DataFrame:
    """Count the null and orphaned fact rows for each foreign key."""

    def check_foreign_key(dimension: Dimension) -> DataFrame:
        counts = count_by_key_per_table(
            [dimension.key], rows=facts, held=members[dimension]
        )
        is_null = F.col(dimension.key).isNull()
        is_orphan = ~is_null & (F.col("held") == 0)
        return counts.agg(
            F.lit(dimension.key).alias("column_name"),
            total("rows").alias("fact_rows"),
            total("rows", where=is_null).alias("null_rows"),
            total("rows", where=is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )

    results = union_all(map(check_foreign_key, members))
    return results.withColumn("passed", F.col("null_rows") + F.col("orphan_rows") == 0)


def detect_double_loaded_days(facts: DataFrame, min_rows: int = 5) -> DataFrame:
    """Flag days that appear to have been loaded twice, based on their duplicate row counts.

    Facts have no unique key for a second load to violate. But at any traffic volume, a row is less
    likely to occur an even number of times than an odd one, while a second load makes every count
    even. A day is ``doubled`` if it has at least ``min_rows`` distinct rows and at least 75% of
    them have an even count.
    """
    row_counts = (
        drop_null_timestamps(facts)
        .groupBy(FACT_PLAYS.names)
        .agg(F.count("*").alias("copies"))
    )
    distinct_rows = F.count("*")
    even_count_rows = F.count_if(F.col("copies") % 2 == 0)
    return row_counts.groupBy(extract_date("date_time").alias("play_day")).agg(
        F.sum("copies").alias("plays"),
        distinct_rows.alias("distinct_rows"),
        even_count_rows.alias("paired_rows"),
        (
            (distinct_rows >= min_rows) & (4 * even_count_rows >= 3 * distinct_rows)
        ).alias("doubled"),
    )
