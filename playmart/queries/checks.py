"""Constraint checks for the warehouse and the incoming batch."""

from pyspark.sql import DataFrame, SparkSession

from playmart.quality import constraints
from playmart.queries.staging import FROM_RAW_HITS_SQL
from playmart.schemas import DIMENSIONS, STAR_TABLES, TEXT, TEXT_TABLES
from playmart.sources.dataset import SCHEMAS, Dataset

_WAREHOUSE_TABLES = ("staged_hits", *STAR_TABLES)


def check_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the surrogate and natural keys of the four dimensions for duplicates.

    Uniqueness is not enforced, and a duplicate key fans out the plays that join to it.
    """
    return constraints.count_duplicate_keys(Dataset(spark, data_dir).members())


KEY_REPEATS_SQL = " UNION ALL ".join(f"""
    SELECT '{dim.table}' AS table_name, '{name}' AS column_name, count(*) AS table_rows,
        count(DISTINCT {name}) AS distinct_values,
        count(DISTINCT {name}) FILTER (copies > 1) AS repeated_values,
        count({name}) - distinct_values AS surplus_rows, repeated_values = 0 AS passed
    FROM (SELECT {name}, count(*) OVER (PARTITION BY {name}) AS copies FROM {dim.table})
    """ for dim in DIMENSIONS for name in dim.schema.names)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every warehouse column. Dimension keys with nulls fail the check.

    Other columns are nullable, but their counts reveal failed lookups and missing feed values.
    """
    dataset = Dataset(spark, data_dir)
    return constraints.count_nulls({name: dataset[name] for name in _WAREHOUSE_TABLES})


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS table_rows,
        count(*) - count({name}) AS null_rows,
        {table.startswith("dim_") and position == 0} AS required,
        NOT (required AND null_rows > 0) AS passed
    FROM {table}
    """
    for table in _WAREHOUSE_TABLES
    for position, name in enumerate(SCHEMAS[table].names)
)


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that exceed the length limit of the warehouse's text columns.

    One such value fails a whole bulk load, so each is listed with its file, line and length.
    """
    return constraints.find_length_violations(Dataset(spark, data_dir)["raw_hits"])


OVERLONG_TEXTS_SQL = f"""{FROM_RAW_HITS_SQL}
SELECT file_id, line_no, 'events' AS column_name, length(events)::INT AS chars
FROM parsed WHERE has_code AND chars > 255
UNION
SELECT file_id, line_no, 'video', length(video)::INT AS chars
FROM parsed WHERE has_code AND chars > 255
"""


def check_stored_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored values that exceed the warehouse's length limit, per text column.

    Raw hit loads reject such values, but imported tables and staged plays are not validated.
    """
    dataset = Dataset(spark, data_dir)
    return constraints.profile_text_lengths(
        {name: dataset[name] for name in TEXT_TABLES}
    )


STORED_TEXT_LENGTHS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS table_rows,
        max(length(text))::INT AS max_chars, count(*) FILTER (length(text) > 255) AS long_rows,
        count(DISTINCT text) FILTER (length(text) > 255) AS long_values, long_rows = 0 AS passed
    FROM (SELECT {field.name} AS text FROM {table})
    """ for table in TEXT_TABLES for field in SCHEMAS[table] if field.dataType == TEXT)


def check_fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact table for null and orphaned foreign keys.

    Either kind of row silently drops out of a report that joins the dimension.
    """
    dataset = Dataset(spark, data_dir)
    return constraints.check_referential_integrity(
        dataset["fact_plays"], dataset.members()
    )


DANGLING_REFERENCES_SQL = " UNION ALL ".join(f"""
    SELECT '{dim.key}' AS column_name, count(*) AS fact_rows,
        count(*) - count({dim.key}) AS null_rows,
        count({dim.key}) FILTER (NOT held) AS orphan_rows,
        count(DISTINCT {dim.key}) FILTER (NOT held) AS orphan_values,
        null_rows + orphan_rows = 0 AS passed
    FROM (SELECT *, {dim.key} IN (SELECT {dim.key} FROM {dim.table}) AS held FROM fact_plays)
    """ for dim in DIMENSIONS)


def check_doubled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day in the fact table for a duplicate load.

    Volume alone cannot distinguish one from a busy day. ``fact_restate_days`` fixes a doubled day.
    """
    return constraints.detect_double_loaded_days(Dataset(spark, data_dir)["fact_plays"])


DOUBLED_DAYS_SQL = """
SELECT date_time::DATE AS play_day, sum(copies)::BIGINT AS plays, count(*) AS distinct_rows,
    count(*) FILTER (copies % 2 = 0) AS paired_rows,
    distinct_rows >= 5 AND paired_rows >= 0.75 * distinct_rows AS doubled
FROM (SELECT *, count(*) AS copies FROM fact_plays WHERE date_time IS NOT NULL GROUP BY ALL)
GROUP BY play_day
"""
