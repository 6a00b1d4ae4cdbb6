"""Fact table appends and reconciliation checks between a staged batch and the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans.facts import append_facts, append_missing_facts
from playmart.quality.batch import count_lookup_outcomes, reconcile
from playmart.queries.sandbox import BATCH_ID, sandbox
from playmart.schemas import DIMENSIONS, FACT_PLAYS, STAR_TABLES
from playmart.sources.dataset import Dataset

LOOKED_UP_PLAYS_SQL = """
SELECT d.date_time, platform_id, site_id, video_id FROM staged_hits s
LEFT JOIN dim_date d ON d.date_time = s.date_time LEFT JOIN dim_platform USING (platform)
LEFT JOIN dim_site USING (site_name) LEFT JOIN dim_video USING (video)
"""

NAMED_FACTS_SQL = """
SELECT * FROM fact_plays LEFT JOIN dim_platform USING (platform_id)
LEFT JOIN dim_site USING (site_id) LEFT JOIN dim_video USING (video_id)
"""


def fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged batch to the fact table and return play counts per distinct fact row.

    This is the last step of a load. The dimensions are not updated first, so a value missing from
    its dimension gets a null foreign key.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = sandbox(dataset, *STAR_TABLES)
    append_facts(warehouse, dataset["staged_hits"], BATCH_ID)
    return (
        warehouse.facts.read()
        .groupBy(FACT_PLAYS.names)
        .agg(F.count("*").alias("plays"))
    )


APPENDED_FACTS_SQL = f"""
SELECT *, count(*) AS plays FROM (FROM fact_plays UNION ALL {LOOKED_UP_PLAYS_SQL}) GROUP BY ALL
"""


def fact_append_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the staged rows missing from the fact table and return the append counts.

    Use this to recover from an append with an unknown outcome, where a full retry could duplicate
    rows and skipping it could lose them.
    """
    dataset = Dataset(spark, data_dir)
    return append_missing_facts(
        sandbox(dataset, *STAR_TABLES), dataset["staged_hits"], BATCH_ID
    )


MISSING_FACTS_SQL = f"""
SELECT date_time, platform_id, site_id, video_id, count(*) FILTER (called) AS wanted,
    count(*) FILTER (NOT called) AS present, greatest(wanted - present, 0) AS appended
FROM (SELECT *, false AS called FROM fact_plays
    UNION ALL SELECT *, true FROM ({LOOKED_UP_PLAYS_SQL}))
GROUP BY date_time, platform_id, site_id, video_id HAVING wanted > 0
"""


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows with zero, one or multiple lookup matches in each dimension.

    Unmatched rows mean the dimension must be loaded before the append. Multiple matches mean it
    must be deduplicated to avoid join fan-out.
    """
    dataset = Dataset(spark, data_dir)
    return count_lookup_outcomes(dataset["staged_hits"], dataset.members())


LOOKUP_OUTCOMES_SQL = " UNION ALL ".join(f"""
    SELECT '{dim.name}' AS dimension, count(*) FILTER (value IS NULL) AS null_rows,
        count(value) FILTER (held = 0) AS missed_rows, count(*) FILTER (held = 1) AS single_rows,
        count(*) FILTER (held > 1) AS multi_rows,
        count(DISTINCT value) FILTER (held = 0) AS missed_values,
        coalesce(sum(held - 1) FILTER (held > 1), 0)::BIGINT AS extra_rows
    FROM (SELECT s.{dim.value} AS value,
        (SELECT count(*) FROM {dim.table} d WHERE d.{dim.value} = s.{dim.value}) AS held
        FROM staged_hits s)
    """ for dim in DIMENSIONS)


def staging_fact_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staged batch with the fact table by day and platform.

    A positive ``difference`` or ``videos_missing`` indicates staged rows that are not loaded yet.
    """
    dataset = Dataset(spark, data_dir)
    return reconcile(
        dataset["staged_hits"],
        dataset["fact_plays"],
        dataset["dim_platform"],
        dataset["dim_video"],
    )


RECONCILIATION_SQL = f"""
WITH sides AS (
    SELECT date_time::DATE AS play_day, platform, video, true AS staged FROM staged_hits
    UNION ALL SELECT date_time::DATE, platform, video, false FROM ({NAMED_FACTS_SQL}))
SELECT play_day, platform, count(*) FILTER (staged) AS staged_rows,
    count(*) FILTER (NOT staged) AS fact_rows, staged_rows - fact_rows AS difference,
    count(DISTINCT video) - count(DISTINCT video) FILTER (NOT staged) AS videos_missing
FROM sides WHERE play_day IN (SELECT date_time::DATE FROM staged_hits) GROUP BY play_day, platform
"""
