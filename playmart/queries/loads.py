"""End-to-end star schema loads: initial, incremental, restarted, concurrent and backfill."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.times import extract_date
from playmart.operators.combine import count_by_key_per_table, union_all
from playmart.plans.load import Load
from playmart.plans.staging import StagingRules
from playmart.queries.facts import LOOKED_UP_PLAYS_SQL
from playmart.queries.sandbox import BATCH_ID, sandbox
from playmart.queries.staging import (
    EXACT_CODE_PLAYS_SQL,
    FROM_HIT_FILES_SQL,
    FROM_RAW_HITS_SQL,
    REPAIRED_PLAYS_SQL,
)
from playmart.reports.traffic import compute_daily_growth, denormalize_plays
from playmart.schemas import DIM_VIDEO, NAMED_DIMENSIONS, STAR_TABLES
from playmart.session import run_in_parallel
from playmart.sources.dataset import Dataset
from playmart.sources.hit_csv import parse_hit_bodies

# Shadow each dimension table with its state after loading staged_hits. New members have a null ID.
_UPDATED_DIMENSIONS_CTE = """
dim_date AS (FROM main.dim_date UNION ALL
    (SELECT date_time FROM staged_hits WHERE date_time IS NOT NULL EXCEPT FROM main.dim_date))
""" + "".join(
    f""", {dim.table} AS (FROM main.{dim.table} UNION ALL BY NAME
    (SELECT {dim.value} FROM staged_hits EXCEPT SELECT {dim.value} FROM main.{dim.table}))
    """ for dim in NAMED_DIMENSIONS
)


def star_schema_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse containing only ``dim_video`` twice, then list its columns.

    Initialization is idempotent: it only creates missing tables, so it can run before every load.
    """
    warehouse = sandbox(Dataset(spark, data_dir), "dim_video")
    warehouse.initialize()
    warehouse.initialize()
    return warehouse.describe()


STAR_COLUMNS_SQL = """
WITH layout(table_name, names) AS (VALUES
    ('staged_hits', ['date_time', 'events', 'platform', 'site_name', 'video']),
    ('delta_date', ['date_time']), ('delta_platform', ['platform']),
    ('delta_site', ['site_name']), ('delta_video', ['video']),
    ('dim_date', ['date_time']), ('dim_platform', ['platform_id', 'platform']),
    ('dim_site', ['site_id', 'site_name']), ('dim_video', ['video_id', 'video']),
    ('fact_plays', ['date_time', 'platform_id', 'site_id', 'video_id']))
SELECT table_name, column_name, list_position(names, column_name) AS ordinal,
    CASE WHEN column_name = 'date_time' THEN 'timestamp_ntz'
        WHEN suffix(column_name, '_id') THEN 'bigint' ELSE 'string' END AS data_type,
    if(table_name = 'dim_video', (SELECT count(*) FROM dim_video), 0) AS table_rows
FROM (SELECT *, unnest(names) AS column_name FROM layout)
"""


def star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into an empty warehouse and return the denormalized plays.

    Loads staging, then the four dimensions, then the fact table. The result joins the facts to the
    stored dimensions and aggregates identical plays into a count.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = sandbox(dataset)
    Load(warehouse, BATCH_ID).from_hits(parse_hit_bodies(dataset["hit_files"]))
    return denormalize_plays(warehouse.facts.read(), warehouse.members())


LOADED_FILES_SQL = f"""{FROM_HIT_FILES_SQL}
SELECT date_time, platform, site_name, video, count(*) AS plays FROM staged GROUP BY ALL
"""


def star_load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw hits incrementally and return the new plays with any reused video IDs.

    This is the routine load. ``prior_video_id`` is null for videos first seen in this batch.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = sandbox(dataset, *STAR_TABLES)
    Load(warehouse, BATCH_ID).from_hits(dataset["raw_hits"])

    dimension_dfs = warehouse.members()
    # New surrogate keys are always greater than existing ones.
    is_existing_video = (
        F.col("video_id") <= dataset["dim_video"].agg(F.max("video_id")).scalar()
    )
    prior_id = F.when(is_existing_video, F.col("video_id"))
    dimension_dfs[DIM_VIDEO] = dimension_dfs[DIM_VIDEO].withColumn(
        "prior_video_id", prior_id
    )
    return denormalize_plays(
        warehouse.facts.read([{"batch_id": BATCH_ID}]), dimension_dfs
    )


ADDED_PLAYS_SQL = f"""{FROM_RAW_HITS_SQL}, staged_hits AS (FROM staged), {_UPDATED_DIMENSIONS_CTE}
SELECT date_time, platform, site_name, video, video_id AS prior_video_id, count(*) AS plays
FROM staged JOIN dim_date USING (date_time) JOIN dim_platform USING (platform)
JOIN dim_site USING (site_name) LEFT JOIN dim_video USING (video) GROUP BY ALL
"""


class _InjectedFailure(Exception):
    """Simulated failure that aborts a load attempt in ``star_load_restart``."""


def _inject_failure_after(fail_after_table: str | None, written_table: str) -> None:
    if written_table == fail_after_table:
        raise _InjectedFailure(fail_after_table)


def star_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batch with two injected failures and a rerun, and return table row counts.

    The first attempt fails after writing the video dimension, and the second after writing the
    facts but before recording the batch. The counts must match those of one uninterrupted load.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = sandbox(dataset, "staged_hits", *STAR_TABLES)
    for fail_after_table in ("dim_video", "fact_plays", None, None):
        attempt = Load(
            warehouse,
            BATCH_ID,
            after_step=partial(_inject_failure_after, fail_after_table),
        )
        with suppress(_InjectedFailure):
            attempt.from_staged()

    def get_row_counts(name: str) -> DataFrame:
        stored_df = warehouse.star_tables()[name].read()
        counts_df = dataset[name].agg(
            F.lit(name).alias("table_name"), F.count("*").alias("rows_before")
        )
        return counts_df.withColumn("rows_after", stored_df.agg(F.count("*")).scalar())

    return union_all(map(get_row_counts, STAR_TABLES))


TABLE_GROWTH_SQL = f"""
WITH {_UPDATED_DIMENSIONS_CTE}, fact_plays AS (FROM main.fact_plays UNION ALL {LOOKED_UP_PLAYS_SQL})
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM main.{name}) AS rows_before,
    (SELECT count(*) FROM {name}) AS rows_after"""
    for name in STAR_TABLES
)


def star_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the star schema from the raw hit archive and return the rows added per day.

    Dimension members seen earlier get lower surrogate keys, as if the days were loaded in order.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = sandbox(dataset)
    Load(warehouse, BATCH_ID).from_archive(dataset["raw_hits"])
    return compute_daily_growth(warehouse.facts.read())


DAILY_GROWTH_SQL = f"""{FROM_RAW_HITS_SQL}
SELECT hit_day, count(*) AS fact_rows, count(DISTINCT date_time) AS new_dates,
    count(*) FILTER (nth_platform = 1) AS new_platforms,
    count(*) FILTER (nth_site = 1) AS new_sites, count(*) FILTER (nth_video = 1) AS new_videos
FROM (SELECT date_time, date_time::DATE AS hit_day,
    row_number() OVER (PARTITION BY platform ORDER BY date_time) AS nth_platform,
    row_number() OVER (PARTITION BY site_name ORDER BY date_time) AS nth_site,
    row_number() OVER (PARTITION BY video ORDER BY date_time) AS nth_video FROM staged)
GROUP BY hit_day
"""


def star_load_overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batch and raw hits concurrently, then count members and plays per video.

    This simulates two files arriving at the same time. Each video must end up with exactly one
    dimension row, referenced by the plays from both batches.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = sandbox(dataset)
    run_in_parallel(
        spark,
        [
            partial(
                Load(warehouse, "staged", lane="first").from_plays,
                dataset["staged_hits"],
            ),
            partial(
                Load(warehouse, "raw", lane="second").from_hits, dataset["raw_hits"]
            ),
        ],
    )
    videos_df = (
        warehouse.dimensions[DIM_VIDEO].read().filter(F.col("video").isNotNull())
    )
    play_counts_df = videos_df.join(
        warehouse.facts.read().groupBy("video_id").count(), "video_id", "left"
    )
    return play_counts_df.groupBy("video").agg(
        F.count("*").alias("members"), F.sum("count").alias("plays")
    )


VIDEOS_OF_BOTH_BATCHES_SQL = f"""{FROM_RAW_HITS_SQL}
SELECT video, 1::BIGINT AS members, count(*) AS plays
FROM (SELECT video FROM staged UNION ALL SELECT video FROM staged_hits)
WHERE video IS NOT NULL GROUP BY video
"""


def star_load_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only files with no invalid rows and return the validation result for each file.

    A rejected file writes nothing to the star schema, so it can be redelivered once it is fixed.
    """
    dataset = Dataset(spark, data_dir)
    return Load(sandbox(dataset), BATCH_ID).from_whole_files(dataset["raw_hits"])


FILE_VERDICTS_SQL = f"""{FROM_RAW_HITS_SQL}
SELECT file_id, count(*) AS raw_rows, count(reason) AS bad_rows, bad_rows = 0 AS accepted,
    if(accepted, count(*) FILTER (has_code), 0) AS fact_rows
FROM judged GROUP BY file_id
"""


def star_load_repaired_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw hits, reprocess the repairable rejects and return a summary of both batches.

    The second load reads only the quarantine table, so recovering plays does not rescan the feed.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = sandbox(dataset)
    Load(warehouse, "original").from_hits(dataset["raw_hits"])
    Load(warehouse, "repaired").from_rejects_of("original")
    return warehouse.batches()


ORIGINAL_AND_REPAIRED_BATCH_SQL = f"""{FROM_RAW_HITS_SQL}
SELECT 'original' AS batch_id, (SELECT count(*) FROM staged) AS fact_rows,
    (SELECT count(reason) FROM judged) AS rejected_hits, true AS finished
UNION ALL SELECT 'repaired', count(*), 0, true FROM ({REPAIRED_PLAYS_SQL})
"""


def star_load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a load, rerun it with exact code matching and return daily play counts.

    This simulates recovering from a batch loaded with the wrong rule. Only the corrected batch
    should remain, and historical data must be unchanged.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = sandbox(dataset, *STAR_TABLES)
    load = Load(warehouse, BATCH_ID)
    load.from_hits(dataset["raw_hits"])
    load.roll_back()
    Load(warehouse, BATCH_ID, StagingRules(exact_code=True)).from_hits(
        dataset["raw_hits"]
    )

    day = extract_date("date_time").alias("play_day")
    after_df = warehouse.facts.read().select(day)
    before_df = dataset["fact_plays"].select(day)
    return count_by_key_per_table(["play_day"], plays=after_df, plays_before=before_df)


DAYS_WITH_EXACT_PLAYS_SQL = f"""
WITH staged_hits AS ({EXACT_CODE_PLAYS_SQL}), {_UPDATED_DIMENSIONS_CTE}
SELECT date_time::DATE AS play_day, count(*) AS plays, count(*) FILTER (earlier) AS plays_before
FROM (SELECT date_time, true AS earlier FROM fact_plays
    UNION ALL SELECT date_time, false FROM ({LOOKED_UP_PLAYS_SQL}))
GROUP BY play_day
"""
