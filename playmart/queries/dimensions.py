"""Load jobs and dry runs for the individual dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.codes import mentions_play
from playmart.functions.titles import video_of
from playmart.operators.combine import count_by_key_per_table
from playmart.operators.ranking import with_row_number
from playmart.plans.dimensions import (
    get_max_id,
    load_dimension,
    replace_delta,
    find_missing_values,
)
from playmart.quality.batch import union_dimension_values, find_new_members
from playmart.queries.sandbox import sandbox
from playmart.queries.staging import FROM_RAW_HITS_SQL
from playmart.reports.traffic import add_calendar_attributes
from playmart.schemas import (
    DIM_DATE,
    DIM_PLATFORM,
    DIM_SITE,
    DIM_VIDEO,
    DIMENSIONS,
    MAX_TEXT_LENGTH,
    NAMED_DIMENSIONS,
    Dimension,
)
from playmart.session import run_in_parallel
from playmart.sources.dataset import Dataset

_LOADED_DIMENSION_TEMPLATE = """
SELECT {dim.key}, {dim.value}, {dim.key} AS prior_id FROM {dim.table}
UNION ALL
SELECT (SELECT coalesce(max({dim.key}), 0) FROM {dim.table})
    + row_number() OVER (ORDER BY {dim.value} NULLS FIRST), {dim.value}, NULL
FROM (SELECT {dim.value} FROM staged_hits EXCEPT SELECT {dim.value} FROM {dim.table})
"""


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged batch's new timestamps and return all stored ones with an ``is_new`` flag.

    The key is the timestamp, at second grain. ``copies`` exceeds 1 if past loads left duplicates.
    """
    dataset = Dataset(spark, data_dir)
    counts = count_by_key_per_table(
        ["date_time"],
        copies=_load_and_read_dimension(dataset, DIM_DATE),
        before=dataset["dim_date"],
    )
    return counts.select("date_time", "copies", (F.col("before") == 0).alias("is_new"))


LOADED_DATES_SQL = """
SELECT date_time, count(*) AS copies, false AS is_new FROM dim_date GROUP BY date_time
UNION ALL
SELECT date_time, 1, true
FROM (SELECT date_time FROM staged_hits WHERE date_time IS NOT NULL EXCEPT FROM dim_date)
"""


def dim_platform_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged batch's new platforms and return all members with their prior ids.

    Facts reference members by id, so ids never change. ``prior_id`` is null for new members.
    """
    return _load_with_prior_ids(Dataset(spark, data_dir), DIM_PLATFORM)


LOADED_PLATFORMS_SQL = _LOADED_DIMENSION_TEMPLATE.format(dim=DIM_PLATFORM)


def dim_site_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged batch's new sites and return all members with their prior ids.

    The default site is stored as a regular member. ``prior_id`` is null for new members.
    """
    return _load_with_prior_ids(Dataset(spark, data_dir), DIM_SITE)


LOADED_SITES_SQL = _LOADED_DIMENSION_TEMPLATE.format(dim=DIM_SITE)


def dim_video_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged batch's new videos and return all members with their prior ids.

    Titles are matched exactly, so each spelling is a member. ``prior_id`` is null for new members.
    """
    return _load_with_prior_ids(Dataset(spark, data_dir), DIM_VIDEO)


LOADED_VIDEOS_SQL = _LOADED_DIMENSION_TEMPLATE.format(dim=DIM_VIDEO)


def dim_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the four delta tables with the staged batch's distinct values and return them.

    A dimension load compares its members with these small tables instead of the whole batch.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = sandbox(dataset)
    staged = dataset["staged_hits"]
    with warehouse.star_lease():
        steps = [
            partial(replace_delta, warehouse, dimension, staged)
            for dimension in DIMENSIONS
        ]
        return union_dimension_values(
            dict(zip(DIMENSIONS, run_in_parallel(spark, steps)))
        )


DELTA_VALUES_SQL = """
SELECT 'date' AS dimension, date_time AS member_time, NULL::VARCHAR AS member_text FROM staged_hits
UNION SELECT 'platform', NULL, platform FROM staged_hits
UNION SELECT 'site', NULL, site_name FROM staged_hits
UNION SELECT 'video', NULL, video FROM staged_hits
"""


def dim_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension members the staged batch would insert, without writing anything.

    Check this before a load: a spike in new members usually means that the feed has changed.
    """
    dataset = Dataset(spark, data_dir)
    return find_new_members(dataset["staged_hits"], dataset.members())


NEW_MEMBERS_SQL = """
SELECT 'date' AS dimension, date_time AS member_time, NULL::VARCHAR AS member_text,
    count(*) AS staged_rows
FROM staged_hits ANTI JOIN dim_date USING (date_time) WHERE date_time IS NOT NULL GROUP BY ALL
""" + "".join(
    f"""
    UNION ALL SELECT '{dim.name}', NULL, s.{dim.value}, count(*) FROM staged_hits s
    ANTI JOIN {dim.table} d ON s.{dim.value} IS NOT DISTINCT FROM d.{dim.value} GROUP BY ALL
    """ for dim in NAMED_DIMENSIONS
)


def video_key_allocate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys, in title order, to the new videos in the raw hits.

    Keys start after the current maximum id and are deterministic across runs and clusters.
    """
    dataset = Dataset(spark, data_dir)
    dim_video = dataset["dim_video"]
    plays = dataset["raw_hits"].filter(mentions_play(F.col("events")))
    titles = plays.select(video_of(F.col("title")).alias("video")).distinct()
    new_videos = find_missing_values(
        titles.filter(F.length("video") <= MAX_TEXT_LENGTH), dim_video, DIM_VIDEO
    )
    return with_row_number(
        new_videos,
        ["video"],
        "video_id",
        after=get_max_id(dim_video.select("video_id")),
    )


NEW_VIDEO_KEYS_SQL = f"""{FROM_RAW_HITS_SQL}
SELECT video,
    (SELECT coalesce(max(video_id), 0) FROM dim_video) + row_number() OVER (ORDER BY video)
    AS video_id
FROM (SELECT video FROM parsed WHERE has_code AND length(video) <= 255
    EXCEPT SELECT video FROM dim_video)
"""


def dim_date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension with calendar attributes and return it.

    Reports can then group by quarter, ISO week, weekday or hour without deriving them again.
    """
    dataset = Dataset(spark, data_dir)
    dim_calendar = add_calendar_attributes(dataset["dim_date"])
    table = sandbox(dataset).table("dim_calendar", dim_calendar.schema)
    table.replace(dim_calendar)
    return table.read()


CALENDAR_SQL = """
SELECT DISTINCT date_time, date_time::DATE AS calendar_day, year(date_time)::INT AS calendar_year,
    quarter(date_time)::INT AS calendar_quarter, month(date_time)::INT AS calendar_month,
    isoyear(date_time)::INT AS iso_year, week(date_time)::INT AS iso_week,
    isodow(date_time)::INT AS iso_weekday, hour(date_time)::INT AS hour_of_day,
    isodow(date_time) > 5 AS is_weekend
FROM dim_date
"""


def _load_and_read_dimension(dataset: Dataset, dimension: Dimension) -> DataFrame:
    warehouse = sandbox(dataset, dimension.table)
    load_dimension(warehouse, dimension, dataset["staged_hits"])
    return warehouse.dimensions[dimension].read()


def _load_with_prior_ids(dataset: Dataset, dimension: Dimension) -> DataFrame:
    prior_ids = dataset[dimension.table].select(
        dimension.key, F.col(dimension.key).alias("prior_id")
    )
    return _load_and_read_dimension(dataset, dimension).join(
        prior_ids, dimension.key, "left"
    )
