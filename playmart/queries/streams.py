"""Streaming jobs that replay full tables as input, with a stop and restart mid-stream."""

from pyspark.sql import DataFrame, SparkSession

from playmart.queries.sandbox import sandbox
from playmart.queries.staging import FROM_HIT_FILES_SQL, FROM_RAW_HITS_SQL
from playmart.reports.traffic import denormalize_plays
from playmart.sources.dataset import Dataset, table_path
from playmart.sources.scratch import scratch_path
from playmart.streaming import bursts, counters, dedupe, lateness, loads, rejects
from playmart.streaming.replay import HitFileFeed, LandedFileFeed, TableFeed, replay

_FIRST_NOTIFICATIONS_CTE = """
announced AS (
    SELECT file_id, min(received_at) AS first_notice_at
    FROM file_notices WHERE file_id IS NOT NULL GROUP BY file_id)
"""


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files from a directory into an empty star schema and return denormalized plays.

    Each file is loaded once, so the result matches ``star_load`` regardless of how files arrive.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = sandbox(dataset)
    feed = HitFileFeed(dataset["hit_files"])
    replay([feed], lambda run: loads.load_on_arrival(feed.stream(), warehouse, run))
    return denormalize_plays(warehouse.facts.read(), warehouse.members())


def stream_notice_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file once on its storage notification and return the ledger of loaded files.

    Notifications can be duplicated or out of order. The ledger prevents a file from being reloaded.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = sandbox(dataset)
    feed = TableFeed(dataset["file_notices"])
    hits_path = table_path(data_dir, "raw_hits")
    replay(
        [feed],
        lambda run: loads.load_on_notice(feed.stream(), hits_path, warehouse, run),
    )
    return loads.file_ledger(warehouse).read()


FILE_LEDGER_SQL = f"""{FROM_RAW_HITS_SQL}, {_FIRST_NOTIFICATIONS_CTE}
SELECT *, (SELECT count(DISTINCT line_no) FROM hits WHERE file_id = a.file_id) AS lines,
    (SELECT count(DISTINCT line_no) FROM staged WHERE file_id = a.file_id) AS fact_rows
FROM announced a
"""


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain play counts by hour, platform and site as raw hits arrive.

    Plays are aggregated by event time, even when they arrive weeks late.
    """
    feed = TableFeed(Dataset(spark, data_dir)["raw_hits"])
    table = counters.hourly_plays_table(spark, scratch_path(spark, "hourly-plays"))
    replay([feed], lambda run: counters.count_hourly_plays(feed.stream(), table, run))
    return table.read()


HOURLY_PLAYS_SQL = f"""{FROM_RAW_HITS_SQL}
SELECT date_trunc('hour', date_time) AS hour_start, platform, site_name, count(*) AS plays
FROM plays GROUP BY ALL
"""


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records per arrival hour and flag hours with a high reject rate.

    Loads quarantine invalid records without failing, so this monitor surfaces broken collectors.
    """
    feed = LandedFileFeed(Dataset(spark, data_dir)["hit_files"])
    table = rejects.reject_rates_table(spark, scratch_path(spark, "reject-rates"))
    replay([feed], lambda run: rejects.monitor_rejects(feed.stream(), table, run))
    return table.read()


REJECT_RATES_SQL = f"""{FROM_HIT_FILES_SQL}
SELECT date_trunc('hour', landed_at) AS hour_start, count(DISTINCT file_id) AS files,
    count(is_corrupt) AS records, count(reason) AS rejected,
    50 * rejected > count(is_corrupt) AS alert
FROM hit_files LEFT JOIN judged USING (file_id) GROUP BY hour_start
"""


def stream_new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track play statistics for incoming videos that are missing from the video dimension.

    This surfaces new releases and misspelled titles before the next load inserts them.
    """
    dataset = Dataset(spark, data_dir)
    feed = TableFeed(dataset["raw_hits"])
    dim_video_df = dataset["dim_video"]
    table = counters.new_videos_table(spark, scratch_path(spark, "new-videos"))
    replay(
        [feed],
        lambda run: counters.track_new_videos(feed.stream(), dim_video_df, table, run),
    )
    return table.read()


UNKNOWN_VIDEOS_SQL = f"""{FROM_RAW_HITS_SQL}
SELECT video, min(date_time) AS first_seen, max(date_time) AS last_seen, count(*) AS plays
FROM plays ANTI JOIN dim_video USING (video) WHERE video IS NOT NULL GROUP BY video
"""


def stream_trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five videos by plays in one-hour windows that slide every 15 minutes.

    Each play falls into four overlapping windows. Late data can change an earlier ranking.
    """
    feed = TableFeed(Dataset(spark, data_dir)["staged_hits"])
    table = counters.trending_table(spark, scratch_path(spark, "trending"))
    replay([feed], lambda run: counters.rank_trending_videos(feed.stream(), table, run))
    return table.read()


TRENDING_VIDEOS_SQL = """
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, video))::INT AS place,
    video, count(*) AS plays
FROM (SELECT video,
        time_bucket(INTERVAL 15 MINUTE, date_time) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM staged_hits WHERE date_time IS NOT NULL AND video IS NOT NULL)
GROUP BY window_start, video QUALIFY place <= 5
"""


def stream_dedupe_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the hit stream, which can contain repeated events and redelivered files.

    The deduplication key is the raw timestamp, title and events, regardless of file and line.
    """
    feed = TableFeed(Dataset(spark, data_dir)["raw_hits"])
    table = dedupe.distinct_hits_table(spark, scratch_path(spark, "distinct-hits"))
    replay(
        [feed],
        lambda run: dedupe.pass_hits_once(
            feed.stream(dedupe.bytes_per_batch(spark)), table, run
        ),
    )
    return table.read()


DISTINCT_HITS_SQL = "SELECT DISTINCT date_time, title, events FROM raw_hits"


def stream_video_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each video's plays into bursts separated by more than 30 minutes of inactivity.

    A late-arriving play can extend a burst or merge two bursts.
    """
    feed = TableFeed(Dataset(spark, data_dir)["staged_hits"])
    table = bursts.bursts_table(spark, scratch_path(spark, "bursts"))
    replay([feed], lambda run: bursts.track_bursts(feed.stream(), table, run))
    return table.read()


VIDEO_BURSTS_SQL = """
WITH marked AS (
    SELECT video, date_time, date_time - lag(date_time) OVER (PARTITION BY video ORDER BY date_time)
        > INTERVAL 1800 SECOND AS starts
    FROM staged_hits WHERE date_time IS NOT NULL AND video IS NOT NULL)
SELECT video, min(date_time) AS burst_start, max(date_time) AS burst_end, count(*) AS plays
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY video ORDER BY date_time) AS burst
    FROM marked)
GROUP BY video, burst
"""


def stream_late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per day whose file notification is missing or arrived over 24 hours later.

    A high count means the day's data was incomplete when it was first reported.
    """
    dataset = Dataset(spark, data_dir)
    hit_feed = TableFeed(dataset["raw_hits"])
    notification_feed = TableFeed(dataset["file_notices"])
    table = lateness.lateness_table(spark, scratch_path(spark, "lateness"))
    replay(
        [hit_feed, notification_feed],
        lambda run: lateness.track_lateness(
            hit_feed.stream(), notification_feed.stream(), table, run
        ),
    )
    return table.read()


LATE_PLAYS_SQL = f"""{FROM_RAW_HITS_SQL}, {_FIRST_NOTIFICATIONS_CTE}
SELECT date_time::DATE AS hit_day, count(*) AS plays, count(*) - count(delay) AS unannounced,
    count(*) FILTER (delay > 86400) AS late, max(delay) AS max_delay_seconds
FROM (SELECT date_time, date_diff('second', date_time, first_notice_at) AS delay
    FROM plays LEFT JOIN announced USING (file_id))
GROUP BY hit_day
"""
