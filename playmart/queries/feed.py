"""Data profiling and file delivery audits for the raw feed."""

from pyspark.sql import DataFrame, SparkSession

from playmart.quality import deliveries, feed
from playmart.queries.staging import FROM_RAW_HITS_SQL
from playmart.sources.dataset import Dataset

_CODE_LISTS_CTE = """
lists AS (
    SELECT events, list_sort(list_distinct(
        [trim(code, ' ') FOR code IN string_split(events, ',') IF trim(code, ' ') <> ''])) AS codes
    FROM raw_hits WHERE len(codes) > 0)
"""


def filter_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read and the rows remaining after each load filter, per file.

    An unusually high drop rate at one filter indicates an upstream problem with that file.
    """
    return deliveries.compute_filter_funnel(Dataset(spark, data_dir)["raw_hits"])


FILTER_FUNNEL_SQL = f"""{FROM_RAW_HITS_SQL}
SELECT file_id, count(*) AS rows_read, count(*) FILTER (has_code) AS with_code,
    count(title) FILTER (has_code) AS with_title,
    count(*) FILTER (has_code AND contains(title, '|')) AS with_pipe
FROM parsed GROUP BY file_id
"""


def file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five plays in each file.

    Values are left raw, including invalid ones, so a file can be inspected before it is loaded.
    """
    return deliveries.get_first_plays(Dataset(spark, data_dir)["raw_hits"])


FIRST_PLAYS_SQL = """
SELECT file_id, line_no,
    (row_number() OVER (PARTITION BY file_id ORDER BY line_no))::INT AS ordinal,
    date_time, title, events
FROM (SELECT DISTINCT * FROM raw_hits WHERE contains(events, '206')) QUALIFY ordinal <= 5
"""


def file_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile file notifications with the rows read from each file.

    Returns one row per file found in either input. ``status`` reports the first failed check: no
    rows, no notification, duplicate read or duplicate notification.
    """
    dataset = Dataset(spark, data_dir)
    return deliveries.audit_deliveries(dataset["file_notices"], dataset["raw_hits"])


DELIVERY_AUDIT_SQL = """
SELECT file_id, count(DISTINCT notice_id) AS notices, min(received_at) AS first_notice_at,
    count(line_no) AS raw_rows, count(DISTINCT line_no) AS lines,
    CASE WHEN raw_rows = 0 THEN 'no_rows' WHEN notices = 0 THEN 'unannounced'
        WHEN raw_rows > lines THEN 'read_twice' WHEN notices > 1 THEN 'announced_again'
        ELSE 'ok' END AS status
FROM (FROM file_notices UNION ALL BY NAME FROM raw_hits) WHERE file_id IS NOT NULL GROUP BY file_id
"""


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each landed file to the earliest file with identical content.

    Loads identify files by name, so a renamed copy would have its plays double-counted.
    """
    return deliveries.find_duplicate_files(Dataset(spark, data_dir)["hit_files"])


IDENTICAL_FILES_SQL = """
SELECT file_id,
    first(file_id) OVER (PARTITION BY body ORDER BY landed_at, file_id) AS original_file_id,
    count(*) OVER (PARTITION BY body) AS group_files, file_id <> original_file_id AS is_duplicate
FROM hit_files
"""


def raw_file_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file in the raw hits to its original, flagging redeliveries under a new ID.

    This is the equivalent of ``duplicate_files`` for files already parsed into rows.
    """
    return deliveries.find_files_with_identical_hits(
        Dataset(spark, data_dir)["raw_hits"]
    )


FILES_WITH_EQUAL_HITS_SQL = """
SELECT file_id, min(file_id) OVER (PARTITION BY lines) AS original_file_id,
    count(*) OVER (PARTITION BY lines) AS group_files, file_id <> original_file_id AS is_duplicate
FROM (SELECT file_id, list((line_no, date_time, title, events) ORDER BY line_no) AS lines
    FROM (SELECT DISTINCT * FROM raw_hits) GROUP BY file_id)
"""


def title_prefix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile title prefixes to show which ones fall back to the default platform and site.

    A frequent prefix that maps to both defaults is a device or site missing from the mapping rules.
    """
    return feed.profile_title_prefixes(Dataset(spark, data_dir)["raw_hits"])


TITLE_PREFIXES_SQL = f"""{FROM_RAW_HITS_SQL}
SELECT prefix, platform, site_name, count(*) AS hits,
    count(*) FILTER (contains(title, '|')) AS piped_hits
FROM parsed WHERE has_code AND title IS NOT NULL GROUP BY ALL
"""


def platform_site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the platform and site pairs that would be loaded from the raw hits.

    A pair that is missing or stops early means that one of the collectors is not sending data.
    """
    return feed.profile_platforms_and_sites(Dataset(spark, data_dir)["raw_hits"])


PLATFORMS_AND_SITES_SQL = f"""{FROM_RAW_HITS_SQL}
SELECT platform, site_name, count(*) AS plays, min(date_time) AS first_play,
    max(date_time) AS last_play
FROM staged GROUP BY ALL
"""


def time_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and parseable hits for each timestamp format.

    A frequent format with no parseable hits needs either a collector fix or a new repair rule.
    """
    return feed.profile_time_formats(Dataset(spark, data_dir)["raw_hits"])


TIME_FORMATS_SQL = f"""{FROM_RAW_HITS_SQL}
SELECT regexp_replace(date_time, '[0-9]', '9', 'g') AS shape, count(*) AS hits,
    count(hit_time) AS readable, min(hit_time) AS earliest, max(hit_time) AS latest
FROM parsed GROUP BY ALL
"""


def event_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per event code, along with their exact and substring matches on the play code.

    ``passing_filter`` minus ``with_play_code`` gives the false positives from substring matching.
    """
    return feed.profile_event_codes(Dataset(spark, data_dir)["raw_hits"])


EVENT_CODES_SQL = f"""
WITH {_CODE_LISTS_CTE}
SELECT code, count(*) AS hits, count(*) FILTER (list_contains(codes, '206')) AS with_play_code,
    count(*) FILTER (contains(events, '206')) AS passing_filter,
    hits / (SELECT count(*) FROM lists) AS share
FROM (SELECT *, unnest(codes) AS code FROM lists) GROUP BY code
"""


def event_code_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of event codes with a minimum support of 2% of hits.

    These show which codes co-occur with the play code and could be used to confirm a play.
    """
    return feed.find_frequent_code_sets(Dataset(spark, data_dir)["raw_hits"])


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 15 minutes between consecutive hits.

    A gap within the feed's time range suggests a collector outage or a missing file.
    """
    return feed.find_time_gaps(Dataset(spark, data_dir)["raw_hits"])


SILENCES_SQL = f"""{FROM_RAW_HITS_SQL}
SELECT lag(hit_time) OVER (ORDER BY hit_time) AS gap_start, hit_time AS gap_end,
    date_diff('second', gap_start, gap_end) AS gap_seconds
FROM parsed WHERE hit_time IS NOT NULL QUALIFY gap_seconds > 900
"""


def prefix_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day drift in the distribution of title prefixes.

    A new app appears as a spike in ``drift``, whereas the load silently maps it to the default.
    """
    return feed.compute_prefix_drift(Dataset(spark, data_dir)["raw_hits"])


PREFIX_DRIFT_SQL = f"""{FROM_RAW_HITS_SQL},
mix AS (
    SELECT date_time::DATE AS hit_day, prefix, count(*) AS n,
        n / sum(n) OVER (PARTITION BY hit_day) AS share,
        hit_day = min(hit_day) OVER (PARTITION BY prefix) AS is_new
    FROM plays WHERE contains(title, '|') GROUP BY hit_day, prefix),
moves AS (
    SELECT hit_day, prefix, sum(n) AS n, bool_or(is_new) AS is_new, abs(sum(share)) AS move,
        min(share) < 0 AS seen_day_before
    FROM (FROM mix UNION ALL SELECT hit_day + 1, prefix, NULL, -share, NULL FROM mix) GROUP BY ALL)
SELECT hit_day, sum(n)::BIGINT AS hits, count(n) AS prefixes,
    count(*) FILTER (is_new) AS new_prefixes,
    if(bool_or(seen_day_before), sum(move) / 2, NULL) AS drift
FROM moves GROUP BY hit_day HAVING count(n) > 0
"""
