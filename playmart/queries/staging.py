"""Staging jobs that parse hit files and raw hits into staged plays and rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans import staging
from playmart.plans.staging import StagingRules
from playmart.queries.sandbox import BATCH_ID, sandbox
from playmart.schemas import HIT_FIELDS, RAW_HITS
from playmart.sources.dataset import Dataset
from playmart.sources.hit_csv import NULL_MARKERS, parse_hit_bodies
from playmart.sources.salvage import salvage_hits
from playmart.sources.scratch import scratch_path
from playmart.sources.staged_csv import read_staged_csv, write_staged_csv

BLOCKED_TEXT = "Rie"

# CTEs that parse, validate and filter hits into staged plays. Requires a relation named `hits`.
PARSE_HITS_SQL = r"""
pieces AS (
    SELECT *, contains(events, '206') AS has_code, split_part(title, '|', 1) AS prefix,
        nullif(regexp_replace(split_part(title, '|', -1),
            '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '') AS video,
        CASE WHEN date_time LIKE '0000%' THEN NULL
            WHEN regexp_matches(date_time, '^\d{4}-\d\d-\d\dT$')
                THEN try_strptime(date_time, '%Y-%m-%dT')
            WHEN regexp_matches(date_time, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                THEN try_strptime(date_time[:19], '%Y-%m-%dT%H:%M:%S') END AS hit_time
    FROM hits),
parsed AS (
    SELECT *, if(prefix IN ('iPhone', 'Android', 'iPad'), prefix, 'windows') AS platform,
        if(prefix IN ('news', 'Web'), prefix, 'unk') AS site_name,
        length(events) <= 255 AND coalesce(length(video), 0) <= 255 AS fits
    FROM pieces),
judged AS (
    SELECT *, CASE WHEN events IS NULL THEN 'events_null' WHEN NOT has_code THEN NULL
        WHEN title IS NULL THEN 'title_null' WHEN hit_time IS NULL THEN 'date_time_invalid'
        WHEN NOT fits THEN 'too_long' END AS reason
    FROM parsed),
plays AS (
    SELECT * REPLACE (hit_time AS date_time) FROM parsed
    WHERE has_code AND title IS NOT NULL AND hit_time IS NOT NULL),
staged AS (SELECT * FROM plays WHERE fits)
"""

FROM_RAW_HITS_SQL = f"WITH hits AS (FROM raw_hits), {PARSE_HITS_SQL}"

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_FIELD_VALUES_SQL = ", ".join(
    f"if(fields[{position}] IN {NULL_MARKERS}, NULL, fields[{position}]) AS {name}"
    for position, name in enumerate(HIT_FIELDS.names, start=1)
)
FROM_HIT_FILES_SQL = rf"""
WITH records AS (
    SELECT file_id, unnest(regexp_extract_all(
        ltrim(body, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
    FROM hit_files),
split AS (
    SELECT file_id, NOT regexp_full_match(record, '{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}') AS is_corrupt,
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) FOR field IN [
            regexp_extract(record, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', 1),
            regexp_extract(record, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', 2),
            regexp_extract(record, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', 3)]] AS fields
    FROM records),
hits AS (SELECT file_id, {_FIELD_VALUES_SQL}, is_corrupt FROM split),
{PARSE_HITS_SQL}
"""

_SELECT_PLAYS_WITH_LINEAGE = (
    "SELECT file_id, line_no, date_time, platform, site_name, video FROM staged"
)
_SELECT_STAGING_COLUMNS = (
    "SELECT date_time, events, platform, site_name, video FROM staged"
)


def stage_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plays from the raw hits, with the staging columns plus source file and line number.

    This is the core transformation of every load, without the writes. Hits are not deduplicated,
    because each one counts as a play.
    """
    return staging.get_staged_plays(Dataset(spark, data_dir)["raw_hits"])


STAGED_PLAYS_SQL = f"""{FROM_RAW_HITS_SQL}
SELECT file_id, line_no, date_time, events, platform, site_name, video FROM staged
"""


def stage_exact_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays that match the play code exactly, excluding partial matches such as 1206.

    The default rule uses a substring match on the event list, which overcounts plays.
    """
    return _stage_with_rules(StagingRules(exact_code=True), Dataset(spark, data_dir))


EXACT_CODE_PLAYS_SQL = f"""{FROM_RAW_HITS_SQL}
{_SELECT_PLAYS_WITH_LINEAGE} WHERE regexp_matches(events, '(^|,) *206 *(,|$)')
"""


def stage_piped_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays with a pipe-delimited title.

    A title without a delimiter would otherwise be used as both the prefix and the video name.
    """
    return _stage_with_rules(
        StagingRules(require_pieces=True), Dataset(spark, data_dir)
    )


PIPED_TITLE_PLAYS_SQL = (
    f"{FROM_RAW_HITS_SQL} {_SELECT_PLAYS_WITH_LINEAGE} WHERE contains(title, '|')"
)


def stage_excluding_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plays except those whose video name contains the blocked text.

    The match is case-sensitive and checks only ``video``. Use ``video_purge`` for loaded plays.
    """
    return _stage_with_rules(
        StagingRules(blocked_text=BLOCKED_TEXT), Dataset(spark, data_dir)
    )


UNBLOCKED_PLAYS_SQL = f"""{FROM_RAW_HITS_SQL}
{_SELECT_PLAYS_WITH_LINEAGE} WHERE video IS NULL OR NOT contains(video, '{BLOCKED_TEXT}')
"""


def hit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw hits and return them with their rejection reasons.

    Rows keep their raw values, source file and line number so that they can be fixed upstream.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = sandbox(dataset)
    staging.quarantine(
        warehouse, staging.get_rejected_hits(dataset["raw_hits"]), BATCH_ID
    )
    return warehouse.quarantine.read().select(*RAW_HITS.names, "reason")


REJECTED_HITS_SQL = f"""{FROM_RAW_HITS_SQL}
SELECT file_id, line_no, date_time, title, events, reason FROM judged WHERE reason IS NOT NULL
"""


def rejects_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair plays rejected only for their timestamp format and store them as a loadable batch.

    Two alternative formats are supported: a space instead of the ``T``, and a day-first date.
    """
    dataset = Dataset(spark, data_dir)
    repaired_df = staging.get_repaired_plays(dataset["raw_hits"])
    repaired_table = sandbox(dataset).table(
        "repaired_hits", repaired_df.schema.toNullable()
    )
    repaired_table.replace(repaired_df)
    return repaired_table.read()


REPAIRED_PLAYS_SQL = rf"""{FROM_RAW_HITS_SQL},
respelt AS (
    SELECT *,
        try_strptime(regexp_extract(date_time, '^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d'),
            '%Y-%m-%d %H:%M:%S') AS spaced,
        try_strptime(regexp_extract(date_time, '^\d\d/\d\d/\d{{4}}T\d\d:\d\d:\d\d'),
            '%d/%m/%YT%H:%M:%S') AS day_first
    FROM parsed WHERE has_code AND title IS NOT NULL AND fits)
SELECT file_id, line_no, if(spaced IS NULL, 'day_first', 'space') AS repair,
    coalesce(spaced, day_first) AS date_time, events, platform, site_name, video
FROM respelt WHERE year(coalesce(spaced, day_first)) > 0
"""


def hit_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed files and flag records with the wrong number of fields as corrupt.

    This is the input to staging: headers are dropped and markers such as ``N/A`` become null.
    """
    hits_df = parse_hit_bodies(Dataset(spark, data_dir)["hit_files"])
    is_corrupt = F.col("corrupt_record").isNotNull().alias("is_corrupt")
    return hits_df.select("file_id", *HIT_FIELDS.names, is_corrupt)


FILE_RECORDS_SQL = f"{FROM_HIT_FILES_SQL} SELECT * FROM hits"


def hit_files_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all records in the landed files, repairing truncated or incorrectly quoted ones.

    An unclosed quote can otherwise consume the rest of a file. ``outcome`` reports how each record
    was parsed, so that users can decide which repairs to trust.
    """
    return salvage_hits(Dataset(spark, data_dir)["hit_files"])


def stage_hit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table with plays from the landed files and return its contents.

    This is the first step of a load. Invalid records are quarantined, and the previous batch is
    retained until the new one is fully written.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = sandbox(dataset, "staged_hits")
    warehouse.initialize()
    staging.stage_batch(warehouse, parse_hit_bodies(dataset["hit_files"]), BATCH_ID)
    return warehouse.staging.read()


STAGED_FILES_SQL = f"{FROM_HIT_FILES_SQL} {_SELECT_STAGING_COLUMNS}"


def processed_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the plays as headerless CSV, bulk-load the files and return the staging table.

    Use this to populate staging when hits are processed and loaded in separate environments.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = sandbox(dataset, "staged_hits")
    export_path = scratch_path(spark, "processed")
    write_staged_csv(staging.get_staged_plays(dataset["raw_hits"]), export_path)
    staging.replace_staging(warehouse, read_staged_csv(spark, export_path))
    return warehouse.staging.read()


STAGING_TABLE_SQL = f"{FROM_RAW_HITS_SQL} {_SELECT_STAGING_COLUMNS}"


def _stage_with_rules(rules: StagingRules, dataset: Dataset) -> DataFrame:
    return staging.get_staged_plays(dataset["raw_hits"], rules).drop("events")
