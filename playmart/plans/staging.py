"""Validate raw hits and load them into the staging table.

Every hit has exactly one outcome: it is staged as a play, filtered out as a non-play, or rejected
with a reason. Classification needs no shuffle and no Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.codes import lists_play, mentions_play
from playmart.functions.times import day_first_time, hit_time, spaced_time
from playmart.functions.titles import (
    has_multiple_segments,
    platform_of,
    site_of,
    video_of,
)
from playmart.schemas import HIT_FIELDS, MAX_TEXT_LENGTH, REJECTED_HITS
from playmart.sources.scratch import scratch_scope, snapshot, snapshot_partitioned
from playmart.warehouse import MAIN_LANE, Warehouse, with_batch_id

# The column in which ``classify_hits`` records each hit's outcome, and its possible values.
OUTCOME_COLUMN = "staging_outcome"
STAGED, REJECTED, FILTERED = _OUTCOMES = ("staged", "rejected", "filtered")

_LINEAGE_COLUMNS = ("file_id", "line_no", "file_path")


class MalformedHitsError(ValueError):
    """Raised when a batch contains malformed hits and ``fail_on_rejects`` is set."""


@dataclass(frozen=True)
class StagingRules:
    """Filtering and validation options for staging hits.

    exact_code: match the play code against whole list entries, so ``1206`` does not match.
    require_pieces: exclude hits whose title has no ``|`` delimiter.
    blocked_text: exclude videos whose title contains this text.
    keep_empty_video: stage an empty video title as an empty string instead of null.
    fail_on_rejects: raise an error and stage nothing if any hit is malformed.
    """

    exact_code: bool = False
    require_pieces: bool = False
    blocked_text: str | None = None
    keep_empty_video: bool = False
    fail_on_rejects: bool = False

    def has_play_code(self) -> Column:
        """Return whether a raw hit's events contain the play code."""
        return (lists_play if self.exact_code else mentions_play)(F.col("events"))

    def wants_title(self) -> Column:
        """Return whether a raw hit has a title that passes the title filters."""
        title = F.col("title")
        is_allowed = (
            has_multiple_segments(title) if self.require_pieces else title.isNotNull()
        )
        if text := self.blocked_text:
            # Check the full title first so that most rows skip the video extraction.
            is_blocked = title.contains(text) & video_of(title).contains(text)
            is_allowed &= ~is_blocked.eqNullSafe(True)
        return is_allowed


DEFAULT_RULES = StagingRules()


def reject_reason(hits_df: DataFrame, rules: StagingRules = DEFAULT_RULES) -> Column:
    """Return each hit's rejection reason, or null. Non-play hits only require ``events``."""
    is_corrupt = (
        F.col("corrupt_record").isNotNull() if _is_from_csv(hits_df) else F.lit(False)
    )
    return (
        F.when(is_corrupt, "corrupt_record")
        .when(F.col("events").isNull(), "events_null")
        .when(~rules.has_play_code(), None)
        .when(F.col("title").isNull(), "title_null")
        .when(hit_time(F.col("date_time")).isNull(), "date_time_invalid")
        .when(~_is_within_length_limits(), "too_long")
    )


def is_staged(rules: StagingRules = DEFAULT_RULES) -> Column:
    """Return a predicate matching the raw hits that ``get_staged_plays`` keeps."""
    has_valid_timestamp = hit_time(F.col("date_time")).isNotNull()
    return (
        rules.has_play_code()
        & rules.wants_title()
        & _is_within_length_limits()
        & has_valid_timestamp
    )


def filter_relevant_hits(
    hits_df: DataFrame, rules: StagingRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the hits that may be staged or rejected: those with a play code or null ``events``."""
    return hits_df.filter(F.col("events").isNull() | rules.has_play_code())


def get_rejected_hits(
    hits_df: DataFrame, rules: StagingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the hits that fail validation, unchanged except for an added ``reason`` column."""
    return hits_df.withColumn("reason", reject_reason(hits_df, rules)).filter(
        F.col("reason").isNotNull()
    )


def get_staged_plays(
    hits_df: DataFrame, rules: StagingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the valid plays, with the lineage columns followed by the staging columns."""
    return get_parseable_plays(
        hits_df.filter(rules.has_play_code() & _is_within_length_limits()), rules
    )


def get_parseable_plays(
    hits_df: DataFrame, rules: StagingRules = DEFAULT_RULES
) -> DataFrame:
    """Like ``get_staged_plays`` without length limits, for jobs that do not load the star schema."""
    # A generator parses the timestamp only once; a plain column would be reparsed by the filter.
    timestamp = F.explode(F.array(hit_time(F.col("date_time"))))
    return (
        hits_df.filter(rules.has_play_code() & rules.wants_title())
        .withColumn("date_time", timestamp)
        .filter(F.col("date_time").isNotNull())
        .select(
            *_get_lineage_columns(hits_df),
            *_build_staging_columns(F.col("date_time"), rules),
        )
    )


def get_repaired_plays(
    hits_df: DataFrame, rules: StagingRules = DEFAULT_RULES
) -> DataFrame:
    """Recover the plays that fail validation only because of their timestamp format.

    The ``repair`` column names the format that matched. ``hits_df`` holds raw or quarantined hits.
    """
    spaced_ts = spaced_time(F.col("date_time"))
    day_first_ts = day_first_time(F.col("date_time"))
    timestamp = F.coalesce(spaced_ts, day_first_ts)
    repair_type = F.when(spaced_ts.isNotNull(), "space").otherwise("day_first")
    is_repair_candidate = F.col("date_time").contains(" ") | F.col(
        "date_time"
    ).contains("/")
    return (
        hits_df.filter(
            is_repair_candidate & rules.has_play_code() & rules.wants_title()
        )
        .filter(timestamp.isNotNull() & _is_within_length_limits())
        .select(
            *_get_lineage_columns(hits_df),
            repair_type.alias("repair"),
            *_build_staging_columns(timestamp, rules),
        )
    )


def materialize_if_csv(hits_df: DataFrame) -> DataFrame:
    """Materialize CSV hits to make repeated reads cheap. Table-backed hits are returned as is."""
    return (
        snapshot(hits_df)
        if _is_from_csv(hits_df) and not _is_classified(hits_df)
        else hits_df
    )


def classify_hits(hits_df: DataFrame, rules: StagingRules = DEFAULT_RULES) -> DataFrame:
    """Materialize hits partitioned by ``OUTCOME_COLUMN``, for jobs that both load and count them.

    Given the same rules, ``stage_batch`` reads only the rejected partition for the quarantine and
    only the staged partition for the lane. Filtered rows are kept with their text fields nulled.
    """
    outcome = (
        F.when(is_staged(rules), STAGED)
        .when(reject_reason(hits_df, rules).isNotNull(), REJECTED)
        .otherwise(FILTERED)
    )
    text_cols = {
        name: F.when(F.col(OUTCOME_COLUMN) != FILTERED, F.col(name))
        for name in HIT_FIELDS.names
    }
    classified_df = hits_df.withColumn(OUTCOME_COLUMN, outcome).withColumns(text_cols)
    return snapshot_partitioned(classified_df, OUTCOME_COLUMN, len(_OUTCOMES))


def stage_batch(
    warehouse: Warehouse,
    hits_df: DataFrame,
    batch_id: str,
    rules: StagingRules = DEFAULT_RULES,
    lane: str = MAIN_LANE,
) -> None:
    """Quarantine malformed hits and overwrite the lane's staged batch with the valid plays.

    On failure, the lane keeps its previous batch.
    """
    with warehouse.lane_lease(lane), scratch_scope(warehouse.spark):
        relevant_df = materialize_if_csv(filter_relevant_hits(hits_df, rules))
        rejected_df = get_rejected_hits(
            _filter_by_outcome(relevant_df, REJECTED), rules
        )
        # Rejected rows are rare, so rebalance them to avoid writing a small file per task.
        quarantine(warehouse, rejected_df.hint("rebalance"), batch_id)
        if rules.fail_on_rejects and warehouse.quarantine.has_rows(
            [{"batch_id": batch_id}]
        ):
            raise MalformedHitsError(
                f"Batch {batch_id} has unreadable hits; see {warehouse.quarantine.path}"
            )
        replace_staging(
            warehouse,
            get_staged_plays(_filter_by_outcome(relevant_df, STAGED), rules),
            lane,
        )


def replace_staging(
    warehouse: Warehouse, plays: DataFrame, lane: str = MAIN_LANE
) -> None:
    """Overwrite the lane's partition with ``plays``, which must match the staging schema."""
    with warehouse.lane_lease(lane):
        warehouse.staging.replace(
            plays.withColumn("lane", F.lit(lane)), [{"lane": lane}]
        )
        # Create the partition so that an empty batch still counts as staged.
        warehouse.staging.create(lane=lane)


def quarantine(warehouse: Warehouse, rejected_df: DataFrame, batch_id: str) -> None:
    """Write a batch's rejected hits to the quarantine, overwriting those of any earlier attempt."""
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in REJECTED_HITS
        if field.name not in rejected_df.columns
    }
    quarantine_df = with_batch_id(rejected_df.withColumns(missing_cols), batch_id)
    warehouse.quarantine.replace(quarantine_df, [{"batch_id": batch_id}])


def _is_from_csv(hits_df: DataFrame) -> bool:
    return "corrupt_record" in hits_df.columns


def _is_classified(hits_df: DataFrame) -> bool:
    return OUTCOME_COLUMN in hits_df.columns


def _filter_by_outcome(hits_df: DataFrame, outcome: str) -> DataFrame:
    """Filter classified hits by ``outcome``. Unclassified hits are returned unfiltered."""
    return (
        hits_df.filter(F.col(OUTCOME_COLUMN) == outcome)
        if _is_classified(hits_df)
        else hits_df
    )


def _get_lineage_columns(hits_df: DataFrame) -> list[str]:
    return [name for name in _LINEAGE_COLUMNS if name in hits_df.columns]


def _build_staging_columns(timestamp: Column, rules: StagingRules) -> list[Column]:
    title = F.col("title")
    video = (
        F.coalesce(video_of(title), F.lit(""))
        if rules.keep_empty_video
        else video_of(title)
    )
    return [
        timestamp.alias("date_time"),
        F.col("events"),
        platform_of(title).alias("platform"),
        site_of(title).alias("site_name"),
        video.alias("video"),
    ]


def _is_within_length_limits() -> Column:
    """Check the events and video lengths. A cheap byte-length check short-circuits most rows."""

    def is_within_limit(source: Column, text: Column) -> Column:
        length = F.coalesce(F.length(text), F.lit(0))
        return (F.octet_length(source) <= MAX_TEXT_LENGTH) | (length <= MAX_TEXT_LENGTH)

    events, title = F.col("events"), F.col("title")
    return is_within_limit(events, events) & is_within_limit(title, video_of(title))
