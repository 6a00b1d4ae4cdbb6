"""Star schema maintenance: repairs, deletions, retention, summaries and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.times import extract_date
from playmart.operators.combine import count_by_key_per_table, union_all
from playmart.plans import cycle, exports, fact_upkeep, repairs, video_upkeep
from playmart.plans.summary import DailySummary
from playmart.queries.facts import NAMED_FACTS_SQL
from playmart.queries.sandbox import BATCH_ID, sandbox
from playmart.queries.staging import BLOCKED_TEXT
from playmart.schemas import (
    DIM_DATE,
    DIM_VIDEO,
    DIMENSIONS,
    NAMED_DIMENSIONS,
    STAR_TABLES,
)
from playmart.sources.dataset import Dataset
from playmart.sources.scratch import scratch_path

EXTRACT_FRACTION = 0.1


def dim_video_merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate video members by title and return the survivors with reassigned play counts.

    A title with two members fans out the join, doubling its plays on every load. The member with
    the lowest id is kept.
    """
    data = Dataset(spark, data_dir)
    warehouse = sandbox(data, "dim_video", "fact_plays")
    video_upkeep.merge_duplicate_videos(warehouse)

    title_groups = video_upkeep.group_videos_by_title(data["dim_video"]).select(
        F.col("survivor_id").alias("video_id"), F.col("members").alias("members_before")
    )
    plays = count_by_key_per_table(
        ["video_id"], plays=warehouse.facts.read(), before=data["fact_plays"]
    )
    play_deltas = plays.select(
        "video_id", "plays", (plays.plays - plays.before).alias("plays_moved")
    )
    survivors = warehouse.dimensions[DIM_VIDEO].read()
    return (
        survivors.join(title_groups, "video_id", "left")
        .join(play_deltas, "video_id", "left")
        .fillna(0)
    )


MERGED_VIDEOS_SQL = """
WITH members AS (SELECT *, min(video_id) OVER (PARTITION BY video) AS survivor FROM dim_video)
SELECT survivor AS video_id, video, count(DISTINCT m.video_id) AS members_before,
    count(f.video_id) AS plays, count(*) FILTER (f.video_id <> survivor) AS plays_moved
FROM members m LEFT JOIN fact_plays f ON f.video_id = m.video_id GROUP BY survivor, video
"""


def fact_fanout_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove join fan-out caused by duplicate titles and return fact row counts before and after.

    Run this before ``dim_video_merge_duplicates``, which makes the duplicate rows
    indistinguishable from real plays.
    """
    data = Dataset(spark, data_dir)
    warehouse = sandbox(data, "dim_video", "fact_plays")
    video_upkeep.remove_fanned_out_plays(warehouse)
    facts = data["fact_plays"]
    return count_by_key_per_table(
        facts.columns, plays_before=facts, plays_after=warehouse.facts.read()
    )


PLAYS_WITHOUT_FANOUT_SQL = """
SELECT date_time, platform_id, site_id, video_id, count(*) AS plays_before,
    if(video IS NULL OR row_number() OVER (PARTITION BY date_time, platform_id, site_id, video
        ORDER BY count(*) DESC, video_id) = 1, count(*), 0) AS plays_after
FROM fact_plays LEFT JOIN dim_video USING (video_id)
GROUP BY date_time, platform_id, site_id, video_id, video
"""


def dim_video_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unreferenced videos and return the remaining members with what references each.

    Loads only append members, and a smaller dimension makes every lookup cheaper.
    """
    warehouse = sandbox(
        Dataset(spark, data_dir), "dim_video", "fact_plays", "staged_hits"
    )
    video_upkeep.prune_videos(warehouse)
    return video_upkeep.get_video_usage(warehouse)


REFERENCED_VIDEOS_SQL = """
SELECT *, CASE WHEN video_id IN (SELECT video_id FROM fact_plays) THEN 'fact'
    WHEN video IN (SELECT video FROM staged_hits) THEN 'staging' END AS kept_by
FROM dim_video WHERE kept_by IS NOT NULL
"""


def video_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete blocked videos and their plays, and return counts per video id before and after.

    This applies the block to historical data; ``stage_excluding_videos`` applies it to new hits.
    """
    data = Dataset(spark, data_dir)
    warehouse = sandbox(data, "dim_video", "fact_plays")
    video_upkeep.purge_videos(warehouse, BLOCKED_TEXT)
    counts = count_by_key_per_table(
        ["video_id"],
        plays_before=data["fact_plays"],
        plays_after=warehouse.facts.read(),
        members_before=data["dim_video"],
        members_after=warehouse.dimensions[DIM_VIDEO].read(),
    )
    return counts.select(
        "video_id",
        (F.col("members_after") < F.col("members_before")).alias("purged"),
        "plays_before",
        "plays_after",
        (F.col("members_after") > 0).alias("is_member"),
    )


PURGED_VIDEOS_SQL = f"""
SELECT video_id, coalesce(contains(video, '{BLOCKED_TEXT}'), false) AS purged,
    coalesce(plays, 0) AS plays_before, if(purged, 0, plays_before) AS plays_after,
    d.video_id IS NOT NULL AND NOT purged AS is_member
FROM dim_video d
FULL JOIN (SELECT video_id, count(*) AS plays FROM fact_plays GROUP BY ALL) USING (video_id)
"""


def dim_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and backfill ``dim_date``, and return row counts per timestamp before and after.

    A duplicate timestamp fans out any plays loaded for it later.
    """
    data = Dataset(spark, data_dir)
    warehouse = sandbox(data, "dim_date", "fact_plays")
    repairs.repair_dates(warehouse)
    repaired_dates = warehouse.dimensions[DIM_DATE].read()
    return count_by_key_per_table(
        ["date_time"], copies=repaired_dates, copies_before=data["dim_date"]
    )


REPAIRED_DATES_SQL = """
SELECT date_time, 1::BIGINT AS copies, count(*) FILTER (held) AS copies_before
FROM (SELECT date_time, true AS held FROM dim_date
    UNION ALL SELECT date_time, false FROM fact_plays WHERE date_time IS NOT NULL)
GROUP BY date_time
"""


def dim_adopt_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an inferred member with a null name for each orphaned foreign key in the fact table.

    This keeps inner joins from dropping those plays and prevents the ids from being reused.
    Returns all members, with the inferred ones flagged as ``adopted``.
    """
    data = Dataset(spark, data_dir)
    warehouse = sandbox(
        data, "fact_plays", *[dimension.table for dimension in NAMED_DIMENSIONS]
    )
    member_dfs = []
    for dimension in NAMED_DIMENSIONS:
        repairs.add_inferred_members(warehouse, dimension)
        existing_keys = data[dimension.table].select(
            dimension.key, F.lit(False).alias("adopted")
        )
        members = (
            warehouse.dimensions[dimension]
            .read()
            .join(existing_keys, dimension.key, "left")
        )
        labeled_members = members.select(F.lit(dimension.name), "*").fillna(True)
        member_dfs.append(
            labeled_members.toDF("dimension", "member_id", "member_text", "adopted")
        )
    return union_all(member_dfs)


INFERRED_MEMBERS_SQL = " UNION ALL ".join(f"""
    SELECT '{dim.name}' AS dimension, {dim.key} AS member_id, {dim.value} AS member_text,
        d.{dim.key} IS NULL AS adopted
    FROM {dim.table} d FULL JOIN (SELECT DISTINCT {dim.key} FROM fact_plays) USING ({dim.key})
    WHERE member_id IS NOT NULL
    """ for dim in NAMED_DIMENSIONS)


def fact_restate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the days covered by the staged batch and return daily plays before and after.

    This corrects days that were loaded twice, partially or from bad data. Other days are unchanged.
    """
    data = Dataset(spark, data_dir)
    warehouse = sandbox(data, *STAR_TABLES)
    fact_upkeep.restate_days(warehouse, data["staged_hits"], BATCH_ID)

    day = extract_date("date_time").alias("play_day")
    stored_facts = warehouse.facts.scan()
    counts_after = stored_facts.groupBy(day).agg(
        F.bool_or(F.col("batch_id").eqNullSafe(BATCH_ID)).alias("restated"),
        F.count("*").alias("plays"),
        F.count_distinct("video_id").alias("videos"),
    )
    counts_before = (
        data["fact_plays"]
        .groupBy(day.alias("day"))
        .agg(F.count("*").alias("plays_before"))
    )
    daily_counts = counts_after.join(
        counts_before, F.col("play_day").eqNullSafe(F.col("day")), "left"
    )
    return daily_counts.drop("day").fillna(0, ["plays_before"])


RESTATED_DAYS_SQL = """
WITH restated AS (
    SELECT date_time::DATE AS play_day, true AS restated, count(*) AS plays,
        count(DISTINCT video) AS videos
    FROM staged_hits WHERE date_time IS NOT NULL GROUP BY ALL),
earlier AS (
    SELECT date_time::DATE AS play_day, false AS restated, count(*) AS plays,
        count(DISTINCT video_id) AS videos
    FROM fact_plays GROUP BY ALL)
SELECT a.*, coalesce(b.plays, 0) AS plays_before
FROM (FROM restated UNION ALL FROM earlier ANTI JOIN restated USING (play_day)) a
LEFT JOIN earlier b ON a.play_day IS NOT DISTINCT FROM b.play_day
"""


def fact_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate identical fact rows into counts, write them by month and return the new table.

    Frequent small appends create many small files. Compaction stores the same plays in far fewer.
    """
    facts = Dataset(spark, data_dir)["fact_plays"]
    compacted_table = fact_upkeep.compact_facts(facts, scratch_path(spark, "compact"))
    return compacted_table.scan().select("month_start", *compacted_table.schema.names)


COMPACT_FACTS_SQL = """
SELECT date_trunc('month', date_time)::DATE AS month_start, *, count(*) AS plays
FROM fact_plays GROUP BY ALL
"""


def fact_retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive plays older than six months and return monthly archive and detail totals.

    This bounds the size of the fact table while preserving all-time totals.
    """
    warehouse = sandbox(Dataset(spark, data_dir), "fact_plays")
    fact_upkeep.archive_old_plays(warehouse)
    return fact_upkeep.monthly_plays(warehouse)


PLAYS_BY_TIER_SQL = """
SELECT date_trunc('month', date_time)::DATE AS month_start, platform_id, site_id, video_id,
    if(date_time < (SELECT date_trunc('month', max(date_time)) - INTERVAL 6 MONTH FROM fact_plays),
        'archive', 'detail') AS tier,
    count(*) AS plays
FROM fact_plays GROUP BY ALL
"""


def fact_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export denormalized plays partitioned by month and return the exported rows.

    Intended for tools that cannot join. Rows with a null or unmatched id are kept with a null name.
    """
    data = Dataset(spark, data_dir)
    dimension_dfs = {dimension: data[dimension.table] for dimension in NAMED_DIMENSIONS}
    export_table = exports.export_flat(
        data["fact_plays"], dimension_dfs, scratch_path(spark, "export")
    )
    return export_table.scan().select("month_start", *export_table.schema.names)


DENORMALIZED_PLAYS_SQL = f"""
SELECT date_trunc('month', date_time)::DATE AS month_start, date_time, platform, site_name, video
FROM ({NAMED_FACTS_SQL})
"""


def daily_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily summary, then merge the staged batch twice to demonstrate idempotency.

    Dashboards can read this small table instead of the fact table. ``merge_action`` shows whether
    the batch inserted each row, updated it or left it unchanged.
    """
    data = Dataset(spark, data_dir)
    summary = DailySummary(sandbox(data))
    summary.rebuild(data["fact_plays"], data["dim_platform"], data["dim_site"])
    summary.merge(data["staged_hits"], BATCH_ID)
    summary.merge(data["staged_hits"], BATCH_ID)
    return summary.effect_of(BATCH_ID)


MERGED_SUMMARY_SQL = f"""
SELECT date_time::DATE AS play_day, platform, site_name, count(*) AS plays,
    count(*) FILTER (staged) AS batch_plays,
    CASE batch_plays WHEN 0 THEN 'unchanged' WHEN plays THEN 'inserted' ELSE 'updated' END
    AS merge_action
FROM (SELECT date_time, platform, site_name, true AS staged FROM staged_hits
    UNION ALL SELECT date_time, platform, site_name, false FROM ({NAMED_FACTS_SQL}))
WHERE date_time IS NOT NULL GROUP BY play_day, platform, site_name
"""


def star_upkeep_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batch, update the summary and archive old plays.

    This is the job to schedule. It returns monthly play counts per table for reconciliation: in
    each month, the summary must equal the facts plus the archive.
    """
    return cycle.run_cycle(
        sandbox(Dataset(spark, data_dir), "staged_hits", *STAR_TABLES), BATCH_ID
    )


_JOIN_FANOUT_EXPR = " * ".join(
    f"(SELECT greatest(count(*), 1) FROM {dim.table} WHERE {dim.value} = s.{dim.value})"
    for dim in DIMENSIONS
)
MONTHLY_RECONCILIATION_SQL = f"""
WITH plays AS (
    SELECT *, added AS plays FROM (SELECT date_time, {_JOIN_FANOUT_EXPR} AS added FROM staged_hits s)
    UNION ALL SELECT date_time, 0, 1 FROM fact_plays)
SELECT date_trunc('month', date_time)::DATE AS month_start, sum(added)::BIGINT AS batch_rows,
    sum(if(is_old, 0, plays))::BIGINT AS detail_plays,
    sum(if(is_old, plays, 0))::BIGINT AS archived_plays,
    sum(if(date_time IS NULL, 0, plays))::BIGINT AS summary_plays,
    count(DISTINCT date_time::DATE) AS summary_days
FROM (SELECT *, date_time < date_trunc('month', max(date_time) OVER ()) - INTERVAL 6 MONTH AS is_old
    FROM plays)
GROUP BY month_start
"""


def star_dev_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a star schema for 10% of videos and return each member's source and extract plays.

    Sampled videos keep their ids and all their plays, so per-video metrics match the source.
    """
    data = Dataset(spark, data_dir)
    sample_warehouse = sandbox(data)
    exports.extract_sample(
        data["fact_plays"], data.members(), sample_warehouse, EXTRACT_FRACTION
    )
    counts = count_by_key_per_table(
        ["video_id"],
        extracted=sample_warehouse.dimensions[DIM_VIDEO].read(),
        plays=data["fact_plays"],
        extract_plays=sample_warehouse.facts.read(),
    )
    members = data["dim_video"].join(counts, "video_id", "left").fillna(0)
    is_sampled = (F.col("extracted") > 0).alias("picked")
    return members.select("video_id", "video", is_sampled, "plays", "extract_plays")
