"""Every ready-made query against its statement in SQL, run by DuckDB on the same tables."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product
from operator import itemgetter

import pytest

from playmart.queries import (
    checks,
    dimensions,
    facts,
    feed,
    loads,
    staging,
    streams,
    traffic,
    upkeep,
    videos,
)
from playmart.queries.catalogue import discover_queries
from tests.support import to_multiset, run_sql

SQL_BY_QUERY = {
    staging.stage_hits: staging.STAGED_PLAYS_SQL,
    staging.stage_exact_code: staging.EXACT_CODE_PLAYS_SQL,
    staging.stage_piped_titles: staging.PIPED_TITLE_PLAYS_SQL,
    staging.stage_excluding_videos: staging.UNBLOCKED_PLAYS_SQL,
    staging.hit_rejects: staging.REJECTED_HITS_SQL,
    staging.rejects_repair: staging.REPAIRED_PLAYS_SQL,
    staging.hit_files_scan: staging.FILE_RECORDS_SQL,
    staging.stage_hit_files: staging.STAGED_FILES_SQL,
    staging.processed_csv_load: staging.STAGING_TABLE_SQL,
    dimensions.dim_date_load: dimensions.LOADED_DATES_SQL,
    dimensions.dim_platform_load: dimensions.LOADED_PLATFORMS_SQL,
    dimensions.dim_site_load: dimensions.LOADED_SITES_SQL,
    dimensions.dim_video_load: dimensions.LOADED_VIDEOS_SQL,
    dimensions.dim_deltas: dimensions.DELTA_VALUES_SQL,
    dimensions.dim_new_members: dimensions.NEW_MEMBERS_SQL,
    dimensions.video_key_allocate: dimensions.NEW_VIDEO_KEYS_SQL,
    dimensions.dim_date_calendar: dimensions.CALENDAR_SQL,
    facts.fact_append: facts.APPENDED_FACTS_SQL,
    facts.fact_append_resume: facts.MISSING_FACTS_SQL,
    facts.lookup_miss_report: facts.LOOKUP_OUTCOMES_SQL,
    facts.staging_fact_reconcile: facts.RECONCILIATION_SQL,
    loads.star_schema_init: loads.STAR_COLUMNS_SQL,
    loads.star_load: loads.LOADED_FILES_SQL,
    loads.star_load_incremental: loads.ADDED_PLAYS_SQL,
    loads.star_load_restart: loads.TABLE_GROWTH_SQL,
    loads.star_backfill: loads.DAILY_GROWTH_SQL,
    loads.star_load_overlapping_runs: loads.VIDEOS_OF_BOTH_BATCHES_SQL,
    loads.star_load_whole_files: loads.FILE_VERDICTS_SQL,
    loads.star_load_repaired_rejects: loads.ORIGINAL_AND_REPAIRED_BATCH_SQL,
    loads.star_load_rollback: loads.DAYS_WITH_EXACT_PLAYS_SQL,
    upkeep.dim_video_merge_duplicates: upkeep.MERGED_VIDEOS_SQL,
    upkeep.fact_fanout_repair: upkeep.PLAYS_WITHOUT_FANOUT_SQL,
    upkeep.star_upkeep_cycle: upkeep.MONTHLY_RECONCILIATION_SQL,
    upkeep.dim_video_prune: upkeep.REFERENCED_VIDEOS_SQL,
    upkeep.video_purge: upkeep.PURGED_VIDEOS_SQL,
    upkeep.dim_date_repair: upkeep.REPAIRED_DATES_SQL,
    upkeep.dim_adopt_orphans: upkeep.INFERRED_MEMBERS_SQL,
    upkeep.fact_restate_days: upkeep.RESTATED_DAYS_SQL,
    upkeep.fact_compact: upkeep.COMPACT_FACTS_SQL,
    upkeep.fact_retention_rollup: upkeep.PLAYS_BY_TIER_SQL,
    upkeep.fact_flat_export: upkeep.DENORMALIZED_PLAYS_SQL,
    upkeep.daily_summary_merge: upkeep.MERGED_SUMMARY_SQL,
    checks.check_dimension_keys: checks.KEY_REPEATS_SQL,
    checks.check_not_null: checks.NULL_COUNTS_SQL,
    checks.check_text_lengths: checks.OVERLONG_TEXTS_SQL,
    checks.check_stored_text: checks.STORED_TEXT_LENGTHS_SQL,
    checks.check_fact_orphans: checks.DANGLING_REFERENCES_SQL,
    checks.check_doubled_days: checks.DOUBLED_DAYS_SQL,
    feed.filter_funnel_counts: feed.FILTER_FUNNEL_SQL,
    feed.file_preview: feed.FIRST_PLAYS_SQL,
    feed.file_delivery_audit: feed.DELIVERY_AUDIT_SQL,
    feed.duplicate_files: feed.IDENTICAL_FILES_SQL,
    feed.raw_file_copies: feed.FILES_WITH_EQUAL_HITS_SQL,
    feed.title_prefix_profile: feed.TITLE_PREFIXES_SQL,
    feed.platform_site_profile: feed.PLATFORMS_AND_SITES_SQL,
    feed.time_format_profile: feed.TIME_FORMATS_SQL,
    feed.event_code_profile: feed.EVENT_CODES_SQL,
    feed.feed_gaps: feed.SILENCES_SQL,
    feed.prefix_drift_by_day: feed.PREFIX_DRIFT_SQL,
    traffic.plays_cube: traffic.MONTHLY_CUBE_SQL,
    traffic.plays_by_hour_of_week: traffic.HOURS_OF_WEEK_SQL,
    traffic.rolling_week_plays: traffic.ROLLING_WEEK_SQL,
    traffic.daily_volume_anomalies: traffic.DAILY_ANOMALIES_SQL,
    videos.top_videos_daily: videos.DAILY_TOP_SQL,
    videos.video_weekly_risers: videos.WEEKLY_RISERS_SQL,
    videos.video_platform_mix: videos.PLATFORM_MIX_SQL,
    videos.video_play_concentration: videos.CONCENTRATION_SQL,
    videos.video_cohort_decay: videos.COHORT_DECAY_SQL,
    videos.video_lifecycle: videos.LIFECYCLES_SQL,
    videos.video_popularity_model: videos.PREDICTED_POPULARITY_SQL,
    streams.stream_star_load: loads.LOADED_FILES_SQL,
    streams.stream_notice_load: streams.FILE_LEDGER_SQL,
    streams.stream_hourly_plays: streams.HOURLY_PLAYS_SQL,
    streams.stream_reject_monitor: streams.REJECT_RATES_SQL,
    streams.stream_new_videos: streams.UNKNOWN_VIDEOS_SQL,
    streams.stream_trending_videos: streams.TRENDING_VIDEOS_SQL,
    streams.stream_dedupe_hits: streams.DISTINCT_HITS_SQL,
    streams.stream_video_bursts: streams.VIDEO_BURSTS_SQL,
    streams.stream_late_plays: streams.LATE_PLAYS_SQL,
}

# These have no statement. Other modules hold them to brute force or to their error bounds.
QUERIES_TESTED_SEPARATELY = {
    staging.hit_files_salvage,
    feed.event_code_itemsets,
    traffic.approx_delay_quantiles,
    traffic.approx_dimension_sizes,
    traffic.approx_heavy_videos,
    traffic.approx_video_reach,
    traffic.daily_plays_forecast,
    upkeep.star_dev_extract,
    videos.video_daypart_clusters,
    videos.video_variant_groups,
}

# These take other paths when no table is small enough to broadcast, as at scale.
SIZE_DEPENDENT_QUERIES = [
    dimensions.dim_date_load,
    dimensions.dim_video_load,
    dimensions.video_key_allocate,
    facts.fact_append,
    facts.lookup_miss_report,
    loads.star_load_incremental,
    upkeep.dim_video_merge_duplicates,
    upkeep.fact_fanout_repair,
    upkeep.fact_restate_days,
    traffic.plays_cube,
    videos.top_videos_daily,
    videos.video_lifecycle,
    videos.video_play_concentration,
    streams.stream_new_videos,
    streams.stream_late_plays,
]
CASES = [
    *product(SQL_BY_QUERY, ["sample_dir", "odd_dir", "empty_dir"], ["spark"]),
    *product(SIZE_DEPENDENT_QUERIES, ["odd_dir"], ["without_broadcasts"]),
]


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def outcomes(request):
    """The selected cases' results. A few run at once, as each leaves most cores idle."""

    def run(query, folder, session):
        result = query(session, folder)
        return result.columns, result.collect()

    cases = [
        itemgetter("query", "tables", "session")(item.callspec.params)
        for item in request.session.items
        if item.originalname == test_query_matches_its_statement.__name__
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (query, *fixtures): pool.submit(
                run, query, *map(request.getfixturevalue, fixtures)
            )
            for query, *fixtures in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "tables", "session"), CASES)
def test_query_matches_its_statement(request, outcomes, query, tables, session):
    columns, rows = outcomes[query, tables, session].result()
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(tables), SQL_BY_QUERY[query]
    )
    assert columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected_rows)


@pytest.mark.parametrize(
    "query", [loads.star_load_whole_files, streams.stream_notice_load]
)
def test_reported_fact_rows_add_up_to_the_stored_ones(
    spark, sample_dir, warehouse, monkeypatch, query
):
    monkeypatch.setattr(f"{query.__module__}.sandbox", lambda data: warehouse)
    reported = sum(file.fact_rows for file in query(spark, sample_dir).collect())
    assert reported == warehouse.facts.read().count() > 0


def test_every_query_is_covered():
    assert set(discover_queries().values()) == {
        *SQL_BY_QUERY,
        *QUERIES_TESTED_SEPARATELY,
    }


@pytest.mark.parametrize(
    "name", sorted(query.__name__ for query in QUERIES_TESTED_SEPARATELY)
)
def test_query_without_a_statement_takes_empty_tables(spark, empty_dir, name):
    rows = discover_queries()[name](spark, empty_dir).collect()
    assert not any(value for row in rows for value in row)
