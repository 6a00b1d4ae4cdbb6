"""Tests for star schema maintenance jobs: output, failure recovery and idempotency."""

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.plans import exports, fact_upkeep, repairs, video_upkeep
from playmart.plans.cycle import reconcile_monthly_totals, run_cycle
from playmart.plans.dimensions import load_dimension
from playmart.plans.facts import append_facts, append_missing_facts
from playmart.plans.load import Load
from playmart.plans.summary import DailySummary
from playmart.quality.constraints import (
    check_referential_integrity,
    detect_double_loaded_days,
)
from playmart.queries.upkeep import star_dev_extract
from playmart.schemas import (
    DIM_DATE,
    DIM_PLATFORM,
    DIM_SITE,
    DIM_VIDEO,
    DIMENSIONS,
    FACT_PLAYS,
)
from playmart.sources.dataset import Dataset
from playmart.sources.table import BY_BATCH, Table
from playmart.warehouse import Warehouse
from tests.support import (
    NOON,
    Stop,
    at,
    to_multiset,
    list_data_files,
    populate_warehouse,
    make_df,
    play,
    sql_rows,
    make_staged_hits,
)

OLD = at("2023-08-31 23:59:59")
KEPT = at("2023-09-01 00:00:00")
NEXT_DAY = at("2024-03-06 00:00:00")
PLAYS = [
    (OLD, 2),
    (OLD, 3),
    (KEPT, 1),
    (NOON, 2),
    (NEXT_DAY, 3),
    (NOON, None),
    (None, 1),
]


@pytest.fixture
def star(warehouse):
    populate_warehouse(
        warehouse,
        dim_date=[(OLD,), (KEPT,), (NOON,), (NOON,), (NEXT_DAY,)],
        dim_platform=[(1, "iPhone")],
        dim_site=[(1, "unk")],
        dim_video=[(1, "a"), (2, "a"), (3, "Riesling"), (4, "pending"), (5, "unused")],
        fact_plays=[(ts, 1, 1, video_id) for ts, video_id in PLAYS],
    )
    return warehouse


def stop(*_):
    raise Stop


def member_ids(warehouse):
    return sorted(row.video_id for row in warehouse.members()[DIM_VIDEO].collect())


def plays_by(warehouse, column):
    return dict(
        fact_upkeep.monthly_plays(warehouse).groupBy(column).sum("plays").collect()
    )


def list_warehouse_files(warehouse):
    return list_data_files(Path(warehouse.root))


def purge(warehouse):
    video_upkeep.purge_videos(warehouse, "Rie")


@pytest.mark.parametrize(
    ("job", "members", "plays"),
    [
        (video_upkeep.merge_duplicate_videos, [1, 3, 4, 5], {1: 4, 3: 2, None: 1}),
        (purge, [1, 2, 4, 5], {1: 2, 2: 2, None: 1}),
    ],
)
def test_members_are_removed_only_after_facts_are_updated(
    star, monkeypatch, job, members, plays
):
    fact_upkeep.archive_old_plays(star)
    unaffected_files = {
        path
        for path in list_warehouse_files(star)
        if "month_start=2023-09-01" in path.parts
    }
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(video_upkeep, "remove_members", stop)
        job(star)
    assert member_ids(star) == [1, 2, 3, 4, 5]

    job(star)
    assert (member_ids(star), plays_by(star, "video_id")) == (members, plays)
    files_before_rerun = list_warehouse_files(star)
    assert unaffected_files and unaffected_files <= files_before_rerun
    job(star)
    assert list_warehouse_files(star) == files_before_rerun


def test_purge_rejects_empty_string(warehouse):
    with pytest.raises(ValueError):
        video_upkeep.purge_videos(warehouse, "")


def test_prune_keeps_videos_referenced_by_facts_or_staging(star):
    populate_warehouse(star, staged_hits=[play("pending"), play(None)])
    fact_files = list_data_files(Path(star.facts.path))
    video_upkeep.prune_videos(star)
    assert member_ids(star) == [1, 2, 3, 4]
    assert list_data_files(Path(star.facts.path)) == fact_files
    files_before_rerun = list_warehouse_files(star)
    video_upkeep.prune_videos(star)
    assert list_warehouse_files(star) == files_before_rerun


def test_restate_overwrites_whole_days_and_is_idempotent(spark, star):
    batch_df = make_staged_hits(
        spark, play("a"), play("a"), play("new"), play("undated", None)
    )
    unaffected_plays = [(ts, video_id) for ts, video_id in PLAYS if ts != NOON]
    for batch_id in ("fix", "fix", "another"):
        fact_upkeep.restate_days(star, batch_df, batch_id)
        actual = to_multiset(star.facts.read().select("date_time", "video_id"))
        assert actual == to_multiset(
            [*unaffected_plays, (NOON, 1), (NOON, 1), (NOON, 6)]
        )
    assert member_ids(star) == [1, 2, 3, 4, 5, 6]


def test_archive_retry_does_not_lose_or_duplicate_plays(spark, star, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "truncate", stop)
        fact_upkeep.archive_old_plays(star)
    append_facts(star, make_staged_hits(spark, play("pending", OLD)), "late")
    fact_upkeep.archive_old_plays(star)
    assert plays_by(star, "tier") == {"archive": 3, "detail": 5}

    files_before_rerun = list_warehouse_files(star)
    fact_upkeep.archive_old_plays(star)
    assert list_warehouse_files(star) == files_before_rerun
    for job in (fact_upkeep.restate_days, append_missing_facts):
        with pytest.raises(ValueError, match="archived"):
            job(star, make_staged_hits(spark, play("a", OLD)), "fix")


def test_batch_retry_also_replaces_its_archived_plays(spark, star):
    batch_df = make_staged_hits(spark, play("pending", OLD))
    append_facts(star, batch_df, "unfinished")
    fact_upkeep.archive_old_plays(star)
    append_facts(star, batch_df, "unfinished")
    assert plays_by(star, "video_id")[4] == 1


def test_repairs_restore_referential_integrity(warehouse):
    facts = [
        (NOON, None, None, 1),
        (OLD, None, None, 7),
        (OLD, None, None, 7),
        [None] * 4,
    ]
    populate_warehouse(
        warehouse, dim_date=[(NOON,), (NOON,)], dim_video=[(1, "a")], fact_plays=facts
    )
    for _ in range(2):
        repairs.repair_dates(warehouse)
        repairs.add_inferred_members(warehouse, DIM_VIDEO)
    dimension_dfs = warehouse.members()
    assert to_multiset(dimension_dfs[DIM_DATE]) == to_multiset([(NOON,), (OLD,)])
    assert to_multiset(dimension_dfs[DIM_VIDEO]) == to_multiset([(1, "a"), (7, None)])
    assert (
        check_referential_integrity(warehouse.facts.read(), dimension_dfs)
        .filter("orphan_rows > 0")
        .isEmpty()
    )


def test_distinguishes_double_loaded_day_from_high_volume_day(spark):
    double_loaded_rows = [(NOON, 1, 1, video_id) for video_id in [0, *range(10)]] * 2
    high_volume_rows = [
        (NEXT_DAY, 1, 1, video_id) for video_id in [*range(5), *range(40)]
    ]
    result_df = detect_double_loaded_days(
        make_df(spark, FACT_PLAYS, double_loaded_rows + high_volume_rows)
    ).select("play_day", "doubled")
    assert dict(result_df.collect()) == {NOON.date(): True, NEXT_DAY.date(): False}


def test_summary_merge_is_idempotent_per_batch(spark, star):
    summary = DailySummary(star)
    dimension_dfs = star.members()
    summary.rebuild(
        star.facts.read(), dimension_dfs[DIM_PLATFORM], dimension_dfs[DIM_SITE]
    )
    for batch_id in ("first", "second", "first"):
        summary.merge(
            make_staged_hits(spark, play("a"), play("a", platform=None)), batch_id
        )
    day_summary_df = summary.table.read().filter(F.col("play_day") == NOON.date())
    assert to_multiset(day_summary_df.select("platform", "plays")) == to_multiset(
        [("iPhone", 4), (None, 2)]
    )


def is_summary_reconciled(warehouse):
    monthly_totals = (
        reconcile_monthly_totals(warehouse, "any")
        .filter("month_start IS NOT NULL")
        .collect()
    )
    return all(
        row.summary_plays == row.detail_plays + row.archived_plays
        for row in monthly_totals
    )


def test_summary_reflects_rollback_and_retains_archived_days(spark, star):
    summary = DailySummary(star)
    summary.refresh()
    incorrect_plays = [play("pending", NEXT_DAY, platform="iPad")] * 2 + [
        play("b", OLD)
    ]
    for plays in (incorrect_plays, [play("pending", NEXT_DAY)]):
        Load(star, "day").roll_back()
        Load(star, "day").from_plays(make_staged_hits(spark, *plays))
        summary.merge(make_staged_hits(spark, *plays), "day")
        assert is_summary_reconciled(star)
        fact_upkeep.archive_old_plays(star)
        summary.refresh()
    assert is_summary_reconciled(star)
    assert plays_by(star, "tier") == {"archive": 2, "detail": 6}


def test_cycle_counts_each_play_once_after_repeated_failures(star):
    populate_warehouse(
        star, staged_hits=[play("a", OLD), play("new"), play("new", None)]
    )
    for fail_after in ("fact_plays", "archived_plays"):
        with pytest.raises(Stop):
            run_cycle(
                star,
                "day",
                after_step=lambda table, fail_after=fail_after: table == fail_after
                and stop(),
            )
    assert to_multiset(run_cycle(star, "day")) == to_multiset(
        [
            (date(2023, 8, 1), 2, 0, 4, 4, 1),
            (date(2023, 9, 1), 0, 1, 0, 1, 1),
            (date(2024, 3, 1), 2, 5, 0, 5, 2),
            (None, 1, 2, 0, 0, 0),
        ]
    )


def inject_commit_failure(monkeypatch, tmp_path, table):
    """Make the table's next replace fail after its old directories have been removed."""
    original_replace = Table.replace

    def failing_replace(self, *args):
        if self is not table:
            return original_replace(self, *args)
        monkeypatch.undo()
        for partition_dir in Path(table.path).glob("slot=*"):
            partition_dir.rename(tmp_path / "deleted")
        raise Stop

    monkeypatch.setattr(Table, "replace", failing_replace)


def test_failure_during_dimension_swap_loses_no_members(
    spark, star, monkeypatch, tmp_path
):
    inject_commit_failure(monkeypatch, tmp_path, star.dimensions[DIM_VIDEO])
    with pytest.raises(Stop):
        video_upkeep.merge_duplicate_videos(star)
    load_dimension(star, DIM_VIDEO, make_staged_hits(spark, play("a"), play("new")))
    assert member_ids(star) == [1, 3, 4, 5, 6]


def test_compacted_batches_can_be_rolled_back(spark, star, monkeypatch, tmp_path):
    rows = [(ts, 1, 1, n % 3, f"b{n}") for n in range(51) for ts in (OLD, NOON)]
    facts_df = make_df(spark, StructType([*FACT_PLAYS, *BY_BATCH]), rows)
    star.facts.append(facts_df)
    finished_batches_df = (
        facts_df.filter("batch_id != 'b50'").select("batch_id").distinct()
    )
    star.finished_batches.append(
        finished_batches_df.withColumn("finished_at", F.current_timestamp())
    )
    facts_before = to_multiset(star.facts.scan_by_batch())

    inject_commit_failure(monkeypatch, tmp_path, star.facts)
    with pytest.raises(Stop):
        fact_upkeep.merge_batch_folders(star)
    assert (
        to_multiset(Warehouse.open(spark, star.root).facts.scan_by_batch())
        == facts_before
    )
    # The imported history and the unfinished batch stay in their own partitions.
    assert (
        len(list(Path(star.facts.path).glob("month_start=2024-03-01/batch_id=*"))) == 3
    )

    fact_upkeep.archive_old_plays(star)
    Load(star, "b7").roll_back()
    assert plays_by(star, "tier") == {"archive": 52, "detail": 55}
    assert star.facts.scan_by_batch().filter("batch_id = 'b7'").isEmpty()


def test_removes_only_duplicates_caused_by_join_fan_out(warehouse):
    expected_plays = [(NOON, 2)] * 2 + [
        (None, 1),
        (OLD, 2),
        (NOON, 3),
        (NOON, 4),
        (NOON, None),
        (NOON, 9),
    ]
    facts = [
        (ts, None, 1, video_id)
        for ts, video_id in [*expected_plays, (NOON, 1), (None, 2)]
    ]
    populate_warehouse(
        warehouse,
        dim_video=[(1, "a"), (2, "a"), (3, None), (4, None)],
        fact_plays=facts,
    )
    video_upkeep.remove_fanned_out_plays(warehouse)
    assert to_multiset(
        warehouse.facts.read().select("date_time", "video_id")
    ) == to_multiset(expected_plays)
    files_before_rerun = list_warehouse_files(warehouse)
    video_upkeep.remove_fanned_out_plays(warehouse)
    assert list_warehouse_files(warehouse) == files_before_rerun


def test_load_prunes_month_partitions_of_large_date_dimension(
    spark, star, no_broadcast
):
    # Corrupt a file in an unrelated partition so that the load fails if it reads it.
    (other_month_file,) = list_data_files(
        Path(star.dimensions[DIM_DATE].path, "month_start=2023-09-01")
    )
    other_month_file.write_text("damaged")
    batch_df = make_staged_hits(
        spark, play("pending"), play("pending", at("1970-01-01 00:00:07"))
    )
    load_dimension(star, DIM_DATE, batch_df)
    append_facts(star, batch_df, "day")
    loaded_years_df = star.facts.read([{"batch_id": "day"}]).select(F.year("date_time"))
    assert to_multiset(loaded_years_df) == {(2024,): 2, (1970,): 1}
    assert star.members_near(DIM_DATE, batch_df).count() == 3


def test_compact_table_can_be_read_by_month_partition(star, tmp_path):
    facts_df = star.facts.read()
    compact_table = fact_upkeep.compact_facts(
        facts_df.union(facts_df), str(tmp_path / "compact")
    )
    assert to_multiset(
        compact_table.read([{"month_start": date(2023, 9, 1)}])
    ) == to_multiset([(KEPT, 1, 1, 1, 2)])


def test_export_overwrites_all_months_of_previous_export(spark, star, tmp_path):
    facts_df = star.facts.read()
    export_path = str(tmp_path / "export")
    exports.export_flat(facts_df, star.members(), export_path)
    exports.export_flat(facts_df.filter("video_id = 1"), star.members(), export_path)
    expected = [
        (KEPT, "iPhone", "unk", "a", KEPT.date()),
        (None, "iPhone", "unk", "a", None),
    ]
    assert to_multiset(spark.read.parquet(export_path)) == to_multiset(expected)


def test_extract_produces_consistent_star_schema(spark, sample_dir, warehouse):
    dataset = Dataset(spark, sample_dir)
    exports.extract_sample(dataset["fact_plays"], dataset.members(), warehouse, 0.1)
    facts_df = warehouse.facts.read()
    dimension_dfs = warehouse.members()
    expected_facts_df = dataset["fact_plays"].join(
        dimension_dfs[DIM_VIDEO], "video_id", "left_semi"
    )
    assert to_multiset(facts_df) == to_multiset(
        expected_facts_df.select(FACT_PLAYS.names)
    )
    for dimension in set(DIMENSIONS) - {DIM_VIDEO}:
        referenced_df = dataset[dimension.table].join(
            facts_df, dimension.key, "left_semi"
        )
        assert to_multiset(dimension_dfs[dimension]) == to_multiset(referenced_df)


def test_extract_samples_ten_percent_of_titles_with_all_their_plays(spark, data_dir):
    rows = star_dev_extract(spark, data_dir).collect()
    select_clause = (
        "SELECT *, (SELECT count(*) FROM fact_plays WHERE video_id = d.video_id)"
    )
    assert to_multiset((r.video_id, r.video, r.plays) for r in rows) == to_multiset(
        sql_rows(data_dir, f"{select_clause} FROM dim_video d")
    )
    titles = {r.video for r in rows} - {None}
    sampled_titles = {r.video for r in rows if r.picked}
    assert abs(len(sampled_titles) - len(titles) / 10) <= 1 + 1.5 * math.sqrt(
        len(titles)
    )
    assert all(r.picked == (r.video in sampled_titles & titles) for r in rows)
    assert all(r.extract_plays == r.plays * r.picked for r in rows)
