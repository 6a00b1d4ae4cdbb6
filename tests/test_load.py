"""End-to-end load tests covering failure recovery, idempotency, concurrency and rollback."""

import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import TaskContext

from playmart.plans.load import Load
from playmart.queries.loads import ADDED_PLAYS_SQL, star_load_incremental
from playmart.schemas import DIM_VIDEO
from tests.support import (
    NOON,
    Stop,
    at,
    to_multiset,
    list_data_files,
    populate_warehouse,
    lost_shuffles,
    play,
    raw_hits,
    count_rows_read,
    sql_rows,
    make_staged_hits,
    stored_plays,
)

HIT_TIME = "2024-03-05T12:00:00Z"


def stop_after(last_table):
    def after_step(table):
        if table == last_table:
            raise Stop

    return after_step


def video_ids(warehouse):
    return sorted(map(tuple, warehouse.members()[DIM_VIDEO].collect()))


def test_load_recovers_from_repeated_failures_and_is_idempotent(spark, warehouse):
    hits_df = raw_hits(
        spark,
        *[(HIT_TIME, f"Web|{video}", "206") for video in "bab"],
        (HIT_TIME, "c", None),
    )
    for table, fact_count in [("staged_hits", 0), ("dim_video", 0), ("fact_plays", 3)]:
        with pytest.raises(Stop):
            Load(warehouse, "batch", after_step=stop_after(table)).from_hits(hits_df)
        assert to_multiset(warehouse.batches()) == to_multiset(
            [("batch", fact_count, 1, False)]
        )

    Load(warehouse, "batch").from_hits(hits_df)
    assert to_multiset(warehouse.batches()) == to_multiset([("batch", 3, 1, True)])
    assert video_ids(warehouse) == [(1, "a"), (2, "b")]
    assert stored_plays(warehouse, "site_name", "video") == {
        ("Web", "a"): 1,
        ("Web", "b"): 2,
    }

    files_before = list_data_files(Path(warehouse.root))
    Load(warehouse, "batch").from_hits(hits_df)
    assert list_data_files(Path(warehouse.root)) == files_before


def test_task_retries_do_not_duplicate_rows(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    hits_df = spark.range(0, 40_000, 1, 2).selectExpr(
        f"'{HIT_TIME}' AS date_time",
        "string(id % 5) AS title",
        "if(id < 10, NULL, '206') AS events",
    )
    Load(warehouse, "batch").from_hits(
        hits_df.mapInArrow(fail_on_first_attempt, hits_df.schema)
    )
    assert to_multiset(warehouse.batches()) == to_multiset(
        [("batch", 39_990, 10, True)]
    )


def test_batch_without_plays_still_creates_all_tables(spark, warehouse):
    Load(warehouse, "batch").from_hits(raw_hits(spark, (HIT_TIME, "no play", "118")))
    assert warehouse.is_finished("batch")
    assert all(table.exists() for table in warehouse.star_tables().values())


def test_concurrent_loads_do_not_duplicate_dimension_rows_or_lose_batches(
    spark, warehouse
):
    staging_barrier = threading.Barrier(2, timeout=120)

    def wait_until_both_staged(table):
        if table == "staged_hits":
            staging_barrier.wait()

    def load_batch(batch_id):
        load = Load(
            warehouse, batch_id, lane=batch_id, after_step=wait_until_both_staged
        )
        load.from_plays(make_staged_hits(spark, play("shared"), play(batch_id)))

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(load_batch, ["left", "right"]))
    assert [video_id for video_id, _ in video_ids(warehouse)] == [1, 2, 3]
    assert stored_plays(warehouse, "video") == {
        ("shared",): 2,
        ("left",): 1,
        ("right",): 1,
    }


def test_same_lane_loads_run_serially_and_duplicate_batch_loads_once(spark, warehouse):
    def load_batch(batch_id):
        Load(warehouse, batch_id).from_plays(make_staged_hits(spark, play(batch_id)))

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(load_batch, ["a", "b", "a"]))
    assert stored_plays(warehouse, "video") == {("a",): 1, ("b",): 1}


def test_backfill_assigns_surrogate_keys_in_date_order(spark, warehouse):
    plays = [("07", "a"), ("06", "c"), ("06", "b"), ("05", "z"), ("07", "z")]
    hits_df = raw_hits(
        spark, *[(f"2024-03-{day}T10:00:00", video, "206") for day, video in plays]
    )
    Load(warehouse, "archive").from_archive(hits_df)
    assert video_ids(warehouse) == [(1, "z"), (2, "b"), (3, "c"), (4, "a")]


def test_fact_load_does_not_rescan_batch_for_dimension_values(
    spark, warehouse, no_broadcast
):
    plays_df = make_staged_hits(spark, *[play("a"), play("b")] * 2500)
    rows_read = count_rows_read(
        spark, lambda: Load(warehouse, "batch").from_plays(plays_df)
    )
    # Each dimension scans its column twice (delta and hot keys); the fact load adds one scan.
    assert rows_read // 5000 == 4 + 4 + 1
    assert stored_plays(warehouse, "video") == {("a",): 2500, ("b",): 2500}


def test_null_join_keys_preserve_rows_and_duplicate_dimension_rows_fan_out(
    spark, warehouse, no_broadcast
):
    later_ts = at("2024-04-01 00:00:00")
    populate_warehouse(
        warehouse,
        dim_date=[(NOON,), (NOON,)],
        dim_video=[(1, "a"), (2, "a"), (3, None)],
    )
    plays = [
        play("a"),
        play(None, later_ts),
        play(None, later_ts),
        play("b", None, None, None),
    ]
    Load(warehouse, "batch").from_plays(make_staged_hits(spark, *plays))
    # Nulls sort first, so the null platform and null site each get surrogate key 1.
    expected = [(NOON, 2, 2, 1), (NOON, 2, 2, 2), (later_ts, 2, 2, None)] * 2 + [
        (None, None, None, 4)
    ]
    assert to_multiset(warehouse.facts.read()) == to_multiset(expected)


def test_backfill_ignores_deltas_from_previous_batch(spark, warehouse, no_broadcast):
    warehouse.deltas[DIM_VIDEO].replace(make_staged_hits(spark, play("earlier")))
    Load(warehouse, "archive").from_archive(raw_hits(spark, (HIT_TIME, "a", "206")))
    assert stored_plays(warehouse, "video") == {("a",): 1}


def test_quarantines_all_rows_of_rejected_file(spark, warehouse):
    clean_df = raw_hits(
        spark, (HIT_TIME, "a", "206"), ("never", "no play", "118"), file_id=1
    )
    dirty_df = raw_hits(
        spark,
        (HIT_TIME, "b", "206"),
        (HIT_TIME, None, "206"),
        (HIT_TIME, "c", "1"),
        file_id=2,
    )
    file_status_df = Load(warehouse, "batch").from_whole_files(clean_df.union(dirty_df))

    assert to_multiset(file_status_df) == to_multiset(
        [(1, 2, 0, True, 1), (2, 3, 1, False, 0)]
    )
    assert video_ids(warehouse) == [(1, "a")]
    assert stored_plays(warehouse, "video") == {("a",): 1}
    quarantined_rows = to_multiset(
        warehouse.quarantine.read().select("file_id", "reason")
    )
    assert quarantined_rows == {(2, "file_refused"): 2, (2, "title_null"): 1}


def test_rolled_back_batch_can_be_reloaded(spark, warehouse):
    Load(warehouse, "good").from_plays(make_staged_hits(spark, play("a")))
    bad_batch_hits = [
        (HIT_TIME, "b", "206"),
        ("1970-01-01T", "b", "206"),
        ("never", "b", "206"),
    ]
    Load(warehouse, "bad").from_hits(raw_hits(spark, *bad_batch_hits))

    Load(warehouse, "bad").roll_back()
    assert to_multiset(warehouse.batches()) == to_multiset([("good", 1, 0, True)])
    Load(warehouse, "bad").from_hits(raw_hits(spark, (HIT_TIME, "c", "206")))
    assert stored_plays(warehouse, "video") == {("a",): 1, ("c",): 1}


def test_shuffle_output_loss_does_not_drop_or_duplicate_plays(
    spark, sample_dir, no_broadcast
):
    with lost_shuffles(spark):
        added_plays = to_multiset(star_load_incremental(spark, sample_dir))
    assert added_plays == to_multiset(sql_rows(sample_dir, ADDED_PLAYS_SQL))
