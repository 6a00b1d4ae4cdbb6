"""Tests for streaming jobs, including recovery from a failure between a write and its commit."""

from datetime import timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from playmart.queries import streams
from playmart.schemas import DIM_VIDEO, FILE_NOTICES, RAW_HITS, STAGED_HITS
from playmart.sources.arrivals import make_folder_store, stream_file_names
from playmart.sources.dataset import SCHEMAS, Dataset, stream_table
from playmart.sources.hit_csv import FileOptions
from playmart.streaming import bursts, counters, dedupe, lateness, loads, rejects
from playmart.streaming.runner import StreamRun
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    NOON,
    Stop,
    at,
    to_multiset,
    list_data_files,
    make_df,
    count_jvm_calls,
    play,
    count_rows_read,
    setting,
    sql_rows,
    stored_plays,
    write_parquet,
    write_tables,
)

HIT_TIME = NOON.isoformat()
_file_numbers = count()


class InterruptedRun(StreamRun):
    """A stream run that fails after its first write, forcing Spark to replay that micro-batch."""

    def start(self, stream_df, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise Stop

        return super().start(stream_df, write_then_fail)


@pytest.fixture
def run(tmp_path):
    def run_query(start_query, fail_first=False):
        checkpoint = str(tmp_path / "checkpoint")
        if fail_first:
            with pytest.raises(Exception, match="tests.support.Stop"):
                start_query(InterruptedRun(checkpoint)).awaitTermination()
        start_query(StreamRun(checkpoint)).awaitTermination()

    return run_query


def deliver(input_dir, schema, rows):
    write_parquet(input_dir / "_uploading", schema, rows)
    (input_dir / "_uploading").rename(input_dir / f"{next(_file_numbers)}.parquet")


STREAMING_JOBS = {
    "hourly": (
        "raw_hits",
        counters.hourly_plays_table,
        counters.count_hourly_plays,
        streams.HOURLY_PLAYS_SQL,
    ),
    "new videos": (
        "raw_hits",
        counters.new_videos_table,
        counters.track_new_videos,
        streams.UNKNOWN_VIDEOS_SQL,
    ),
    "trending": (
        "staged_hits",
        counters.trending_table,
        counters.rank_trending_videos,
        streams.TRENDING_VIDEOS_SQL,
    ),
    "distinct": (
        "raw_hits",
        dedupe.distinct_hits_table,
        dedupe.pass_hits_once,
        streams.DISTINCT_HITS_SQL,
    ),
    "bursts": (
        "staged_hits",
        bursts.bursts_table,
        bursts.track_bursts,
        streams.VIDEO_BURSTS_SQL,
    ),
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_micro_batch_replay_is_idempotent(spark, tmp_path, odd_dir, run, name):
    source, make_table, job, expected_sql = STREAMING_JOBS[name]
    input_dir = tmp_path / "inbox"
    schema = SCHEMAS[source]
    rows = make_edge_case_tables()[source]
    table = make_table(spark, str(tmp_path / "table"))
    static_dfs = [Dataset(spark, odd_dir)["dim_video"]] if name == "new videos" else []

    def start_query(stream_run):
        return job(
            stream_table(spark, str(input_dir), schema), *static_dfs, table, stream_run
        )

    for batch_index in range(3):
        deliver(input_dir, schema, rows[batch_index::3])
        run(start_query, fail_first=batch_index == 1)
    assert to_multiset(table.read()) == to_multiset(sql_rows(odd_dir, expected_sql))


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table = dedupe.distinct_hits_table(spark, str(tmp_path / "table"))
    input_dir.mkdir()
    stream_run = StreamRun(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    query = dedupe.pass_hits_once(
        stream_table(spark, str(input_dir), RAW_HITS), table, stream_run
    )
    try:
        for titles in ("aab", "bc"):
            deliver(
                input_dir, RAW_HITS, [(1, 1, None, title, None) for title in titles]
            )
            # The first call may return on a trigger that listed the source before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(table.read().select("title")) == to_multiset(zip("abc"))


def test_hit_backlog_is_deduplicated_in_bounded_micro_batches(spark, tmp_path):
    # Random titles do not compress, so the input is several times the target size for one task.
    rng = Random(0)
    titles = [rng.randbytes(50).hex() for _ in range(500_000)]
    hits = [(n, 1, None, title, "206") for n, title in enumerate(titles + titles[::10])]
    dataset_dir = write_tables(tmp_path, raw_hits=hits)
    with setting(spark, "spark.sql.shuffle.partitions", 1):
        deduped_df = streams.stream_dedupe_hits(spark, dataset_dir)

    batch_ids_df = deduped_df.selectExpr(
        "regexp_extract(input_file_name(), 'batch_id=([^/]+)') AS batch"
    )
    max_batch_rows = max(
        row["count"] for row in batch_ids_df.groupBy("batch").count().collect()
    )
    assert max_batch_rows * len(titles[0]) <= 16 * 1024 * 1024
    assert sorted(deduped_df.toArrow()["title"].to_pylist()) == sorted(titles)


def test_late_play_merges_bursts_across_month_boundary(spark, tmp_path, run):
    input_dir = tmp_path / "inbox"
    table = bursts.bursts_table(spark, str(tmp_path / "table"))
    start_ts, late_ts, end_ts, isolated_ts = (
        at("2024-02-29 23:45:00") + timedelta(seconds=seconds)
        for seconds in (0, 1800, 3600, 5401)
    )

    def start_query(stream_run):
        return bursts.track_bursts(
            stream_table(spark, str(input_dir), STAGED_HITS), table, stream_run
        )

    for timestamps in ([start_ts, end_ts, isolated_ts], [None], [late_ts]):
        deliver(input_dir, STAGED_HITS, [play("a", ts) for ts in timestamps])
        run(start_query)
    assert to_multiset(table.read()) == to_multiset(
        [("a", start_ts, end_ts, 3), ("a", isolated_ts, isolated_ts, 1)]
    )


def test_late_notice_updates_lateness_metrics(spark, tmp_path, run):
    hits_dir = tmp_path / "hits"
    notices_dir = tmp_path / "notices"
    table = lateness.lateness_table(spark, str(tmp_path / "table"))

    def start_query(stream_run):
        hits_df = stream_table(spark, str(hits_dir), RAW_HITS)
        notices_df = stream_table(spark, str(notices_dir), FILE_NOTICES)
        return lateness.track_lateness(hits_df, notices_df, table, stream_run)

    deliver(hits_dir, RAW_HITS, [(1, 1, HIT_TIME, "a", "206")] * 2)
    for file_id, delay, expected_metrics in [
        (None, 0, (2, 0, None)),
        (1, 86401, (0, 2, 86401)),
        (1, 86400.9, (0, 0, 86400)),
    ]:
        deliver(
            notices_dir,
            FILE_NOTICES,
            [(int(delay), file_id, NOON + timedelta(seconds=delay), "")],
        )
        run(start_query, fail_first=file_id is None)
        assert to_multiset(table.read()) == to_multiset(
            [(NOON.date(), 2, *expected_metrics)]
        )


def test_load_on_arrival_loads_each_file_exactly_once(spark, tmp_path, warehouse, run):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def start_query(stream_run):
        return loads.load_on_arrival(
            stream_file_names(spark, str(input_dir)), warehouse, stream_run
        )

    # The malformed two-field record is synthetic.
    (input_dir / "1.csv").write_text(f"header\n{HIT_TIME},Web|b,206\ncut,off\n")
    run(start_query, fail_first=True)
    (input_dir / "2.csv").write_text(
        f"header\n{HIT_TIME},Web|a,206\n{HIT_TIME},Web|b,206\n"
    )
    run(start_query)

    assert to_multiset(warehouse.members()[DIM_VIDEO]) == to_multiset(
        [(1, "b"), (2, "a")]
    )
    assert stored_plays(warehouse, "video") == {("a",): 1, ("b",): 2}
    (rejected_row,) = warehouse.quarantine.read().collect()
    assert (rejected_row.corrupt_record.strip(), rejected_row.reason) == (
        "cut,off",
        "corrupt_record",
    )
    assert rejected_row.file_path.endswith("1.csv")

    files_before = list_data_files(Path(warehouse.root))
    run(start_query)
    assert list_data_files(Path(warehouse.root)) == files_before


def test_load_on_notice_loads_each_file_exactly_once(spark, tmp_path, warehouse, run):
    notices_dir = tmp_path / "inbox"
    hits_dir = tmp_path / "hits"
    first_file_hits = [(1, 1, HIT_TIME, "read twice", "206")] * 2 + [
        (1, 2, HIT_TIME, "no play", "118")
    ]
    deliver(
        hits_dir,
        RAW_HITS,
        [
            *first_file_hits,
            (2, 1, HIT_TIME, "unannounced", "206"),
            (3, 1, HIT_TIME, "c", "206"),
        ],
    )
    earlier_ts = NOON - timedelta(hours=1)

    def start_query(stream_run):
        notices_df = stream_table(spark, str(notices_dir), FILE_NOTICES)
        return loads.load_on_notice(notices_df, str(hits_dir), warehouse, stream_run)

    deliver(
        notices_dir,
        FILE_NOTICES,
        [(1, 1, NOON, ""), (1, 1, NOON, ""), (2, None, NOON, "")],
    )
    run(start_query, fail_first=True)
    deliver(
        notices_dir,
        FILE_NOTICES,
        [(3, 1, earlier_ts, ""), (4, 3, NOON, ""), (5, 4, NOON, "")],
    )
    run(start_query)

    expected_ledger = [(1, earlier_ts, 2, 1), (3, NOON, 1, 1), (4, NOON, 0, 0)]
    assert to_multiset(loads.file_ledger(warehouse).read()) == to_multiset(
        expected_ledger
    )
    assert stored_plays(warehouse, "video") == {("read twice",): 1, ("c",): 1}


def test_non_play_hits_are_rescanned_only_for_row_counts(
    spark, tmp_path, warehouse, run
):
    notices_dir = tmp_path / "inbox"
    hits_dir = tmp_path / "hits"
    # The malformed hits are synthetic.
    edge_cases = [
        (HIT_TIME, "a", "206"),
        (HIT_TIME, "Web|", "206"),
        ("never", "b", "206"),
        (HIT_TIME, None, "206"),
    ]
    hits = [*edge_cases, (None, None, None), *[(HIT_TIME, "no play", "118")] * 5000]
    rows = [(1, line_no, *hit) for line_no, hit in enumerate(hits)]
    deliver(hits_dir, RAW_HITS, rows + rows[:9])
    deliver(notices_dir, FILE_NOTICES, [(1, 1, NOON, ""), (2, None, NOON, "")])

    def start_query(stream_run):
        notices_df = stream_table(spark, str(notices_dir), FILE_NOTICES)
        return loads.load_on_notice(notices_df, str(hits_dir), warehouse, stream_run)

    assert count_rows_read(spark, lambda: run(start_query)) // len(hits) == 2
    assert to_multiset(loads.file_ledger(warehouse).read()) == to_multiset(
        [(1, NOON, len(hits), 2)]
    )
    assert stored_plays(warehouse, "video") == {("a",): 1, (None,): 1}
    assert to_multiset(
        warehouse.quarantine.read().select("line_no", "date_time", "reason")
    ) == to_multiset(
        [
            (2, "never", "date_time_invalid"),
            (3, HIT_TIME, "title_null"),
            (4, None, "events_null"),
        ]
    )


def test_load_objects_on_notice_loads_each_object_exactly_once(
    spark, tmp_path, warehouse, run
):
    notices_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    special_char_key = "day 1/[a+b]%41.csv"
    (store_dir / "day 1").mkdir(parents=True)
    # The malformed two-field record is synthetic.
    (store_dir / special_char_key).write_text(
        f"h\n{HIT_TIME},Web|a,206\n{HIT_TIME},a,206\n{HIT_TIME},Web|,206\ncut,off\n"
    )
    (store_dir / "empty.csv").touch()
    for path in (store_dir / "unannounced.csv", tmp_path / "outside.csv"):
        path.write_text(f"h\n{HIT_TIME},unwanted,206\n")
    earlier_ts = NOON - timedelta(hours=1)

    def start_query(stream_run):
        notices_df = stream_table(spark, str(notices_dir), FILE_NOTICES)
        object_store = make_folder_store(spark, str(store_dir))
        return loads.load_objects_on_notice(
            notices_df, object_store, warehouse, stream_run
        )

    missing_keys = ["absent.csv", "day 1", "*.csv", "../outside.csv"]
    keys = [special_char_key, special_char_key, "empty.csv", *missing_keys]
    deliver(notices_dir, FILE_NOTICES, [(1, None, NOON, key) for key in keys])
    run(start_query, fail_first=True)
    deliver(notices_dir, FILE_NOTICES, [(2, None, earlier_ts, special_char_key)])
    run(start_query)

    found = [
        (special_char_key, earlier_ts, True, 4, 3, 1),
        ("empty.csv", NOON, True, 0, 0, 0),
    ]
    not_found = [(key, NOON, False, 0, 0, 0) for key in missing_keys]
    assert to_multiset(loads.object_ledger(warehouse).read()) == to_multiset(
        found + not_found
    )
    assert stored_plays(warehouse, "video") == {("a",): 2, (None,): 1}
    assert to_multiset(warehouse.quarantine.read().select("reason")) == {
        ("corrupt_record",): 1
    }


def test_notice_backlog_avoids_per_key_lookups(spark, tmp_path, warehouse, run):
    notices_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    keys = [f"d/{n}" for n in range(30_000)]
    (store_dir / "d").mkdir(parents=True)
    for key in [*keys[:100], "d/unannounced"]:
        (store_dir / key).write_text(f"h\n{HIT_TIME},{key},206\n")

    def start_query(stream_run):
        notices_df = stream_table(spark, str(notices_dir), FILE_NOTICES)
        object_store = make_folder_store(spark, str(store_dir))
        return loads.load_objects_on_notice(
            notices_df, object_store, warehouse, stream_run
        )

    deliver(notices_dir, FILE_NOTICES, [(1, None, NOON, key) for key in keys])
    assert count_jvm_calls(spark, lambda: run(start_query)) < len(keys)

    found = [(key, NOON, True, 1, 1, 1) for key in keys[:100]]
    not_found = [(key, NOON, False, 0, 0, 0) for key in keys[100:]]
    assert to_multiset(loads.object_ledger(warehouse).read()) == to_multiset(
        found + not_found
    )
    assert stored_plays(warehouse, "video") == to_multiset(zip(keys[:100]))


def test_directory_listing_matches_per_key_lookups(spark, tmp_path):
    root = tmp_path / "a [store]"
    prefixes = ["", "_new/", "day=1/", "[a+b] %41 ü/"]
    file_names = ["empty.csv", "[a+b] %41#?ü.csv", "_hidden.csv", "upload._COPYING_"]
    existing_keys = [
        prefix + file_name for prefix in prefixes for file_name in file_names
    ]
    for key in existing_keys:
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).touch()
    lookup_keys = [*existing_keys, "day=1", "*.csv", "../a [store]/empty.csv"]
    missing_keys = [
        f"{prefix}{n}"
        for prefix in [*prefixes, "gone/", "empty.csv/"]
        for n in range(100)
    ]

    def resolve_keys(keys):
        return to_multiset(
            make_folder_store(spark, str(root))(
                make_df(spark, "object_key string", zip(keys))
            )
        )

    assert (
        resolve_keys(lookup_keys)
        == resolve_keys(lookup_keys + missing_keys)
        == to_multiset((key, f"file:{root}/{key}") for key in existing_keys)
    )


def test_large_input_file_is_split_across_tasks(
    spark, tmp_path, warehouse, run, monkeypatch
):
    input_dir, rows_per_task = tmp_path / "inbox", []
    input_dir.mkdir()
    (input_dir / "large.csv").write_text(
        "h\n" + f'{HIT_TIME},"two\nlines",206\n' * 30_000
    )

    def count_by_task(_, hits_df):
        task_ids_df = hits_df.filter("title = 'two\nlines'").selectExpr(
            "spark_partition_id() AS task"
        )
        rows_per_task.extend(
            row["count"] for row in task_ids_df.groupBy("task").count().collect()
        )

    def start_query(stream_run):
        file_names = stream_file_names(spark, str(input_dir))
        options = FileOptions(large_file_bytes=1000)
        return loads.load_on_arrival(file_names, warehouse, stream_run, options=options)

    monkeypatch.setattr(loads.Load, "from_hits", count_by_task)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        run(start_query)
    assert max(rows_per_task) < sum(rows_per_task) == 30_000


def test_reject_monitor_counts_each_file_once_including_empty_files(
    spark, tmp_path, run
):
    input_dir = tmp_path / "inbox"
    table = rejects.reject_rates_table(spark, str(tmp_path / "table"))
    hour_dirs = [input_dir / f"landed=2024-03-10T0{hour}" for hour in (2, 3)]

    def start_query(stream_run):
        return rejects.monitor_rejects(
            stream_file_names(spark, str(input_dir)), table, stream_run
        )

    for hour_dir in hour_dirs:
        hour_dir.mkdir(parents=True)
    # The malformed two-field record is synthetic.
    (hour_dirs[0] / "a b.csv").write_text("h\ncut,off\n" + f"{HIT_TIME},a,206\n" * 49)
    (hour_dirs[1] / "empty.csv").touch()
    # With this interval, Spark compacts the first two micro-batches into one source log file.
    with setting(spark, "spark.sql.streaming.fileSource.log.compactInterval", 2):
        run(start_query)
        assert not any(row.alert for row in table.read().collect())
        (hour_dirs[0] / "c.csv").write_text("h\nyesterday,a,206\n")
        run(start_query, fail_first=True)
    expected = [
        (at("2024-03-10 02:00"), 2, 51, 2, True),
        (at("2024-03-10 03:00"), 1, 0, 0, False),
    ]
    assert to_multiset(table.read()) == to_multiset(expected)


@pytest.mark.parametrize("name", ["new videos", "bursts", "lateness"])
def test_single_row_batch_has_bounded_write_amplification(
    spark, tmp_path, empty_dir, run, name
):
    input_dir = tmp_path / "inbox"
    notices_dir = tmp_path / "notices"
    table_path = str(tmp_path / "table")
    timestamps = [NOON + timedelta(minutes=5 * n) for n in range(3000)]
    hits = [
        (n // 100 * 256, n, ts.isoformat(), f"v{n}", "206")
        for n, ts in enumerate(timestamps)
    ]
    plays = [play(f"v{n}", ts) for n, ts in enumerate(timestamps)]
    schema, rows = (STAGED_HITS, plays) if name == "bursts" else (RAW_HITS, hits)
    notices_dir.mkdir()

    def start_query(stream_run):
        stream_df = stream_table(spark, str(input_dir), schema)
        if name == "bursts":
            return bursts.track_bursts(
                stream_df, bursts.bursts_table(spark, table_path), stream_run
            )
        if name == "new videos":
            dim_video_df = Dataset(spark, empty_dir)["dim_video"]
            table = counters.new_videos_table(spark, table_path)
            return counters.track_new_videos(stream_df, dim_video_df, table, stream_run)
        notices_df = stream_table(spark, str(notices_dir), FILE_NOTICES)
        table = lateness.lateness_table(spark, table_path)
        return lateness.track_lateness(stream_df, notices_df, table, stream_run)

    def count_rows_per_file():
        files = list_data_files(Path(table_path)) | list_data_files(
            tmp_path / "checkpoint"
        )
        return {file: pq.read_metadata(file).num_rows for file in files}

    deliver(input_dir, schema, rows)
    run(start_query)
    counts_before = count_rows_per_file()
    deliver(input_dir, schema, rows[-1:])
    run(start_query)
    assert (
        0
        < sum(
            num_rows
            for file, num_rows in count_rows_per_file().items()
            if file not in counts_before
        )
        < len(rows) / 8
    )


def test_object_records_are_read_and_stored_once(spark, tmp_path, warehouse, run):
    notices_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    store_dir.mkdir()
    # The malformed records are synthetic.
    edge_cases = [
        f"{HIT_TIME},a,206",
        f"{HIT_TIME},a,206",
        f"{HIT_TIME},Web|,206",
        f"{HIT_TIME},NULL,206",
        ",,",
        "cut",
    ]
    records = edge_cases + [f"{HIT_TIME},no play,118"] * 5000
    (store_dir / "a.csv").write_text("\n".join(["header", *records]))
    deliver(notices_dir, FILE_NOTICES, [(1, 1, NOON, "a.csv")] * 2)

    def start_query(stream_run):
        notices_df = stream_table(spark, str(notices_dir), FILE_NOTICES)
        object_store = make_folder_store(spark, str(store_dir))
        return loads.load_objects_on_notice(
            notices_df, object_store, warehouse, stream_run
        )

    assert count_rows_read(spark, lambda: run(start_query)) // len(records) == 1
    expected_ledger = [("a.csv", NOON, True, len(records), 3, 1)]
    assert to_multiset(loads.object_ledger(warehouse).read()) == to_multiset(
        expected_ledger
    )
    assert stored_plays(warehouse, "video") == {("a",): 2, (None,): 1}
    assert to_multiset(
        warehouse.quarantine.read().select("corrupt_record", "reason")
    ) == to_multiset(
        [(None, "title_null"), (None, "events_null"), ("cut", "corrupt_record")]
    )
