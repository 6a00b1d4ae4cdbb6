"""CLI tests. All hit files, including the malformed records, are synthetic."""

import pytest

from playmart.cli import main
from playmart.plans.staging import MalformedHitsError
from playmart.plans.summary import DailySummary
from playmart.schemas import DIM_VIDEO, FILE_NOTICES, RAW_HITS, STAGED_HITS
from playmart.warehouse import Warehouse
from tests.support import (
    NOON,
    at,
    to_multiset,
    play,
    stored_plays,
    write_parquet,
    write_tables,
)

HIT_TIME = "2024-03-05T12:00:00.5Z"
CLEAN_CSV = f'date_time,title,events\n{HIT_TIME},iPad|News| a ,"101,206"\n{HIT_TIME},Web|b,1206\n'
DIRTY_CSV = f"date_time,title,events\n{HIT_TIME},Web|c,206\n2024-03-05 12:00:00,Web|misspelt,206\n"


def playmart(*args):
    return main([str(arg) for arg in args])


def stored_videos(warehouse):
    return sorted(video for (video,) in stored_plays(warehouse, "video").elements())


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "clean.csv").write_text(CLEAN_CSV)
    (input_dir / "dirty.csv").write_text(DIRTY_CSV)
    return input_dir


def test_load_inspect_repair_and_roll_back(spark, warehouse, inbox, tmp_path, capsys):
    root = warehouse.root
    assert playmart("load", root, inbox, "--batch-id", "day-1", "--exact-code") == 0
    assert stored_videos(warehouse) == ["a", "c"]
    assert playmart("check", root) == 0

    playmart("query", root, "video_platform_mix", "--out", tmp_path / "mix")
    platform_mix_df = spark.read.parquet(str(tmp_path / "mix")).select(
        "video", "ipad_plays"
    )
    assert to_multiset(platform_mix_df) == to_multiset([("a", 1), ("c", 0)])
    playmart("sql", root, "SELECT batch_id, reason FROM rejected_hits")
    assert "|day-1   |date_time_invalid|" in capsys.readouterr().out

    playmart("load-rejects", root, "day-1", "--batch-id", "day-1-repaired")
    playmart("roll-back", root, "--batch-id", "day-1")
    assert stored_videos(warehouse) == ["misspelt"]
    playmart("batches", root)
    assert "day-1-repaired" in capsys.readouterr().out


def test_load_steps_run_as_separate_commands(warehouse, inbox):
    playmart("stage", warehouse.root, inbox, "--batch-id", "day-1")
    assert all(table.exists() for table in warehouse.star_tables().values())
    for dimension in ("video", "site", "platform", "date"):
        playmart("load-dimension", warehouse.root, dimension)
    for _ in range(2):
        playmart("append-facts", warehouse.root, "--batch-id", "day-1")
    playmart("append-facts", warehouse.root, "--batch-id", "again", "--missing-only")
    expected = [(NOON, "iPad", "a"), (NOON, "windows", "b"), (NOON, "windows", "c")]
    assert stored_plays(warehouse, "date_time", "platform", "video") == to_multiset(
        expected
    )


def test_bulk_loads_batch_from_processed_csv(warehouse, inbox, tmp_path):
    playmart("process", inbox, tmp_path / "processed", "--blocked-text", "b")
    playmart("bulk-load", warehouse.root, tmp_path / "processed", "--lane", "handover")
    playmart("load-staged", warehouse.root, "--batch-id", "day-1", "--lane", "handover")
    assert stored_videos(warehouse) == ["a", "c"]


def test_cycle_loads_staged_batch(warehouse, inbox, capsys):
    playmart("stage", warehouse.root, inbox, "--batch-id", "day-1")
    playmart("cycle", warehouse.root, "--batch-id", "day-1")
    assert stored_videos(warehouse) == ["a", "b", "c"]
    assert "|2024-03-01 |3 " in capsys.readouterr().out


def test_failed_step_raises_and_skips_downstream_steps(warehouse, inbox):
    with pytest.raises(MalformedHitsError):
        playmart(
            "load", warehouse.root, inbox, "--batch-id", "day-1", "--fail-on-rejects"
        )
    assert not any(table.has_rows() for table in warehouse.star_tables().values())


@pytest.mark.parametrize("command", ["check", "prune-videos"])
def test_nonexistent_warehouse_path_raises(spark, tmp_path, command):
    with pytest.raises(FileNotFoundError):
        playmart(command, tmp_path / "wharehouse")


def test_whole_files_flag_rejects_files_with_invalid_hits(warehouse, inbox, capsys):
    playmart("load", warehouse.root, inbox, "--batch-id", "day-1", "--whole-files")
    assert stored_videos(warehouse) == ["a", "b"]
    assert "dirty.csv" in capsys.readouterr().out


def test_damaged_csv_records_are_recovered_or_quarantined(warehouse, tmp_path):
    csv_path = tmp_path / "damaged.csv"
    csv_path.write_text(
        f'header\n{HIT_TIME},"Web|a, b,206\n{HIT_TIME},Web|c,206\n{HIT_TIME},Web|cu'
    )
    playmart(
        "stage",
        warehouse.root,
        csv_path,
        "--batch-id",
        "day-1",
        "--format",
        "damaged-csv",
    )
    assert to_multiset(warehouse.staging.read().select("video")) == to_multiset(
        [("a, b",), ("c",)]
    )
    assert warehouse.quarantine.read().first().corrupt_record == f"{HIT_TIME},Web|cu"


def test_maintenance_commands_on_imported_star_schema(
    spark, warehouse, inbox, tmp_path
):
    root = warehouse.root
    old_timestamp = at("2022-01-01")
    import_dir = write_tables(
        tmp_path / "existing",
        dim_video=[(1, "a"), (2, "a"), (3, "blocked"), (4, "unused")],
        fact_plays=[
            (old_timestamp, 1, 1, 2),
            (old_timestamp, 1, 1, 3),
            (NOON, 1, 1, 1),
        ],
    )
    playmart("init", root, "--import-from", import_dir)
    assert playmart("check", root) == 1
    for command in (
        "repair",
        "repair-fanout",
        "merge-videos",
        "prune-videos",
        "merge-batches",
    ):
        playmart(command, root)
    playmart("purge-videos", root, "block")
    assert playmart("check", root) == 0
    assert to_multiset(warehouse.members()[DIM_VIDEO]) == to_multiset([(1, "a")])

    playmart("process", inbox / "clean.csv", tmp_path / "processed")
    playmart("bulk-load", root, tmp_path / "processed")
    playmart("rebuild-summary", root)
    playmart("merge-summary", root, "--batch-id", "fix")
    assert DailySummary(warehouse).table.read().groupBy().sum("plays").first()[0] == 4
    playmart("restate-days", root, "--batch-id", "fix")
    playmart("archive", root)
    assert stored_videos(warehouse) == ["a", "b"]

    for command in ("compact", "export"):
        playmart(command, root, tmp_path / command)
        assert spark.read.parquet(str(tmp_path / command)).count() == 2
    playmart("extract", root, tmp_path / "extract", "--share", 1)
    assert stored_videos(Warehouse(spark, str(tmp_path / "extract"))) == ["a", "b"]


def test_watch_loads_directory_in_micro_batches(warehouse, inbox, tmp_path):
    checkpoint = tmp_path / "checkpoint"
    playmart(
        "watch",
        warehouse.root,
        inbox,
        "--checkpoint",
        checkpoint,
        "--files-per-batch",
        1,
    )
    assert stored_videos(warehouse) == ["a", "b", "c"]
    assert warehouse.batches().filter("finished").count() == 2


@pytest.mark.parametrize(
    ("arguments", "table", "rows"),
    [
        ("track-hourly-plays {}/out {}/inbox", "out", 2),
        ("track-distinct-hits {}/out {}/inbox", "out", 4),
        ("track-new-videos {}/out {}/inbox --known {}/known", "out", 2),
        ("track-rejects {}/out {}/inbox/d*", "out", 1),
        ("track-late-plays {}/out {}/hits --notices {}/notices", "out", 1),
        ("track-trending {}/out {}/plays", "out", 4),
        ("track-bursts {}/out {}/plays", "out", 1),
        ("watch-notices {}/out {}/notices --hits {}/hits", "out/fact_plays.parquet", 1),
        (
            "watch-objects {}/out {}/notices --store {}/inbox",
            "out/fact_plays.parquet",
            2,
        ),
    ],
)
def test_stream_commands(spark, inbox, tmp_path, arguments, table, rows):
    write_parquet(tmp_path / "known/0.parquet", DIM_VIDEO.schema, [(1, "a")])
    write_parquet(tmp_path / "hits/0.parquet", RAW_HITS, [(1, 1, HIT_TIME, "a", "206")])
    write_parquet(
        tmp_path / "notices/0.parquet", FILE_NOTICES, [(1, 1, NOON, "clean.csv")]
    )
    write_parquet(tmp_path / "plays/0.parquet", STAGED_HITS, [play("a")])
    argv = [arg.format(tmp_path) for arg in arguments.split()]
    playmart(*argv, "--checkpoint", tmp_path / "checkpoint")
    assert spark.read.parquet(str(tmp_path / table)).count() == rows
