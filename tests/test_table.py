"""Tests for Parquet table writes and the scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playmart.schemas import LONG, TEXT, TIMESTAMP_NTZ, columns
from playmart.sources.change_log import ChangeLog
from playmart.sources.scratch import scratch_scope, get_shared_folder, snapshot
from playmart.sources.table import BY_MONTH_AND_BATCH, Table
from tests.support import (
    at,
    to_multiset,
    list_data_files,
    make_df,
    setting,
    write_parquet,
)

NAMES_SCHEMA = columns(id=LONG, name=TEXT)
JANUARY = at("2024-01-31 23:59:59")
FEBRUARY = at("2024-02-01 00:00:00")


@pytest.fixture
def names(spark, tmp_path):
    table = Table(spark, str(tmp_path / "names"), NAMES_SCHEMA)
    table.append(make_df(spark, NAMES_SCHEMA, [(1, "a"), (2, "b")]))
    return table


@pytest.fixture
def monthly(spark, tmp_path):
    schema = columns(time=TIMESTAMP_NTZ, id=LONG)
    table = Table(
        spark, str(tmp_path / "monthly"), schema, BY_MONTH_AND_BATCH, time_column="time"
    )
    table.append(
        make_timestamped_df(
            spark, (JANUARY, 1, "a"), (FEBRUARY, 2, "a"), (JANUARY, 3, "007")
        )
    )
    table.append(make_timestamped_df(spark, (None, 4, None)))
    return table


def make_timestamped_df(spark, *rows):
    return make_df(spark, "time timestamp_ntz, id long, batch_id string", rows)


def read_ids(table, *partitions):
    return sorted(row.id for row in table.read(*partitions).collect())


def test_missing_table_reads_as_empty_and_can_be_created(spark, tmp_path):
    table = Table(spark, str(tmp_path / "new"), NAMES_SCHEMA)
    assert not table.exists()
    assert table.read().collect() == []
    table.create()
    assert table.exists()
    assert not table.has_rows()
    assert spark.read.parquet(table.path).drop("slot").schema == NAMES_SCHEMA


def test_append_matches_columns_by_name(spark, names):
    names.append(make_df(spark, "other int, name string, id int", [(0, "c", 3)]))
    assert to_multiset(names.read()) == to_multiset([(1, "a"), (2, "b"), (3, "c")])


def test_append_does_not_commit_stale_files_from_killed_job(spark, names):
    stale_file = Path(
        names.path, "_temporary/0/task_1_0001_m_000000/slot=0/part-0.parquet"
    )
    write_parquet(stale_file, NAMES_SCHEMA, [(3, "stale")])
    names.append(make_df(spark, NAMES_SCHEMA, [(3, "c")]))
    assert to_multiset(names.read()) == to_multiset([(1, "a"), (2, "b"), (3, "c")])


def test_replace_can_read_from_target_table(names):
    names.replace(names.read().filter("id > 1"))
    assert read_ids(names) == [2]
    names.replace(names.read().filter("id > 2"))
    assert read_ids(names) == []
    assert names.exists()


def test_failed_replace_preserves_existing_rows(names):
    with pytest.raises(Exception, match="disk on fire"):
        names.replace(
            names.read().withColumn("name", F.raise_error("disk on fire").cast(TEXT))
        )
    assert read_ids(names) == [1, 2]


def test_upsert_into_unpartitioned_table(spark, names):
    updates_df = make_df(spark, NAMES_SCHEMA, [(2, "B"), (3, "C")])
    delete_keys_df = make_df(spark, "id long", [(1,)])
    names.upsert(updates_df, ["id"], delete_keys_df)
    assert to_multiset(names.read()) == to_multiset([(2, "B"), (3, "C")])


def test_read_returns_only_requested_partitions(monthly):
    assert read_ids(monthly, [{"month_start": date(2024, 1, 1)}]) == [1, 3]
    assert read_ids(monthly, [{"batch_id": "a"}, {"month_start": None}]) == [1, 2, 4]
    assert read_ids(monthly, [{"batch_id": "unknown"}]) == []
    assert monthly.scan().filter("id = 3").first().batch_id == "007"


def test_replace_clears_target_partitions_with_no_new_rows(spark, monthly):
    monthly.replace(make_timestamped_df(spark, (FEBRUARY, 5, "a")), [{"batch_id": "a"}])
    assert read_ids(monthly) == [3, 4, 5]


def test_upsert_rewrites_only_affected_partitions(spark, monthly):
    files_before = list_data_files(Path(monthly.path))
    monthly.upsert(make_timestamped_df(spark, (FEBRUARY, 9, "a")), ["time"])
    assert read_ids(monthly) == [1, 3, 4, 9]
    assert len(files_before - list_data_files(Path(monthly.path))) == 1


@pytest.mark.parametrize(
    ("partition", "left"),
    [({"month_start": date(2024, 1, 1)}, [2, 4]), ({"batch_id": "a"}, [3, 4])],
)
def test_truncate(monthly, partition, left):
    monthly.truncate(partition)
    assert read_ids(monthly) == left


@pytest.mark.parametrize("time", [JANUARY, None], ids=["one hour", "no time"])
def test_identical_rows_are_written_by_multiple_tasks(spark, monthly, time):
    literal_cols = F.lit(time).cast(TIMESTAMP_NTZ), F.lit(9), F.lit("hot")
    skewed_df = (
        spark.range(64_000, numPartitions=32)
        .select(*literal_cols)
        .toDF("time", "id", "batch_id")
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        monthly.append(skewed_df)
    counts_df = monthly.scan([{"batch_id": "hot"}]).groupBy(F.input_file_name()).count()
    rows_per_file = [row["count"] for row in counts_df.collect()]
    assert sum(rows_per_file) == 64_000
    assert max(rows_per_file) < 0.6 * sum(rows_per_file)


def test_change_log_preserves_state_across_partition_rotation(spark, tmp_path):
    change_log = ChangeLog(spark, str(tmp_path), NAMES_SCHEMA, ["id"], period=2)
    expected = {}
    for version in (0, 1, 2, 2, 3, 4, 5, 5):
        changes = {version: "once", -1: f"version {version}"} if version != 4 else {}
        change_log.write(make_df(spark, NAMES_SCHEMA, changes.items()), version)
        expected |= changes
    assert to_multiset(change_log.read()) == to_multiset(expected.items())
    assert len(list(tmp_path.glob("turn=*"))) == 4


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_df = snapshot(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(
            snapshot(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
