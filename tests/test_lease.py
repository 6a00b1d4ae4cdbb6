"""Tests for mutual exclusion between writers and parallel step execution."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.session import run_in_parallel
from playmart.sources import files
from playmart.sources.lease import LeaseError, lease
from playmart.sources.table import Table
from tests.support import Stop


def enter(spark, folder, **lease_options):
    with lease(spark, str(folder), **lease_options):
        return True


def test_lease_is_mutually_exclusive(spark, tmp_path):
    events = []

    def write(_):
        with lease(spark, str(tmp_path)):
            events.append("enter")
            time.sleep(0.05)
            events.append("leave")

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(write, range(5)))
    assert events == ["enter", "leave"] * 5


def test_lease_is_reentrant_for_holder_and_its_parallel_steps(spark, tmp_path):
    with lease(spark, str(tmp_path)):
        assert run_in_parallel(
            spark, [lambda: enter(spark, tmp_path, patience=0)] * 2
        ) == [True, True]


def test_lease_is_released_on_writer_failure(spark, tmp_path):
    with pytest.raises(Stop), lease(spark, str(tmp_path)):
        raise Stop
    assert enter(spark, tmp_path, patience=0)


def test_orphaned_lock_file_blocks_until_expiry(spark, tmp_path):
    lock_file = tmp_path / "killed"
    lock_file.touch()
    with pytest.raises(LeaseError):
        enter(spark, tmp_path, patience=0)
    os.utime(lock_file, (0, time.time() - 3600))
    assert enter(spark, tmp_path, patience=0)
    assert lock_file.exists()


def test_active_writer_renews_lease_past_initial_expiry(spark, tmp_path):
    with lease(spark, str(tmp_path), expiry=2), ThreadPoolExecutor(1) as pool:
        time.sleep(2.5)
        competing_writer = pool.submit(enter, spark, tmp_path, expiry=2, patience=0)
        assert isinstance(competing_writer.exception(), LeaseError)


def inject_renewal_failures(monkeypatch, num_failures):
    """Fail the next ``num_failures`` lease renewals to simulate unreachable storage."""
    original_touch = files.touch
    failures = iter(range(num_failures))

    def flaky_touch(spark, path):
        if files.exists(spark, path) and next(failures, None) is not None:
            raise OSError("The store does not answer")
        original_touch(spark, path)

    monkeypatch.setattr(files, "touch", flaky_touch)


def test_lease_is_retained_after_single_renewal_failure(spark, tmp_path, monkeypatch):
    inject_renewal_failures(monkeypatch, 1)
    with lease(spark, str(tmp_path), expiry=4), ThreadPoolExecutor(1) as pool:
        time.sleep(4.5)
        competing_writer = pool.submit(enter, spark, tmp_path, expiry=4, patience=0)
        assert isinstance(competing_writer.exception(), LeaseError)


def test_persistent_renewal_failure_prevents_writes(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path / "table"), spark.range(1).schema)
    inject_renewal_failures(monkeypatch, 1000)
    with pytest.raises(LeaseError), lease(spark, str(tmp_path / "lease"), expiry=1):
        time.sleep(0.6)
        table.append(spark.range(1))
    assert not table.exists()


def test_persistent_renewal_failure_cancels_running_job(spark, tmp_path, monkeypatch):
    inject_renewal_failures(monkeypatch, 1000)
    with pytest.raises(Exception, match="cancelled"), lease(
        spark, str(tmp_path), expiry=1
    ):
        spark.range(10**11, numPartitions=1).selectExpr("max(xxhash64(id))").collect()


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    completed = []

    def failing_step():
        raise Stop

    def slow_step():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(Stop):
        run_in_parallel(spark, [failing_step, slow_step])
    assert completed
