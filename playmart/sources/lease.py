"""Mutual exclusion between writers, including across applications, using lock files.

A writer creates its own lock file in the lease folder and then lists the folder. It acquires the
lease if no other lock file is active; otherwise it removes its file and retries. Of two concurrent
writers, at least one sees the other's lock file, so the storage needs only list-after-write
consistency, not atomic renames. The holder renews its lock file periodically, so a killed writer's
lock simply expires. A holder that cannot renew aborts well before expiry: its jobs are cancelled
and further writes are rejected.
"""

import logging
import random
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from playmart.sources import files

log = logging.getLogger(__name__)

EXPIRY_SECONDS = 300
ACQUIRE_TIMEOUT_SECONDS = 12 * 3600
_INITIAL_BACKOFF_SECONDS = 0.1
_MAX_BACKOFF_SECONDS = 15

# Maps the folder of each held lease to a callback that checks whether it has expired.
_held_leases: ContextVar[Mapping[str, Callable[[], bool]]] = ContextVar(
    "held_leases", default={}
)


class LeaseError(RuntimeError):
    """Raised when acquiring a lease times out or a held lease expires."""


@contextmanager
def lease(
    spark: SparkSession,
    folder: str,
    expiry: float = EXPIRY_SECONDS,
    patience: float = ACQUIRE_TIMEOUT_SECONDS,
) -> Iterator[bool]:
    """Hold the lease in ``folder`` for the block, yielding whether it was newly acquired.

    The lease is reentrant. ``patience`` is the acquisition timeout in seconds.
    """
    if folder in _held_leases.get():
        yield False
        return
    deadline = time.monotonic() + patience
    backoff = _INITIAL_BACKOFF_SECONDS
    while True:
        with files.temporary_path(spark, folder) as lock_file:
            if _is_only_active_lock_file(spark, lock_file, expiry):
                with _hold_lease(spark, folder, lock_file, expiry):
                    yield True
                return
        if time.monotonic() > deadline:
            raise LeaseError(
                f"Another writer still holds {folder} after {patience} seconds"
            )
        log.debug("Waiting for the writer that holds %s", folder)
        time.sleep(random.uniform(backoff, 2 * backoff))
        backoff = min(backoff * 1.1, _MAX_BACKOFF_SECONDS)


def check_leases() -> None:
    """Raise ``LeaseError`` if any lease held by the caller has expired."""
    for folder, is_expired in _held_leases.get().items():
        if is_expired():
            raise LeaseError(f"The lease {folder} lapsed; another writer may take it")


def _is_only_active_lock_file(
    spark: SparkSession, lock_file: str, expiry: float
) -> bool:
    files.touch(spark, lock_file)
    folder, name = lock_file.rsplit("/", 1)
    mtimes = files.get_modification_times(spark, folder)
    now = mtimes.pop(name)
    return all(now - mtime > expiry for mtime in mtimes.values())


@contextmanager
def _hold_lease(
    spark: SparkSession, folder: str, lock_file: str, expiry: float
) -> Iterator[None]:
    released, expired, renewed_at = (
        threading.Event(),
        threading.Event(),
        time.monotonic(),
    )
    sc, job_tag = spark.sparkContext, lock_file.rsplit("/", 1)[1]

    def is_expired() -> bool:
        if time.monotonic() - renewed_at > expiry / 2:
            expired.set()
        return expired.is_set()

    def renew() -> None:
        nonlocal renewed_at
        while not released.wait(expiry / 10):
            if is_expired():
                sc.cancelJobsWithTag(job_tag)
                continue
            try:
                attempted_at = time.monotonic()
                files.touch(spark, lock_file)
                renewed_at = attempted_at
            except (OSError, Py4JError):
                log.warning(
                    "Could not renew the lease %s; trying again", folder, exc_info=True
                )

    token = _held_leases.set({**_held_leases.get(), folder: is_expired})
    sc.addJobTag(job_tag)
    with ThreadPoolExecutor(max_workers=1) as pool:
        pool.submit(renew)
        try:
            yield
            check_leases()
        finally:
            released.set()
            _held_leases.reset(token)
            sc.removeJobTag(job_tag)
