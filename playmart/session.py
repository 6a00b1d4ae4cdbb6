"""Spark session setup and concurrent execution of independent Spark jobs."""

import contextvars
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Cap listing parallelism; by default Spark uses one task per new file in a stream.
FILE_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"}
# The default open cost of 4 MB per file would create a task for every 32 small files.
SMALL_FILE_READ_CONF = {"spark.sql.files.openCostInBytes": "128k"}

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing each expression's Python call site for error messages triples the JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **FILE_LISTING_CONF,
}

_MAX_CONCURRENT_JOBS = 16


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, taking master and resources from ``spark-submit`` or ``settings``."""
    conf = {**DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("playmart").config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_in_parallel(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so that small Spark jobs do not leave the cluster idle.

    All steps finish before the first exception is raised, so no writes are in flight when control
    returns to the caller. Steps inherit the caller's job group, leases and scratch scope.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
    return [future.result() for future in futures]
