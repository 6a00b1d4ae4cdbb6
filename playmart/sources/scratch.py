"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playmart.session import session_defaults
from playmart.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Without this, shuffle files stay on the executors until the application runs garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_shared_folder_lock = threading.Lock()
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a folder that lasts as long as it does.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            temp_folder = tempfile.mkdtemp(prefix="playmart-")
            atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
            sc.setCheckpointDir(temp_folder)
            folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the innermost active ``scratch_scope``, or else the shared folder."""
    return f"{_current_scope.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created within the block on exit."""
    with files.temporary_path(spark, get_shared_folder(spark)) as folder:
        token = _current_scope.set(folder)
        try:
            yield
        finally:
            _current_scope.reset(token)


def snapshot(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a scratch table and return that table.

    Like ``checkpoint()``, this truncates the lineage and survives executor loss. It also provides
    size statistics, which Spark needs to choose broadcast joins downstream.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "snapshot")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def snapshot_partitioned(
    df: DataFrame, partition_column: str, max_partitions: int
) -> DataFrame:
    """Return a ``snapshot`` partitioned by a column with up to ``max_partitions`` distinct values.

    Filters on ``partition_column`` benefit from partition pruning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "snapshot")
    # Allow one writer per partition, plus one extra, so tasks need not sort rows by partition.
    with session_defaults(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(max_partitions + 1)}
    ):
        df.write.partitionBy(partition_column).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def snapshot_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Snapshot the result of ``build_df`` and delete its intermediate scratch and shuffle files."""
    path = scratch_path(spark, "snapshot")
    with scratch_scope(spark), session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
