"""Replay stored tables through streaming jobs for backfills or test runs.

Every row is delivered exactly once and unchanged. Rows arrive in rounds, out of event-time order.
The job stops after each round and resumes from its checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.sizing import estimate_task_count
from playmart.session import FILE_LISTING_CONF, run_in_parallel, session_defaults
from playmart.sources import files
from playmart.sources.arrivals import stream_file_names
from playmart.sources.dataset import stream_table
from playmart.sources.hit_csv import write_hit_files
from playmart.sources.scratch import scratch_path
from playmart.streaming.runner import StreamRun

NUM_REPLAY_ROUNDS = 2
# A micro-batch reads whole files, so file size must not grow with the table.
_ROWS_PER_FILE = 100_000
# One concurrent writer per round, plus a spare, lets tasks skip sorting by the partition column.
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(NUM_REPLAY_ROUNDS + 1)
}


class TableFeed:
    """Replay source that delivers stored rows to a new ``inbox`` directory as Parquet files."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        self.rows = rows
        self.inbox = scratch_path(self.spark, "inbox")
        self._waiting = scratch_path(self.spark, "waves")

    def stream(self, bytes_per_batch: int | None = None) -> DataFrame:
        """Read the inbox as a streaming DataFrame."""
        return stream_table(self.spark, self.inbox, self.rows.schema, bytes_per_batch)

    def prepare(self) -> None:
        """Write the files for all rounds in one pass, hash-partitioning on the first column."""
        round_index = F.pmod(F.xxhash64(self.rows.columns[0]), NUM_REPLAY_ROUNDS)
        self._write(self.rows.withColumn("wave", round_index))
        files.make_folder(self.spark, self.inbox)

    def deliver(self, round_index: int) -> None:
        """Move all files for one round into the inbox at once."""
        partition_dir = f"{self._waiting}/wave={round_index}"
        if files.exists(self.spark, partition_dir):
            files.move(self.spark, partition_dir, f"{self.inbox}/{round_index}")

    def _write(self, rows: DataFrame) -> None:
        writer = rows.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
        writer.partitionBy("wave").parquet(self._waiting)


class HitFileFeed(TableFeed):
    """Replay source that delivers each stored hit file (``file_id``, ``body``) as a CSV file."""

    def stream(self) -> DataFrame:
        """Stream the names of the files that arrive in the inbox."""
        return stream_file_names(self.spark, self.inbox)

    def _write(self, rows: DataFrame) -> None:
        write_hit_files(rows, self._waiting, partition_by=["wave"])


class LandedFileFeed(HitFileFeed):
    """Replay source that partitions hit files by the hour of their ``landed_at``."""

    def _write(self, rows: DataFrame) -> None:
        hour = F.translate(F.col("landed_at").cast("string").substr(1, 13), " ", "T")
        write_hit_files(
            rows.withColumn("landed", hour), self._waiting, ["wave", "landed"]
        )


def replay(
    feeds: Sequence[TableFeed], start_query: Callable[[StreamRun], StreamingQuery]
) -> None:
    """Replay all feeds through the job launched by ``start_query``. List the largest feed first."""
    spark = feeds[0].spark
    # Spark cannot adapt the number of state partitions, so derive it from the known input size.
    num_partitions = str(estimate_task_count(feeds[0].rows))
    defaults = {**FILE_LISTING_CONF, "spark.sql.shuffle.partitions": num_partitions}
    with session_defaults(spark, _CONCURRENT_WRITERS_CONF):
        run_in_parallel(spark, [feed.prepare for feed in feeds])
    run = StreamRun(scratch_path(spark, "checkpoint"))
    for round_index in range(NUM_REPLAY_ROUNDS):
        for feed in feeds:
            feed.deliver(round_index)
        with session_defaults(spark, defaults):
            start_query(run).awaitTermination()
