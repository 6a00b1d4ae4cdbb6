"""Deduplicate a stream of hits, no matter how late the duplicates arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.schemas import HIT_FIELDS
from playmart.session import get_shuffle_partitions
from playmart.sources.table import BY_BATCH, Table
from playmart.streaming.runner import StreamRun, make_batch_id
from playmart.warehouse import with_batch_id

# Hits take about 30 times as much space in a task's hash tables as they do in Parquet.
_BYTES_PER_TASK = 16 * 1024 * 1024
_STATE_STORE_CONF = {
    # Nearly every hit changes the state, so a restart would reinsert every hit in the changelog.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # The state is as large as the output, and a restart needs only its latest versions.
    "spark.sql.streaming.minBatchesToRetain": "2",
}


def distinct_hits_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``pass_hits_once``, partitioned by micro-batch."""
    return Table(spark, path, HIT_FIELDS, BY_BATCH)


def bytes_per_batch(spark: SparkSession) -> int:
    """Return how many bytes of backlog a ``pass_hits_once`` micro-batch should read.

    Nearly all hits are distinct, so a task holds its entire share of a micro-batch in memory. That
    share depends on the number of cores or shuffle partitions, whichever is smaller.
    """
    return _BYTES_PER_TASK * min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )


def pass_hits_once(hits: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    """Append hits to ``table``, deduplicated on raw ``date_time``, ``title`` and ``events``.

    Streaming ``dropDuplicates`` shuffles every duplicate of a hit to the same task. An aggregation
    combines duplicates before the shuffle, so this tracks each hit's earliest and latest arrival
    instead. In a stream, ``current_timestamp`` is the logged micro-batch timestamp, even on replay,
    so the two are equal only in the micro-batch where the hit first appears.

    Limit reads of ``hits`` with ``bytes_per_batch`` so task memory does not grow with the backlog.
    """
    arrivals = (
        hits.withColumn("arrival", F.current_timestamp())
        .groupBy(HIT_FIELDS.names)
        .agg((F.min("arrival") == F.max("arrival")).alias("is_new"))
    )

    def write_new_hits(batch_df: DataFrame, batch_number: int) -> None:
        batch_id = make_batch_id(batch_df, batch_number)
        table.replace(
            with_batch_id(batch_df.filter("is_new"), batch_id), [{"batch_id": batch_id}]
        )

    return replace(run, defaults={**_STATE_STORE_CONF, **run.defaults}).start(
        arrivals, write_new_hits
    )
