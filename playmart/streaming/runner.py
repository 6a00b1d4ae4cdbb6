"""Helpers for running streaming queries with a ``foreachBatch`` sink."""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playmart.schemas import LONG, columns
from playmart.session import session_defaults
from playmart.sources.scratch import scratch_scope, snapshot
from playmart.sources.table import Table

_STATE_STORE_CONF = {
    # State is unbounded without a watermark, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available input and terminates; the next run resumes from the same ``checkpoint``.

    ``defaults`` are Spark settings for this query only, applied unless set on the session.
    """

    checkpoint: str
    interval: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict, hash=False)

    def start(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its number.

        Aggregations emit only changed rows (update mode). Scratch data created by ``write_batch``
        is removed when it returns.
        """

        def write_in_scope(batch_df: DataFrame, batch_number: int) -> None:
            with scratch_scope(stream_df.sparkSession):
                write_batch(batch_df, batch_number)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(write_in_scope)
        # A streaming query copies the session's configuration when it starts.
        with _stream_start_lock, session_defaults(
            stream_df.sparkSession, {**_STATE_STORE_CONF, **self.defaults}
        ):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )

    def mirror(
        self, totals: DataFrame, table: Table, key_columns: Sequence[str]
    ) -> StreamingQuery:
        """Keep ``table`` in sync with a streaming aggregate that is unique on ``key_columns``.

        Spark emits the totals that each micro-batch changed. These are running totals rather than
        increments, so upserting them again after a restart is idempotent.
        """
        return self.start(
            totals,
            lambda updates_df, _: table.upsert(snapshot(updates_df), key_columns),
        )

    def once(
        self,
        spark: SparkSession,
        batch_number: int,
        schema: StructType,
        compute: Callable[[], DataFrame],
    ) -> DataFrame:
        """Journal and return the result of ``compute`` for a micro-batch, reusing it on retries.

        Use this for updates that increment a table's existing counts, where recomputing the result
        would double-count.
        """
        journal_schema = StructType([*schema, *columns(micro_batch=LONG)])
        journal = Table(spark, f"{self.checkpoint}/changes", journal_schema)
        if (
            not journal.exists()
            or journal.read().filter(F.col("micro_batch") == batch_number).isEmpty()
        ):
            journal.replace(compute().withColumn("micro_batch", F.lit(batch_number)))
        return journal.read().drop("micro_batch")


def make_batch_id(batch_df: DataFrame, batch_number: int) -> str:
    """Return a warehouse batch id that is unique to this micro-batch and stable across replays.

    Batch numbers restart at 0 with a new checkpoint, so the id includes the streaming query id.
    """
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError("Only a running stream can name its micro-batch")
    return f"stream-{query_id}-{batch_number}"
