"""Streaming loads into the star schema, triggered by file arrivals or object store notifications.

The streams carry only file names. Each micro-batch collects its names to the driver, as Spark does
for any file read, and reads those files in batch mode, so a large file is split across tasks.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.titles import video_of
from playmart.operators.lookup import lookup_join
from playmart.plans.load import Load
from playmart.plans.staging import (
    DEFAULT_RULES,
    OUTCOME_COLUMN,
    STAGED,
    StagingRules,
    classify_hits,
)
from playmart.schemas import (
    BOOLEAN,
    HIT_FIELDS,
    LONG,
    RAW_HITS,
    TEXT,
    TIMESTAMP_NTZ,
    columns,
)
from playmart.session import FILE_LISTING_CONF, SMALL_FILE_READ_CONF, session_defaults
from playmart.sources.arrivals import ObjectStore, decode_file_uri
from playmart.sources.dataset import read_table
from playmart.sources.hit_csv import DEFAULT_OPTIONS, FileOptions, read_literal_paths
from playmart.sources.scratch import snapshot
from playmart.sources.table import BY_BATCH, Table
from playmart.streaming.runner import StreamRun, make_batch_id
from playmart.warehouse import MAIN_LANE, Warehouse, with_batch_id

_FILE_LEDGER_SCHEMA = columns(
    file_id=LONG, first_notice_at=TIMESTAMP_NTZ, lines=LONG, fact_rows=LONG
)
_OBJECT_LEDGER_SCHEMA = columns(
    object_key=TEXT,
    first_notice_at=TIMESTAMP_NTZ,
    found=BOOLEAN,
    records=LONG,
    fact_rows=LONG,
    videos=LONG,
)
_LOCATIONS_SCHEMA = columns(batch_id=TEXT, object_key=TEXT, path=TEXT)


def load_on_arrival(
    file_names: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    rules: StagingRules = DEFAULT_RULES,
    lane: str = MAIN_LANE,
    options: FileOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Run the load pipeline on the CSV files in each micro-batch of ``stream_file_names``.

    Spark assigns each file to one micro-batch and replays an interrupted batch on restart. The
    replay reuses the batch id, so it completes the load and every file is loaded exactly once.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        hits = read_literal_paths(
            warehouse.spark, [file.path for file in batch_df.collect()], options
        )
        Load(warehouse, make_batch_id(batch_df, batch_number), rules, lane).from_hits(
            hits
        )

    return run.start(file_names, process_batch)


def file_ledger(warehouse: Warehouse) -> Table:
    """Return the ledger of files loaded by ``load_on_notice``, partitioned by batch."""
    return warehouse.table("loaded_files", _FILE_LEDGER_SCHEMA, partitioning=BY_BATCH)


def load_on_notice(
    notifications: DataFrame,
    hits_path: str,
    warehouse: Warehouse,
    run: StreamRun,
    rules: StagingRules = DEFAULT_RULES,
    lane: str = MAIN_LANE,
) -> StreamingQuery:
    """Load each notified ``file_id`` once from the Parquet table of raw hits at ``hits_path``."""

    def load_new_keys(keys: DataFrame, batch_id: str) -> DataFrame:
        file_ids = [row.file_id for row in keys.collect()]
        # The predicate is pushed down to the scan, which skips row groups with none of these ids.
        file_filter = F.expr(
            f"file_id IN ({', '.join(f'{file_id}L' for file_id in file_ids)})"
        )
        hits = read_table(warehouse.spark, hits_path, RAW_HITS).filter(file_filter)
        # Hits that cannot be plays are only counted, so blank their text fields before the shuffle.
        is_candidate = F.col("events").isNull() | rules.has_play_code()
        text_columns = {
            name: F.when(is_candidate, F.col(name)).otherwise("")
            for name in HIT_FIELDS.names
        }
        classified_hits = classify_hits(
            hits.withColumns(text_columns).distinct(), rules
        )
        Load(warehouse, batch_id, rules, lane).from_hits(classified_hits)
        play_count = F.count_if(F.col(OUTCOME_COLUMN) == STAGED).alias("fact_rows")
        return classified_hits.groupBy("file_id").agg(
            F.count("*").alias("lines"), play_count
        )

    return _start_ledger_stream(
        notifications, file_ledger(warehouse), run, load_new_keys
    )


def object_ledger(warehouse: Warehouse) -> Table:
    """Return the ledger of objects that ``load_objects_on_notice`` loaded or found missing."""
    return warehouse.table(
        "loaded_objects", _OBJECT_LEDGER_SCHEMA, partitioning=BY_BATCH
    )


def load_objects_on_notice(
    notifications: DataFrame,
    store: ObjectStore,
    warehouse: Warehouse,
    run: StreamRun,
    rules: StagingRules = DEFAULT_RULES,
    lane: str = MAIN_LANE,
    options: FileOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Load the CSV object for each notified ``object_key`` once, ignoring all other objects.

    An object missing from the store at its first notification is recorded as not ``found`` and does
    not block the others. Resolved paths are saved with the checkpoint before loading, so a replay
    loads the same objects even if the store has changed.
    """
    spark = warehouse.spark
    locations = Table(spark, f"{run.checkpoint}/locations", _LOCATIONS_SCHEMA)

    def load_new_keys(keys: DataFrame, batch_id: str) -> DataFrame:
        with session_defaults(spark, FILE_LISTING_CONF | SMALL_FILE_READ_CONF):
            if locations.read().filter(F.col("batch_id") == batch_id).isEmpty():
                locations.replace(
                    with_batch_id(
                        keys.join(store(keys), "object_key", "left"), batch_id
                    )
                )
            resolved_df = locations.read().filter(F.col("path").isNotNull())
            paths = [row.path for row in resolved_df.select("path").collect()]
            hits = classify_hits(read_literal_paths(spark, paths, options), rules)
        Load(warehouse, batch_id, rules, lane).from_hits(hits)
        is_staged = F.col(OUTCOME_COLUMN) == STAGED
        video = F.when(is_staged, video_of(F.col("title")))
        counts = hits.groupBy("file_path").agg(
            F.count("*").alias("records"),
            F.count_if(is_staged).alias("fact_rows"),
            F.count_distinct(video).alias("videos"),
        )
        objects = resolved_df.drop("batch_id").withColumn("found", F.lit(True))
        return objects.join(
            counts, F.col("path") == decode_file_uri("file_path"), "left"
        )

    return _start_ledger_stream(
        notifications, object_ledger(warehouse), run, load_new_keys
    )


def _start_ledger_stream(
    notifications: DataFrame,
    ledger: Table,
    run: StreamRun,
    load_new_keys: Callable[[DataFrame, str], DataFrame],
) -> StreamingQuery:
    """Pass each key to ``load_new_keys`` once and upsert the returned metrics into the ledger.

    The key is the ledger's first column. All new keys in a micro-batch are loaded together and
    recorded only after the load completes. A duplicate notification can only make
    ``first_notice_at`` earlier.
    """
    key = ledger.schema.names[0]

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        by_key = batch_df.filter(F.col(key).isNotNull()).groupBy(key)
        incoming_df = snapshot(
            by_key.agg(F.min("received_at").alias("first_notice_at"))
        )
        ledger_df = ledger.scan()
        existing_df = ledger_df.withColumnRenamed("first_notice_at", "noted_at")
        matched_df = snapshot(lookup_join(existing_df, incoming_df, key, "inner"))
        upserts_df = matched_df.filter(
            F.col("first_notice_at") < F.col("noted_at")
        ).select(ledger_df.columns)
        new_df = snapshot(incoming_df.join(matched_df, key, "left_anti"))
        if not new_df.isEmpty():
            batch_id = make_batch_id(batch_df, batch_number)
            metrics_df = load_new_keys(new_df.select(key), batch_id)
            loaded_df = new_df.join(metrics_df, key, "left").fillna(0).fillna(False)
            upserts_df = upserts_df.union(
                with_batch_id(loaded_df, batch_id).select(ledger_df.columns)
            )
        ledger.upsert(snapshot(upserts_df), [key])

    return run.start(notifications, process_batch)
