"""Test helpers for building small tables and comparing results."""

import threading
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.plans.facts import with_dimension_values
from playmart.schemas import RAW_HITS, STAGED_HITS
from playmart.sources.dataset import SCHEMAS, table_path

at = datetime.fromisoformat

NOON = at("2024-03-05 12:00:00")


class Stop(Exception):
    """Raised to simulate a killed job."""


def make_arrow_table(schema, rows):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_tables(folder, **tables):
    """Write every dataset table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def populate_warehouse(warehouse, **tables):
    dfs = {
        name: make_df(warehouse.spark, SCHEMAS[name], rows)
        for name, rows in tables.items()
    }
    warehouse.import_tables(**dfs)


def raw_hits(spark, *hits, file_id=1):
    """Build a raw hits DataFrame for one file from (date_time, title, events) tuples."""
    return make_df(
        spark,
        RAW_HITS,
        [(file_id, line_no, *hit) for line_no, hit in enumerate(hits, start=1)],
    )


def play(video, time=NOON, platform="iPhone", site="unk"):
    return time, "206", platform, site, video


def make_staged_hits(spark, *plays):
    return make_df(spark, STAGED_HITS, plays)


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset, rounding floats to nine significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def stored_plays(warehouse, *columns):
    """Join the fact table to its dimensions and return the given columns as a multiset."""
    return to_multiset(
        with_dimension_values(warehouse.facts.read(), warehouse.members()).select(
            *columns
        )
    )


def list_data_files(root):
    return {path for path in root.rglob("*.parquet") if path.is_file()}


def run_sql(folder, query):
    """Run a DuckDB query on the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'")
        cursor = conn.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def sql_rows(folder, query):
    return run_sql(folder, query)[1]


@contextmanager
def setting(spark, key, value):
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def count_jvm_calls(spark, func):
    """Run ``func`` and return the number of Py4J calls made to the JVM while it runs."""
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def counting_send(command, *args, **kwargs):
        # Exclude object-release commands, since their timing depends on Python garbage collection.
        calls.append(not command.startswith("m\n"))
        return original_send(command, *args, **kwargs)

    with patch.object(client, "send_command", counting_send):
        func()
    return sum(calls)


def count_rows_read(spark, func):
    """Run ``func`` and return the number of rows Spark reads from files while it runs."""
    jvm_sc = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_sc.dagScheduler().nextStageId()
    func()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_sc.dagScheduler().nextStageId())
    tracked_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_ids
    )


@contextmanager
def lost_shuffles(spark, max_losses=40, interval_seconds=0.2):
    """Simulate executor loss by repeatedly dropping all shuffle output.

    On exit, assert that at least one stage was retried.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stop_event = threading.Event()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()

    def drop_shuffle_output():
        for _ in range(max_losses):
            if not stop_event.wait(interval_seconds):
                map_output_tracker.removeOutputsOnExecutor("driver")

    fault_injector = threading.Thread(target=drop_shuffle_output)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = filter(
        None,
        map(status_tracker.getJobInfo, status_tracker.getJobIdsForGroup(job_group)),
    )
    stages = [
        status_tracker.getStageInfo(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert any(stage and stage.currentAttemptId for stage in stages)


def collect_shuffle_metrics(df):
    """Execute ``df`` and return (records written, bytes per partition) for each shuffle."""

    def walk_plan(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
            records_written = (
                node.shuffle().metrics().apply("shuffleRecordsWritten").value()
            )
            yield records_written, list(node.mapStats().get().bytesByPartitionId())
        if node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{round(value, 12):.9g}")
    return tuple(value) if isinstance(value, list) else value
