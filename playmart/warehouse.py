"""The star schema and its metadata tables, stored as Parquet directories under one root."""

import logging
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from playmart.functions.times import drop_null_timestamps, extract_date
from playmart.operators.combine import count_by_key_per_table, union_all
from playmart.operators.sizing import fits_broadcast
from playmart.schemas import (
    DIM_DATE,
    DIMENSIONS,
    LONG,
    REJECTED_HITS,
    STAGED_HITS,
    TEXT,
    Dimension,
    DimensionFrames,
    columns,
)
from playmart.session import run_in_parallel
from playmart.sources.dataset import table_path
from playmart.sources.fact_table import FactTable
from playmart.sources.lease import lease
from playmart.sources.table import BY_BATCH, BY_MONTH, BY_MONTH_AND_BATCH, Table

log = logging.getLogger(__name__)

MAIN_LANE = "main"

_ARCHIVED_PLAYS_SCHEMA = columns(
    platform_id=LONG, site_id=LONG, video_id=LONG, plays=LONG
)
_RETIRED_KEYS_SCHEMA = columns(dimension=TEXT, highest_id=LONG)
_FINISHED_BATCHES_SCHEMA = columns(finished_at=TimestampType())


def checked_name(name: str) -> str:
    """Validate and return a batch id or lane name, both of which are used in directory names."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(
            f"{name!r} must be letters and digits, with '.', '_' or '-' among them"
        )
    return name


def with_batch_id(df: DataFrame, batch_id: str) -> DataFrame:
    """Add a ``batch_id`` column identifying the batch that writes the rows."""
    return df.withColumn("batch_id", F.lit(checked_name(batch_id)))


class Warehouse:
    """The warehouse tables stored under ``root``.

    * ``staging`` holds one batch per *lane* partition. Loads in different lanes stage concurrently.
    * ``deltas`` hold the distinct values of the batch that was last loaded into ``dimensions``.
    * The date dimension is partitioned by month, so a load reads only the months in its batch.
    * ``facts`` is partitioned by month and batch, so a retried batch overwrites its own rows.
    * ``quarantine`` holds the malformed hits from each batch.
    * ``finished_batches`` records the batches that were fully loaded.
    * ``archive`` holds monthly totals of the facts that are past their retention period.
    * ``retired_keys`` stores the id high-water mark of deleted members, so ids are never reused.

    Writers that need several leases acquire them in this order: batch, lane, star.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging = self.table(
            "staged_hits", STAGED_HITS, partitioning=columns(lane=TEXT)
        )
        self.deltas = {
            dim: self.table(dim.delta_table, dim.delta_schema) for dim in DIMENSIONS
        }
        self.dimensions = {dim: self.table(dim.table, dim.schema) for dim in DIMENSIONS}
        self.dimensions[DIM_DATE] = self.table(
            DIM_DATE.table,
            DIM_DATE.schema,
            partitioning=BY_MONTH,
            time_column="date_time",
        )
        self.facts = FactTable.at(spark, table_path(self.root, "fact_plays"))
        self.quarantine = self.table(
            "rejected_hits", REJECTED_HITS, partitioning=BY_BATCH
        )
        self.finished_batches = self.table(
            "finished_batches", _FINISHED_BATCHES_SCHEMA, partitioning=BY_BATCH
        )
        self.archive = self.table(
            "archived_plays", _ARCHIVED_PLAYS_SCHEMA, partitioning=BY_MONTH_AND_BATCH
        )
        self.retired_keys = self.table("retired_keys", _RETIRED_KEYS_SCHEMA)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open the warehouse at ``root``. Raise if missing, so a typo is not read as empty data."""
        warehouse = cls(spark, root)
        if any(table.is_being_rewritten() for table in warehouse._rewritable_tables()):
            with warehouse.star_lease():
                log.info("Finished the rewrite of a table of %s", root)
        if not warehouse.facts.exists():
            raise FileNotFoundError(f"There is no warehouse at {root}")
        return warehouse

    def table(self, name: str, schema: StructType, **layout) -> Table:
        """Return a table under this warehouse's root."""
        return Table(self.spark, table_path(self.root, name), schema, **layout)

    def star_tables(self) -> dict[str, Table]:
        """Return the ten star schema tables, keyed by name."""
        return {
            "staged_hits": self.staging,
            **{
                dimension.delta_table: table for dimension, table in self.deltas.items()
            },
            **{dimension.table: table for dimension, table in self.dimensions.items()},
            "fact_plays": self.facts,
        }

    def initialize(self) -> None:
        """Create any missing star schema tables, leaving existing tables unchanged."""
        if missing := [
            table for table in self.star_tables().values() if not table.exists()
        ]:
            with self.star_lease():
                run_in_parallel(self.spark, [table.create for table in missing])

    def import_tables(self, **source_dfs: DataFrame) -> None:
        """Import tables from an existing star schema by name. The target tables must be empty.

        Imported facts have a null batch id, so no load can overwrite them.
        """
        tables = self.star_tables()
        metadata_columns = {
            "lane": F.lit(MAIN_LANE),
            "batch_id": F.lit(None).cast(TEXT),
        }

        def import_table(name: str) -> None:
            tables[name].append(source_dfs[name].withColumns(metadata_columns))
            # Appending an empty DataFrame leaves no directory, so create it explicitly.
            if tables[name] is self.staging:
                self.staging.create(lane=MAIN_LANE)
            else:
                tables[name].create()

        with self.star_lease():
            if non_empty := [name for name in source_dfs if tables[name].has_rows()]:
                raise FileExistsError(
                    f"{self.root} already has rows in {', '.join(non_empty)}"
                )
            run_in_parallel(
                self.spark, [partial(import_table, name) for name in source_dfs]
            )

    def publish(self, database: str) -> None:
        """Register the star schema tables as views in a database of the session's catalog.

        The views read the directories directly, so loads do not need to register partitions.
        """
        if not re.fullmatch(r"\w+", database):
            raise ValueError(f"{database!r} is no plain database name")
        self.initialize()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name, table in self.star_tables().items():
            select_sql = (
                f"SELECT {', '.join(table.schema.names)} FROM parquet.`{table.path}`"
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {select_sql}")

    def describe(self) -> DataFrame:
        """Return one row per stored column of the star schema tables, with table row counts."""

        def describe_table(name: str, table: Table) -> DataFrame:
            metadata_columns = [*table.partitioning.names, "merged_from"]
            stored_df = self.spark.read.parquet(table.path).drop(*metadata_columns)
            fields = [
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.lit(ordinal).alias("ordinal"),
                    F.lit(field.dataType.simpleString()).alias("data_type"),
                )
                for ordinal, field in enumerate(stored_df.schema, start=1)
            ]
            row_count_df = stored_df.agg(
                F.lit(name).alias("table_name"), F.count("*").alias("table_rows")
            )
            return row_count_df.select(
                "table_name", F.inline(F.array(*fields)), "table_rows"
            )

        tasks = [
            partial(describe_table, *entry) for entry in self.star_tables().items()
        ]
        return union_all(run_in_parallel(self.spark, tasks))

    def batches(self) -> DataFrame:
        """Return the fact row count, rejected hit count and completion status of each batch."""
        counts = count_by_key_per_table(
            ["batch_id"],
            fact_rows=self.facts.scan_by_batch(),
            rejected_hits=self.quarantine.scan(),
            finished=self.finished_batches.scan(),
        )
        return counts.withColumn("finished", F.col("finished") > 0)

    def members(self) -> DimensionFrames:
        """Return the current rows of all four dimensions."""
        return {dimension: table.read() for dimension, table in self.dimensions.items()}

    def members_near(self, dimension: Dimension, plays: DataFrame) -> DataFrame:
        """Return a superset of the dimension rows that ``plays`` can join to.

        A large date dimension is pruned to the dates in ``plays``, so load cost scales with the
        batch rather than the history. An outlier timestamp in 1970 adds one day, not fifty years.
        """
        table = self.dimensions[dimension]
        members = table.read()
        if dimension != DIM_DATE or fits_broadcast(members):
            return members
        date_col = extract_date("date_time")
        dates = [
            date
            for (date,) in drop_null_timestamps(plays)
            .select(date_col)
            .distinct()
            .collect()
        ]
        partitions = [
            {"month_start": month_start}
            for month_start in {date.replace(day=1) for date in dates}
        ]
        return table.read(partitions).filter(date_col.isin(dates))

    @contextmanager
    def staged_batch(self, lane: str = MAIN_LANE) -> Iterator[DataFrame]:
        """Yield the batch staged in a lane, holding its lease so no other writer can replace it."""
        with self.lane_lease(lane):
            if not self.staging.exists(lane=lane):
                raise FileNotFoundError(
                    f"Nothing was ever staged in lane {lane} of {self.root}"
                )
            yield self.staging.read([{"lane": lane}])

    def is_finished(self, batch_id: str) -> bool:
        """Return whether a batch is recorded as fully loaded."""
        return self.finished_batches.has_rows([{"batch_id": checked_name(batch_id)}])

    def mark_finished(self, batch_id: str) -> None:
        """Record a batch as fully loaded, so that loading it again is a no-op."""
        entry = self.spark.sql("SELECT current_timestamp() AS finished_at")
        self.finished_batches.replace(
            with_batch_id(entry, batch_id), [{"batch_id": batch_id}]
        )

    def batch_lease(self, batch_id: str) -> AbstractContextManager[None]:
        """Return an exclusive lease on a batch, as duplicate triggers may load it concurrently."""
        return lease(self.spark, f"{self.root}/_leases/batch-{checked_name(batch_id)}")

    def lane_lease(self, lane: str) -> AbstractContextManager[None]:
        """Return an exclusive lease on a staging lane."""
        return lease(self.spark, f"{self.root}/_leases/lane-{checked_name(lane)}")

    @contextmanager
    def star_lease(self) -> Iterator[None]:
        """Hold the exclusive write lease on dimensions and facts, finishing pending rewrites first."""
        with lease(self.spark, f"{self.root}/_leases/star") as newly_acquired:
            if newly_acquired:
                for table in self._rewritable_tables():
                    table.finish_rewrite()
            yield

    def _rewritable_tables(self) -> list[Table]:
        return [*self.dimensions.values(), self.facts]
