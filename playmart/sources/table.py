"""A Parquet table with a declared schema and partitioning.

Rows are replaced using Spark's dynamic partition overwrite, which writes to a staging directory and
swaps the partitions in on commit. A failed job therefore leaves the existing rows intact, and a job
can read the partitions it overwrites. To get the same guarantees, a table without a natural
partition column stores its rows in the single partition ``slot=0``.
"""

import posixpath
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.times import extract_date, hour_of, month_of
from playmart.schemas import DATE, INTEGER, TEXT, columns
from playmart.sources import files
from playmart.sources.lease import check_leases

# A partition spec maps partition columns to values; an omitted column matches any value. Values
# must be dates, numbers, None or strings that need no escaping in a path.
Partition = Mapping[str, object]

ALL_PARTITIONS: Sequence[Partition] = ({},)

BY_BATCH = columns(batch_id=TEXT)
BY_DAY = columns(day=DATE)
BY_MONTH = columns(month_start=DATE)
BY_MONTH_AND_BATCH = columns(month_start=DATE, batch_id=TEXT)
_SINGLE_SLOT = columns(slot=INTEGER)
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. Unlike ``createDataFrame([])``, this starts no Python worker."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*nulls).limit(0)


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table at ``path`` whose data columns are defined by ``schema``.

    Tables that grow over time set ``time_column``. Writes then derive ``month_start`` or ``day``
    from it and rebalance the rows into well-sized, sorted files. Rows are shuffled by hour and
    input partition ID, so a skewed hour is written by as many tasks as read it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: StructType = _SINGLE_SLOT
    time_column: str | None = None

    def exists(self, **partition: object) -> bool:
        """Return whether the table, or the given partition, has been created or written."""
        any_partition = {self.partitioning.names[0]: "*"}
        return any(files.glob(self.spark, self._folder(partition or any_partition)))

    def create(self, **partition: object) -> None:
        """Create a missing table or partition with one empty file, so readers see its schema."""
        if not self.exists(**partition):
            default = 0 if self.partitioning is _SINGLE_SLOT else None
            folder = self._folder(
                dict.fromkeys(self.partitioning.names, default) | partition
            )
            empty_dataframe(self.spark, self.schema).write.mode("append").parquet(
                folder
            )

    def scan(self, partitions: Sequence[Partition] = ALL_PARTITIONS) -> DataFrame:
        """Read the given partitions, including the partition columns."""
        folders = self._scan_roots(partitions)
        if not folders:
            return empty_dataframe(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema)
        return reader.option("basePath", self.path).parquet(*folders)

    def read(self, partitions: Sequence[Partition] = ALL_PARTITIONS) -> DataFrame:
        """Read the given partitions, excluding the partition columns."""
        return self.scan(partitions).select(self.schema.names)

    def has_rows(self, partitions: Sequence[Partition] = ALL_PARTITIONS) -> bool:
        """Return whether any of the given partitions contains a row."""
        return (
            bool(self._scan_roots(partitions)) and not self.scan(partitions).isEmpty()
        )

    def months(self) -> set[date]:
        """Return the first day of each month that has rows."""
        if not self.exists():
            return set()
        return {
            row[0] for row in self.scan().select("month_start").distinct().collect()
        } - {None}

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the partitions ``df`` maps to, collecting one row per partition to the driver."""
        partitions_df = (
            self._with_partition_columns(df).select(self.partitioning.names).distinct()
        )
        return [partition.asDict() for partition in partitions_df.collect()]

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        # With the default attempt ID, this job would also commit a killed job's leftover output.
        options = {
            "mapreduce.job.application.attempt.id": random.SystemRandom().getrandbits(
                31
            )
        }
        self._writer(df).mode("append").options(**options).parquet(self.path)

    def replace(
        self, df: DataFrame, partitions: Sequence[Partition] = ALL_PARTITIONS
    ) -> None:
        """Overwrite the partitions ``df`` maps to and truncate any others in ``partitions``."""
        old_files = [
            next(files.glob(self.spark, f"{folder}/*.parquet"), None)
            for folder in self._find(partitions)
        ]
        writer = self._writer(df).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        # Dynamic overwrite skips partitions that receive no rows, leaving their old files in place.
        for file in old_files:
            if file and files.exists(self.spark, file):
                self._empty(posixpath.dirname(file))

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the top-level partitions ``df`` maps to, with crash recovery.

        Spark's commit deletes a folder before moving the new one in, so a crash in between would
        cause unrecoverable data loss. The rows are therefore staged next to the table first, so
        that ``finish_rewrite`` can replay the write after any interruption.
        """
        check_leases()
        staged_df = self._with_partition_columns(df).select(self._stored_schema.names)
        staged_df.to(self._stored_schema).write.mode("overwrite").parquet(self._spare)
        files.touch(self.spark, f"{self._spare}/_PENDING")
        self.finish_rewrite()

    def is_being_rewritten(self) -> bool:
        """Return whether a ``rewrite`` has been staged but has not yet completed."""
        return files.exists(self.spark, f"{self._spare}/_PENDING")

    def finish_rewrite(self) -> None:
        """Complete a pending ``rewrite``. Writers must call this before reading the table."""
        if not self.is_being_rewritten():
            return
        staged_df = self.spark.read.schema(self._stored_schema).parquet(self._spare)
        top_level_col, *subpartition_cols = self.partitioning.names
        if subpartition_cols:
            for (value,) in staged_df.select(top_level_col).distinct().collect():
                self.truncate({top_level_col: value})
        self.replace(
            staged_df, ALL_PARTITIONS if self.partitioning is _SINGLE_SLOT else []
        )
        files.move(self.spark, f"{self._spare}/_PENDING", f"{self._spare}/_DONE")
        self._empty(self._spare)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], drop: DataFrame | None = None
    ) -> list[Partition]:
        """Upsert ``df`` on the columns ``keys``, and delete the rows whose keys are in ``drop``.

        Keys must be non-null and must not move between partitions. Only the affected partitions are
        read, written and returned. The inputs are evaluated repeatedly, so materialize them first.
        """
        changes_df = (
            df if drop is None else df.unionByName(drop, allowMissingColumns=True)
        )
        if partitions := self.partitions_of(changes_df):
            unchanged_df = self.scan(partitions).join(
                changes_df.select(*keys), list(keys), "left_anti"
            )
            upserts_df = self._with_partition_columns(df).select(unchanged_df.columns)
            self.replace(unchanged_df.union(upserts_df), partitions)
        return partitions

    def truncate(self, partition: Partition) -> None:
        """Delete a partition's rows, with one write per folder at the deepest specified level."""
        names = self.partitioning.names
        depth = 1 + max(map(names.index, partition))
        pattern = self._folder(
            {name: partition.get(name, "*") for name in names[:depth]}
        )
        for folder in files.glob(self.spark, pattern):
            self._empty(folder, partitioned_by=names[depth:])

    @property
    def _spare(self) -> str:
        folder, name = posixpath.split(self.path)
        return posixpath.join(folder, "_rewrites", name)

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, *self.partitioning])

    def _with_partition_columns(self, df: DataFrame) -> DataFrame:
        if self.partitioning is _SINGLE_SLOT:
            return df.withColumn("slot", F.lit(0))
        if self.partitioning is BY_DAY:
            return df.withColumn("day", extract_date(self.time_column))
        if self.time_column:
            return df.withColumn("month_start", month_of(self.time_column))
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        check_leases()
        stored_schema = self._stored_schema
        partitioned_by = self.partitioning.names
        df = (
            self._with_partition_columns(df)
            .select(stored_schema.names)
            .to(stored_schema)
        )
        if self.time_column:
            df = (
                df.withColumn(
                    "_lot", F.hash(hour_of(self.time_column), F.spark_partition_id())
                )
                .hint("rebalance", "_lot")
                .drop("_lot")
                .sortWithinPartitions(*partitioned_by, self.time_column)
            )
        return df.write.partitionBy(*partitioned_by)

    def _empty(self, folder: str, partitioned_by: Sequence[str] = ()) -> None:
        check_leases()
        empty_df = empty_dataframe(self.spark, self._stored_schema)
        writer = empty_df.select(*self.schema.names, *partitioned_by).write
        writer = writer.partitionBy(*partitioned_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(folder)

    def _folder(self, partition: Partition) -> str:
        segments = (
            f"{name}={_NULL_PARTITION_VALUE if value is None else value}"
            for name, value in partition.items()
        )
        return posixpath.join(self.path, *segments)

    def _scan_roots(self, partitions: Sequence[Partition]) -> list[str]:
        """Return the paths to read. Full scans use the table root so Spark lists it in parallel."""
        return (
            [self.path]
            if partitions is ALL_PARTITIONS and self.exists()
            else self._find(partitions)
        )

    def _find(self, partitions: Sequence[Partition]) -> list[str]:
        wildcards = dict.fromkeys(self.partitioning.names, "*")
        patterns = {
            self._folder({**wildcards, **partition}) for partition in partitions
        }
        return sorted(
            {path for pattern in patterns for path in files.glob(self.spark, pattern)}
        )
