"""The fact table, partitioned by month and batch, with compaction of completed batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.operators.lookup import lookup_join
from playmart.schemas import FACT_PLAYS, TEXT, columns
from playmart.sources.table import BY_MONTH_AND_BATCH, ALL_PARTITIONS, Partition, Table

# Reserved batch_id for compacted partitions; it cannot collide with a real batch id.
_MERGED_SUFFIX = "-merged"


class FactTable(Table):
    """Fact table whose ``merged_from`` is the original batch id for compacted rows, else null."""

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "FactTable":
        return cls(spark, path, FACT_PLAYS, BY_MONTH_AND_BATCH, time_column="date_time")

    def scan_by_batch(
        self, partitions: Sequence[Partition] = ALL_PARTITIONS
    ) -> DataFrame:
        """Like ``scan``, but restore the original ``batch_id`` of compacted rows."""
        batch_id = F.coalesce("merged_from", "batch_id")
        return (
            self.scan(partitions).withColumn("batch_id", batch_id).drop("merged_from")
        )

    def merge_folders(self, batches: DataFrame) -> None:
        """Compact the given ``batch_id`` values into one partition per month.

        A month is rewritten only if that reduces its partition count.
        """

        def scan_with_target(partitions: Sequence[Partition]) -> DataFrame:
            batch_targets = batches.withColumn("target", F.lit(_MERGED_SUFFIX))
            df = lookup_join(self.scan(partitions), batch_targets, "batch_id")
            return df.withColumn("target", F.coalesce("target", "batch_id"))

        partition_targets = (
            scan_with_target(ALL_PARTITIONS)
            .select("month_start", "batch_id", "target")
            .distinct()
        )
        partition_counts = (
            partition_targets.filter(F.col("target") == _MERGED_SUFFIX)
            .groupBy("month_start")
            .count()
        )
        if (
            months := partition_counts.filter(F.col("count") > 1)
            .select("month_start")
            .collect()
        ):
            needs_move = F.col("target") != F.col("batch_id")
            source_batch_id = F.when(needs_move, F.col("batch_id")).otherwise(
                F.col("merged_from")
            )
            df = scan_with_target([month.asDict() for month in months])
            self.rewrite(
                df.withColumns(
                    {"merged_from": source_batch_id, "batch_id": F.col("target")}
                )
            )

    def drop_batch(self, batch_id: str) -> None:
        """Delete a batch's rows from its own partitions and from compacted partitions."""
        self.truncate({"batch_id": batch_id})
        if self.exists(month_start="*", batch_id=_MERGED_SUFFIX):
            is_from_batch = F.col("merged_from").eqNullSafe(batch_id)
            if affected_partitions := self.partitions_of(
                self.scan([{"batch_id": _MERGED_SUFFIX}]).filter(is_from_batch)
            ):
                self.replace(
                    self.scan(affected_partitions).filter(~is_from_batch),
                    affected_partitions,
                )

    @property
    def _stored_schema(self) -> StructType:
        return StructType(
            [*self.schema, *columns(merged_from=TEXT), *self.partitioning]
        )

    def _with_partition_columns(self, df: DataFrame) -> DataFrame:
        if "merged_from" not in df.columns:
            df = df.withColumn("merged_from", F.lit(None).cast(TEXT))
        return super()._with_partition_columns(df)
