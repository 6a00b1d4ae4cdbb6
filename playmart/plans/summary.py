"""Daily play counts, updated incrementally per batch without rescanning the fact history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from playmart.functions.times import drop_null_timestamps, extract_date, month_of
from playmart.operators.combine import union_all
from playmart.plans.facts import with_dimension_values
from playmart.schemas import DATE, DIM_PLATFORM, DIM_SITE, LONG, TEXT, columns
from playmart.sources.scratch import scratch_scope, snapshot
from playmart.sources.table import BY_MONTH
from playmart.warehouse import Warehouse

_GRAIN = ["play_day", "platform", "site_name"]
_PLAYS_BY_BATCH = MapType(TEXT, LONG)
_SCHEMA = columns(
    play_day=DATE, platform=TEXT, site_name=TEXT, plays=LONG, merged=_PLAYS_BY_BATCH
)


class DailySummary:
    """Aggregate table of play counts per day, platform and site.

    The ``merged`` column maps each batch id to the plays it added to the row. It is written with
    the count, so retrying a merge that failed between month partitions does not double count.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(
            "daily_summary", _SCHEMA, partitioning=BY_MONTH, time_column="play_day"
        )

    def refresh(self) -> None:
        """Run ``rebuild`` on the warehouse's current fact and dimension tables."""
        with self.warehouse.star_lease():
            dim_dfs = (
                self.warehouse.dimensions[dim].read()
                for dim in (DIM_PLATFORM, DIM_SITE)
            )
            self.rebuild(self.warehouse.facts.scan_by_batch(), *dim_dfs)

    def rebuild(self, facts: DataFrame, platforms: DataFrame, sites: DataFrame) -> None:
        """Recompute the summary from the facts. Required after facts are deleted or restated.

        Rows of archived months are preserved, since no other table has their daily counts. Facts
        with a ``batch_id`` are recorded in ``merged`` under that id.
        """
        if "batch_id" not in facts.columns:
            facts = facts.withColumn("batch_id", F.lit(None).cast(TEXT))
        by_id = _count_daily_plays(facts, "platform_id", "site_id", "batch_id")
        enriched = with_dimension_values(
            by_id, {DIM_PLATFORM: platforms, DIM_SITE: sites}
        )
        by_batch = enriched.groupBy(*_GRAIN, "batch_id").agg(
            F.sum("plays").alias("plays")
        )
        entry = F.when(F.col("batch_id").isNotNull(), F.struct("batch_id", "plays"))
        summary = by_batch.groupBy(_GRAIN).agg(
            F.sum("plays").alias("plays"),
            F.map_from_entries(F.collect_list(entry)).alias("merged"),
        )
        with self.warehouse.star_lease():
            archived = self.warehouse.archive.months()
            active_partitions = [
                {"month_start": month} for month in self.table.months() - archived
            ]
            self.table.replace(
                summary.filter(~month_of("play_day").isin(list(archived))),
                active_partitions,
            )

    def withdraw(self, batch_id: str) -> None:
        """Roll back a batch's counts, rewriting only the affected month partitions."""
        with self.warehouse.star_lease():
            if not self.table.exists():
                return
            batch_plays = F.try_element_at("merged", F.lit(batch_id))
            partitions = self.table.partitions_of(
                self.table.read().filter(batch_plays.isNotNull())
            )
            rollback_columns = {
                "plays": F.col("plays") - F.coalesce(batch_plays, F.lit(0)),
                "merged": F.map_filter("merged", lambda key, _: key != batch_id),
            }
            remaining = self.table.read(partitions).withColumns(rollback_columns)
            self.table.replace(remaining.filter(F.col("plays") > 0), partitions)

    def merge(self, staged: DataFrame, batch_id: str) -> None:
        """Idempotently upsert a staged batch's counts, reading only the affected months."""
        with self.warehouse.star_lease(), scratch_scope(self.warehouse.spark):
            counts = _count_daily_plays(staged, "platform", "site_name")
            batch = snapshot(counts.withColumnRenamed("plays", "offered"))
            partitions = self.table.partitions_of(batch)
            plays, merged, batch_plays = (
                F.first(name, ignorenulls=True)
                for name in ("plays", "merged", "offered")
            )
            is_new = (
                batch_plays.isNotNull()
                & F.try_element_at(merged, F.lit(batch_id)).isNull()
            )
            entry = F.create_map(F.lit(batch_id), batch_plays)
            new_plays = F.coalesce(plays + batch_plays, batch_plays)
            new_merged = F.coalesce(F.map_concat(merged, entry), entry)
            combined = union_all([self.table.read(partitions), batch])
            updated = combined.groupBy(_GRAIN).agg(
                F.when(is_new, new_plays).otherwise(plays).alias("plays"),
                F.when(is_new, new_merged).otherwise(merged).alias("merged"),
            )
            self.table.replace(updated, partitions)

    def effect_of(self, batch_id: str) -> DataFrame:
        """Return the summary with the last merged batch's ``batch_plays`` and ``merge_action``."""
        batch_plays = F.try_element_at("merged", F.lit(batch_id))
        action = (
            F.when(batch_plays.isNull(), "unchanged")
            .when(batch_plays == F.col("plays"), "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(
            *_GRAIN,
            "plays",
            F.coalesce(batch_plays, F.lit(0)).alias("batch_plays"),
            action.alias("merge_action"),
        )


def _count_daily_plays(plays: DataFrame, *keys: str) -> DataFrame:
    day = extract_date("date_time").alias("play_day")
    return (
        drop_null_timestamps(plays).groupBy(day, *keys).agg(F.count("*").alias("plays"))
    )
