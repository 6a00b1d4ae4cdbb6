"""Fact table maintenance: restatement, retention and compaction."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.counting import total
from playmart.functions.times import drop_null_timestamps, extract_date
from playmart.operators.combine import union_all
from playmart.operators.lookup import lookup_join
from playmart.plans.dimensions import add_members
from playmart.plans.facts import fact_rows, require_unarchived_months
from playmart.schemas import DIMENSIONS, FACT_PLAYS, LONG, Dimension, columns
from playmart.session import run_in_parallel
from playmart.sources.scratch import scratch_scope, snapshot
from playmart.sources.table import BY_MONTH, Table
from playmart.warehouse import Warehouse, with_batch_id

COMPACT_PLAYS = StructType([*FACT_PLAYS, *columns(plays=LONG)])

_MONTHLY_GRAIN = ["month_start", "platform_id", "site_id", "video_id"]


def restate_days(warehouse: Warehouse, staged: DataFrame, batch_id: str) -> None:
    """Overwrite the facts for every day in the staged batch with that batch's plays.

    Each play with a timestamp produces exactly one fact row, using the lowest id when members are
    duplicated. Only affected partitions are rewritten, in a single write. Idempotent.
    """
    fact_table = warehouse.facts
    plays_df = drop_null_timestamps(staged)
    with warehouse.star_lease(), scratch_scope(warehouse.spark):
        day = extract_date("date_time").alias("day")
        days_df = snapshot(plays_df.select(day).distinct())
        months = require_unarchived_months(warehouse, days_df.toDF("date_time"))
        steps = [
            partial(_ensure_canonical_members, warehouse, dim, plays_df)
            for dim in DIMENSIONS
        ]
        dim_dfs = dict(zip(DIMENSIONS, run_in_parallel(warehouse.spark, steps)))
        restated_df = with_batch_id(fact_rows(plays_df, dim_dfs), batch_id)

        stale_df = lookup_join(
            fact_table.scan(months).select("*", day), days_df, "day", "left_semi"
        )
        batch_partitions = [{**month, "batch_id": batch_id} for month in months]
        affected_partitions = fact_table.partitions_of(stale_df) + batch_partitions
        unchanged_df = lookup_join(
            fact_table.scan(affected_partitions).select("*", day),
            days_df,
            "day",
            "left_anti",
        )
        fact_table.replace(union_all([unchanged_df, restated_df]), affected_partitions)


def archive_old_plays(warehouse: Warehouse, retention_months: int = 6) -> None:
    """Roll up facts older than the last ``retention_months`` full months into monthly totals.

    Retention is measured from the month of the latest play. The archive is partitioned by month and
    batch, and facts are deleted only after their totals are written. A retry skips partitions that
    are already archived, so no play is lost or double-counted.
    """
    fact_table = warehouse.facts
    archive_table = warehouse.archive
    with warehouse.star_lease(), scratch_scope(warehouse.spark):
        months = fact_table.months()
        expired_months = (
            month
            for month in months
            if _months_between(month, max(months)) > retention_months
        )
        expired_partitions = [{"month_start": month} for month in expired_months]
        if not expired_partitions:
            return
        partition_cols = archive_table.partitioning.names
        archived_df = snapshot(
            archive_table.scan(expired_partitions).select(partition_cols).distinct()
        )
        by_month = fact_table.scan_by_batch(expired_partitions).groupBy(
            "batch_id", *_MONTHLY_GRAIN
        )
        totals_df = by_month.agg(F.count("*").alias("plays"))
        join_cond = [
            totals_df[name].eqNullSafe(archived_df[name]) for name in partition_cols
        ]
        archive_table.replace(totals_df.join(archived_df, join_cond, "left_anti"), [])
        run_in_parallel(
            warehouse.spark,
            [partial(fact_table.truncate, month) for month in expired_partitions],
        )


def merge_batch_folders(warehouse: Warehouse) -> None:
    """Compact the partitions of all finished batches within each month of the fact table.

    Every load adds a partition directory to each month it covers, which slows down reads. The rows
    are unchanged, and a merged batch can still be rolled back.
    """
    with warehouse.star_lease(), scratch_scope(warehouse.spark):
        finished_batches_df = snapshot(
            warehouse.finished_batches.scan().select("batch_id")
        )
        warehouse.facts.merge_folders(finished_batches_df)


def compact_facts(facts_df: DataFrame, path: str) -> Table:
    """Aggregate identical fact rows into a ``plays`` count and write them to ``path`` by month."""
    table = Table(
        facts_df.sparkSession, path, COMPACT_PLAYS, BY_MONTH, time_column="date_time"
    )
    table.replace(facts_df.groupBy(FACT_PLAYS.names).agg(F.count("*").alias("plays")))
    actual = table.read().agg(total("plays")).first()[0]
    expected = facts_df.count()
    if actual != expected:
        raise RuntimeError(
            f"{path} holds {actual} plays, but the facts have {expected} rows"
        )
    return table


def monthly_plays(warehouse: Warehouse) -> DataFrame:
    """Return play counts by month, dimension keys and storage ``tier`` ('archive' or 'detail')."""
    archived_df = warehouse.archive.scan().withColumn("tier", F.lit("archive"))
    detail_df = warehouse.facts.scan().withColumns(
        {"tier": F.lit("detail"), "plays": F.lit(1)}
    )
    combined_df = union_all([archived_df, detail_df])
    return combined_df.groupBy(*_MONTHLY_GRAIN, "tier").agg(
        F.sum("plays").alias("plays")
    )


def _ensure_canonical_members(
    warehouse: Warehouse, dimension: Dimension, plays: DataFrame
) -> DataFrame:
    """Insert missing members for ``plays``, and return the member with the lowest id per value."""
    add_members(warehouse, dimension, plays.select(dimension.value).distinct())
    dim_df = warehouse.members_near(dimension, plays)
    if not dimension.surrogate:
        return dim_df.distinct()
    return dim_df.groupBy(dimension.value).agg(
        F.min(dimension.key).alias(dimension.key)
    )


def _months_between(start: date, end: date) -> int:
    return (end.year - start.year) * 12 + end.month - start.month
