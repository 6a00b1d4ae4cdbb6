"""Recurring warehouse maintenance job: load, summarise, archive and reconcile."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.counting import total
from playmart.operators.combine import union_all
from playmart.plans.fact_upkeep import archive_old_plays
from playmart.plans.facts import with_dimension_values
from playmart.plans.load import Load
from playmart.plans.summary import DailySummary
from playmart.schemas import DIM_PLATFORM, DIM_SITE
from playmart.sources.scratch import snapshot
from playmart.warehouse import MAIN_LANE, Warehouse


class ReconciliationError(RuntimeError):
    """Raised when the daily summary totals do not equal the facts plus the archive."""


def run_cycle(
    warehouse: Warehouse,
    batch_id: str,
    lane: str = MAIN_LANE,
    retention_months: int = 6,
    after_step: Callable[[str], None] = lambda table_name: None,
) -> DataFrame:
    """Load the staged batch, update the summary, archive old months and reconcile the totals.

    Returns the result of ``reconcile_monthly_totals``, or raises ``ReconciliationError`` if a
    month's totals do not match. Every step is idempotent and days are summarised before they are
    archived, so an interrupted cycle can be completed by rerunning it. ``after_step`` is called
    with the name of each table after it is written.
    """
    summary = DailySummary(warehouse)
    with warehouse.batch_lease(batch_id), warehouse.lane_lease(
        lane
    ), warehouse.star_lease():
        summary.refresh()
        Load(warehouse, batch_id, lane=lane, after_step=after_step).from_staged()
        dim_dfs = {
            dim: warehouse.dimensions[dim].read() for dim in (DIM_PLATFORM, DIM_SITE)
        }
        summary.merge(
            with_dimension_values(
                warehouse.facts.read([{"batch_id": batch_id}]), dim_dfs
            ),
            batch_id,
        )
        after_step("daily_summary")
        archive_old_plays(warehouse, retention_months)
        after_step("archived_plays")
        summary.refresh()
        totals_df = snapshot(reconcile_monthly_totals(warehouse, batch_id))

    is_mismatch = F.col("summary_plays") != F.col("detail_plays") + F.col(
        "archived_plays"
    )
    if mismatch := totals_df.filter(
        F.col("month_start").isNotNull() & is_mismatch
    ).first():
        raise ReconciliationError(
            f"The summary of {warehouse.root} does not add up: {mismatch}"
        )
    return totals_df


def reconcile_monthly_totals(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Return monthly play counts for the batch and each table, and the number of summarised days."""
    combined_df = union_all(
        [
            warehouse.facts.scan_by_batch().withColumn("detail", F.lit(1)),
            warehouse.archive.scan().withColumnRenamed("plays", "archived"),
            DailySummary(warehouse).table.scan().withColumnRenamed("plays", "summary"),
        ]
    )
    return combined_df.groupBy("month_start").agg(
        total(F.coalesce("detail", "archived"), F.col("batch_id") == batch_id).alias(
            "batch_rows"
        ),
        *[
            total(tier).alias(f"{tier}_plays")
            for tier in ("detail", "archived", "summary")
        ],
        F.count_distinct("play_day").alias("summary_days"),
    )
