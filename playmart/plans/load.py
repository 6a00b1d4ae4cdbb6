"""End-to-end batch load: stage, load the four dimensions and the facts, and record completion.

Each step is idempotent, and a failure stops the later steps. An interrupted load can therefore be
completed by rerunning it with the same batch id.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import extract_date
from playmart.operators.lookup import lookup_join
from playmart.plans.dimensions import add_members, load_dimension
from playmart.plans.facts import append_facts
from playmart.plans.staging import (
    DEFAULT_RULES,
    StagingRules,
    materialize_if_csv,
    quarantine,
    reject_reason,
    get_repaired_plays,
    replace_staging,
    stage_batch,
    get_staged_plays,
)
from playmart.plans.summary import DailySummary
from playmart.schemas import DIMENSIONS, Dimension
from playmart.session import run_in_parallel
from playmart.sources.scratch import snapshot
from playmart.warehouse import MAIN_LANE, Warehouse, checked_name

log = logging.getLogger(__name__)

# Inserts a staged batch's missing members, and returns the batch's delta if it wrote one.
DimensionLoader = Callable[[Warehouse, Dimension, DataFrame], DataFrame | None]


@dataclass(frozen=True)
class Load:
    """Load job for the batch ``batch_id``. A batch marked as finished is not loaded again.

    Loads may run concurrently, even from different applications. Loads in different lanes stage in
    parallel, while their dimension and fact writes are serialized. ``after_step`` is called with
    the name of each table after it is written.
    """

    warehouse: Warehouse
    batch_id: str
    rules: StagingRules = DEFAULT_RULES
    lane: str = MAIN_LANE
    after_step: Callable[[str], None] | None = None

    def from_hits(self, hits_df: DataFrame) -> None:
        """Load raw hits, quarantining the malformed ones."""
        self._run(partial(self._stage, hits_df))

    def from_plays(self, plays_df: DataFrame) -> None:
        """Load rows that already match the staging schema."""
        self._run(partial(replace_staging, self.warehouse, plays_df, self.lane))

    def from_staged(self) -> None:
        """Load the batch already staged in the lane, for example to resume an interrupted load."""
        self._run(stage=None)

    def from_rejects_of(self, source_batch_id: str) -> None:
        """Reprocess the plays that an earlier batch rejected only for their timestamp format."""
        rejected_df = self.warehouse.quarantine.read(
            [{"batch_id": checked_name(source_batch_id)}]
        )
        self.from_plays(get_repaired_plays(rejected_df, self.rules))

    def from_archive(self, hits_df: DataFrame) -> None:
        """Backfill multiple days of raw hits, with the same result as daily loads in date order.

        Daily loads would differ from a single load only in the order of new surrogate keys, so this
        runs one load that assigns keys by each member's first play date.
        """
        self._run(partial(self._stage, hits_df), _load_dimension_by_first_day)

    def from_whole_files(self, hits_df: DataFrame) -> DataFrame:
        """Load raw hits all-or-nothing per file, and return the result of ``validate_files``.

        A file with any malformed row is quarantined in full. Its remaining rows get the reason
        ``file_refused``.
        """
        hits_df, file_key = materialize_if_csv(hits_df), _get_file_key_column(hits_df)
        validation_df = snapshot(validate_files(hits_df, self.rules))
        invalid_files_df = validation_df.filter(~F.col("accepted")).select(file_key)

        def stage_accepted_files() -> None:
            reason = F.coalesce(
                reject_reason(hits_df, self.rules), F.lit("file_refused")
            )
            rejected_df = lookup_join(
                hits_df, invalid_files_df, file_key, "left_semi"
            ).withColumn("reason", reason)
            quarantine(self.warehouse, rejected_df, self.batch_id)
            accepted_df = lookup_join(hits_df, invalid_files_df, file_key, "left_anti")
            replace_staging(
                self.warehouse, get_staged_plays(accepted_df, self.rules), self.lane
            )

        self._run(stage_accepted_files)
        return validation_df

    def roll_back(self) -> None:
        """Delete the batch from the facts, archive, summary and quarantine so it can be reloaded.

        Dimension members that it added are kept because later batches may reference them. Facts
        that it overwrote are not restored. The completion record is deleted last, so an interrupted
        rollback can be completed by rerunning it.
        """
        warehouse = self.warehouse
        with warehouse.batch_lease(self.batch_id), warehouse.star_lease():
            DailySummary(warehouse).withdraw(self.batch_id)
            warehouse.facts.drop_batch(self.batch_id)
            for table in (
                warehouse.archive,
                warehouse.quarantine,
                warehouse.finished_batches,
            ):
                table.truncate({"batch_id": self.batch_id})

    def _stage(self, hits_df: DataFrame) -> None:
        stage_batch(self.warehouse, hits_df, self.batch_id, self.rules, self.lane)

    def _run(
        self,
        stage: Callable[[], None] | None,
        dim_loader: DimensionLoader | None = None,
    ) -> None:
        warehouse, dim_loader = self.warehouse, dim_loader or _load_dimension_from_delta

        def run_dimension_step(
            dimension: Dimension, staged: DataFrame
        ) -> DataFrame | None:
            delta_df = dim_loader(warehouse, dimension, staged)
            self._wrote(dimension.table)
            return delta_df

        with warehouse.batch_lease(self.batch_id), warehouse.lane_lease(self.lane):
            if warehouse.is_finished(self.batch_id):
                log.info("Batch %s is already loaded", self.batch_id)
                return
            if stage:
                stage()
                self._wrote("staged_hits")
            with warehouse.staged_batch(self.lane) as staged, warehouse.star_lease():
                steps = [
                    partial(run_dimension_step, dimension, staged)
                    for dimension in DIMENSIONS
                ]
                results = zip(
                    DIMENSIONS, run_in_parallel(warehouse.spark, steps), strict=True
                )
                deltas = {
                    dimension: delta_df
                    for dimension, delta_df in results
                    if delta_df is not None
                }
                append_facts(warehouse, staged, self.batch_id, deltas)
                self._wrote("fact_plays")
                # Tables are created on first write. Create those that the batch had no rows for.
                warehouse.initialize()
                warehouse.mark_finished(self.batch_id)

    def _wrote(self, table_name: str) -> None:
        log.info("Batch %s has written %s", self.batch_id, table_name)
        if self.after_step:
            self.after_step(table_name)


def validate_files(
    hits_df: DataFrame, rules: StagingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each file's total and bad row counts, acceptance flag and number of plays to load."""
    is_play = F.col("reason").isNull() & rules.has_play_code() & rules.wants_title()
    is_accepted = F.count("reason") == 0
    return (
        hits_df.withColumn("reason", reject_reason(hits_df, rules))
        .groupBy(_get_file_key_column(hits_df))
        .agg(
            F.count("*").alias("raw_rows"),
            F.count("reason").alias("bad_rows"),
            is_accepted.alias("accepted"),
            F.when(is_accepted, F.count_if(is_play)).otherwise(0).alias("fact_rows"),
        )
    )


def _get_file_key_column(hits_df: DataFrame) -> str:
    return "file_id" if "file_id" in hits_df.columns else "file_path"


def _load_dimension_from_delta(
    warehouse: Warehouse, dimension: Dimension, staged: DataFrame
) -> DataFrame:
    load_dimension(warehouse, dimension, staged)
    return warehouse.deltas[dimension].read()


def _load_dimension_by_first_day(
    warehouse: Warehouse, dimension: Dimension, staged: DataFrame
) -> None:
    values_df = staged.groupBy(dimension.value).agg(
        extract_date(F.min("date_time")).alias("first_day")
    )
    add_members(warehouse, dimension, values_df, priority=["first_day"])
