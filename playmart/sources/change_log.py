"""A keyed merge-on-read table that a stream upserts into by writing only changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.schemas import INTEGER, LONG, columns
from playmart.sources.table import Table


class ChangeLog:
    """A versioned table in which the row with the highest ``version`` is current for each key.

    A full snapshot is written every ``period`` versions. Versions rotate through a ring buffer of
    ``2 * period`` partitions, which bounds the partition count and ensures that a partition is
    overwritten only after a later snapshot supersedes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        period: int = 32,
    ):
        versioned_schema = StructType([*schema, *columns(version=LONG)])
        self.versions = Table(spark, path, versioned_schema, columns(turn=INTEGER))
        self.names = schema.names
        self.key = list(key)
        self.period = period

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self.versions.read())

    def write(self, changes: DataFrame, version: int) -> None:
        """Write the changed rows. Versions must be consecutive; the latest one may be retried."""
        df = changes.select(*self.names, F.lit(version).alias("version"))
        if version and version % self.period == 0:
            df = self._latest(self.versions.read().union(df))
        slot = version % (2 * self.period)
        metadata_cols = {"version": F.lit(version), "turn": F.lit(slot)}
        self.versions.replace(df.withColumns(metadata_cols), [{"turn": slot}])

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self.names), "version").alias("row")
        return df.groupBy(self.key).agg(latest_row).select("row.*")
