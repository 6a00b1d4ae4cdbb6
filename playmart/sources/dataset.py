"""Read-only access to Parquet tables and to directories of ``<table>.parquet`` tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from playmart import schemas
from playmart.schemas import DIMENSIONS, DimensionFrames

SCHEMAS = {
    "raw_hits": schemas.RAW_HITS,
    "hit_files": schemas.HIT_FILES,
    "file_notices": schemas.FILE_NOTICES,
    "staged_hits": schemas.STAGED_HITS,
    **{dimension.table: dimension.schema for dimension in DIMENSIONS},
    "fact_plays": schemas.FACT_PLAYS,
}

# By default, file streams skip subdirectories and files over a week older than the newest one seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def table_path(folder: str, name: str) -> str:
    """Return the file or directory path of table ``name``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, dropping any discovered partition columns not in ``schema``."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def build_stream_reader(
    spark: SparkSession, bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that picks up every new file.

    ``bytes_per_batch`` caps the micro-batch size, spreading a backlog over multiple batches. Files
    are never split across batches, so a file above the limit gets its own micro-batch.
    """
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from new Parquet files in ``input_dir``, reading each file once."""
    return build_stream_reader(spark, bytes_per_batch).schema(schema).parquet(input_dir)


@dataclass(frozen=True)
class Dataset:
    """Provides access by name to the tables in ``folder``, which may be a warehouse root."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.folder, name), SCHEMAS[name])

    def members(self) -> DimensionFrames:
        """Read all four dimension tables."""
        return {dimension: self[dimension.table] for dimension in DIMENSIONS}
