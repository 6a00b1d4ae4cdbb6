"""Read and write staged plays as headerless CSV, the format used to bulk load a batch.

Columns are positional, in staging schema order. Nulls are written as empty fields. All strings
round-trip unchanged, including the literal ``NULL`` and values with padding, quotes or line breaks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import MAX_TEXT_LENGTH, STAGED_HITS, TEXT

_CSV_OPTIONS = {
    "header": "false",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so keep each one small enough for a single task to read.
_ROWS_PER_FILE = 2_000_000


def write_staged_csv(plays: DataFrame, folder: str) -> None:
    """Write staged plays into ``folder``, which must not exist yet."""
    writer = plays.select(STAGED_HITS.names).write.option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    )
    writer.options(**_CSV_OPTIONS).csv(folder)


def read_staged_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read staged plays, failing the job on any record that violates the staging schema."""
    reader = spark.read.schema(STAGED_HITS).options(**_CSV_OPTIONS)
    plays = reader.csv(folder, multiLine=True, mode="FAILFAST")
    text_columns = [field.name for field in STAGED_HITS if field.dataType == TEXT]
    return plays.withColumns(
        {name: _enforce_length_limit(name) for name in text_columns}
    )


def _enforce_length_limit(name: str) -> Column:
    message = F.concat(
        F.lit(f"{name} has more than {MAX_TEXT_LENGTH} characters: "), name
    )
    is_too_long = (F.octet_length(name) > MAX_TEXT_LENGTH) & (
        F.length(name) > MAX_TEXT_LENGTH
    )
    return F.when(is_too_long, F.raise_error(message)).otherwise(F.col(name))
