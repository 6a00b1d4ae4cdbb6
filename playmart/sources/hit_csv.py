"""Read and write CSV hit logs, stored as files or as whole-file contents in a ``body`` column.

CSV dialect: fields are comma-delimited, and records end in LF or CRLF, which may be mixed in a file.
Fields containing commas, line breaks or quotes (escaped by doubling) are double-quoted. Backslash is
not an escape character. Empty lines are skipped, and the first record is always the header.

All readers map fields to ``date_time``, ``title`` and ``events`` by position. A record with the wrong
field count has null in all three and its raw text in ``corrupt_record``. The readers share
``split_records`` and ``parse_records``, so file size affects how the work is partitioned but never
the result. Spark's built-in CSV parser is not used because it handles byte order marks and carriage
returns differently at split boundaries, and limits the number of fields.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.sizing import repartition_if_small, estimate_task_count
from playmart.schemas import HIT_FIELDS, TEXT, columns
from playmart.sources.dataset import build_stream_reader
from playmart.sources.files import escape_glob, to_java_list
from playmart.sources.large_csv import (
    extract_single_line_records,
    build_record_aligned_chunks,
)
from playmart.sources.table import empty_dataframe

# Strings that are parsed as null in hit files.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All quantifiers are possessive, so matching takes linear time and constant stack at any file size.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
RECORD_START = r"(?:\A\uFEFF)?+(?!\r?\n|\z)"
RECORD_END = r"(?:\r?\n|\z)"
_RECORD = rf"{RECORD_START}({_FIELD}(?:,{_FIELD})*+){RECORD_END}"
_FIELD_AND_COMMA = rf"((?:{_QUOTED})?+[^,]*+),"

# Records are repartitioned in contiguous runs of this length to keep adjacent hits together.
_RUN_LENGTH = 256
# File extensions that Spark treats as compressed, and the estimated compression ratio of hit logs.
COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_COMPRESSION_RATIO = 16
# Skip Hadoop's checksum files on local file systems: each costs as much to create as a data file.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Bodies are stored compressed, so a full input split is too large for one task to sort.
_SORTS_PER_SPLIT = 8


@dataclass(frozen=True)
class FileOptions:
    """Per-feed CSV read options.

    quoted_line_breaks: whether fields may contain line breaks. Disable this for feeds without
        multiline records to read large files without a shuffle.
    large_file_bytes: files up to this size are read whole by a single task. Larger files are read
        line by line, in parallel.
    null_markers: strings that are parsed as null.
    """

    quoted_line_breaks: bool = True
    large_file_bytes: int = 64 * 1024 * 1024
    null_markers: Sequence[str] = NULL_MARKERS


DEFAULT_OPTIONS = FileOptions()


def read_hit_files(
    spark: SparkSession, paths: Sequence[str], options: FileOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Read hits and their source ``file_path`` from the given files, directories or globs."""
    if paths:
        records = _read_file_records(spark, to_java_list(spark, paths), options)
    else:
        records = empty_dataframe(spark, columns(file_path=TEXT, record=TEXT))
    return parse_records(records, options.null_markers).drop("record")


def read_literal_paths(
    spark: SparkSession, paths: Iterable[str], options: FileOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Like ``read_hit_files``, but without glob expansion."""
    return read_hit_files(spark, [escape_glob(path) for path in paths], options)


def stream_hit_files(
    spark: SparkSession, input_dir: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream hits from new files in ``input_dir``, for use in stateful queries.

    Each file must fit in a task's memory. Stateless jobs stream the file names instead and pass
    them to ``read_literal_paths``.
    """
    whole_files = build_stream_reader(spark, bytes_per_batch).text(
        input_dir, wholetext=True
    )
    return parse_records(
        _split_chunks_into_records(_select_whole_files(whole_files))
    ).drop("record")


def write_hit_files(
    hit_files: DataFrame,
    output_dir: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Write each ``body`` to its own file. The added trailing newline does not affect any record.

    With ``sort_by``, each partition is written by a single task, so there should be many partitions.
    The numeric file name suffixes within a partition then follow the sort order.
    """
    if sort_by:
        repartitioned = hit_files.repartition(
            _SORTS_PER_SPLIT * estimate_task_count(hit_files), *partition_by
        )
        repartitioned = repartitioned.sortWithinPartitions(*partition_by, *sort_by)
    else:
        repartitioned = repartition_if_small(hit_files, hit_files, "file_id")
    writer = repartitioned.select("body", *partition_by).write.partitionBy(
        *partition_by
    )
    writer.options(maxRecordsPerFile=1, **_NO_CHECKSUM_OPTIONS).text(output_dir)


def parse_hit_bodies(hit_files: DataFrame) -> DataFrame:
    """Parse ``file_id`` and ``body`` rows into hits; ``line_no`` counts records after the header."""
    records = explode_records(hit_files.select("file_id", split_records(F.col("body"))))
    return parse_records(records.filter(F.col("line_no") > 0)).drop("record")


def split_records(body: Column) -> Column:
    """Split a file body into a ``records`` array, including the header, without line terminators."""
    # Line-based readers cannot detect a trailing LF, so always append one for consistency.
    return F.regexp_extract_all(F.concat(body, F.lit("\n")), F.lit(_RECORD), 1).alias(
        "records"
    )


def split_fields(record: Column) -> Column:
    """Split a record into any number of raw fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )


def explode_records(files: DataFrame) -> DataFrame:
    """Explode each file's ``records`` into rows of ``record`` and zero-based ``line_no``.

    A file with no records yields one row of nulls. The first column should identify the file.
    """
    # With a non-outer explode, Spark would infer a filter on the array and split each file twice.
    records = files.select(
        "*", F.posexplode_outer("records").alias("line_no", "record")
    )
    records = records.withColumn("line_no", F.col("line_no").cast("long")).drop(
        "records"
    )
    run_index = F.floor(F.col("line_no") / _RUN_LENGTH)
    return repartition_if_small(records, files, files.columns[0], run_index)


def parse_records(
    records: DataFrame, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Parse each row's raw ``record`` and add the hit columns and ``corrupt_record``."""
    # A generator evaluates the split once per row; with a plain column, every filter would repeat it.
    with_fields = records.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("record"))))
    )
    is_well_formed = F.size("fields") == len(HIT_FIELDS)
    field_cols = {
        name: F.when(is_well_formed, _unquote_field(F.get("fields", index)))
        for index, name in enumerate(HIT_FIELDS.names)
    }
    null_normalized_cols = {
        name: F.when(~F.col(name).isin(*null_markers), F.col(name))
        for name in field_cols
    }
    corrupt_cols = {"corrupt_record": F.when(~is_well_formed, F.col("record"))}
    return (
        with_fields.withColumns(field_cols | corrupt_cols)
        .withColumns(null_normalized_cols)
        .drop("fields")
    )


def _unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled ones. Improperly quoted fields are unchanged."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, unquoted).otherwise(field)


def _read_file_records(
    spark: SparkSession, paths: Sequence[str], options: FileOptions
) -> DataFrame:
    compression_ratio = F.when(
        F.col("_metadata.file_name").rlike(COMPRESSED_SUFFIX_PATTERN),
        _COMPRESSION_RATIO,
    ).otherwise(1)
    is_large = (
        F.col("_metadata.file_size") * compression_ratio > options.large_file_bytes
    )
    whole_files = spark.read.text(
        paths, wholetext=True, recursiveFileLookup=True
    ).filter(~is_large)
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).filter(
        is_large
    )
    records = _split_chunks_into_records(_select_whole_files(whole_files))
    if lines.isEmpty():
        return records
    if options.quoted_line_breaks:
        return records.union(
            _split_chunks_into_records(build_record_aligned_chunks(lines))
        )
    return records.union(extract_single_line_records(lines))


def _select_whole_files(text: DataFrame) -> DataFrame:
    body = F.col("value").alias("body")
    return text.select("_metadata.file_path", F.lit(True).alias("has_header"), body)


def _split_chunks_into_records(chunks: DataFrame) -> DataFrame:
    explode_expr = F.posexplode_outer(split_records(F.col("body"))).alias(
        "place", "record"
    )
    records = chunks.select("file_path", "has_header", explode_expr)
    hits = records.filter(F.col("place") >= F.col("has_header").cast("int"))
    return hits.select("file_path", "record")
