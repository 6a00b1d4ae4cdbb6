"""Read and write WARC archives, deduplicating payloads with revisit records.

I/O goes through Spark's built-in file reader and writer, so archives can be on any storage the
session can access, and failed or retried tasks leave no orphaned files.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.warc_format import compress, decode_archive, encode_record
from playmart.operators.lookup import lookup_join
from playmart.operators.sizing import estimate_task_count
from playmart.sources import files
from playmart.sources.scratch import scratch_scope, snapshot

_SUFFIX = ".warc.gz"
_CAPTURE_SCHEMA = """
    archive string, offset long, length long, record_type string, url string, captured_at string,
    page_id long, refers_to long, payload_bytes long, payload_digest string
"""
_BATCH_BYTES = 16 * 1024 * 1024
# Spark's text writer appends a separator to every row. A gzip member ends with its uncompressed
# size, whose last byte is zero below 16 MB, so the separator can supply that byte.
_LAST_BYTE = b"\0"


@dataclass(frozen=True)
class ArchiveSettings:
    """Deduplication, file size and compression settings for WARC output."""

    #: Smaller payloads are always stored in full, as revisit headers would take more space.
    min_revisit_bytes: int = 100
    #: Each archive is read whole by one task, so keep archives to a few hundred MB at most.
    max_records_per_archive: int = 5_000
    compression_level: int = 3


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: Column,
    settings: ArchiveSettings = ArchiveSettings(),
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to the new directory ``path``.

    Among pages with identical payloads, the lowest id is written as a response and the rest as
    revisits. Duplicate rows each get a record of the same type. A page with a null id is written as
    a response and never referenced. Null html becomes an empty payload, a null or empty URL becomes
    ``about:blank``, and invalid URI characters are percent-encoded. ``captured_at`` is each page's
    capture time, truncated to seconds; null becomes the Unix epoch.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit("")).cast("binary")
    seconds = F.coalesce(F.unix_seconds(captured_at.cast("timestamp")), F.lit(0))
    utc_time = F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        F.concat(F.translate(utc_time.cast("string"), " ", "T"), F.lit("Z")).alias(
            "date"
        ),
    )
    captures = pages.select(
        page.alias("page"),
        html.alias("payload"),
        F.length(html).alias("size"),
        F.sha2(html, 256).alias("digest"),
    )
    with scratch_scope(spark):
        digests = snapshot(captures.drop("payload"))
        joined = lookup_join(
            captures, _find_original_pages(digests, settings), "digest", traffic=digests
        )
        original = F.when(
            F.col("page.page_id") > F.col("first.page_id"), F.col("first")
        )
        record = F.struct(*captures.columns, original.alias("original"))
        members = joined.select(
            _compress_record(record, settings.compression_level).cast("string")
        )
        writer = members.write.option(
            "maxRecordsPerFile", settings.max_records_per_archive
        )
        writer.text(path, compression="none", lineSep=_LAST_BYTE.decode())
    for name in files.get_modification_times(spark, path):
        if name.endswith(".txt"):
            files.move(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}{_SUFFIX}"
            )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read one row per response or revisit record from the ``*.warc.gz`` files under ``path``.

    ``archive``, ``offset`` and ``length`` locate a record's gzip member. ``payload_bytes`` and
    ``payload_digest`` describe the full payload. For responses they are computed from ``payload``,
    which is null for revisits. A directory with no archives yields no rows. A corrupt archive is
    never skipped: the job fails with an error naming the file.
    """
    schema = StructType.fromDDL(
        _CAPTURE_SCHEMA + (", payload binary" if payloads else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for captures in _iter_capture_batches(
                    archive_path, memoryview(content.as_buffer())
                ):
                    yield pa.RecordBatch.from_pylist(captures, arrow_schema)

    reader = spark.read.format("binaryFile")
    archives = reader.load(path, pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True)
    captures = archives.select("path", "content").mapInArrow(decode, schema)
    return captures.withColumn(
        "captured_at", F.col("captured_at").try_cast("timestamp")
    )


def restore_payloads(captures: DataFrame) -> DataFrame:
    """Fill each revisit's payload from a response with the same digest, or null if none matches."""
    captures = snapshot(captures)
    digest_col = "payload_digest"
    responses = captures.where(F.col("record_type") == "response")
    revisits = captures.where(F.col("record_type") == "revisit").drop("payload")
    revisit_digests = snapshot(revisits.select(digest_col).distinct())
    referenced = lookup_join(
        responses.select(digest_col, "payload"),
        revisit_digests,
        digest_col,
        "left_semi",
    )
    payloads = snapshot(referenced.dropDuplicates([digest_col]))
    return responses.unionByName(lookup_join(revisits, payloads, digest_col))


def _find_original_pages(digests: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Return the lowest-id page (``first``) for each duplicated payload eligible for revisits."""
    is_eligible = (F.col("size") >= settings.min_revisit_bytes) & F.col(
        "page.page_id"
    ).isNotNull()
    by_digest = digests.where(is_eligible).groupBy("digest")
    counts = by_digest.agg(F.min("page").alias("first"), F.count("*").alias("pages"))
    return snapshot(
        counts.where(F.col("pages") > 1)
        .drop("pages")
        .coalesce(estimate_task_count(digests))
    )


def _compress_record(record: Column, level: int) -> Column:
    """Encode and gzip the record, omitting the last byte, which the line separator supplies."""

    def encode(fields: dict) -> bytes:
        member = compress(encode_record(**fields), level)
        if not member.endswith(_LAST_BYTE):
            member += compress(b"", level)
        return member[:-1]

    def encode_batch(records: pa.Array) -> pa.Array:
        return pa.array([encode(fields.as_py()) for fields in records], pa.binary())

    return F.arrow_udf(encode_batch, "binary")(record)


def _iter_capture_batches(
    archive_path: str, content: memoryview
) -> Iterator[list[dict]]:
    captures, batch_bytes = [], 0
    try:
        for capture in decode_archive(content):
            captures.append({"archive": archive_path, **capture})
            batch_bytes += capture["length"] + len(capture["payload"] or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield captures
                captures, batch_bytes = [], 0
    except (KeyError, ValueError, zlib.error) as error:
        raise ValueError(f"{archive_path} is damaged: {error}") from error
    yield captures
