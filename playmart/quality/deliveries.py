"""File delivery checks: profile file contents and detect missing, late or duplicate files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.codes import mentions_play
from playmart.functions.counting import bitmap_bit_mask, bitmap_word_index
from playmart.functions.titles import has_multiple_segments
from playmart.operators.lookup import lookup_join
from playmart.operators.ranking import top_n_per_group
from playmart.schemas import HIT_FIELDS
from playmart.sources.scratch import snapshot


def get_first_notifications(notifications: DataFrame) -> DataFrame:
    """Return each file's earliest notification time as ``first_notice_at``."""
    file_notifications = notifications.filter(F.col("file_id").isNotNull())
    return file_notifications.groupBy("file_id").agg(
        F.min("received_at").alias("first_notice_at")
    )


def count_lines_per_file(hits: DataFrame) -> DataFrame:
    """Return each file's row count (``raw_rows``) and exact distinct line count (``lines``)."""
    bitmap_words = hits.groupBy("file_id", bitmap_word_index("line_no")).agg(
        F.count("*").alias("rows"), F.bit_or(bitmap_bit_mask("line_no")).alias("seen")
    )
    return bitmap_words.groupBy("file_id").agg(
        F.sum("rows").alias("raw_rows"), F.sum(F.bit_count("seen")).alias("lines")
    )


def compute_filter_funnel(hits: DataFrame) -> DataFrame:
    """Count each file's input rows and the rows remaining after each load filter, in one pass."""
    has_play_code = mentions_play(F.col("events"))
    title = F.col("title")
    return hits.groupBy("file_id").agg(
        F.count("*").alias("rows_read"),
        F.count_if(has_play_code).alias("with_code"),
        F.count_if(has_play_code & title.isNotNull()).alias("with_title"),
        F.count_if(has_play_code & has_multiple_segments(title)).alias("with_pipe"),
    )


def get_first_plays(hits: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` raw plays of each file, ignoring duplicate lines.

    Each chunk of 65,536 scanned plays is first reduced to its earliest lines per file, including
    duplicates. Only those are shuffled, by file and chunk, so group size stays bounded regardless
    of the number of duplicates.
    """
    chunk_id = F.shiftright(F.monotonically_increasing_id(), 16)
    plays = hits.filter(mentions_play(F.col("events"))).withColumn("run", chunk_id)
    rank = F.dense_rank().over(Window.partitionBy("file_id", "run").orderBy("line_no"))
    candidates = (
        plays.withColumn("rank", rank)
        .filter(F.col("rank") <= limit)
        .select(hits.columns)
    )
    first_plays = top_n_per_group(
        candidates.distinct(), ["file_id"], ["line_no"], limit, "ordinal"
    )
    return first_plays.select(
        "file_id", "line_no", "ordinal", "date_time", "title", "events"
    )


def audit_deliveries(notifications: DataFrame, hits: DataFrame) -> DataFrame:
    """Return notification counts, row counts and a ``status`` for each file in either input."""
    notification_stats = (
        notifications.filter(F.col("file_id").isNotNull())
        .groupBy("file_id")
        .agg(
            F.count_distinct("notice_id").alias("notices"),
            F.min("received_at").alias("first_notice_at"),
        )
    )
    status = (
        F.when(F.col("raw_rows") == 0, "no_rows")
        .when(F.col("notices") == 0, "unannounced")
        .when(F.col("raw_rows") > F.col("lines"), "read_twice")
        .when(F.col("notices") > 1, "announced_again")
        .otherwise("ok")
    )
    files = notification_stats.join(count_lines_per_file(hits), "file_id", "full")
    return files.fillna(0, ["notices", "raw_rows", "lines"]).withColumn(
        "status", status
    )


def find_duplicate_files(hit_files: DataFrame) -> DataFrame:
    """Map each file to the earliest file with the same body. Only SHA-256 digests are shuffled."""
    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    return _with_original_file(
        hit_files.select("file_id", "landed_at", digest), "landed_at", "file_id"
    )


def find_files_with_identical_hits(hits: DataFrame) -> DataFrame:
    """Map each file to the lowest file id with the same raw hits on the same lines.

    A file's digest XORs the 128-bit hashes of its distinct lines, so no task needs a whole file.
    """
    line_json = F.to_json(F.struct("line_no", *HIT_FIELDS.names))
    hash_columns = [
        F.xxhash64(F.lit(salt), "line").alias(salt) for salt in ("low", "high")
    ]
    line_hashes = (
        hits.withColumn("line", line_json).select("file_id", *hash_columns).distinct()
    )
    digest = F.array(F.count("*"), F.bit_xor("low"), F.bit_xor("high")).alias("digest")
    return _with_original_file(line_hashes.groupBy("file_id").agg(digest), "file_id")


def _with_original_file(digests: DataFrame, *order_by: str) -> DataFrame:
    """Map each file to the first file with the same ``digest``, sorted by ``order_by``."""
    files = snapshot(digests)
    groups = files.groupBy("digest").agg(
        F.min(F.struct(*order_by))["file_id"].alias("original_file_id"),
        F.count("*").alias("group_files"),
    )
    return lookup_join(files, groups, "digest").select(
        "file_id",
        "original_file_id",
        "group_files",
        (F.col("file_id") != F.col("original_file_id")).alias("is_duplicate"),
    )
