"""Split large CSV files into record-aligned chunks in parallel.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot know
whether it is inside a quoted field. However, most lines resolve that ambiguity: they end outside
quotes from either starting state, and so mark a record boundary. The first pass finds such a line at
or near the start of each chunk, and the second groups the lines between those boundaries.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmart.operators.lookup import lookup_join
from playmart.operators.repeat import repeat_rows
from playmart.sources.scratch import snapshot

LINES_PER_PIECE = 4096
CHUNK_KEY = ["file_path", "piece"]

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_ENDS_WITHIN_QUOTES = rf'\A(?:(?:{_OPEN_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_FIELD}\z'


def number_lines(text: DataFrame) -> DataFrame:
    """Add a line ``number`` and chunk id (``piece``) to a text scan delimited by LF only."""
    # Input splits vary with executor count, so materialize the numbering to keep it stable across passes.
    metadata_cols = [
        f"_metadata.{name}" for name in ("file_path", "file_size", "file_block_start")
    ]
    numbered = text.select(
        *metadata_cols, F.monotonically_increasing_id().alias("number"), "value"
    )
    chunk_index = F.expr(f"number DIV {LINES_PER_PIECE}").alias("run")
    return snapshot(numbered).withColumn(
        "piece", F.struct("file_block_start", chunk_index)
    )


def concat_lines() -> Column:
    """Aggregate numbered lines, in order, into a ``body`` that begins and ends with LF."""
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("file_block_start", "number", "value"))
    )
    return F.concat(
        F.lit("\n"), F.array_join(sorted_lines["value"], "\n"), F.lit("\n")
    ).alias("body")


def preceding_chunks_window() -> WindowSpec:
    """Return a window over the preceding chunks of the same file. Expects one row per chunk."""
    file_window = Window.partitionBy("file_path").orderBy("piece")
    return file_window.rowsBetween(Window.unboundedPreceding, -1)


def build_record_aligned_chunks(text: DataFrame) -> DataFrame:
    """Group a text scan into record-aligned chunks with ``file_path``, ``has_header`` and ``body``.

    The scan must use LF as its only line separator.
    """
    lines = number_lines(text)
    is_before_boundary = F.col("cut_after").isNull() | (
        F.col("number") <= F.col("cut_after")
    )
    target_chunk = F.coalesce(F.when(is_before_boundary, F.col("continues")), "piece")
    return (
        lookup_join(lines, snapshot(_find_irregular_chunks(lines)), CHUNK_KEY)
        .groupBy("file_path", target_chunk.alias("home"))
        .agg((F.count_if("has_header") > 0).alias("has_header"), concat_lines())
        .drop("home")
    )


def extract_single_line_records(text: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``record`` for each scanned line, skipping headers and empty lines.

    A first pass finds each file's header, so lines that differ from it need no shuffle.
    """
    record = F.regexp_replace("value", r"\r\z", "").alias("record")
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    lines = text.select("_metadata.file_path", record, position).filter(
        F.col("record") != ""
    )
    headers = snapshot(
        lines.groupBy("file_path").agg(F.min_by("record", "place").alias("record"))
    )
    lines = lines.select(headers.columns)
    header_matches = lookup_join(lines, headers, headers.columns, "left_semi").groupBy(
        headers.columns
    )
    header_duplicates = snapshot(header_matches.agg((F.count("*") - 1).alias("copies")))
    non_header_lines = lookup_join(lines, headers, headers.columns, "left_anti")
    return non_header_lines.union(repeat_rows(header_duplicates, "copies"))


def _find_irregular_chunks(lines: DataFrame) -> DataFrame:
    """Find the chunks that contain a file header or may start mid-record.

    Lines up to and including ``cut_after`` belong to the earlier chunk given by ``continues``.
    """
    line = F.col("value")
    opens_quote = line.rlike(_ENDS_WITHIN_QUOTES)
    stays_in_quotes = F.concat(F.lit('"'), line).rlike(_ENDS_WITHIN_QUOTES)
    # True if the line definitely ends a record, false if it may not, null if quote state is unchanged.
    ends_record = (
        F.when(~line.contains('"'), None)
        .when(opens_quote, False)
        .when(~stays_in_quotes, True)
    )
    state_line_number = F.when(F.col("ends_record").isNotNull(), F.col("number"))
    chunks = (
        lines.withColumn("ends_record", ends_record)
        .groupBy(CHUNK_KEY)
        .agg(
            F.min(F.when(F.col("ends_record"), F.col("number"))).alias("cut_after"),
            F.max_by("ends_record", state_line_number).alias("ends_record"),
            F.bool_or(~line.isin("", "\r")).alias("has_records"),
            F.bool_or(line.contains('"')).alias("has_quotes"),
        )
    )

    preceding_window = preceding_chunks_window()
    starts_record = F.coalesce(
        F.last("ends_record", ignorenulls=True).over(preceding_window), F.lit(True)
    )
    # An unterminated quote is a literal character and must not pull the rest of the file into one chunk.
    remaining_window = Window.partitionBy("file_path").orderBy(F.desc("piece"))
    starts_record |= ~F.bool_or("has_quotes").over(remaining_window)
    has_boundary = F.col("starts_record") | F.col("cut_after").isNotNull()
    last_boundary_chunk = F.last(
        F.when(has_boundary, F.col("piece")), ignorenulls=True
    ).over(preceding_window)
    return (
        chunks.withColumn("starts_record", starts_record)
        .withColumn("continues", F.when(~F.col("starts_record"), last_boundary_chunk))
        .withColumn("has_header", F.count_if("has_records").over(preceding_window) == 0)
        .filter(F.col("has_header") | ~F.col("starts_record"))
        .select(*CHUNK_KEY, "has_header", "continues", "cut_after")
    )
