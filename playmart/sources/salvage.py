"""Recover hits from truncated or incorrectly quoted files.

An unclosed quote makes a CSV reader treat the following records as a single field. Every hit starts
with a timestamp, so here a quoted field may not extend into a line that starts like a hit. Parsing
resumes at that line, which limits the corruption to one record. A malformed record is then parsed
by its field patterns (a timestamp, a title and a list of numbers) instead of by its quotes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.lookup import lookup_join
from playmart.sources.hit_csv import (
    COMPRESSED_SUFFIX_PATTERN,
    DEFAULT_OPTIONS,
    NULL_MARKERS,
    RECORD_END,
    RECORD_START,
    FileOptions,
    explode_records,
    split_fields,
    parse_records,
    split_records,
)
from playmart.sources.large_csv import (
    CHUNK_KEY,
    preceding_chunks_window,
    concat_lines,
    number_lines,
)
from playmart.sources.scratch import snapshot

_HIT_START = r'"?(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})[T ]\d\d:\d\d:\d\d[^,\r\n]{0,20},'
_UNQUOTED_FIELD = r'(?:[^",\r\n]++|\r(?!\n))*+'
_QUOTED = r'"(?:[^"]++|"")*+"'
_QUOTED_WITHIN_HIT = rf'"(?:[^"\n]++|""|\n(?!{_HIT_START}))*+"'
_LINE = r"(?:[^\r\n]++|\r(?!\n))++"


def _record_pattern(quoted_pattern: str) -> str:
    field = f"(?:{quoted_pattern}|{_UNQUOTED_FIELD})"
    return f"{field}(?:,{field})*+"


_WELL_QUOTED_FILE = (
    rf"\A\uFEFF?+(?:{_record_pattern(_QUOTED)}\r?\n)*+{_record_pattern(_QUOTED)}\z"
)
_DAMAGED_RECORD = rf"{_LINE}(?:\r?\n(?!{_HIT_START}){_LINE})*+"
_GUARDED_RECORD = f"{RECORD_START}({_record_pattern(_QUOTED_WITHIN_HIT)}|{_DAMAGED_RECORD}){RECORD_END}"

# Time, title, code list, and any extra fields. A comma within a title is followed by a space.
_CODE_LIST = r"\d[\d ]*+(?:,[\d ]*+(?![^,\"]))*+"
_FIELD_RECOVERY_PATTERN = (
    rf'(?s)\A"?+([^,"]*+)"?+,(.*?),"?+({_CODE_LIST})"?+((?:,[^,"\s]*+)*+)\z'
)


def salvage_hit_files(
    spark: SparkSession, path: str, options: FileOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Read malformed hit files into the same output format as ``read_hit_files``.

    Large files are split across tasks at lines that start like a hit, which leaves records
    unchanged. Compressed files are not split and must each fit in a task's memory.
    """
    is_uncompressed = ~F.col("_metadata.file_name").rlike(COMPRESSED_SUFFIX_PATTERN)
    is_chunked = is_uncompressed & (
        F.col("_metadata.file_size") > options.large_file_bytes
    )
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).filter(
        ~is_chunked
    )
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
        is_chunked
    )
    split_df = _split_whole_files(
        files.select("_metadata.file_path", F.col("value").alias("body"))
    )
    if not lines.isEmpty():
        split_df = split_df.unionByName(_split_chunked_files(number_lines(lines)))
    corrupt_record = F.when(F.col("outcome") == "lost", F.col("record"))
    hits = _salvage_records(split_df, options.null_markers)
    return hits.withColumn("corrupt_record", corrupt_record).drop("outcome", "record")


def salvage_hits(
    hit_files: DataFrame,
    file_column: str = "file_id",
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Parse each file into records, returning their fields and recovery ``outcome``.

    ``hit_files`` must contain ``body`` and the column named by ``file_column``. The outcomes are:

    * ``intact``: the standard reader returns the same hit, unless earlier corruption hides it.
    * ``headerless``: the first record, ``line_no`` 0, is a hit that would be skipped as the header.
    * ``regrouped``: correctly quoted but with too many fields, such as an unquoted list of codes.
    * ``requoted``: the record has a missing or stray quote.
    * ``cut_off``: the file ends within the code list; its last, possibly partial code is dropped.
    * ``lost``: correctly quoted with too few fields, or without a code list. The fields are null.

    ``record`` holds the original text for every outcome except ``intact``.
    """
    return _salvage_records(
        _split_whole_files(hit_files.select(file_column, "body")), null_markers
    )


def _split_whole_files(files: DataFrame) -> DataFrame:
    """Split ``body`` into ``records``, numbered from ``first_line``.

    ``open_line`` is the index of the last record if the file has no trailing LF.
    """
    body = F.col("body")
    records = _extract_records(
        body, F.concat(body, F.lit("\n")).rlike(_WELL_QUOTED_FILE)
    )
    unterminated_line = F.when(~body.endswith("\n"), F.size("records") - 1)
    split_df = files.withColumn("records", records)
    return split_df.withColumns(
        {"first_line": F.lit(0), "open_line": unterminated_line}
    ).drop("body")


def _split_chunked_files(lines: DataFrame) -> DataFrame:
    """Split ``number_lines`` output like ``_split_whole_files``, but with one row per chunk."""
    target_chunk = F.when(F.col("number") >= F.col("cut"), F.col("piece")).otherwise(
        F.col("continues")
    )
    chunks = snapshot(
        lookup_join(lines, snapshot(_find_chunk_boundaries(lines)), CHUNK_KEY)
        # Lines before the first boundary have a null chunk. In a struct, it joins and sorts first.
        .groupBy(
            "file_path", F.struct(target_chunk).alias("piece"), "sound", "complete"
        )
        .agg(_extract_records(concat_lines(), F.col("sound")).alias("records"))
        .withColumn("count", F.size("records"))
    )
    last_line = F.sum("count").over(Window.partitionBy("file_path")) - 1
    offsets = chunks.select(
        *CHUNK_KEY,
        F.zeroifnull(F.sum("count").over(preceding_chunks_window())).alias(
            "first_line"
        ),
        F.when(~F.col("complete"), last_line).alias("open_line"),
    )
    return lookup_join(
        chunks.select(*CHUNK_KEY, "records"), snapshot(offsets), CHUNK_KEY
    ).drop("piece")


def _find_chunk_boundaries(lines: DataFrame) -> DataFrame:
    """Find each chunk's first hit line (``cut``) and the chunk for earlier lines (``continues``).

    ``sound`` means the whole file is correctly quoted, and ``complete`` means it ends in LF. In a
    correctly quoted file, a line inside quotes is never treated as a hit, even if it resembles one.
    """
    body = F.col("body")
    is_hit_start = F.col("value").rlike(rf"\A{_HIT_START}")

    def count_quotes(text: Column) -> Column:
        return F.regexp_count(text, F.lit('"'))

    def has_valid_quoting(open_quotes: int) -> Column:
        closing_quote = F.repeat(F.lit('"'), (F.col("quotes") + open_quotes) % 2)
        return F.concat(F.lit('"' * open_quotes), body, closing_quote).rlike(
            _WELL_QUOTED_FILE
        )

    chunk_stats = (
        lines.groupBy(*CHUNK_KEY, "file_size")
        .agg(
            concat_lines(),
            F.min(F.when(is_hit_start, F.col("number"))).alias("cut"),
            F.sum(F.octet_length("value") + 1).alias("bytes"),
        )
        .withColumn("quotes", count_quotes(body))
        .withColumn(
            "quotes_before_cut", count_quotes(F.split(body, rf"\n{_HIT_START}", 2)[0])
        )
        .withColumn(
            "fits",
            F.array(has_valid_quoting(open_quotes=0), has_valid_quoting(open_quotes=1)),
        )
        .drop("body")
    )

    file_window = Window.partitionBy("file_path")
    preceding_window = preceding_chunks_window()
    open_quotes = (F.zeroifnull(F.sum("quotes").over(preceding_window)) % 2).cast("int")
    is_well_quoted = F.bool_and(F.get("fits", "opened")).over(file_window) & (
        F.sum("quotes").over(file_window) % 2 == 0
    )
    within_quotes = F.col("sound") & (
        (F.col("opened") + F.col("quotes_before_cut")) % 2 == 1
    )
    last_boundary_chunk = F.last(
        F.when(F.col("cut").isNotNull(), F.col("piece")), ignorenulls=True
    )
    # The lines account for every byte of a file except an optional three-byte byte order mark.
    ends_with_newline = (F.col("file_size") - F.sum("bytes").over(file_window)).isin(
        0, 3
    )
    return (
        chunk_stats.withColumn("opened", open_quotes)
        .withColumns({"sound": is_well_quoted, "complete": ends_with_newline})
        .withColumn("cut", F.when(~within_quotes, F.col("cut")))
        .select(
            *CHUNK_KEY,
            "sound",
            "complete",
            "cut",
            last_boundary_chunk.over(preceding_window).alias("continues"),
        )
    )


def _extract_records(body: Column, is_well_quoted: Column) -> Column:
    recovered_records = F.regexp_extract_all(
        F.concat(body, F.lit("\n")), F.lit(_GUARDED_RECORD), 1
    )
    return F.when(is_well_quoted, split_records(body)).otherwise(recovered_records)


def _salvage_records(split_df: DataFrame, null_markers: Sequence[str]) -> DataFrame:
    file_column = split_df.columns[0]
    record = F.col("record")
    line_no = F.col("line_no")
    records = explode_records(split_df).withColumn(
        "line_no", line_no + F.col("first_line")
    )
    is_hit = (line_no > 0) | record.rlike(rf"\A{_HIT_START}")
    parsed_df = parse_records(records.filter(is_hit), null_markers)

    is_well_quoted = record.rlike(rf"\A{_record_pattern(_QUOTED)}\z")
    is_parseable = is_well_quoted & F.col("corrupt_record").isNull()
    ends_in_codes = (line_no == F.col("open_line")) & record.rlike(r',"[\d, ]*+\z')
    outcome = (
        F.when(is_parseable, F.when(line_no == 0, "headerless").otherwise("intact"))
        .when(~record.rlike(_FIELD_RECOVERY_PATTERN), "lost")
        .when(
            is_well_quoted,
            F.when(F.size(split_fields(record)) > 3, "regrouped").otherwise("lost"),
        )
        .when(
            ends_in_codes,
            F.when(_extract_recovery_group(3).contains(","), "cut_off").otherwise(
                "lost"
            ),
        )
        .otherwise("requoted")
    )
    return parsed_df.withColumn("outcome", outcome).select(
        file_column,
        "line_no",
        "outcome",
        *_recover_fields(null_markers),
        F.when(F.col("outcome") != "intact", record).alias("record"),
    )


def _extract_recovery_group(group: int) -> Column:
    return F.regexp_extract("record", _FIELD_RECOVERY_PATTERN, group)


def _recover_fields(null_markers: Sequence[str]) -> list[Column]:
    outcome = F.col("outcome")
    complete_codes = F.regexp_replace(_extract_recovery_group(3), r",[^,]*\z", "")
    recovered_fields = {
        "date_time": _extract_recovery_group(1),
        "title": _unquote_title(_extract_recovery_group(2)),
        "events": F.when(outcome == "cut_off", complete_codes).otherwise(
            _extract_recovery_group(3)
        ),
    }
    return [
        F.when(outcome.isin("intact", "headerless"), F.col(name))
        .when((outcome != "lost") & ~field.isin(*null_markers), field)
        .alias(name)
        for name, field in recovered_fields.items()
    ]


def _unquote_title(title: Column) -> Column:
    """Strip any remaining enclosing quotes from a title, preserving paired inner quotes."""
    has_unpaired_quote = F.regexp_count(title, F.lit('"')) % 2 == 1
    is_quoted = title.startswith('"') | (title.endswith('"') & has_unpaired_quote)
    unquoted = F.regexp_replace(title, r'\A"|(?<!")"(?=(?:"")*+\z)', "")
    return F.when(is_quoted, F.replace(unquoted, F.lit('""'), F.lit('"'))).otherwise(
        title
    )
