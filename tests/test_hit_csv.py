"""CSV reader tests. All input files, valid or malformed, are synthetic."""

import gzip
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.schemas import HIT_FIELDS, STAGED_HITS
from playmart.sources import large_csv
from playmart.sources.hit_csv import (
    NULL_MARKERS,
    FileOptions,
    parse_hit_bodies,
    read_hit_files,
    split_records,
    stream_hit_files,
)
from playmart.sources.scratch import scratch_path
from playmart.sources.staged_csv import read_staged_csv, write_staged_csv
from tests.odd_tables import BASE_TIMESTAMPS, to_csv_text
from tests.support import to_multiset, make_df, setting

CORRUPT_ROW = (None, None, None, True)
FRAGMENTS = [
    *'ab ,,""\\#\t',
    "\n",
    "\r\n",
    "\r",
    "é",
    "\U0001f3ac",
    "NULL",
    "nan",
    "206",
]


def from_bodies(spark, folder, bodies):
    return parse_hit_bodies(
        make_df(spark, "file_id long, body string", enumerate(bodies))
    )


def from_files(spark, folder, bodies, **options):
    for index, body in enumerate(bodies):
        (folder / f"{index}.csv").write_bytes(body.encode())
    return read_hit_files(spark, [str(folder)], FileOptions(**options))


def from_large_files(spark, folder, bodies):
    return from_files(spark, folder, bodies, large_file_bytes=1)


def from_stream(spark, folder, bodies):
    from_files(spark, folder, bodies)
    hits_df = stream_hit_files(spark, str(folder))
    output_path = scratch_path(spark, "streamed")
    writer = hits_df.writeStream.trigger(availableNow=True)
    writer.start(
        output_path, checkpointLocation=scratch_path(spark, "checkpoint")
    ).awaitTermination()
    return spark.read.schema(hits_df.schema).parquet(output_path)


@pytest.fixture(params=[from_bodies, from_files, from_large_files, from_stream])
def read(request, spark, tmp_path, monkeypatch):
    """Return a CSV reader whose splits and chunks are small enough to often start mid-record."""
    monkeypatch.setattr(large_csv, "LINES_PER_PIECE", 3)

    def read_records(*bodies):
        split_bytes = max(500, sum(map(len, bodies)) // 50)
        with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
            hits_df = request.param(spark, tmp_path, bodies)
            return to_multiset(
                hits_df.select(*HIT_FIELDS.names, F.col("corrupt_record").isNotNull())
            )

    return read_records


def random_field(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 4)))


def test_random_records_round_trip(read):
    rng = random.Random(3)
    bodies = []
    expected = Counter()
    for _ in range(25):
        field_counts = rng.choices([1, 2, 3, 3, 3, 3, 4], k=120)
        records = [[random_field(rng) for _ in range(count)] for count in field_counts]
        lines = [
            to_csv_text([record], rng.choice(["\n", "\r\n"])) for record in records
        ]
        bodies.append(
            "".join(rng.choice(["", "", "\n", "\r\n"]) + line for line in lines)
        )
        for record in records[1:]:
            values = [None if field in NULL_MARKERS else field for field in record]
            expected[(*values, False) if len(record) == 3 else CORRUPT_ROW] += 1
    assert read(*bodies) == expected


def test_preserves_quoted_carriage_return_at_end_of_record(read):
    assert read('h\nt,x,"206\r"\n') == to_multiset([("t", "x", "206\r", False)])


@pytest.mark.parametrize(
    "header",
    ["a,b,c\n", "\ufeffa,b,c\r\n", "one field\n", '\n\r\n"two\nlines",b,c,d\n', ",,\n"],
)
def test_skips_header_regardless_of_content(read, header):
    assert read(f"{header}t,x,206\na,b,c") == to_multiset(
        [("t", "x", "206", False), (*"abc", False)]
    )


def test_empty_and_header_only_files_return_no_rows(read):
    assert not read("", "\n\r\n", "a,b,c", "a,b,c\r\n\r\n")


def test_null_markers_must_match_exactly(read):
    body = 'h\nNULL,"N/A",None\r\n null,Null,NA \n"",,\r\n'
    null_row = (None, None, None, False)
    literal_row = (" null", "Null", "NA ", False)
    assert read(body) == to_multiset([null_row, literal_row, null_row])


def test_quote_in_unquoted_field_is_literal(read):
    expected = [("t", 'a 27" screen', "206", False), ("u", "next", "1,2", False)]
    assert read('h\nt,a 27" screen,206\nu,next,"1,2"\n') == to_multiset(expected)


def test_preserves_control_characters(read):
    records = [
        ("\0t", "a\0", "1"),
        ("#t", "a\rb", "2"),
        ("\ufefft", "a\u2028b\x85", "\x0c3"),
    ]
    body = "h\n" + "".join(",".join(record) + "\n" for record in records)
    assert read(body) == to_multiset((*record, False) for record in records)


@pytest.mark.parametrize("partitions", [1, 7])
def test_parsing_is_independent_of_position_in_partition(spark, read, partitions):
    bom_csv = "h\n" + "\ufefft,x,206\n" * 3000
    carriage_return_csv = (
        '\rheader\nt,first,206\n\rt,x,206\nt,x,"206\r"\r\nt,last,206\r'
    )
    wide_csv = "h\n" + "," * 21_000 + "\nt,after,206\n"
    regular_rows = [("t", title, "206", False) for title in ("first", "last", "after")]
    edge_case_rows = [
        ("\rt", "x", "206", False),
        ("t", "x", "206\r", False),
        CORRUPT_ROW,
    ]
    with setting(spark, "spark.sql.shuffle.partitions", partitions):
        result = read(bom_csv, carriage_return_csv, wide_csv)
    assert result == to_multiset(
        [("\ufefft", "x", "206", False)] * 3000 + regular_rows + edge_case_rows
    )


def test_unclosed_quote_does_not_produce_oversized_chunk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_csv, "LINES_PER_PIECE", 10)
    hits_df = from_large_files(
        spark, tmp_path, ['h\nt,"open,206\n' + "t,x,206\n" * 5000]
    )
    assert to_multiset(hits_df.select("title")) == {('"open',): 1, ("x",): 5000}
    chunks_df = large_csv.build_record_aligned_chunks(
        spark.read.text(str(tmp_path), lineSep="\n")
    )
    assert chunks_df.agg(F.max(F.length("body"))).first()[0] < 200


def test_very_long_field_is_not_truncated(read):
    title = 'say "a",\n' * 300_000
    assert read(to_csv_text([["h"], ["t", title, "206"]])) == to_multiset(
        [("t", title, "206", False)]
    )


def test_field_count_is_validated_despite_column_pruning(spark, tmp_path):
    hits_df = from_files(spark, tmp_path, ["h\nt,x,206\nt,x,206,extra\n"])
    assert to_multiset(hits_df.select("events")) == to_multiset([("206",), (None,)])


def test_reads_compressed_files_in_subdirectories(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "hits.csv.gz").write_bytes(gzip.compress(b"h\nt,x,206\n"))
    (hit,) = read_hit_files(spark, [str(tmp_path)]).collect()
    assert hit.file_path.endswith("day=1/hits.csv.gz")
    assert hit.events == "206"


def test_chunking_preserves_records_with_arbitrary_quoting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(large_csv, "LINES_PER_PIECE", 2)
    body = "".join(random.Random(12).choices([*'aa,,""\n', "\r\n", '""'], k=40_000))
    (tmp_path / "hits.csv").write_bytes(body.encode())
    whole_file_df = make_df(spark, "body string", [[body]])
    record_col = F.explode(split_records(F.col("body")))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 5000):
        chunks_df = large_csv.build_record_aligned_chunks(
            spark.read.text(str(tmp_path), lineSep="\n")
        )
        assert to_multiset(chunks_df.select(record_col)) == to_multiset(
            whole_file_df.select(record_col)
        )
        assert chunks_df.agg(F.max(F.length("body"))).first()[0] < 1000


def test_small_and_large_files_are_read_together(spark, tmp_path):
    bodies = ["h\nt,small,206\n", "h\n" + 't,"two\nlines",206\n' * 10_000]
    hits_df = from_files(spark, tmp_path, bodies, large_file_bytes=1000)
    result = to_multiset(
        hits_df.select(F.substring_index("file_path", "/", -1), "title")
    )
    assert result == {("0.csv", "small"): 1, ("1.csv", "two\nlines"): 10_000}


def test_large_files_without_multiline_records_are_split(spark, tmp_path):
    (tmp_path / "hits.csv").write_text(
        "\r\n" + 't,NULL,"1,206"\r\n' * 5001 + "u,v,w\n" * 5000
    )
    options = FileOptions(
        quoted_line_breaks=False, large_file_bytes=1000, null_markers=["t"]
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "10000"):
        hits_df = read_hit_files(spark, [str(tmp_path)], options)
        assert hits_df.select(F.spark_partition_id()).distinct().count() > 1
        expected = {(None, "NULL", "1,206"): 5000, ("u", "v", "w"): 5000}
        assert to_multiset(hits_df.select(HIT_FIELDS.names)) == expected


def test_staged_csv_round_trip(spark, tmp_path):
    rng = random.Random(4)
    plays = [
        (
            rng.choice([*BASE_TIMESTAMPS, None]),
            *[random_field(rng) or None for _ in range(4)],
        )
        for _ in range(3000)
    ]
    write_staged_csv(make_df(spark, STAGED_HITS, plays), str(tmp_path / "out"))
    assert to_multiset(read_staged_csv(spark, str(tmp_path / "out"))) == to_multiset(
        plays
    )


def test_staged_csv_output_format(spark, tmp_path):
    plays_df = make_df(
        spark, STAGED_HITS, [(BASE_TIMESTAMPS[0], "1,206", "iPad", None, 'a "b"')]
    )
    write_staged_csv(plays_df, str(tmp_path / "out"))
    text = "".join(path.read_text() for path in (tmp_path / "out").glob("*.csv"))
    assert text == '2024-03-10 02:30:00,"1,206",iPad,,"a ""b"""\n'


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("yesterday,206,iPad,unk,a", "Malformed"),
        ("2024-03-10 02:30:00,206,iPad", "Malformed"),
        ("2024-03-10 02:30:00,206,iPad,unk," + "a" * 256, "more than 255"),
    ],
    ids=["time", "fields", "length"],
)
def test_staged_csv_schema_violation_raises(spark, tmp_path, line, message):
    (tmp_path / "plays.csv").write_text(line)
    with pytest.raises(Exception, match=message):
        read_staged_csv(spark, str(tmp_path)).collect()
