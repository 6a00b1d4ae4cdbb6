"""Test WARC round trips and check the capture index against a global sort, using synthetic pages."""

import gzip
import hashlib
import random
import zlib
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.llm.capture_index import merge_capture_index, merge_runs, url_key
from playmart.llm.queries import archived_pages
from playmart.llm.warc import (
    ArchiveSettings,
    read_archives,
    restore_payloads,
    write_archives,
)
from playmart.llm.warc_format import compress, decode_archive, encode_record
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, make_df

PAGES_SCHEMA = "page_id long, url string, html string, seconds long"
# The UTC wall-clock value of this timestamp falls in the DST gap of the tests' time zone.
DST_GAP_EPOCH_SECONDS = 1710037800
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n\0" * 4
EDGE_CASE_PAGES = [
    *[
        (n, f"http://example.org/{n}", WARC_LIKE_PAYLOAD, DST_GAP_EPOCH_SECONDS)
        for n in (7, 5, 5, 6, 6, None)
    ],
    *[(n, "http://example.org/", "é" * 50, n) for n in (11, 10)],
    *[(n, "http://example.org/", "a" * 99, n) for n in (12, 13)],
    (14, None, None, None),
    (15, "http://example.org/é \r\nWARC-Type: revisit", "", 0),
    (16, "http://example.org/long", "long " * 4_000_000, 0),
]


def expected_records(pages):
    payloads = [(page[0], (page[2] or "").encode()) for page in pages]
    dedup_candidates = sorted(
        (n, payload) for n, payload in payloads if n is not None and len(payload) >= 100
    )
    min_id_by_payload = {payload: n for n, payload in reversed(dedup_candidates)}
    for page_id, payload in payloads:
        original_id = (
            min_id_by_payload.get(payload, page_id) if page_id is not None else None
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "crawl"
    pages = make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES)
    options = ArchiveSettings(max_records_per_archive=3)
    write_archives(
        with_conflicting_columns(pages.coalesce(2)),
        str(path),
        F.col("seconds"),
        options,
    )
    return path


def test_edge_case_pages_round_trip(spark, archives):
    captures = restore_payloads(read_archives(spark, str(archives)))
    rows = captures.withColumn("captured_at", F.unix_seconds("captured_at")).collect()
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert to_multiset([row[name] for name in columns] for row in rows) == to_multiset(
        expected_records(EDGE_CASE_PAGES)
    )
    restored = [(row.page_id, row.payload.decode(), row.captured_at) for row in rows]
    assert to_multiset(restored) == to_multiset(
        (n, html or "", seconds or 0) for n, _, html, seconds in EDGE_CASE_PAGES
    )
    urls = {row.page_id: row.url for row in rows}
    assert urls[14] == "about:blank"
    assert urls[15] == "http://example.org/%C3%A9%20%0D%0AWARC-Type:%20revisit"


def test_each_record_is_a_gzip_member_at_its_offset(spark, archives):
    rows = read_archives(spark, str(archives), payloads=False).collect()
    assert max(Counter(row.archive for row in rows).values()) == 3
    # The record larger than 16 MB is followed by an empty gzip member.
    total_bytes = sum(file.stat().st_size for file in archives.glob("*.warc.gz"))
    assert sum(row.length for row in rows) == total_bytes - len(compress(b"", 1))
    for row in rows:
        archive = (archives / Path(row.archive).name).read_bytes()
        record = gzip.decompress(archive[row.offset : row.offset + row.length])
        header, block = record.split(b"\r\n\r\n", 1)
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )
        assert header.endswith(f"Content-Length: {len(block) - 4}".encode())
        assert row.record_type == "response" or WARC_LIKE_PAYLOAD.encode() not in block


@pytest.mark.parametrize(
    "damage",
    [
        lambda record: compress(record, 1)[:-3],
        lambda record: compress(record, 1)[:-8] + bytes(8),
        lambda record: compress(record.replace(b"<p>", b"<q>"), 1),
        lambda record: compress(record.replace(b"<p>", b"<pre>"), 1),
    ],
    ids=["cut off", "checksum", "digest", "length"],
)
def test_corrupt_archive_raises(damage):
    page = {"page_id": 1, "url": "http://example.org/", "date": "2024-01-01T00:00:00Z"}
    record = encode_record(page, b"<p>", 3, hashlib.sha256(b"<p>").hexdigest(), None)
    with pytest.raises((ValueError, zlib.error)):
        list(decode_archive(memoryview(damage(record))))


def test_empty_input_produces_empty_index(spark, tmp_path):
    path = str(tmp_path / "crawl")
    write_archives(make_df(spark, PAGES_SCHEMA, []), path, F.col("seconds"))
    assert merge_capture_index(read_archives(spark, path)).collect() == []


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_equivalent_urls_normalize_to_same_key(spark):
    cases = [
        ("https://www.Example.org:443/a/?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://user@example.org/a?utm_source=feed&a=1&b=2", "org,example)/a?a=1&b=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        (None, ")/"),
    ]
    urls = make_df(spark, "url string", [case[:1] for case in cases])
    assert to_multiset(urls.select("url", url_key("url"))) == to_multiset(cases)


def test_hot_url_captures_are_numbered_consecutively_across_merges(spark):
    rng = random.Random(1)
    urls = rng.choices(["a", "hot", "x", "y", None], [1, 9, 1, 1, 1], k=900)
    rows = [
        (url, rng.randrange(50), rng.choice([1, None]), "f", rng.randrange(9))
        for url in urls
    ]
    schema = "url string, seconds long, page_id long, archive string, offset long"
    captures = with_conflicting_columns(make_df(spark, schema, rows))
    timestamped_df = captures.withColumn(
        "captured_at", F.timestamp_seconds(F.nullif("seconds", F.lit(0)))
    )
    index = (
        merge_capture_index(timestamped_df, merge_rows=80).sort("position").collect()
    )

    sorted_rows = sorted(
        rows, key=lambda row: (row[0] or "", row[1], row[2] or 0, row[4])
    )
    assert [row[:5] for row in index] == sorted_rows
    assert [row.position for row in index] == list(range(len(rows)))
    capture_counts = Counter(row[0] for row in sorted_rows).values()
    assert [row.capture_no for row in index] == [
        n for count in capture_counts for n in range(count)
    ]


def test_archived_pages_match_reference_on_sample_data(spark, sample_dir, sample):
    pages = [(page["page_id"], page["url"], page["html"]) for page in sample("pages")]
    rows = archived_pages(spark, sample_dir).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected_records(pages))
