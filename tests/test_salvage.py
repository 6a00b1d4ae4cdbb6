"""Test recovery of hits from corrupt files. All corruption here is synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.queries.staging import hit_files_salvage, hit_files_scan
from playmart.sources import large_csv, salvage
from playmart.sources.hit_csv import FileOptions, explode_records, parse_hit_bodies
from playmart.sources.salvage import salvage_hit_files, salvage_hits
from tests.odd_tables import to_csv_text
from tests.support import to_multiset, make_df, setting

HIT_TIME = "2024-03-05T04:35:11.123Z"
HEADER = "date_time,title,events\n"
FIELDS = ["date_time", "title", "events"]


def make_hit_files(spark, *bodies):
    return make_df(spark, "file_id long, body string", enumerate(bodies))


@pytest.mark.parametrize(
    ("damaged", "outcome", "title", "events"),
    [
        ('"Web|a, b,"1,206"', "requoted", "Web|a, b", "1,206"),
        ('Web|a, b","1,206"', "requoted", "Web|a, b", "1,206"),
        ('Web|a,"1,206', "requoted", "Web|a", "1,206"),
        ('Web|a,1,206"', "requoted", "Web|a", "1,206"),
        ('"Web|say "hi" now",206', "requoted", 'Web|say "hi" now', "206"),
        ("Web|a,1,206,207", "regrouped", "Web|a", "1,206,207"),
        ("Web|a, b,206", "regrouped", "Web|a, b", "206"),
        ('Web|a,"1,206",extra', "regrouped", "Web|a", "1,206"),
        ('"Web|a', "lost", None, None),
        ('"101,206,207"', "lost", None, None),
    ],
)
def test_malformed_record_does_not_affect_next_record(
    spark, damaged, outcome, title, events
):
    body = f'{HEADER}{HIT_TIME},{damaged}\n{HIT_TIME},"Web|two\nlines","2,206"\n'
    salvaged_df = salvage_hits(make_hit_files(spark, body)).select(
        "line_no", "outcome", "title", "events"
    )
    expected = [(1, outcome, title, events), (2, "intact", "Web|two\nlines", "2,206")]
    assert to_multiset(salvaged_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("end", "outcome", "events"),
    [
        ('"101,206,20', "cut_off", "101,206"),
        ('"101,206', "cut_off", "101"),
        ('"206', "lost", None),
    ],
)
def test_possibly_truncated_event_code_is_dropped(spark, end, outcome, events):
    (hit,) = salvage_hits(
        make_hit_files(spark, f"{HEADER}{HIT_TIME},Web|a,{end}")
    ).collect()
    assert (hit.outcome, hit.events) == (outcome, events)


def test_file_truncated_between_cr_and_lf_keeps_last_hit(spark):
    (hit,) = salvage_hits(
        make_hit_files(spark, f'{HEADER}{HIT_TIME},Web|a,"1,206"\r')
    ).collect()
    assert (hit.outcome, hit.events) == ("intact", "1,206")


def test_file_without_header_keeps_first_hit(spark):
    (hit,) = salvage_hits(make_hit_files(spark, f"{HIT_TIME},Web|a,206\n")).collect()
    assert (hit.line_no, hit.outcome, hit.title) == (0, "headerless", "Web|a")


def test_recovers_most_hits_despite_missing_quotes_and_truncation(spark):
    rng = random.Random(5)
    bodies = []
    original_hits = Counter()
    for file_id in range(40):
        suffixes = rng.choices(["", ", at last", ' "live"', "\npart two"], k=50)
        hits = [
            (HIT_TIME, f"Web|clip {file_id}-{n}{suffix}", "101,206")
            for n, suffix in enumerate(suffixes)
        ]
        chars = list(HEADER + to_csv_text(hits))
        quote_positions = [pos for pos, char in enumerate(chars) if char == '"']
        for pos in rng.sample(quote_positions, 5):
            chars[pos] = ""
        bodies.append("".join(chars)[: -rng.randint(1, 30)])
        original_hits.update(hits)

    salvaged_hits = to_multiset(
        salvage_hits(make_hit_files(spark, *bodies))
        .filter("outcome != 'lost'")
        .select(FIELDS)
    )
    baseline_hits = to_multiset(
        parse_hit_bodies(make_hit_files(spark, *bodies)).select(FIELDS)
    )
    recovered_count = (salvaged_hits & original_hits).total()
    assert recovered_count >= 0.95 * original_hits.total()
    assert recovered_count >= 0.97 * salvaged_hits.total()
    assert recovered_count > (baseline_hits & original_hits).total()


def test_intact_records_match_standard_scan(spark, data_dir):
    salvaged_df = hit_files_salvage(spark, data_dir).filter(
        F.col("outcome") == "intact"
    )
    scanned_df = hit_files_scan(spark, data_dir).filter(~F.col("is_corrupt"))
    assert to_multiset(salvaged_df.select("file_id", *FIELDS)) == to_multiset(
        scanned_df.select("file_id", *FIELDS)
    )


def random_file(rng):
    suffixes = ["", ", é", ' "live"', "\npart two", "\n\n", f"\n{HIT_TIME},quoted,206"]
    hits = [
        (HIT_TIME, f"Web|{n}{rng.choice(suffixes)}", "101,206")
        for n in range(rng.randrange(25))
    ]
    preamble = rng.choice(
        [HEADER, f"\ufeff{HEADER}", "\ufeff", "\ufeff" * 2, "\n" * 7, ""]
    )
    chars = list(preamble + to_csv_text(hits, rng.choice(["\n", "\r\n"])))
    quote_positions = [pos for pos, char in enumerate(chars) if char == '"']
    for pos in rng.sample(
        quote_positions, min(len(quote_positions), rng.choice([0, 0, 1, 2, 6]))
    ):
        chars[pos] = ""
    return "".join(chars)[: rng.choice([None, None, -1, -3, -5, -20])]


def test_chunked_read_matches_whole_file_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_csv, "LINES_PER_PIECE", 3)
    rng = random.Random(6)
    for file_index in range(120):
        (tmp_path / f"{file_index}.csv").write_bytes(random_file(rng).encode())
    whole_file_hits = to_multiset(salvage_hit_files(spark, str(tmp_path)))
    assert whole_file_hits.total() > 1000
    assert (
        to_multiset(
            salvage_hit_files(spark, str(tmp_path), FileOptions(large_file_bytes=1))
        )
        == whole_file_hits
    )


def test_large_corrupt_file_is_read_in_chunks(
    spark, tmp_path, monkeypatch, no_broadcast
):
    hits = [(HIT_TIME, f"Web|clip {n}\npart two", "101,206") for n in range(2000)]
    (tmp_path / "hits.csv").write_text(
        HEADER + to_csv_text(hits).replace('206"', "206", 1)
    )
    chunk_sizes = []

    def spy_explode_records(chunks_df):
        chunk_sizes.extend(
            size for (size,) in chunks_df.select(F.size("records")).collect()
        )
        return explode_records(chunks_df)

    monkeypatch.setattr(salvage, "explode_records", spy_explode_records)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 20_000):
        salvaged_df = salvage_hit_files(
            spark, str(tmp_path), FileOptions(large_file_bytes=1000)
        )
        assert to_multiset(salvaged_df.select("line_no", *FIELDS)) == to_multiset(
            (line_no, *hit) for line_no, hit in enumerate(hits, start=1)
        )
    assert max(chunk_sizes) < len(hits) / 4
