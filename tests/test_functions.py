"""Tests comparing column expressions with pure Python reference implementations."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from playmart.functions import codes, times, titles
from playmart.functions.counting import bitmap_bit_mask, total, bitmap_word_index
from tests.odd_tables import BASE_TIMESTAMPS, EDGE_CASE_TIME_STRINGS
from tests.support import at, make_df, setting


def evaluate_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function(F.col("value"))).collect())


def random_texts(fragments, num_samples=3000, longest=8):
    rng = random.Random(1)
    return {
        "".join(rng.choices(fragments, k=rng.randint(0, longest)))
        for _ in range(num_samples)
    }


def mutate_timestamp(text, num_samples=4000):
    """Generate fuzzed variants of a timestamp string by mutating one or two characters."""
    rng, variants = random.Random(2), set()
    replacements = [*"0123469-:T/ .Z+\n\u0663", "", "00"]
    for _ in range(num_samples):
        characters = list(text)
        for _ in range(rng.randint(1, 2)):
            characters[rng.randrange(len(text))] = rng.choice(replacements)
        variants.add("".join(characters))
    return variants


def parse_timestamp_or_none(text, pattern, timestamp_format):
    match = re.match(pattern, text, re.ASCII)
    try:
        return match and datetime.strptime(match[0], timestamp_format)
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_hit_time_parses_only_valid_timestamps(spark, ansi):
    def parse_expected(text):
        padded = text + "00:00:00" if len(text) == 11 else text
        return parse_timestamp_or_none(
            padded, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S"
        )

    texts = {
        *EDGE_CASE_TIME_STRINGS,
        *mutate_timestamp("2000-02-29T23:59:10.9Z"),
        *mutate_timestamp("2023-02-28T"),
    }
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert evaluate_column_function(spark, times.hit_time, texts) == {
            text: parse_expected(text) for text in texts
        }


def test_hit_time_ignores_fractional_seconds_and_utc_offset(spark):
    texts = [
        f"2024-03-10T02:30:11{suffix}"
        for suffix in ("", ".999Z", "+10:00", ".5-08:00", "x")
    ]
    assert set(evaluate_column_function(spark, times.hit_time, texts).values()) == {
        at("2024-03-10 02:30:11")
    }


@pytest.mark.parametrize(
    ("function", "example", "layout"),
    [
        (times.spaced_time, "2000-02-29 23:59:10", "%Y-%m-%d %H:%M:%S"),
        (times.day_first_time, "11/02/2000T23:59:10", "%d/%m/%YT%H:%M:%S"),
    ],
)
def test_parses_alternate_timestamp_formats(spark, function, example, layout):
    pattern = re.sub(r"\d", r"\\d", example)
    texts = mutate_timestamp(example + ".5Z")
    assert evaluate_column_function(spark, function, texts) == {
        text: parse_timestamp_or_none(text, pattern, layout) for text in texts
    }


def test_calendar_arithmetic_ignores_session_time_zone(spark):
    timestamps = [*BASE_TIMESTAMPS, at("1969-12-31 23:59:59.500")]
    reference_impls = {
        times.hour_of: lambda ts: ts.replace(minute=0, second=0, microsecond=0),
        times.week_of: lambda ts: ts.date() - timedelta(days=ts.weekday()),
        times.month_of: lambda ts: ts.date().replace(day=1),
        times.iso_weekday: datetime.isoweekday,
        times.epoch_second: lambda ts: (ts - at("1970-01-01")) // timedelta(seconds=1),
    }
    for function, reference in reference_impls.items():
        assert evaluate_column_function(
            spark, function, timestamps, "timestamp_ntz"
        ) == {ts: reference(ts) for ts in timestamps}


def test_extracts_video_platform_and_site_from_title(spark):
    fragments = [
        "|",
        "|",
        "iPhone",
        "iPad",
        "Android",
        "news",
        "Web",
        "x",
        "\U0001f3ac",
    ]
    texts = random_texts([*fragments, *" \t\n\x1c\x85 \u200b \u3000\ufeff"], longest=5)

    def get_first_segment(text, allowed_values, default):
        return text.split("|")[0] if text.split("|")[0] in allowed_values else default

    reference_impls = {
        titles.video_of: lambda text: text.split("|")[-1].strip() or None,
        titles.platform_of: lambda text: get_first_segment(
            text, ["iPhone", "Android", "iPad"], "windows"
        ),
        titles.site_of: lambda text: get_first_segment(text, ["news", "Web"], "unk"),
    }
    for function, reference in reference_impls.items():
        assert evaluate_column_function(spark, function, texts) == {
            text: reference(text) for text in texts
        }


def test_title_normalization_changes_only_ascii_case_and_spaces(spark):
    text = " ÉCOLE   du\t\tSoir  "
    assert evaluate_column_function(spark, titles.folded_spelling, [text]) == {
        text: " École du\t\tsoir "
    }


def test_parses_and_matches_event_codes(spark):
    texts = random_texts(["206", "1", ",", ",", " ", "\t"])

    def parse_codes(text):
        return list(
            dict.fromkeys(filter(None, (token.strip(" ") for token in text.split(","))))
        )

    assert evaluate_column_function(spark, codes.codes_of, texts) == {
        text: parse_codes(text) for text in texts
    }
    assert evaluate_column_function(spark, codes.lists_play, texts) == {
        t: "206" in parse_codes(t) for t in texts
    }
    assert evaluate_column_function(spark, codes.mentions_play, texts) == {
        text: "206" in text for text in texts
    }


def test_bitmap_distinct_count_is_exact(spark):
    numbers = [None, -(2**63), -65, -64, -1, -1, 0, 63, 64, 64, 127, 2**40, 2**63 - 1]
    df = make_df(spark, "n long", [(number,) for number in numbers])
    bitmap_df = df.groupBy(bitmap_word_index("n")).agg(
        F.bit_or(bitmap_bit_mask("n")).alias("seen")
    )
    assert bitmap_df.agg(total(F.bit_count("seen"))).first()[0] == len(
        set(numbers) - {None}
    )
