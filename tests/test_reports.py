"""Test reports on a small dataset against hand-computed results."""

from datetime import date

import pytest

from playmart.queries import checks, feed, traffic, videos
from tests.support import at, to_multiset, play, write_tables

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
FIRST = at("2024-01-30 08:00")
SECOND = at("2024-02-01 09:00")
WEEK_LATER = at("2024-02-06 10:00")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    hits = [
        ("2024-03-01T23:30:00Z", "iPad|a", "206"),
        ("2024-03-01T23:45:00.9", "Web|a", "206"),
        ("2024-03-02T00:00:01", "Web|a", "1206"),
        *[("2024-03-02T00:00:01", "tv|a", "206")] * 3,
        ("2024-03-02T00:10:00", "iPad|a", "118"),
        ("2024-03-03 12:00:00", "iPad|a", "206"),
        ("2024-03-04T", "iPad|a", "206"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        raw_hits=[(1, line_no, *hit) for line_no, hit in enumerate(hits)],
        staged_hits=[
            play(video) for video in ("é" * 255, "é" * 256, "é" * 256, "x" * 300, None)
        ],
        dim_platform=[(1, "iPad")],
        dim_video=[(1, "a"), (2, "a"), (3, "b")],
        fact_plays=[
            (FIRST, 1, 1, 1),
            (SECOND, 1, 1, 2),
            (SECOND, 1, 1, 2),
            (SECOND, 9, 1, 3),
            (WEEK_LATER, 1, 1, 1),
            (WEEK_LATER, 1, 1, None),
            (None, 1, 1, 3),
        ],
    )


def test_plays_cube(spark, folder):
    expected_without_site = [
        (0, JANUARY, "iPad", 1, 1),
        (0, FEBRUARY, "iPad", 4, 2),
        (0, FEBRUARY, None, 1, 1),
        (0, None, "iPad", 1, 1),
        (2, JANUARY, None, 1, 1),
        (2, FEBRUARY, None, 5, 3),
        (2, None, None, 1, 1),
        (4, None, "iPad", 6, 3),
        (4, None, None, 1, 1),
        (6, None, None, 7, 3),
    ]
    assert to_multiset(traffic.plays_cube(spark, folder)) == to_multiset(
        (grouping_id + site_bit, month, platform, None, *counts)
        for grouping_id, month, platform, *counts in expected_without_site
        for site_bit in (0, 1)
    )


def test_rolling_week_plays(spark, folder):
    daily_rows = sorted(traffic.rolling_week_plays(spark, folder).collect())
    assert (daily_rows[0].play_day, daily_rows[-1].play_day) == (
        FIRST.date(),
        WEEK_LATER.date(),
    )
    expected = [(1, 1, 1), (0, 1, 1), (3, 4, 3), *[(0, 4, 3)] * 4, (2, 5, 3)]
    assert [row[1:] for row in daily_rows] == expected


def test_video_lifecycle(spark, folder):
    assert sorted(videos.video_lifecycle(spark, folder).collect()) == [
        ("a", 4, FIRST, WEEK_LATER, 3, SECOND.date(), 2, SECOND),
        ("b", 1, SECOND, SECOND, 1, SECOND.date(), 1, SECOND),
    ]


def test_video_cohort_decay(spark, folder):
    assert sorted(videos.video_cohort_decay(spark, folder).collect()) == [
        (JANUARY, 0, 3, 1, 1, 1.0),
        (JANUARY, 1, 1, 1, 1, 1.0),
        (FEBRUARY, 0, 1, 1, 1, 1.0),
    ]


def test_feed_gaps(spark, folder):
    assert sorted(feed.feed_gaps(spark, folder).collect()) == [
        (at("2024-03-01 23:45:00"), at("2024-03-02 00:00:01"), 901),
        (at("2024-03-02 00:10:00"), at("2024-03-04 00:00:00"), 172_200),
    ]


def test_prefix_drift_by_day(spark, folder):
    assert to_multiset(feed.prefix_drift_by_day(spark, folder)) == to_multiset(
        [
            (date(2024, 3, 1), 2, 2, 2, None),
            (date(2024, 3, 2), 4, 2, 1, 0.75),
            (date(2024, 3, 4), 1, 1, 0, None),
        ]
    )


def test_check_stored_text(spark, folder):
    stats_by_column = {
        row[:2]: row[2:] for row in checks.check_stored_text(spark, folder).collect()
    }
    assert len(stats_by_column) == 7
    assert stats_by_column["staged_hits", "video"] == (5, 300, 3, 2, False)
    assert stats_by_column["dim_video", "video"] == (3, 1, 0, 0, True)
    assert stats_by_column["dim_site", "site_name"] == (0, None, 0, 0, True)
