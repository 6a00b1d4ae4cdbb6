"""Test which hits are staged, filtered out or rejected, and the staging step end to end."""

import pytest
from pyspark.sql import functions as F

from playmart.plans.staging import (
    StagingRules,
    MalformedHitsError,
    is_staged,
    get_rejected_hits,
    get_repaired_plays,
    stage_batch,
    get_staged_plays,
)
from playmart.sources.dataset import Dataset
from tests.support import at, to_multiset, populate_warehouse, play, raw_hits

HIT_TIME = "2017-01-17T04:35:11.923Z"
TRUNCATED_HIT_TIME = at("2017-01-17 04:35:11")


def staged_videos(warehouse, lane="main"):
    with warehouse.staged_batch(lane) as staged_df:
        return sorted(row.video for row in staged_df.collect())


def test_parses_title_into_platform_site_and_video(spark):
    expected = {
        "iPhone|home| Clip A ": ("iPhone", "unk", "Clip A"),
        "Android|x": ("Android", "unk", "x"),
        "news|politics|Clip B": ("windows", "news", "Clip B"),
        'Web|a "q", b': ("windows", "Web", 'a "q", b'),
        "iPhone |Clip D": ("windows", "unk", "Clip D"),
        "iphone|Clip E": ("windows", "unk", "Clip E"),
        "iPhone": ("iPhone", "unk", "iPhone"),
        "iPad|": ("iPad", "unk", None),
        "": ("windows", "unk", None),
        "Web|\N{NO-BREAK SPACE}Clip\N{IDEOGRAPHIC SPACE}": ("windows", "Web", "Clip"),
        "Web|\N{ZERO WIDTH SPACE}Clip": ("windows", "Web", "\N{ZERO WIDTH SPACE}Clip"),
        f"{'x' * 300}| {'é' * 255} ": ("windows", "unk", "é" * 255),
    }
    plays_df = get_staged_plays(
        raw_hits(spark, *[(HIT_TIME, title, "206") for title in expected])
    )
    assert to_multiset(plays_df) == to_multiset(
        (1, line_no, TRUNCATED_HIT_TIME, "206", *values)
        for line_no, values in enumerate(expected.values(), start=1)
    )


def test_rejected_hits_report_first_matching_reason(spark):
    expected = {
        (None, None, None): "events_null",
        (None, None, "206"): "title_null",
        (None, "x" * 256, "1206"): "date_time_invalid",
        ("2017-01-17 04:35:11", "a", "206"): "date_time_invalid",
        (HIT_TIME, "x" * 256, "206"): "too_long",
        (HIT_TIME, "a", "206" + "0" * 253): "too_long",
    }
    hits_df = raw_hits(
        spark, *expected, (None, None, "118"), (None, None, ""), (HIT_TIME, "a", "206")
    )
    rejects = get_rejected_hits(hits_df).collect()
    assert {
        (hit.date_time, hit.title, hit.events): hit.reason for hit in rejects
    } == expected


@pytest.mark.parametrize(
    ("rules", "videos"),
    [
        (StagingRules(), ["alike", "whole", "Riesling", "series", None]),
        (StagingRules(exact_code=True), ["whole", "Riesling", "series", None]),
        (StagingRules(require_pieces=True), ["alike", "Riesling", "series", None]),
        (StagingRules(blocked_text="Rie"), ["alike", "whole", "series", None]),
        (
            StagingRules(keep_empty_video=True),
            ["alike", "whole", "Riesling", "series", ""],
        ),
    ],
)
def test_applies_staging_rules(spark, rules, videos):
    titles = ["whole", "Web|Riesling", "Rie|series", "Rie| "]
    hits_df = raw_hits(
        spark,
        (HIT_TIME, "Web|alike", "1206"),
        *[(HIT_TIME, t, "1, 206") for t in titles],
    )
    assert [
        row.video for row in get_staged_plays(hits_df, rules).sort("line_no").collect()
    ] == videos
    assert hits_df.filter(is_staged(rules)).count() == len(videos)


def test_timestamp_repair_assumes_day_first_dates(spark):
    timestamps = [
        "2017-01-17 04:35:11.9",
        "02/01/2017T04:35:11Z",
        "01/17/2017T04:35:11",
        HIT_TIME + " /",
    ]
    repaired_df = get_repaired_plays(
        raw_hits(spark, *[(ts, "a", "206") for ts in timestamps])
    )
    expected = [("space", TRUNCATED_HIT_TIME), ("day_first", at("2017-01-02 04:35:11"))]
    assert to_multiset(repaired_df.select("repair", "date_time")) == to_multiset(
        expected
    )


def test_every_hit_is_staged_rejected_or_not_a_play(spark, data_dir):
    hits_df = Dataset(spark, data_dir)["raw_hits"]
    staged, rejected, non_plays, all_hits = (
        to_multiset(df.select("file_id", "line_no"))
        for df in (
            get_staged_plays(hits_df),
            get_rejected_hits(hits_df),
            hits_df.filter(~F.col("events").contains("206")),
            hits_df,
        )
    )
    assert staged + rejected + non_plays == all_hits


def test_batch_overwrites_only_its_own_lane_and_rejects(spark, warehouse):
    hits_df = raw_hits(spark, (HIT_TIME, "a", "206"), ("never", "b", "206"))
    stage_batch(warehouse, hits_df, "first")
    stage_batch(warehouse, hits_df, "second", lane="other")
    stage_batch(warehouse, raw_hits(spark, (HIT_TIME, "no play", "118")), "first")

    assert (staged_videos(warehouse), staged_videos(warehouse, "other")) == ([], ["a"])
    rejects_df = warehouse.quarantine.scan().select(
        "batch_id", "line_no", "title", "reason"
    )
    assert to_multiset(rejects_df) == to_multiset(
        [("second", 2, "b", "date_time_invalid")]
    )


def test_failed_run_preserves_previous_staged_batch(spark, warehouse):
    populate_warehouse(warehouse, staged_hits=[play("old")])
    hits_df = raw_hits(
        spark, (HIT_TIME, "a", "206"), (HIT_TIME, "b", "206"), ("never", "c", "206")
    )
    failing_title = F.when(
        F.col("line_no") == 2, F.raise_error("read failed")
    ).otherwise(F.col("title"))

    with pytest.raises(Exception, match="read failed"):
        stage_batch(warehouse, hits_df.withColumn("title", failing_title), "batch")
    with pytest.raises(MalformedHitsError):
        stage_batch(warehouse, hits_df, "batch", StagingRules(fail_on_rejects=True))
    assert staged_videos(warehouse) == ["old"]


def test_unknown_lane_raises_instead_of_returning_empty_batch(warehouse):
    populate_warehouse(warehouse, staged_hits=[play("a")])
    with pytest.raises(FileNotFoundError):
        staged_videos(warehouse, "mian")
