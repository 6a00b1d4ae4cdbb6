"""Test the physical plan properties that determine performance at scale."""

import pytest

from playmart.queries.catalogue import discover_queries

NARROW_QUERIES = [
    "stage_hits",
    "stage_exact_code",
    "stage_piped_titles",
    "stage_excluding_videos",
]
JOIN_QUERIES = [
    "approx_delay_quantiles",
    "dim_new_members",
    "plays_cube",
    "top_videos_daily",
    "video_cohort_decay",
    "video_key_allocate",
    "video_lifecycle",
    "video_play_concentration",
    "video_weekly_risers",
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(name):
        discover_queries()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", NARROW_QUERIES)
def test_staging_pushes_down_event_filter_without_shuffle(plan_of, name):
    plan = plan_of(name)
    assert "StringContains(events,206)" in plan
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_unused_columns_are_pruned(plan_of):
    assert "ReadSchema: struct<date_time:string>" in plan_of("time_format_profile")
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint>" in plan_of(
        "file_delivery_audit"
    )


@pytest.mark.parametrize(
    "name", ["file_preview", "top_videos_daily", "video_weekly_risers"]
)
def test_top_n_applies_partial_limit_before_shuffle(plan_of, name):
    assert ", Partial" in plan_of(name)


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_large_dimension_joins_broadcast_only_hot_keys(plan_of, no_broadcast, name):
    plan = plan_of(name)
    broadcasts = [node for node in plan.split("\n\n") if ") BroadcastExchange" in node]
    assert all("_hot_key" in node for node in broadcasts)
    assert not any(node in plan for node in ("Cartesian", "NestedLoop", "Python"))
