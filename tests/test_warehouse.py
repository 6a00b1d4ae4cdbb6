"""Tests for warehouse initialization and the individual dimension and fact load steps."""

from datetime import timedelta
from pathlib import Path

import pytest

from playmart.plans.dimensions import (
    load_dimension,
    remove_members,
    find_missing_values,
)
from playmart.plans.facts import append_facts, append_missing_facts, fact_rows
from playmart.queries.facts import LOOKED_UP_PLAYS_SQL
from playmart.schemas import DIM_DATE, DIM_VIDEO
from playmart.sources.dataset import Dataset
from playmart.warehouse import checked_name
from tests.support import (
    NOON,
    to_multiset,
    list_data_files,
    populate_warehouse,
    make_df,
    play,
    setting,
    sql_rows,
    make_staged_hits,
)

LATER = NOON + timedelta(days=40)


@pytest.fixture
def star(warehouse):
    populate_warehouse(
        warehouse,
        dim_date=[(NOON,), (LATER,)],
        dim_platform=[(1, "iPhone")],
        dim_site=[(2, "unk")],
        dim_video=[(3, "a"), (4, "twice"), (5, "twice"), (6, None)],
        fact_plays=[(NOON, 1, 2, 3)],
    )
    return warehouse


def test_initialize_preserves_rows_and_is_idempotent(warehouse):
    populate_warehouse(warehouse, dim_video=[(1, "a")])
    warehouse.initialize()
    files_before_rerun = list_data_files(Path(warehouse.root))
    warehouse.initialize()
    assert list_data_files(Path(warehouse.root)) == files_before_rerun
    assert len(files_before_rerun) == 10
    assert to_multiset(warehouse.members()[DIM_VIDEO]) == to_multiset([(1, "a")])


def test_import_requires_empty_target_table(warehouse):
    warehouse.initialize()
    populate_warehouse(warehouse, dim_video=[(1, "a")])
    with pytest.raises(FileExistsError):
        populate_warehouse(warehouse, dim_video=[(1, "b")])


def test_published_views_reflect_subsequent_loads(spark, star):
    star.publish("published")
    append_facts(star, make_staged_hits(spark, play("a", LATER)), "batch")
    assert to_multiset(spark.table("published.fact_plays")) == to_multiset(
        [(NOON, 1, 2, 3), (LATER, 1, 2, 3)]
    )


@pytest.mark.parametrize("name", ["", "*", "a/b", "..", "_hidden", "a=b", "a b"])
def test_rejects_names_unsafe_for_paths(name):
    with pytest.raises(ValueError):
        checked_name(name)


def test_new_members_get_next_surrogate_keys_and_are_inserted_once(spark, warehouse):
    existing_members = [(2, "b"), (2**40, "b")]
    populate_warehouse(warehouse, dim_video=existing_members)
    batch_df = make_staged_hits(spark, *map(play, ["b", "c", "B", "c", None]))
    for _ in range(2):
        load_dimension(warehouse, DIM_VIDEO, batch_df)
        new_members = enumerate([None, "B", "c"], start=2**40 + 1)
        assert to_multiset(warehouse.members()[DIM_VIDEO]) == to_multiset(
            [*existing_members, *new_members]
        )
        assert to_multiset(warehouse.deltas[DIM_VIDEO].read()) == to_multiset(
            zip([None, "B", "b", "c"])
        )


def test_date_dimension_excludes_nulls(spark, warehouse):
    load_dimension(
        warehouse,
        DIM_DATE,
        make_staged_hits(spark, play("a", None), play("a"), play("b")),
    )
    assert to_multiset(warehouse.members()[DIM_DATE]) == to_multiset([(NOON,)])


def test_surrogate_key_of_removed_member_is_not_reused(spark, warehouse):
    populate_warehouse(warehouse, dim_video=[(1, "a"), (9, "b")])
    remove_members(warehouse, DIM_VIDEO, make_df(spark, "video_id long", [(9,)]))
    load_dimension(warehouse, DIM_VIDEO, make_staged_hits(spark, play("c")))
    assert to_multiset(warehouse.members()[DIM_VIDEO]) == to_multiset(
        [(1, "a"), (10, "c")]
    )


@pytest.mark.parametrize(
    "limit", ["10MB", "1000", "-1"], ids=["both", "values", "neither"]
)
def test_finds_missing_values_regardless_of_broadcast_threshold(spark, limit):
    members_df = make_df(
        spark, DIM_VIDEO.schema, [(0, None), *[(n, str(n % 50)) for n in range(500)]]
    )
    values_df = make_df(spark, DIM_VIDEO.delta_schema, zip([None, "7", "new"]))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit):
        assert to_multiset(
            find_missing_values(values_df, members_df, DIM_VIDEO)
        ) == to_multiset([("new",)])


def test_lookup_keeps_unmatched_rows_and_fans_out_on_duplicate_members(spark, star):
    unmatched_play = play("new", NOON + timedelta(seconds=1), "iPad", "Web")
    facts_df = fact_rows(
        make_staged_hits(spark, play("twice"), play(None), unmatched_play),
        star.members(),
    )
    assert to_multiset(facts_df) == to_multiset(
        [(NOON, 1, 2, 4), (NOON, 1, 2, 5), (NOON, 1, 2, None), [None] * 4]
    )


def test_lookups_in_dimensions_too_large_to_broadcast(spark, data_dir, no_broadcast):
    dataset = Dataset(spark, data_dir)
    facts_df = fact_rows(dataset["staged_hits"], dataset.members())
    assert to_multiset(facts_df) == to_multiset(sql_rows(data_dir, LOOKED_UP_PLAYS_SQL))


def test_batch_retry_replaces_only_its_own_facts(spark, star):
    append_facts(star, make_staged_hits(spark, play("a")), "first")
    append_facts(star, make_staged_hits(spark, play("a"), play("a", LATER)), "second")
    append_facts(star, make_staged_hits(spark, play("a")), "second")
    assert to_multiset(star.facts.read()) == {(NOON, 1, 2, 3): 3}


def test_resume_appends_only_missing_facts_and_is_idempotent(spark, star):
    batch_df = make_staged_hits(spark, *[play("a")] * 3, play(None, None))
    undated_fact = (None, 1, 2, None)
    dated_fact = (NOON, 1, 2, 3)
    counts_df = append_missing_facts(star, batch_df, "batch")
    assert to_multiset(counts_df) == to_multiset(
        [(*dated_fact, 3, 1, 2), (*undated_fact, 1, 0, 1)]
    )
    counts_df = append_missing_facts(star, batch_df, "batch")
    assert to_multiset(counts_df) == to_multiset(
        [(*dated_fact, 3, 3, 0), (*undated_fact, 1, 1, 0)]
    )
    assert to_multiset(star.facts.read()) == {dated_fact: 3, undated_fact: 1}
