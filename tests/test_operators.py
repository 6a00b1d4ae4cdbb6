"""Test the generic operators against brute-force references and under data skew."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from playmart.operators.combine import count_by_key_per_table
from playmart.operators.components import connected_components
from playmart.operators.itemsets import frequent_itemsets
from playmart.operators.lookup import lookup_join
from playmart.operators.near_copies import build_single_edit_edges
from playmart.operators.ranking import with_row_number, with_running_totals
from playmart.operators.repeat import repeat_rows
from playmart.quality.deliveries import get_first_plays
from playmart.queries.feed import event_code_itemsets
from playmart.queries.videos import video_variant_groups
from tests.support import (
    to_multiset,
    make_df,
    setting,
    collect_shuffle_metrics,
    sql_rows,
)


@pytest.fixture
def many_tasks(spark):
    """Use 8 shuffle partitions and prevent AQE from coalescing small test partitions."""
    with (
        setting(spark, "spark.sql.shuffle.partitions", 8),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(longer) - len(shorter) > 1 or a == b:
        return False
    prefix_len = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def reference_frequent_itemsets(baskets, min_support):
    baskets = Counter(frozenset(basket) for basket in baskets if basket)
    min_count = Fraction(min_support) * baskets.total()
    itemset_counts = {}

    def extend_itemset(items, matching_baskets):
        counts = Counter()
        for basket in matching_baskets:
            counts.update(dict.fromkeys(basket, baskets[basket]))
        for item, count in counts.items():
            if count >= min_count and (not items or item > items[-1]):
                itemset_counts[(*items, item)] = count
                extend_itemset(
                    (*items, item),
                    [basket for basket in matching_baskets if item in basket],
                )

    extend_itemset((), list(baskets))
    return [
        (items, count, count / baskets.total())
        for items, count in itemset_counts.items()
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, no_broadcast, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id % 500 END AS key"
    df = spark.range(20_000).selectExpr(key_expr, "id % 3 AS payload")
    lookup_rows = [
        (1, "hot"),
        (1, "again"),
        (None, "null"),
        *[(n, str(n)) for n in range(2, 300)],
    ]
    lookup_df = make_df(spark, "key long, name string", lookup_rows)
    assert to_multiset(lookup_join(df, lookup_df, "key", how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_spreads_identical_hot_key_rows_across_partitions(
    spark, no_broadcast, many_tasks, hot_key
):
    df = spark.range(0, 200_000, 1, 64).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.5
    assert largest_task_share(lookup_join(df, lookup_df, "key")) < 0.25


def test_lookup_without_hot_keys_uses_plain_join(spark, no_broadcast):
    df = spark.range(100_000)
    lookup_df = spark.range(0, 100_000, 2)
    assert lookup_join(df, lookup_df, "id", "inner").sameSemantics(
        df.join(lookup_df, "id")
    )


def test_running_totals_across_range_partitions(spark, no_broadcast, many_tasks):
    rng = random.Random(6)
    amounts = [rng.randint(0, 2**40) for _ in range(5000)]
    df = make_df(
        spark, "place long, amount long", rng.sample(list(enumerate(amounts)), 5000)
    )
    totals_df = with_running_totals(df, ["place"], {"so_far": F.col("amount")})
    assert to_multiset(totals_df.select("place", "so_far")) == to_multiset(
        enumerate(accumulate(amounts))
    )
    assert largest_task_share(totals_df.filter("so_far >= 0")) < 0.6


@pytest.mark.parametrize(
    ("partitions", "limit"), [(1, "-1"), (3, "-1"), (50, "-1"), (8, "10MB")]
)
def test_row_numbers_follow_code_point_order_across_configs(
    spark, many_tasks, partitions, limit
):
    texts = ["\U0001f3ac", "\uff5e", "é", "b", "B", "a b", "a", ""]
    with (
        setting(spark, "spark.sql.shuffle.partitions", partitions),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit),
    ):
        numbered_df = with_row_number(
            make_df(spark, "text string", zip(texts)), ["text"], "id", after=2**40
        )
        assert to_multiset(numbered_df.select("id", "text")) == to_multiset(
            enumerate(sorted(texts), start=2**40 + 1)
        )


def test_repeat_rows_spreads_large_counts_across_partitions(spark, many_tasks):
    counts = {"none": 0, "one": 1, "chunk": 100, "over": 101, None: 25_050}
    repeated_df = repeat_rows(
        make_df(spark, "name string, n long", counts.items()), "n", chunk=100
    )
    assert to_multiset(repeated_df) == {
        (name,): count for name, count in counts.items() if count
    }
    assert largest_task_share(repeated_df) < 0.25


def test_count_by_key_per_table_matches_null_keys(spark):
    left, right = (
        make_df(spark, "key long", zip(keys)) for keys in ([1, 1, None], [None, 2])
    )
    expected = [(1, 2, 0), (None, 1, 1), (2, 0, 1)]
    assert to_multiset(
        count_by_key_per_table(["key"], left=left, right=right)
    ) == to_multiset(expected)


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = random.Random(8).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *[(-1, leaf) for leaf in range(1000, 1200)],
        (500, 500),
        (7, 8),
    ]
    components_df = connected_components(make_df(spark, "a long, b long", edges))
    components = (
        components_df.groupBy("component").agg(F.collect_list("node")).collect()
    )
    expected = set(
        reference_components({node for edge in edges for node in edge}, edges).values()
    )
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, expected)
    )


def test_single_edit_edges_give_same_components_as_brute_force(spark):
    rng, texts = random.Random(9), {"", "a"}
    for size in list(range(1, 30)) * 12:
        text = "".join(rng.choices("abc \U0001f3ac", k=size))
        for _ in range(3):
            texts.add(text)
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "é"])
                + text[pos + rng.randint(0, 2) :]
            )
    texts = sorted(texts)
    edges = build_single_edit_edges(
        make_df(spark, "node long, text string", enumerate(texts))
    ).collect()
    nodes = range(len(texts))
    reference_edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if is_one_edit_apart(texts[a], texts[b])
    ]
    assert all(is_one_edit_apart(texts[a], texts[b]) for a, b in edges)
    assert reference_components(nodes, edges) == reference_components(
        nodes, reference_edges
    )


def test_single_edit_edge_count_is_linear_for_a_clique(spark):
    texts = [
        (node, f"Episode {chr(0x4E00 + node)} of the saga") for node in range(2000)
    ]
    assert (
        build_single_edit_edges(make_df(spark, "node long, text string", texts)).count()
        == 1999
    )


def test_variant_groups_match_brute_force(spark, data_dir):
    videos = dict(sql_rows(data_dir, "FROM dim_video WHERE video IS NOT NULL"))
    normalized = {
        key: re.sub(" +", " ", videos[key].encode().lower().decode()) for key in videos
    }

    def is_variant(a, b):
        return a == b or (min(len(a), len(b)) >= 12 and is_one_edit_apart(a, b))

    edges = [
        (a, b)
        for a, b in combinations(videos, 2)
        if is_variant(normalized[a], normalized[b])
    ]
    groups = reference_components(videos, edges)
    expected = [
        (key, text, min(groups[key]), len(groups[key])) for key, text in videos.items()
    ]
    assert to_multiset(video_variant_groups(spark, data_dir)) == to_multiset(expected)


@pytest.mark.parametrize("listing_budget", [0, 1_000_000])
def test_frequent_itemsets_match_brute_force(spark, listing_budget):
    rng = random.Random(10)
    baskets = [rng.sample("abcdefg", rng.randint(0, 4)) for _ in range(200)]
    df = make_df(
        spark, "items array<string>, baskets long", [(items, 1) for items in baskets]
    )
    assert to_multiset(frequent_itemsets(df, 0.03, listing_budget)) == to_multiset(
        reference_frequent_itemsets(baskets, "0.03")
    )


def test_event_code_itemsets_match_brute_force(spark, data_dir):
    event_rows = sql_rows(
        data_dir, "SELECT events FROM raw_hits WHERE events IS NOT NULL"
    )
    baskets = [
        {code.strip(" ") for code in events.split(",")} - {""}
        for (events,) in event_rows
    ]
    expected = [
        (",".join(items), len(items), count, support)
        for items, count, support in reference_frequent_itemsets(baskets, "0.02")
    ]
    assert to_multiset(event_code_itemsets(spark, data_dir)) == to_multiset(expected)


def test_duplicate_lines_do_not_skew_preview_shuffle(spark, many_tasks):
    is_duplicate = F.col("id") % 3 == 0
    # Use nonzero IDs for the duplicated line because all-zero rows compress differently.
    hits_df = spark.range(1_200_000, numPartitions=64).select(
        F.when(is_duplicate, 7)
        .otherwise(F.floor(F.col("id") / 100_000))
        .alias("file_id"),
        F.when(is_duplicate, 3).otherwise(F.col("id")).alias("line_no"),
        *(F.lit("206").alias(name) for name in ("date_time", "title", "events")),
    )
    preview_df = get_first_plays(hits_df)
    (_, sizes), *other_shuffles = sorted(
        collect_shuffle_metrics(preview_df), reverse=True
    )
    assert max(sizes) / sum(sizes) < 0.3
    assert all(record_count < 1000 for record_count, _ in other_shuffles)
    assert preview_df.count() == 12 * 5
