"""Test source mixing against reference targets and the invariants of systematic sampling."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playmart.llm.mixing import MixSettings, mix_sources, plan_mix
from playmart.llm.prefix_sums import with_prefix_sum
from playmart.llm.queries import assign_cyclic_weights, source_mix
from tests.llm.corpus import documents, edge_case_rows
from tests.support import to_multiset, make_df, setting

WEIGHTS_SCHEMA = "source string, weight double"


def redistribute_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}, {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            s: 2 * sizes[s] for s in uncapped if per_weight * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


def assert_systematic_sampling(plan):
    """Check the sampling invariants, given one (source, size, copies, target) per document."""
    by_source = defaultdict(list)
    for source, *entry in plan:
        by_source[source].append(entry)
    sizes = {
        source: sum(entry[0] for entry in entries)
        for source, entries in by_source.items()
    }
    for source, expected in redistribute_targets(sizes).items():
        rate, entries = expected / sizes[source], by_source[source]
        for size, copies, target in entries:
            assert target == pytest.approx(expected)
            assert copies in ((math.floor(rate), math.ceil(rate)) if size else (0,))
        sampled_size = sum(size * copies for size, copies, _ in entries)
        assert abs(sampled_size - expected) <= max(size for size, *_ in entries)
        assert abs(sum(copies - rate for size, copies, _ in entries if size)) < 1.001


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir, sample):
    rows = source_mix(spark, sample_dir).collect()
    sizes = [
        (doc["doc_id"], len(doc["text"].encode().split()))
        for doc in sample("documents")
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(sizes)
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_systematic_sampling(
        (row.source, row.size, row.copies, row.target) for row in rows
    )


def test_edge_cases_match_plan_regardless_of_partitioning_and_join_strategy(
    spark, odd_docs
):
    weights = assign_cyclic_weights(odd_docs)
    plan = plan_mix(odd_docs, weights).collect()
    assert to_multiset(entry.row[:4] for entry in plan) == to_multiset(edge_case_rows())
    assert_systematic_sampling(
        (entry.row.source, entry.size, entry.copies, entry.target) for entry in plan
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        mixed_df = mix_sources(odd_docs.repartition(7), weights)
        actual = to_multiset(row[:4] for row in mixed_df.collect())
    assert mixed_df.columns == odd_docs.columns
    assert actual == to_multiset(
        entry.row[:4] for entry in plan for _ in range(entry.copies)
    )


def test_samples_only_positive_weight_sources_without_python_udfs(spark, capsys):
    docs = documents(
        spark, [(n, "a b", None, source) for n, source in enumerate("abcd")]
    )
    weights = make_df(
        spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", -1.0), ("c", None), ("unused", 9.0)]
    )
    mixed_df = mix_sources(docs, weights, MixSettings(scale=10, max_repeats=3))
    assert to_multiset(mixed_df.select("source")) == {("a",): 3}
    mixed_df.explain()
    physical_plan = capsys.readouterr().out
    assert not any(node in physical_plan for node in ("Python", "Arrow", "Pandas"))


def test_long_documents_do_not_cause_partition_skew(spark):
    size_expr = "if(id % 20 = 0, 10000 + id, 10) AS words"
    docs = spark.range(20_000, numPartitions=2).selectExpr(
        "id AS doc_id", "'a' AS source", size_expr
    )
    with setting(spark, "spark.sql.shuffle.partitions", 24):
        plan = plan_mix(
            docs, make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0)]), size=F.col("words")
        )
        partition_totals = (
            plan.withColumn("task", F.spark_partition_id()).groupBy("task").sum("size")
        )
        word_counts = [total for _, total in partition_totals.collect()]
    assert max(word_counts) < 3.5 * sum(word_counts) / 24


def test_empty_input_returns_no_rows(no_docs):
    assert mix_sources(no_docs, assign_cyclic_weights(no_docs)).collect() == []


@pytest.mark.parametrize(
    "places", [10**6, 2], ids=["distinct keys", "keys that fill ranges"]
)
def test_prefix_sum_spreads_skewed_group_across_partitions(spark, places):
    rng = random.Random(1)
    groups = rng.choices(["hot", "a", "b", None], [12, 2, 1, 1], k=4000)
    rows = [((group, rng.randrange(places)), rng.randint(1, 9)) for group in groups]
    keyed_df = make_df(
        spark, "key struct<group: string, place: long>, amount long", rows
    )
    with setting(spark, "spark.sql.shuffle.partitions", 12):
        actual = (
            with_prefix_sum(keyed_df, keyed_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert to_multiset(row[:2] for row in actual) == to_multiset(rows)
    assert max(Counter(row.task for row in actual).values()) < len(rows) / 5
    totals = Counter()
    for row in sorted(actual, key=lambda row: (row.key.place, row.before)):
        assert row.before == totals[row.key.group]
        totals[row.key.group] += row.amount
