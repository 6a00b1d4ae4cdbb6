"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from playmart.llm.grouping import build_star_edges
from playmart.llm.queries import near_duplicate_components
from playmart.llm.simhash import (
    SimHashSettings,
    find_close_pairs,
    drop_near_duplicates,
    build_fingerprint_edges,
    group_near_duplicates,
    build_shard_masks,
)
from playmart.sources.scratch import snapshot
from tests.llm.corpus import (
    documents,
    brute_force_components,
    edge_case_rows,
    random_prose,
    min_ids_by_group,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, collect_shuffle_metrics


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def expected_groups(rows):
    fingerprints = [fingerprint(row[1]) for row in rows]
    groups = brute_force_components(
        fingerprints, lambda left, right: distance(left, right) <= 3
    )
    ids = [row[0] for row in rows]
    return list(zip(ids, fingerprints, min_ids_by_group(ids, groups)))


def random_nearby_fingerprints(rng, size, max_flips):
    """Generate distinct signed fingerprints by flipping a few bits of earlier ones."""
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    while len(fingerprints) < size:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("max_distance", range(8))
def test_index_finds_exactly_the_pairs_within_hamming_distance(max_distance):
    nodes = random_nearby_fingerprints(
        random.Random(max_distance), 300, max_distance + 2
    )
    actual = set()
    for mask in build_shard_masks(max_distance):
        shards = np.unique(nodes & mask, return_inverse=True)[1]
        actual |= set(
            zip(
                *find_close_pairs(
                    nodes, shards, np.full(len(nodes), mask), max_distance
                )
            )
        )
    pairs = [(a, b) for a in nodes.tolist() for b in nodes.tolist() if a < b]
    assert actual == {pair for pair in pairs if distance(*pair) <= max_distance}


def test_star_edges_preserve_connected_components():
    src, dst = np.random.default_rng(0).integers(300, size=(2, 200))
    edges = set(zip(src, dst)) | set(zip(dst, src))
    groups = brute_force_components(range(300), lambda *pair: pair in edges)
    assert dict(zip(*build_star_edges(src, dst))) == {
        n: g for n, g in enumerate(groups) if n != g
    }


def test_splitting_oversized_shards_preserves_connected_components(spark):
    nodes = random_nearby_fingerprints(random.Random(1), 500, 5).tolist()
    nodes_df = snapshot(make_df(spark, "node long", zip(nodes)))
    edges = set(
        map(
            tuple,
            build_fingerprint_edges(
                nodes_df, SimHashSettings(max_shard_size=8)
            ).collect(),
        )
    )
    components = brute_force_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert components == brute_force_components(nodes, lambda a, b: distance(a, b) <= 3)


def test_groups_match_brute_force_on_edge_cases_and_successive_edits(spark):
    rng, rows = random.Random(2), edge_case_rows()
    words = random_prose(rng, 600).split()
    for doc_id in range(300, 200, -1):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    expected = expected_groups(rows)
    assert (
        len({row[2] for row in expected[-100:]})
        < len({row[1] for row in expected[-100:]}) / 3
    )
    actual = group_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert to_multiset(
        (doc_id, bits % 2**64, min_id) for doc_id, bits, min_id in actual
    ) == to_multiset(expected)


def test_keeps_one_row_per_group_with_broadcast_disabled(odd_docs, no_broadcast):
    first_by_fingerprint = {}
    for row in sorted(edge_case_rows(), key=lambda row: (row[0] is None, row[0] or 0)):
        first_by_fingerprint.setdefault(fingerprint(row[1]), row)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert to_multiset(row[:4] for row in deduplicated_df.collect()) == to_multiset(
        first_by_fingerprint.values()
    )


def test_deduplicating_repeated_row_does_not_shuffle_other_documents(spark):
    rng = random.Random(4)
    rows = [(doc_id, random_prose(rng, 30)) for doc_id in range(300)]
    deduplicated_df = drop_near_duplicates(
        snapshot(documents(spark, rows + rows[:1] * 150))
    )
    assert sum(records for records, _ in collect_shuffle_metrics(deduplicated_df)) <= 3
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(rows)


def test_empty_input_returns_no_rows(no_docs):
    assert group_near_duplicates(no_docs).collect() == []


def test_groups_match_brute_force_on_sample_data(spark, sample_dir, sample):
    groups = expected_groups(
        [(doc["doc_id"], doc["text"]) for doc in sample("documents")]
    )
    expected = [(doc_id, f"{bits:016x}", min_id) for doc_id, bits, min_id in groups]
    assert to_multiset(near_duplicate_components(spark, sample_dir)) == to_multiset(
        expected
    )
