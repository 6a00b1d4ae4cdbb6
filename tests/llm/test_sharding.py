"""Test Feistel permutation round trips and shard assignment."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playmart.llm.queries import shard_slots
from playmart.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import edge_case_rows
from tests.support import to_multiset


def apply_permutation(spark, permutation, start=0):
    positions = spark.range(start, permutation.size).select(
        permutation.apply(F.col("id"))
    )
    round_trip_df = positions.toDF("position").select(
        "position", permutation.invert(F.col("position"))
    )
    return np.array(round_trip_df.collect()).T.tolist()


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    positions, restored_ids = apply_permutation(spark, FeistelPermutation(size))
    assert sorted(positions) == restored_ids == list(range(size))


def test_permutation_round_trips_beyond_double_precision(spark):
    size = 2**60 + 3
    positions, restored_ids = apply_permutation(
        spark, FeistelPermutation(size), start=size - 50
    )
    assert restored_ids == list(range(size - 50, size))
    assert all(0 <= position < size for position in positions)


def test_positions_are_uncorrelated_across_adjacent_ids_and_seeds(spark):
    first, second = (
        apply_permutation(spark, FeistelPermutation(5000, seed))[0] for seed in (0, 1)
    )
    correlations = np.corrcoef([range(5000), first, np.roll(first, 1), second])
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_edge_cases_are_sharded_evenly_regardless_of_partitioning(odd_docs):
    columns = [*odd_docs.columns[:4], "shard", "slot"]
    sharded_df = assign_shards(odd_docs, shards=4)
    rows = sharded_df.select(columns).collect()
    assert sharded_df.columns == odd_docs.columns
    assert to_multiset(row[:4] for row in rows) == to_multiset(edge_case_rows())
    assert sorted(4 * row.slot + row.shard for row in rows) == list(range(len(rows)))
    assert to_multiset(
        assign_shards(odd_docs.repartition(7), shards=4).select(columns)
    ) == to_multiset(rows)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(900).toDF("doc_id"), 2), str(tmp_path / "shards")
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(450))


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(no_docs).collect() == []


def test_shard_slots_match_permutation_on_sample_data(spark, sample_dir, sample):
    rows = sorted(shard_slots(spark, sample_dir).collect())
    texts = sorted((doc["doc_id"], doc["text"].encode()) for doc in sample("documents"))
    assert [row[:4] for row in rows] == [
        (n, len(t) + 1, zlib.crc32(t), "rows") for n, t in texts
    ]
    assert [row.row_number for row in rows] == list(range(len(rows)))
    positions = apply_permutation(spark, FeistelPermutation(len(rows)))[0]
    assert [16 * row.slot + row.shard for row in rows] == positions
