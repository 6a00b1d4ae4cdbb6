"""Near-duplicate detection using SimHash (Charikar, 2002) and an inverted index of bytes.

Fingerprints within Hamming distance ``d`` match on at least ``8 - d`` of their 8 bytes. An inverted
index maps each byte position and value to a posting list of fingerprints. Scanning the lists counts
each pair's matching bytes, and pairs with enough matches are verified by exact Hamming distance.

A single global index would have only 2,048 posting lists, so the number of candidate pairs would be
quadratic in the corpus size. The index is therefore sharded on subsets of the bytes. Each
fingerprint goes to a few shards, chosen so that every near-duplicate pair shares at least one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.hashing import row_hash
from playmart.llm.grouping import build_star_edges, with_component_min
from playmart.llm.texts import map_texts, concat_ranges, slice_by_budget, to_utf8_bytes
from playmart.operators.combine import union_all
from playmart.operators.lookup import lookup_join
from playmart.operators.sizing import estimate_task_count
from playmart.sources.scratch import snapshot, snapshot_with_cleanup

_FINGERPRINT_BYTES = 8
_HASH_SEED = 42
# The largest batch whose per-bit counts fit in 16-bit counters.
_SHINGLE_BATCH_SIZE = 2**16 - 1
_PAIR_BATCH_SIZE = 2**19
_SHARD_KEYS = ["mask", "bits"]


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection."""

    shingle_words: int = 3
    max_distance: int = 3
    #: Shards with more fingerprints than this are split further. This never affects the result.
    max_shard_size: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < _FINGERPRINT_BYTES:
            raise ValueError(
                "Beyond 7 differing bits, fingerprints need not share any byte"
            )
        if self.max_shard_size < 2**self.max_distance:
            raise ValueError(
                "Shards cannot be divided below 2 ** max_distance fingerprints"
            )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is a run of consecutive
    words joined by spaces, and every occurrence counts. A text shorter than ``shingle_words`` words
    forms a single shingle. A text that is null or has no words gets fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [_majority_bits(text, shingle_words) for text in to_utf8_bytes(texts)]
        )
        return pa.array(np.packbits(bits).view(np.int64))

    return map_texts(compute_fingerprints, text, "long")


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component of near-duplicates.
    Null and empty texts are matched like any others, and duplicate rows are preserved. A null id is
    chosen only if the component has no other id.
    """
    fingerprint = simhash("text", settings.shingle_words).alias("node")
    components = _assign_components(
        docs.select(F.col("doc_id").alias("key"), fingerprint), settings
    )
    return components.toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate component, unchanged.

    Null ids sort last, ties are broken by content hash, and identical rows are deduplicated.
    """
    sort_key = F.struct(
        F.isnull("doc_id").alias("last"), "doc_id", row_hash(docs).alias("content")
    )
    keyed_rows = docs.select(sort_key.alias("key"), F.struct("*").alias("row"))
    members = keyed_rows.select(
        "key", simhash("row.text", settings.shingle_words).alias("node")
    )

    def find_duplicate_keys() -> DataFrame:
        is_canonical = (F.col("key") == F.col("first")).alias("stays")
        key_counts = (
            _assign_components(members, settings).groupBy("key", is_canonical).count()
        )
        return key_counts.filter(~F.col("stays") | (F.col("count") > 1)).select(
            "key", "stays"
        )

    duplicate_keys = snapshot_with_cleanup(docs.sparkSession, find_duplicate_keys)
    deduplicated_rows = lookup_join(
        keyed_rows, duplicate_keys.select("key"), "key", "left_anti"
    )
    exact_duplicate_keys = duplicate_keys.filter("stays").select("key")
    if not exact_duplicate_keys.isEmpty():
        # Deduplicate identical rows separately to avoid shuffling all the other rows.
        exact_duplicates = lookup_join(
            keyed_rows, snapshot(exact_duplicate_keys), "key", "left_semi"
        )
        deduplicated_rows = deduplicated_rows.union(
            exact_duplicates.dropDuplicates(["key"])
        )
    return deduplicated_rows.select("row.*")


def build_fingerprint_edges(
    nodes: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connected components as all near-duplicate pairs.

    ``nodes`` is a materialized table of distinct fingerprints in column ``node``. Each task reduces
    its pairs to a spanning forest, so there are fewer edges than shard entries, however dense a
    component is.
    """
    shards = union_all(_iter_shards(nodes, settings))
    return shards.mapInArrow(
        partial(_iter_edge_batches, max_distance=settings.max_distance),
        "a long, b long",
    )


def build_shard_masks(max_distance: int) -> list[int]:
    """Build signed byte masks so that any pair within ``max_distance`` matches under at least one.

    One half of the fingerprint has at most half of the differing bits, and its other bytes match.
    """
    half_size = _FINGERPRINT_BYTES // 2
    byte_subsets = [
        subset
        for start in (0, half_size)
        for subset in combinations(
            range(start, start + half_size), half_size - max_distance // 2
        )
    ]
    masks = (
        bytes(0xFF * (position in subset) for position in range(_FINGERPRINT_BYTES))
        for subset in byte_subsets
    )
    return [int.from_bytes(mask, "little", signed=True) for mask in masks]


def find_close_pairs(
    nodes: np.ndarray, shard_ids: np.ndarray, masks: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find same-shard pairs within ``max_distance``, given each fingerprint's shard id and mask."""
    byte_values = nodes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
    min_matches = _FINGERPRINT_BYTES - max_distance
    is_shard_byte = masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0xFF
    # Shard key bytes need no posting lists, but a matching pair must still share at least one list.
    is_shard_byte &= is_shard_byte.cumsum(axis=1) < min_matches
    encoded_pairs = []
    for position in range(_FINGERPRINT_BYTES):
        entries = np.flatnonzero(~is_shard_byte[:, position])
        posting_keys = shard_ids[entries] * 256 + byte_values[entries, position]
        order = np.argsort(posting_keys, kind="stable")
        entries = entries[order]
        posting_keys = posting_keys[order]
        next_indices = np.arange(len(order)) + 1
        pair_counts = (
            np.searchsorted(posting_keys, posting_keys, side="right") - next_indices
        )
        encoded_pairs.append(
            entries.repeat(pair_counts) * len(nodes)
            + entries[concat_ranges(next_indices, pair_counts)]
        )

    unique_pairs, match_counts = np.unique(
        np.concatenate(encoded_pairs), return_counts=True
    )
    left, right = np.divmod(unique_pairs, len(nodes))
    is_candidate = match_counts + is_shard_byte.sum(axis=1)[left] >= min_matches
    a = nodes[left[is_candidate]]
    b = nodes[right[is_candidate]]
    is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
    return a[is_match], b[is_match]


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return 2 * bit_counts > num_shingles


def _assign_components(members: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Add each component's smallest key as ``first``, deduplicating fingerprints before pairing."""
    members = snapshot(members)
    nodes = snapshot(
        members.select("node").distinct().coalesce(estimate_task_count(members))
    )
    return with_component_min(members, build_fingerprint_edges(nodes, settings), "key")


def _iter_shards(nodes: DataFrame, settings: SimHashSettings) -> Iterator[DataFrame]:
    """Yield DataFrames of shards: a ``mask`` and a bounded list of ``nodes`` matching under it."""
    masks = F.lit(build_shard_masks(settings.max_distance)).cast("array<long>")
    entries = nodes.select("node", F.explode(masks).alias("mask"))
    num_tasks = estimate_task_count(nodes)
    while True:
        entries = entries.withColumn("bits", F.col("node").bitwiseAND(F.col("mask")))
        oversized_shards = (
            entries.groupBy(_SHARD_KEYS)
            .count()
            .filter(F.col("count") > settings.max_shard_size)
        )
        refined_masks = _refine_mask(F.col("mask"), settings.max_distance + 1).alias(
            "finer"
        )
        oversized_shards = snapshot(
            oversized_shards.select(*_SHARD_KEYS, refined_masks).coalesce(num_tasks)
        )
        bounded_entries = lookup_join(
            entries, oversized_shards, _SHARD_KEYS, "left_anti"
        )
        shards = bounded_entries.groupBy(_SHARD_KEYS).agg(
            F.collect_list("node").alias("nodes")
        )
        yield shards.filter(F.size("nodes") > 1).select("mask", "nodes")
        if oversized_shards.isEmpty():
            return
        split_entries = lookup_join(entries, oversized_shards, _SHARD_KEYS, "inner")
        split_entries = split_entries.select("node", F.explode("finer").alias("mask"))
        entries = snapshot(split_entries.distinct().coalesce(num_tasks))


def _refine_mask(mask: Column, num_blocks: int) -> Column:
    """Split the mask's unset bits into ``num_blocks`` blocks and return the mask extended by each.

    A pair that differs in fewer than ``num_blocks`` bits must match on at least one block.
    """
    all_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    unset_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(mask) == 0)
    num_unset = 64 - F.bit_count(mask)

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter(
            unset_bits,
            lambda _, index: F.floor(index * num_blocks / num_unset) == block,
        )
        return F.aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.lit(list(range(num_blocks))), extend_mask)


def _iter_edge_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard_sizes = batch["nodes"].value_lengths().to_numpy().astype(np.int64)
        for chunk in slice_by_budget(
            shard_sizes * (shard_sizes + 1) // 2, _PAIR_BATCH_SIZE
        ):
            nodes = batch["nodes"][chunk].flatten().to_numpy()
            shard_ids = np.repeat(
                np.arange(chunk.start, chunk.stop), shard_sizes[chunk]
            )
            masks = batch["mask"].to_numpy()[shard_ids]
            a, b = build_star_edges(
                *find_close_pairs(nodes, shard_ids, masks, max_distance)
            )
            yield pa.record_batch({"a": a, "b": b})
