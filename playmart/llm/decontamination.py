"""Detect benchmark contamination in documents with multi-pattern search (Wu and Manber, 1994).

The patterns are the word n-grams of the benchmark items, tokenized by ``texts.Words``. Each task
searches its own partition, so no text is shuffled unless the benchmark needs more than one block.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.texts import Words, map_texts, to_struct_array, mix64, to_utf8_bytes
from playmart.operators.combine import union_all
from playmart.operators.lookup import lookup_join
from playmart.sources.scratch import snapshot

_POSITION_FIELDS = ("first_word", "end_word", "start", "end")
_MATCH_TYPE = pa.struct(
    [*((name, pa.int64()) for name in _POSITION_FIELDS), ("item_id", pa.string())]
)
_SEARCH_RESULT_SCHEMA = """struct<n_words: long, matches: array<struct<
    first_word: long, end_word: long, start: long, end: long, item_id: string>>>"""
# Cursors start this many words apart and advance together, so NumPy can vectorize the scan.
_LANE_WORDS = 128

Item = tuple[str | None, bytes]


@dataclass(frozen=True)
class SearchSettings:
    """The n-gram length to match and the benchmark block size held in memory per task."""

    window_words: int = 10
    #: Larger benchmarks are searched block by block. Lookup tables take about 10x the block size.
    block_bytes: int = 8 * 1024 * 1024


class PatternTable:
    """Wu-Manber shift and hash tables for equal-length patterns, identified by start word index."""

    def __init__(self, hashes: np.ndarray, pattern_starts: np.ndarray, length: int):
        self.length = length
        self.block_words = min(2, length)
        self.suffix_at = length - self.block_words
        # Shift table: the minimum distance from each word block to the end of any pattern.
        num_slots = 2 ** max(16, (16 * len(pattern_starts)).bit_length())
        self.shifts = np.full(num_slots, self.suffix_at + 1, np.min_scalar_type(length))
        for offset in range(self.suffix_at + 1):
            self.shifts[self._slots(hashes, pattern_starts + offset)] = (
                self.suffix_at - offset
            )
        buckets = self._buckets(hashes, pattern_starts)
        order = np.argsort(buckets, kind="stable")
        self.buckets = buckets[order]
        self.firsts = pattern_starts[order]

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the word indices where a pattern may start, using shifts to skip the rest."""
        end = len(hashes) - self.length + 1
        cursors = np.arange(0, end, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, end)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(hashes, cursors + self.suffix_at)]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.sort(np.concatenate(candidate_starts))

    def candidates(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text index, start word index, candidate patterns) in position order."""
        starts = self.stops(hashes)
        buckets = self._buckets(hashes, starts)
        text_indices = words.owners(starts)
        lows, highs = (
            np.searchsorted(self.buckets, buckets, side) for side in ("left", "right")
        )
        in_bounds = starts + self.length <= words.bounds[text_indices + 1]
        for i in np.flatnonzero(in_bounds & (lows < highs)):
            yield int(text_indices[i]), int(starts[i]), self.firsts[lows[i] : highs[i]]

    def _blocks(self, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return mix64(hashes[positions]) + hashes[positions + self.block_words - 1]

    def _slots(self, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._blocks(hashes, positions) & (len(self.shifts) - 1)

    def _buckets(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix hash (high bits) with the prefix hash, which splits large buckets."""
        suffixes = self._blocks(hashes, starts + self.suffix_at)
        return suffixes << 32 | self._blocks(hashes, starts) >> 32


class Matcher:
    """Matches benchmark n-grams. Short items get separate tables to keep shifts long."""

    def __init__(self, items: Sequence[Item], window_words: int):
        self.item_ids = [item_id for item_id, _ in items]
        self.items = Words([text for _, text in items])
        starts: dict[int, list[int]] = {}
        for item_start, count in zip(
            self.items.bounds, np.diff(self.items.bounds), strict=False
        ):
            if length := min(int(count), window_words):
                words = self.items.spelled(item_start, count)
                ngrams = zip(
                    *(words[offset:] for offset in range(length)), strict=False
                )
                start_by_ngram = {
                    ngram: start for start, ngram in enumerate(ngrams, item_start)
                }
                starts.setdefault(length, []).extend(start_by_ngram.values())
        hashes = self.items.hashes()
        self.tables = [
            PatternTable(hashes, np.array(starts[size]), size) for size in starts
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and matched spans, merged per benchmark item."""
        words = Words(to_utf8_bytes(texts))
        spans_by_text_item: dict[tuple[int, int], list[list[int]]] = {}
        for text_idx, item_idx, start, end in self._occurrences(words):
            merged_spans = spans_by_text_item.setdefault((text_idx, item_idx), [])
            if merged_spans and start <= merged_spans[-1][1]:
                merged_spans[-1][1] = end
            else:
                merged_spans.append([start, end])

        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        continuation_offsets = np.flatnonzero(
            np.frombuffer(words.folded, np.uint8) >> 6 == 0b10
        )
        for (text_idx, item_idx), spans in spans_by_text_item.items():
            for first, end in spans:
                byte_offsets = [
                    words.text_starts[text_idx],
                    words.starts[first],
                    words.ends[end - 1],
                ]
                char_offsets = byte_offsets - np.searchsorted(
                    continuation_offsets, byte_offsets
                )
                word_span = first - words.bounds[text_idx], end - words.bounds[text_idx]
                matches[text_idx].append(
                    (
                        *word_span,
                        *(char_offsets[1:] - char_offsets[0]),
                        self.item_ids[item_idx],
                    )
                )
        return to_struct_array(
            n_words=np.diff(words.bounds),
            matches=pa.array(matches, pa.list_(_MATCH_TYPE)),
        )

    def _occurrences(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        hashes = words.hashes()
        for table in self.tables:
            for text_idx, start, patterns in table.candidates(words, hashes):
                ngram = words.spelled(start, table.length)
                for pattern, item_idx in zip(
                    patterns, self.items.owners(patterns), strict=True
                ):
                    if self.items.spelled(pattern, table.length) == ngram:
                        yield text_idx, item_idx, start, start + table.length


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find the n-grams of ``benchmark`` (``item_id``, ``text``) in each row of ``docs``.

    An item shorter than ``window_words`` is matched whole; items with null text or no words are
    ignored. The result has ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match),
    ``item_ids`` (sorted, distinct, non-null strings) and ``matches``. Each match has an
    ``item_id``, a word span ``[first_word, end_word)`` and a code point span ``[start, end)``.

    Texts are searched in full. A null text has no words, and rows with null or duplicate ids are
    processed like any other row.
    """
    return _find_matches(docs.select("doc_id", "text"), benchmark, settings).select(
        "doc_id",
        "n_words",
        _count_covered_words(F.col("matches")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact("matches.item_id"))).alias(
            "item_ids"
        ),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the rows with no ``find_contamination`` match, unchanged. Null texts are kept."""
    results = _find_matches(
        docs.select("text", F.struct("*").alias("row")), benchmark, settings
    )
    return results.filter(F.size("matches") == 0).select("row.*")


def _find_matches(
    df: DataFrame, benchmark: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and the sorted ``matches`` from all benchmark blocks."""
    other_cols = [name for name in df.columns if name != "text"]

    def search_block(items: list[Item]) -> DataFrame:
        result = map_texts(
            Matcher(items, settings.window_words).search, "text", _SEARCH_RESULT_SCHEMA
        )
        annotated = df.select(
            *other_cols, F.sha2("text", 256).alias("digest"), result.alias("found")
        )
        return annotated.select(*other_cols, "digest", "found.*")

    def snapshot_matches(results: DataFrame) -> DataFrame:
        return snapshot(
            results.select("digest", F.explode("matches").alias("match")).distinct()
        )

    block_results = map(
        search_block, _iter_item_blocks(benchmark, settings.block_bytes)
    )
    results, matches = next(block_results), F.col("matches")
    if extra_matches := [
        snapshot_matches(block_result) for block_result in block_results
    ]:
        by_digest = (
            union_all(extra_matches)
            .groupBy("digest")
            .agg(F.collect_list("match").alias("more"))
        )
        digests = df.select(F.sha2("text", 256).alias("digest"))
        results = lookup_join(results, snapshot(by_digest), "digest", traffic=digests)
        matches = F.concat(matches, F.coalesce("more", F.array()))
    return results.select(
        *other_cols, "n_words", F.sort_array(matches).alias("matches")
    )


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Item]]:
    """Yield at least one block of items. Only a single-item block can exceed ``block_bytes``."""
    items = benchmark.select(F.col("item_id").cast("string"), F.make_valid_utf8("text"))
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        encoded = (text or "").encode()
        if block and size + len(encoded) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, encoded))
        size += len(encoded) + 1
    yield block


def _count_covered_words(matches: Column) -> Column:
    """Count the words in the union of the match spans. ``matches`` must be sorted."""

    def make_state(count: Column, max_end: Column) -> Column:
        return F.struct(
            count.cast("long").alias("words"), max_end.cast("long").alias("reached")
        )

    def merge_span(acc: Column, match: Column) -> Column:
        start, end = (
            F.greatest(match[field], acc["reached"]) for field in _POSITION_FIELDS[:2]
        )
        return make_state(acc["words"] + end - start, end)

    return F.aggregate(matches, make_state(F.lit(0), F.lit(0)), merge_span)["words"]
