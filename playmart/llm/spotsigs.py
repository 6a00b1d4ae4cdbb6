"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008).

Articles and forms of "to be" are common in prose and rare in menus and banners. A signature is one
of these anchor words plus the chain of content words that follows it. A fingerprint, the multiset
of a text's signatures, therefore captures the main content and ignores boilerplate.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.llm.texts import Words, map_texts, to_list_array, concat_ranges, mix64

# Articles and the most common forms of "to be" in English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be
    der die das ein eine ist sind
    le la les un une est sont
    el los las una es son
"""
# The most common conjunctions, prepositions and pronouns in the same languages.
FUNCTION_WORDS = """
    and as at by for from in it of on or that this to with
    auf dem den des für mit nicht sich und von zu
    avec dans de du en et pour que qui sur
    al con del lo no para por se y
"""


@dataclass(frozen=True)
class SpotSettings:
    """Settings for spot signature extraction. The defaults produce five-word signatures."""

    anchors: str = ANCHORS
    #: Stop words that chains skip, in addition to the anchors.
    function_words: str = FUNCTION_WORDS
    chain_length: int = 4
    #: Chain stride: 1 takes every content word, 2 takes every second one, and so on.
    spot_distance: int = 1


def spot_signatures(
    text: Column | str, settings: SpotSettings = SpotSettings()
) -> Column:
    """Compute the full text's fingerprint as an array with one 64-bit key per signature.

    Each occurrence of a signature gets a distinct key, so the array encodes the multiset as a set.
    Identical texts produce identical arrays. Chains are truncated at the end of the text. If a text
    has no spots, every word is used as an anchor so that such texts do not all match. The array is
    empty only if the text is null or has no words.
    """
    block_fn = partial(
        _compute_signatures,
        settings=settings,
        anchor_words=_hash_words(settings.anchors),
        skipped_words=_hash_words(settings.anchors, settings.function_words),
    )
    return map_texts(block_fn, text, "array<long>")


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints, or 1 if both are empty."""
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(
        F.try_divide(F.size(left) + F.size(right) - union_size, union_size), F.lit(1.0)
    )


def _compute_signatures(
    texts: pa.Array,
    settings: SpotSettings,
    anchor_words: pa.Array,
    skipped_words: pa.Array,
) -> pa.Array:
    words = Words.of_prose(texts)
    hashes = words.hashes()
    is_skipped = _is_in(hashes, skipped_words)
    skipped_indices = np.flatnonzero(is_skipped)
    content_indices = np.flatnonzero(~is_skipped)
    content_ends = np.searchsorted(content_indices, words.bounds[1:])

    def find_chain_starts(spots: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(content_indices, spots, side="right")
            + settings.spot_distance
            - 1
        )

    anchors = skipped_indices[_is_in(hashes[skipped_indices], anchor_words)]
    anchors = anchors[find_chain_starts(anchors) < content_ends[words.owners(anchors)]]
    has_no_anchors = np.diff(np.searchsorted(anchors, words.bounds)) == 0
    spots = np.append(
        anchors,
        concat_ranges(
            words.bounds[:-1][has_no_anchors], np.diff(words.bounds)[has_no_anchors]
        ),
    )

    keys = hashes[spots]
    text_indices = words.owners(spots)
    chain_positions = find_chain_starts(spots)
    for _ in range(settings.chain_length):
        in_bounds = chain_positions < content_ends[text_indices]
        keys[in_bounds] = (
            mix64(keys[in_bounds]) + hashes[content_indices[chain_positions[in_bounds]]]
        )
        chain_positions += settings.spot_distance

    order = np.lexsort((keys, text_indices))
    keys = keys[order]
    text_indices = text_indices[order]
    positions = np.arange(len(order), dtype=np.uint64)
    is_run_start = (keys != np.roll(keys, 1)) | (
        text_indices != np.roll(text_indices, 1)
    )
    occurrence_indices = positions - np.maximum.accumulate(positions * is_run_start)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return to_list_array(offsets, (keys + occurrence_indices).view(np.int64))


def _hash_words(*word_lists: str) -> pa.Array:
    return pa.array(Words.of_prose(pa.array(word_lists)).hashes())


def _is_in(hashes: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(pa.array(hashes), value_set).to_numpy(zero_copy_only=False)
