"""Text utilities for Python UDFs: size-bounded batching and vectorized word tokenization."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for a block's arrays to fit in the CPU cache.
_BLOCK_BYTES = 512 * 1024
_LARGE_BUFFER_BYTES = 16 * 1024 * 1024
# UTF-8 translation table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]+"
# Words are hashed in 8-byte lanes. Words longer than four lanes are hashed individually.
_LANE, _LANES = 8, 4
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE + 1)], np.uint64)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices, each costing less than ``budget`` plus its last item."""
    prefix_costs = np.cumsum(costs, dtype=np.int64) - costs
    starts = np.flatnonzero(np.diff(prefix_costs // budget, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(costs)])


def iter_text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield size-bounded blocks of whole texts in order, replacing nulls with empty strings."""
    # After a large buffer is freed, glibc reuses smaller ones instead of calling mmap for each.
    np.empty(_LARGE_BUFFER_BYTES, np.uint8)
    filled_texts = texts.fill_null("")
    sizes = pc.binary_length(filled_texts).to_numpy() + 1
    return (
        filled_texts[block_slice]
        for block_slice in slice_by_budget(sizes, _BLOCK_BYTES)
    )


def map_texts(
    block_fn: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``block_fn`` to blocks of texts in an Arrow UDF with the SQL type ``return_type``."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([block_fn(block) for block in iter_text_blocks(texts)])

    return F.arrow_udf(process_batch, return_type)(F.make_valid_utf8(text))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from one array per field."""
    return pa.record_batch(fields).to_struct_array()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words:
    """The words in a batch of texts, indexed across the batch, without a Python object per word.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Text ``i`` contains the words with indices in ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.folded = b" ".join([b"", *texts, b" " * _LANE]).translate(
            _NORMALIZATION_TABLE
        )
        is_word_byte = np.frombuffer(self.folded, np.uint8) != ord(" ")
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    @classmethod
    def of_prose(cls, texts: pa.Array) -> "Words":
        """Tokenize with Unicode-aware lowercasing and splitting on whitespace and punctuation."""
        cleaned_texts = pc.replace_substring_regex(
            texts, _NON_ASCII_SEPARATOR_PATTERN, " "
        )
        return cls(to_utf8_bytes(pc.utf8_lower(cleaned_texts)))

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def spelled(self, start: int, count: int) -> list[bytes]:
        """Return ``count`` words starting at word index ``start``. ``count`` must be at least 1."""
        return self.folded[self.starts[start] : self.ends[start + count - 1]].split()

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        sums = np.zeros(len(self.bounds) - 1)
        has_words = np.diff(self.bounds) > 0
        sums[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=np.float64
        )
        return sums

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        starts = self.starts
        sizes = np.clip(self.ends - self.starts, 0, max_bytes)
        lane_view = np.ndarray(
            len(self.folded) - _LANE + 1, "<u8", self.folded, strides=(1,)
        )

        def read_lane(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
            mask = _LANE_MASKS[np.minimum(sizes[word_indices] - offset, _LANE)]
            return lane_view[starts[word_indices] + offset] & mask

        hashes = mix64(read_lane(slice(None), 0))
        pending_indices = np.flatnonzero(sizes > _LANE)
        for offset in range(_LANE, _LANE * _LANES, _LANE):
            hashes[pending_indices] = mix64(
                hashes[pending_indices] ^ read_lane(pending_indices, offset)
            )
            pending_indices = pending_indices[sizes[pending_indices] > offset + _LANE]
        for word_index, start, size in zip(
            pending_indices,
            starts[pending_indices],
            sizes[pending_indices],
            strict=True,
        ):
            hashes[word_index] = xxhash.xxh64_intdigest(
                self.folded[start : start + size]
            )
        return hashes
