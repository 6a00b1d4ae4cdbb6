"""Language identification with a convolutional network over UTF-8 bytes (Kim, 2014).

Filters of several widths are convolved over byte embeddings, max-pooled and fed to a softmax
classifier. A text of any length is split into fixed-length windows that are classified in batches.
Its prediction is the mean of the window probabilities, weighted by byte count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.learning import (
    Adam,
    Weights,
    get_training_examples,
    init_weights,
    sample_ids,
    softmax,
)
from playmart.llm.texts import map_texts, concat_ranges, to_struct_array, to_utf8_bytes

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
# This byte never occurs in UTF-8.
_PADDING = b"\xff"


@dataclass(frozen=True)
class ConvolutionSettings:
    """Network hyperparameters and training sample limits."""

    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    embedding_size: int = 8
    window_bytes: int = 64
    batch_windows: int = 96
    #: Maximum number of labelled documents to train on. Each contributes one random excerpt.
    max_documents: int = 10_000
    excerpt_chars: int = 1024
    steps: int = 800
    rate: float = 0.02
    seed: int = 0


class ByteConvNet:
    """Byte-level CNN classifier for ``languages``. Windows overlap so filters miss no position."""

    def __init__(self, languages: Sequence[str], settings: ConvolutionSettings):
        self.languages = list(languages)
        self.settings = settings
        self.reach = max(settings.widths)
        self.window_size = settings.window_bytes + self.reach - 1
        rng = np.random.default_rng(settings.seed)
        embed_dim = settings.embedding_size
        widths = np.repeat(settings.widths, settings.filters_per_width)
        # Filters are stored as columns of one matrix, with the narrower ones zero-padded.
        self.taps = np.arange(self.reach).repeat(embed_dim)[:, None] < widths
        self.weights: Weights = {
            "embedding": init_weights(rng, 256, embed_dim, embed_dim),
            "filters": init_weights(rng, *self.taps.shape, self.reach * embed_dim)
            * self.taps,
            "filter_bias": np.zeros(len(widths), np.float32),
            "output": init_weights(rng, len(widths), len(languages), len(widths)),
            "output_bias": np.zeros(len(languages), np.float32),
        }

    def learn(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Train on randomly sampled windows, truncating about half to mimic the end of a text."""
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        window_view, starts, sizes = self._lay_out(texts)
        optimiser = Adam(self.weights)
        for step in range(settings.steps):
            batch_idx = rng.integers(len(texts), size=settings.batch_windows)
            offsets = rng.integers(
                np.maximum(sizes[batch_idx] - settings.window_bytes, 0) + 1
            )
            windows = window_view[starts[batch_idx] + offsets]
            cutoffs = rng.integers(
                self.reach, 2 * self.window_size, (len(batch_idx), 1)
            )
            windows[np.arange(self.window_size) >= cutoffs] = ord(_PADDING)
            learning_rate = settings.rate * (1 - step / settings.steps)
            optimiser.step(self.gradients(windows, labels[batch_idx]), learning_rate)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its probability."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
        if self.languages and len(valid_idx):
            probs = self._shares(texts.take(valid_idx))
            labels[valid_idx], scores[valid_idx] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        names = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=names.take(labels), score=scores.round(6).clip(0, 1)
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of language probabilities per window."""
        return self._classify(self._responses(self._patches(windows)).max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute mean cross-entropy gradients. Only each filter's argmax position contributes."""
        weights = self.weights
        patches = self._patches(windows)
        responses = self._responses(patches)
        features, grad_logits = self._classify(responses.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ weights["output"].T) * (features > 0)

        max_patches = patches[
            responses.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        inputs = (
            weights["embedding"].take(max_patches, axis=0).reshape(*features.shape, -1)
        )
        grad_embed = np.zeros_like(weights["embedding"])
        flat_idx = (
            np.arange(grad_embed.size)
            .reshape(grad_embed.shape)
            .take(max_patches, axis=0)
        )
        grad_inputs = grad_pooled[:, :, None] * weights["filters"].T
        np.add.at(grad_embed.ravel(), flat_idx.ravel(), grad_inputs.ravel())
        return {
            "embedding": grad_embed,
            "filters": np.einsum("wf,wfi->if", grad_pooled, inputs) * self.taps,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _shares(self, texts: pa.Array) -> np.ndarray:
        """Return each text's byte-weighted mean window probabilities. Texts must be non-empty."""
        stride = self.settings.window_bytes
        batch_size = self.settings.batch_windows
        window_view, starts, sizes = self._lay_out(texts)
        counts = -(-sizes // stride)
        offsets = concat_ranges(np.zeros_like(counts), counts) * stride
        window_starts = starts.repeat(counts) + offsets
        batches = np.split(
            window_starts, range(batch_size, len(window_starts), batch_size)
        )
        probs = np.concatenate(
            [self.probabilities(window_view[batch]) for batch in batches]
        )
        valid_bytes = np.minimum(sizes.repeat(counts) - offsets, stride)
        weighted_sums = np.add.reduceat(
            probs * valid_bytes[:, None], np.cumsum(counts) - counts
        )
        return weighted_sums / sizes[:, None]

    def _lay_out(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sliding window view of the padded texts and each text's byte offset and size."""
        encoded = to_utf8_bytes(pc.utf8_lower(texts))
        padding = _PADDING * self.window_size
        buffer = np.frombuffer(padding.join([*encoded, b""]), np.uint8)
        sizes = np.array([len(text) for text in encoded])
        starts = np.cumsum(sizes + len(padding)) - sizes - len(padding)
        return sliding_window_view(buffer, self.window_size), starts, sizes

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return convolution patches by (position, window), the fastest layout for pooling."""
        return sliding_window_view(windows, self.reach, axis=1).transpose(1, 0, 2)

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        filters = self.weights["filters"]
        inputs = (
            self.weights["embedding"].take(patches, axis=0).reshape(-1, len(filters))
        )
        return (inputs @ filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        return features, softmax(logits, axis=1)


def train_language_id(
    docs: DataFrame, settings: ConvolutionSettings = ConvolutionSettings()
) -> ByteConvNet:
    """Train a classifier for the ``lang`` column on a bounded, language-balanced sample.

    Rows with no id, no language or no letters are ignored. If none remain, the network has no
    languages. Training is deterministic for the same rows, regardless of partitioning.
    """
    labelled = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull())
    ids = sample_ids(labelled, settings.max_documents, settings.seed, F.col("lang"))
    num_offsets = F.greatest(F.length("text") - settings.excerpt_chars, F.lit(0)) + 1
    start = F.pmod(F.hash(F.lit(settings.seed), "text"), num_offsets) + 1
    excerpt = F.make_valid_utf8(F.substring("text", start, settings.excerpt_chars))
    examples = get_training_examples(labelled, ids, "lang", excerpt.alias("excerpt"))
    sample = examples.filter(F.col("excerpt").rlike(_LETTER_PATTERN)).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("excerpt", "ascending")])

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = ByteConvNet(languages, settings)
    if len(sample):
        network.learn(sample["excerpt"].combine_chunks(), labels)
    return network


def identify_languages(docs: DataFrame, network: ByteConvNet) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` per row, without a shuffle.

    The prediction uses the full text and no other column. It is ``und`` with score 0 if the text is
    null or has no letters, or if the network has no languages. Ties go to the first language in
    code point order. Rows with null or duplicate ids are processed like any other row.
    """
    return docs.select("doc_id", _predict_language(network).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, network: ByteConvNet, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, with a known language and a score of at least ``min_score``.

    The default threshold lets bilingual texts pass. If the network has no languages, only texts
    without letters are dropped.
    """
    if not network.languages:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    pred = _predict_language(network)
    return docs.filter(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= min_score)
    )


def _predict_language(network: ByteConvNet) -> Column:
    return map_texts(
        network.predict, "text", "struct<lang_pred: string, score: double>"
    )
