"""Neural network for ``pseudo_likelihood`` that predicts a masked word from its context window."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from playmart.llm.learning import Adam, Weights, init_weights, softmax
from playmart.llm.texts import Words, to_list_array, to_struct_array

# A word key holds the word's last two bytes in its high bits and the word's hash in the rest.
_SUFFIX_SHIFT = 48
_BOUNDARY_TOKEN = 0


@dataclass(frozen=True)
class WindowSettings:
    """Network architecture and training hyperparameters."""

    #: Number of context words on each side of the masked word.
    radius: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    classes: int = 64
    #: The most frequent words get dedicated embeddings. The rest share embeddings by suffix.
    own_embeddings: int = 4096
    shared_embeddings: int = 1021
    #: Words with a relative frequency of at least ``1 / max_common_words`` are sent to every task,
    #: so there are at most this many. Counts for rarer words stay in a table and are joined.
    max_common_words: int = 2**22
    #: Number of times the tasks' weights are averaged per epoch (one pass over all documents).
    averagings: int = 4
    epochs: int = 1
    batch_words: int = 4096
    rate: float = 0.01
    seed: int = 0


def compute_word_keys(words: Words) -> np.ndarray:
    """Return a signed 64-bit key for each word. Words with the same suffix sort together."""
    text = np.frombuffer(words.folded, np.uint8)
    suffixes = text[words.ends - 1].astype(np.uint64) << 8 | text[words.ends - 2]
    return (suffixes << _SUFFIX_SHIFT | words.hashes() >> (64 - _SUFFIX_SHIFT)).view(
        np.int64
    )


class Vocabulary:
    """Vocabulary of common words, with a final out-of-vocabulary entry for rare and unknown ones.

    Words are binned into classes of roughly equal frequency. A word frequent enough to fill a bin
    gets its own class. The rest are grouped by suffix, which best indicates language and part of
    speech.
    """

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, total: int, settings: WindowSettings
    ):
        order = np.argsort(keys)
        self.keys = pd.Index(keys[order])
        counts = counts[order]
        bin_size = total // settings.classes + 1
        binned_counts = np.where(counts < bin_size, counts, 0)
        bins = np.where(
            counts < bin_size,
            np.cumsum(binned_counts) // bin_size,
            -1 - np.arange(len(counts)),
        )
        labels, classes = np.unique(bins, return_inverse=True)
        self.class_count = len(labels) + 1
        self.classes = np.append(classes, len(labels)).astype(np.int32)

        # The rare class reserves one pseudo-count for unknown words.
        in_class_probs = counts / np.bincount(classes, counts)[classes]
        self.log_in_class = np.log(
            np.append(in_class_probs, 1 / (total - counts.sum() + 1))
        )

        top_words = np.argsort(-counts, kind="stable")[: settings.own_embeddings]
        self.shared_rows = settings.shared_embeddings
        self.own_rows = np.zeros(len(counts) + 1, np.int32)
        self.own_rows[top_words] = 1 + self.shared_rows + np.arange(len(top_words))
        self.row_count = 1 + self.shared_rows + len(top_words)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary index (-1 if rare) and embedding index."""
        vocab_ids = self.keys.get_indexer(keys)
        dedicated_ids = self.own_rows[vocab_ids]
        return vocab_ids, np.where(
            dedicated_ids > 0,
            dedicated_ids,
            1 + (keys >> _SUFFIX_SHIFT) % self.shared_rows,
        )


class WindowNetwork:
    """Network with one hidden layer that predicts a word's class from its context embeddings.

    The input is a sequence of embedding indices with boundary tokens between documents. It yields
    a prediction for every position except the first and last ``radius``.
    """

    def __init__(self, vocabulary: Vocabulary, settings: WindowSettings):
        self.vocabulary = vocabulary
        self.settings = settings
        self.sides = [
            offset
            for offset in range(2 * settings.radius + 1)
            if offset != settings.radius
        ]
        rng = np.random.default_rng(settings.seed)
        hidden_size = settings.hidden_size
        input_size = len(self.sides) * settings.embedding_size
        self.weights: Weights = {
            "embedding": init_weights(
                rng, vocabulary.row_count, settings.embedding_size, 100
            ),
            "hidden": init_weights(rng, hidden_size, input_size, input_size),
            "hidden_bias": np.zeros((hidden_size, 1), np.float32),
            "output": init_weights(
                rng, vocabulary.class_count, hidden_size, hidden_size
            ),
            "output_bias": np.zeros((vocabulary.class_count, 1), np.float32),
        }

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def set_flat_weights(self, flat: np.ndarray) -> None:
        for values in self.weights.values():
            values.flat, flat = flat[: values.size], flat[values.size :]

    def learn(self, texts: pa.Array, optimiser: Adam, learning_rate: float) -> int:
        """Train on every word of the texts in mini-batches and return the word count."""
        words = Words.of_prose(texts)
        vocab_ids, embedding_ids = self.vocabulary.look_up(compute_word_keys(words))
        for sequence, positions, classes in self._batches(
            words, vocab_ids, embedding_ids
        ):
            optimiser.step(self.gradients(sequence, positions, classes), learning_rate)
        return len(words)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count, log-likelihood and rare word keys.

        The log-likelihood assumes a count of 1 for every rare word.
        """
        words = Words.of_prose(texts)
        keys = compute_word_keys(words)
        vocab_ids, embedding_ids = self.vocabulary.look_up(keys)
        class_probs = [
            self.forward(sequence)[-1][classes, positions]
            for sequence, positions, classes in self._batches(
                words, vocab_ids, embedding_ids
            )
        ]
        log_probs = np.log(np.concatenate([np.empty(0), *class_probs]).clip(1e-30))
        rare_idx = np.flatnonzero(vocab_ids < 0)
        return to_struct_array(
            n_tokens=np.diff(words.bounds),
            log_likelihood=words.sums(
                log_probs + self.vocabulary.log_in_class[vocab_ids]
            ),
            rare=to_list_array(np.searchsorted(rare_idx, words.bounds), keys[rare_idx]),
        )

    def forward(
        self, sequence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the inputs, hidden activations and class probabilities.

        The inputs have one row per position; the other two have one column per position.
        """
        weights = self.weights
        size = len(sequence) - len(self.sides)
        context_ids = np.stack(
            [sequence[offset : offset + size] for offset in self.sides], axis=1
        )
        inputs = weights["embedding"].take(context_ids, axis=0).reshape(size, -1)
        hidden = np.maximum(weights["hidden"] @ inputs.T + weights["hidden_bias"], 0)
        return (
            inputs,
            hidden,
            softmax(weights["output"] @ hidden + weights["output_bias"], axis=0),
        )

    def gradients(
        self, sequence: np.ndarray, positions: np.ndarray, classes: np.ndarray
    ) -> Weights:
        """Return gradients of the mean cross-entropy for target ``classes`` at ``positions``."""
        inputs, hidden, logit_grads = self.forward(sequence)
        logit_grads[classes, positions] -= 1
        loss_weights = np.zeros(len(inputs), logit_grads.dtype)
        loss_weights[positions] = 1 / len(positions)
        logit_grads *= loss_weights
        hidden_grads = (self.weights["output"].T @ logit_grads) * (hidden > 0)

        embedding_grads = np.zeros_like(self.weights["embedding"])
        embedding_size = embedding_grads.shape[1]
        sequence_grads = np.zeros(
            (len(sequence), embedding_size), embedding_grads.dtype
        )
        weights_by_offset = np.hsplit(self.weights["hidden"], len(self.sides))
        for offset, weights in zip(self.sides, weights_by_offset, strict=True):
            sequence_grads[offset : offset + len(inputs)] += hidden_grads.T @ weights
        flat_idx = sequence[:, None] * embedding_size + np.arange(embedding_size)
        np.add.at(embedding_grads.ravel(), flat_idx.ravel(), sequence_grads.ravel())
        return {
            "embedding": embedding_grads,
            "hidden": hidden_grads @ inputs,
            "hidden_bias": hidden_grads.sum(axis=1, keepdims=True),
            "output": logit_grads @ hidden.T,
            "output_bias": logit_grads.sum(axis=1, keepdims=True),
        }

    def _batches(
        self, words: Words, vocab_ids: np.ndarray, embedding_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (sequence, target positions, target classes) batches that cover each word once."""
        radius = self.settings.radius
        counts = np.diff(words.bounds)
        positions = np.arange(len(words)) + radius * np.repeat(
            np.arange(len(counts)), counts
        )
        padded_ids = np.full(len(words) + radius * (len(counts) + 1), _BOUNDARY_TOKEN)
        padded_ids[positions + radius] = embedding_ids
        for start in range(0, len(words), self.settings.batch_words):
            batch = slice(start, start + self.settings.batch_words)
            batch_positions = positions[batch]
            sequence = padded_ids[
                batch_positions[0] : batch_positions[-1] + 2 * radius + 1
            ]
            yield sequence, batch_positions - batch_positions[
                0
            ], self.vocabulary.classes[vocab_ids[batch]]
