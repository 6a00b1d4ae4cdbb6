"""Score document fluency with masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context. The prediction is
factored by word class (Goodman, 2001), so its cost does not depend on the vocabulary size::

    P(word | context) = P(class of the word | context) * count(word) / count(class)

A window network gives the first factor. The second comes from exact corpus word counts. Both are
learned from all documents, with no sampling and no cap on the vocabulary.
"""

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.learning import Adam
from playmart.llm.texts import Words, map_texts, to_list_array, iter_text_blocks
from playmart.llm.window_network import (
    Vocabulary,
    WindowNetwork,
    WindowSettings,
    compute_word_keys,
)
from playmart.sources.scratch import snapshot, snapshot_with_cleanup


@dataclass(frozen=True)
class MaskedModel:
    """The trained network and the ``count`` of each rare ``word`` that occurs more than once."""

    network: WindowNetwork
    rare_counts: DataFrame


def train_masked_model(
    docs: DataFrame, settings: WindowSettings = WindowSettings()
) -> MaskedModel:
    """Compute word counts and train the network on the full corpus.

    Each task trains a replica of the network on its partition, and the weights are averaged. An
    epoch is split into shards that double in size, so replicas synchronize often early on, when
    they diverge most. The weights are deterministic for the same input partitions, even after a
    task retry. Null and empty texts are ignored, duplicate rows count each time, and a corpus with
    no words gives a model that scores every text as equally likely.
    """
    texts = docs.select(F.make_valid_utf8("text").alias("text"))
    counts = snapshot_with_cleanup(docs.sparkSession, lambda: _count_words(texts))
    total = counts.agg(F.sum("count")).first()[0] or 0
    is_common = F.col("count") >= max(2, total / settings.max_common_words)
    keys, frequencies = (
        column.to_numpy() for column in counts.filter(is_common).toArrow()
    )
    network = WindowNetwork(Vocabulary(keys, frequencies, total, settings), settings)

    for epoch in range(settings.epochs):
        text_hash = F.xxhash64(F.lit(settings.seed), F.lit(epoch), "text")
        bucket = F.pmod(text_hash, F.lit(2**settings.averagings - 1)) + 1
        for step in range(settings.averagings):
            progress = (epoch + step / settings.averagings) / settings.epochs
            shard = texts.filter(bucket.between(2**step, 2 ** (step + 1) - 1))
            _train_and_average(network, shard, settings.rate * (1 - progress))
    return MaskedModel(network, counts.filter(~is_common & (F.col("count") > 1)))


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` per row.

    The log-likelihood is in nats, summed over all words without truncation. A text that is null or
    has no words gets log-likelihood 0 and a null perplexity. Rows are scored independently, even
    if their ids are null or duplicated.
    """
    schema = "struct<n_tokens: long, log_likelihood: double, rare: array<long>>"
    scores = docs.select(
        "doc_id", map_texts(model.network.score, "text", schema).alias("score")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    scored = snapshot(scores.select("doc_id", "score.*", row_id))

    # No rare word has more than a tiny share of the corpus, so this join has no hot key.
    rare_words = scored.select("row", F.explode("rare").alias("word")).join(
        model.rare_counts, "word"
    )
    # Sum as decimals so that the result does not depend on row order.
    corrections = rare_words.groupBy("row").agg(
        F.sum(F.log("count").cast("decimal(8, 6)")).alias("gain")
    )
    log_likelihood = F.col("log_likelihood") + F.coalesce("gain", F.lit(0)).cast(
        "double"
    )
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("pseudo_log_likelihood"),
        F.exp(F.try_divide(-log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [
                compute_word_keys(Words.of_prose(block))
                for block in iter_text_blocks(batch["text"])
            ]
            words, counts = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.record_batch({"word": words, "count": counts})

    partial_counts = texts.mapInArrow(count_batch_words, "word long, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _train_and_average(
    network: WindowNetwork, texts: DataFrame, learning_rate: float
) -> None:
    """Train a replica per partition and set the weights to their mean, weighted by word count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = copy.copy(network)
        replica.weights = copy.deepcopy(network.weights)
        optimiser = Adam(replica.weights)
        blocks = (
            block for batch in batches for block in iter_text_blocks(batch["text"])
        )
        if num_words := sum(
            replica.learn(block, optimiser, learning_rate) for block in blocks
        ):
            weights = replica.flat_weights()
            yield pa.record_batch(
                {
                    "words": [num_words],
                    "flat": to_list_array([0, len(weights)], weights),
                }
            )

    replica_weights = texts.mapInArrow(train_partition, "words long, flat array<float>")
    exploded = replica_weights.select(
        "words", F.posexplode("flat").alias("cell", "value")
    )
    weighted_mean = F.sum(F.col("value").cast("double") * F.col("words")) / F.sum(
        "words"
    )
    averaged = (
        exploded.groupBy("cell")
        .agg(weighted_mean.alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    if len(averaged):
        network.set_flat_weights(averaged["value"].to_numpy())
