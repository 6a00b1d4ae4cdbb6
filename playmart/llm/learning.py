"""Shared model training utilities, including bounded sampling and the Adam optimiser."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.lookup import lookup_join
from playmart.sources.scratch import snapshot

Weights = dict[str, np.ndarray]


def sample_ids(
    df: DataFrame, limit: int, seed: int, stratum: Column | None = None
) -> DataFrame:
    """Sample up to ``limit`` non-null ``doc_id`` values, roughly balanced across strata.

    A small stratum's unused quota goes to the larger ones. The sample depends only on the ids and
    the seed, so it is reproducible on any cluster.
    """
    stratum = F.lit(0) if stratum is None else stratum
    ids = df.select("doc_id", stratum.alias("stratum")).dropna()
    with_counts = lookup_join(ids, snapshot(ids.groupBy("stratum").count()), "stratum")
    hash_fraction = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**52)) / 2**52
    ranked = with_counts.withColumn("place", hash_fraction * F.col("count"))
    candidates = ranked.filter(F.col("place") < 2 * limit)
    return candidates.orderBy("place", "doc_id").limit(limit).select("doc_id")


def get_training_examples(
    docs: DataFrame, ids: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the distinct ``columns`` for a bounded set of ids, with at most one row per id.

    Duplicates count only once, however much of the corpus they make up.
    """
    sampled = docs.join(F.broadcast(ids), "doc_id", "left_semi")
    deduplicated = sampled.groupBy("doc_id").agg(
        F.min(F.struct(*columns)).alias("example")
    )
    return deduplicated.select("example.*").distinct()


def init_weights(
    rng: np.random.Generator, num_rows: int, num_cols: int, fan_in: int
) -> np.ndarray:
    """Return random initial weights for a layer with ``fan_in`` inputs per unit."""
    return rng.normal(0, fan_in**-0.5, (num_rows, num_cols)).astype(np.float32)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Compute the softmax along ``axis`` in place, overwriting ``logits``."""
    logits -= logits.max(axis, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis, keepdims=True)
    return logits


class Adam:
    """Updates weights in place by adaptive moment estimation (Kingma and Ba, 2015)."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99
    # Stops the moments of zero-gradient weights decaying to subnormal floats, which are very slow.
    FLOOR = 1e-12

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - self.SQUARE_DECAY**self.steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self.steps
        )
        for name, gradient in gradients.items():
            mean = self.means[name]
            mean_sq = self.squares[name]
            gradient = gradient + self.FLOOR
            mean += (1 - self.MEAN_DECAY) * (gradient - mean)
            mean_sq += (1 - self.SQUARE_DECAY) * (gradient**2 - mean_sq)
            self.weights[name] -= learning_rate * mean / (np.sqrt(mean_sq) + 1e-7)
