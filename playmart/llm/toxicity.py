"""Toxicity classifier trained with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Moderators confirm some documents as toxic, but the rest are not verified as clean. The negative
(clean) risk is therefore estimated from unlabelled documents, corrected for the toxic class prior::

    risk = prior * loss(toxic as toxic)
         + max(0, loss(unlabelled as clean) - prior * loss(toxic as clean))

The ``max`` prevents overfitting to the positive examples, which would make the estimate negative.
The classifier is linear in word and word-stem features ("cues") and scores a document by its
highest-scoring passage, so document length alone neither inflates nor dilutes the score.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.learning import Adam, get_training_examples, sample_ids
from playmart.llm.texts import (
    Words,
    map_texts,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from playmart.sources.scratch import scratch_scope, snapshot

_STEM_BYTES = 6


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters and training sample limits for the toxicity classifier."""

    #: Fraction of the corpus that is toxic. Defaults to the positive rate of the labels, or to
    #: ``fallback_prior`` if they contain only one class.
    prior: float | None = None
    fallback_prior: float = 0.1
    #: Maximum number of positive and unlabelled training documents. Documents with more than
    #: ``max_example_cues`` cue occurrences are excluded from fitting.
    max_toxic: int = 4_000
    max_unlabelled: int = 16_000
    max_example_cues: int = 1_000
    #: Cues must be over-represented in toxic documents, with a G statistic >= ``min_evidence``.
    max_cues: int = 5_000
    min_evidence: float = 12.0
    passage_words: int = 200
    steps: int = 300
    rate: float = 0.1
    #: L1 regularisation strength, relative to the loss of one positive example.
    penalty: float = 0.05
    seed: int = 0


class Passages:
    """Sliding windows over a batch of documents, one starting at each cue occurrence."""

    def __init__(self, found: pa.Array, passage_words: int):
        counts = found.field("cues").value_lengths().to_numpy()
        self.cues = found.field("cues").flatten().to_numpy()
        self.owners = np.repeat(np.arange(len(found)), counts)
        self.documents = len(found)
        self.cued = np.flatnonzero(counts)
        self.firsts = np.searchsorted(self.owners, self.cued)
        positions = (self.owners << 32) + found.field("places").flatten().to_numpy()
        self.ends = np.searchsorted(positions, positions + passage_words)

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return aligned document and cue indices for each document's highest-scoring passage."""
        # Fixed-point sums are exact, so a document's result is independent of earlier documents.
        cumsum = np.append(
            0, np.cumsum(np.rint(weights * 2**20).astype(np.int64)[self.cues])
        )
        scores = cumsum[self.ends] - cumsum[:-1]
        max_scores = np.zeros(self.documents, np.int64)
        max_scores[self.cued] = np.maximum.reduceat(scores, self.firsts)
        top_passages = np.flatnonzero(scores == max_scores[self.owners])
        starts = top_passages[np.searchsorted(top_passages, self.firsts)]
        indices = concat_ranges(starts, self.ends[starts] - starts)
        return self.owners[indices], self.cues[indices]


class ToxicityModel:
    """Linear model with a non-negative weight per cue and a bias (the log-odds with no cues)."""

    def __init__(self, cues: np.ndarray, prior: float, settings: ToxicitySettings):
        self.cues = pd.Index(cues)
        self.prior = prior
        self.settings = settings
        self.weights = {
            "cues": np.zeros(len(cues)),
            "bias": np.log([prior / (1 - prior)]),
        }

    def find_cues(self, texts: pa.Array) -> pa.Array:
        """Return the ``cues`` that occur in each text and their word positions (``places``)."""
        words = Words.of_prose(texts)
        features = _extract_features(words)
        cues = self.cues.get_indexer(features.ravel())
        matches = np.flatnonzero(cues >= 0)
        word_idx = matches // features.shape[1]
        offsets = np.searchsorted(word_idx, words.bounds)
        positions = word_idx - words.bounds[words.owners(word_idx)]
        return to_struct_array(
            places=to_list_array(offsets, positions.astype(np.int32)),
            cues=to_list_array(offsets, cues[matches].astype(np.int32)),
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Score each text from 0 (clean) to 1 (toxic)."""
        passages = Passages(self.find_cues(texts), self.settings.passage_words)
        top_passage_cues = passages.worst(self.weights["cues"])
        return pa.array(_sigmoid(self._log_odds(*top_passage_cues, len(texts))))

    def learn(self, found: pa.Array, is_positive: np.ndarray) -> None:
        """Minimise the non-negative risk. Documents not marked ``is_positive`` are unlabelled."""
        settings = self.settings
        weights = self.weights["cues"]
        passages = Passages(found, settings.passage_words)
        optimiser = Adam(self.weights)
        l1_penalty = settings.penalty * self.prior / is_positive.sum()
        for step in range(settings.steps):
            doc_idx, cues = passages.worst(weights)
            logit_grads = compute_risk_gradients(
                self._log_odds(doc_idx, cues, len(found)), is_positive, self.prior
            )
            cue_grads = (
                np.bincount(cues, logit_grads[doc_idx], len(weights)) + l1_penalty
            )
            learning_rate = settings.rate * (1 - step / settings.steps)
            optimiser.step(
                {"cues": cue_grads, "bias": logit_grads.sum(keepdims=True)},
                learning_rate,
            )
            weights.clip(0, out=weights)

    def _log_odds(
        self, doc_idx: np.ndarray, cues: np.ndarray, num_docs: int
    ) -> np.ndarray:
        return self.weights["bias"] + np.bincount(
            doc_idx, self.weights["cues"][cues], num_docs
        )


def compute_risk_gradients(
    log_odds: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative risk with respect to each example's log-odds.

    Uses the sigmoid loss, which is bounded, so no single example can dominate the estimated risk on
    clean documents. While that estimate is below zero, the gradient is reversed to push it back up.
    """
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    scores = _sigmoid(log_odds)
    weights = (
        -negative_weights
        if negative_weights @ scores < 0
        else negative_weights - positive_weights
    )
    return weights * scores * (1 - scores)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model whose positives are the documents marked 1 in ``labels`` (``doc_id``, ``toxic``).

    Unlabelled examples are sampled from all of ``docs``. Labels of 0 are only used to estimate the
    prior. Null labels and ids are ignored, null text is treated as empty, and texts are
    deduplicated. With no positive examples, the model has no cues and always predicts the prior.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_toxic = F.col("toxic").cast("int") == 1
    toxic_rate = labels.agg(F.avg(is_toxic.cast("int"))).first()[0]
    prior = settings.prior or (
        toxic_rate if toxic_rate and toxic_rate < 1 else settings.fallback_prior
    )

    with scratch_scope(docs.sparkSession):
        toxic_ids = sample_ids(
            labels.where(is_toxic), settings.max_toxic, settings.seed
        )
        unlabelled_ids = sample_ids(texts, settings.max_unlabelled, settings.seed + 1)
        examples = snapshot(
            get_training_examples(
                texts, toxic_ids, "text", F.lit(True).alias("confirmed")
            ).union(
                get_training_examples(
                    texts, unlabelled_ids, "text", F.lit(False).alias("confirmed")
                )
            )
        )
        model = ToxicityModel(
            _select_features(examples, prior, settings), prior, settings
        )
        cue_matches = map_texts(
            model.find_cues, "text", "struct<places: array<int>, cues: array<int>>"
        )
        featurised = examples.select(
            "confirmed", F.xxhash64("text").alias("order"), cue_matches.alias("found")
        )
        sample = (
            snapshot(featurised)
            .where(F.size("found.cues") <= settings.max_example_cues)
            .toArrow()
        )

    sample = sample.sort_by([("confirmed", "ascending"), ("order", "ascending")])
    is_positive = sample["confirmed"].to_numpy()
    if is_positive.any() and not is_positive.all():
        model.learn(sample["found"].combine_chunks(), is_positive)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 (clean) to 1 (toxic) for each row.

    Evaluates every passage of the text and requires no shuffle. Null and empty texts score the same
    as a text with no cues. Rows with null or duplicate ids are scored normally.
    """
    return docs.select(
        "doc_id", map_texts(model.score, "text", "double").alias("score")
    )


def _select_features(
    examples: DataFrame, prior: float, settings: ToxicitySettings
) -> np.ndarray:
    """Select features that pass a G-test and a minimum estimated precision for the toxic class."""
    is_positive = F.col("confirmed")
    count_exprs = [
        F.count_if(is_positive).alias("toxic"),
        F.count_if(~is_positive).alias("unlabelled"),
    ]
    total_toxic, total_unlabelled = examples.agg(*count_exprs).first()
    if not total_toxic or not total_unlabelled:
        return np.empty(0, np.int64)
    feature_array = map_texts(_extract_distinct_features, "text", "array<long>")
    features = examples.select("confirmed", F.explode(feature_array).alias("feature"))

    toxic = F.col("toxic")
    unlabelled = F.col("unlabelled")
    g_statistic = 2 * (
        _log_likelihood(toxic, total_toxic)
        + _log_likelihood(unlabelled, total_unlabelled)
        - _log_likelihood(toxic + unlabelled, total_toxic + total_unlabelled)
    )
    meets_precision = (
        prior * toxic / total_toxic >= max(prior, 0.3) * unlabelled / total_unlabelled
    )
    feature_counts = features.groupBy("feature").agg(*count_exprs)
    candidates = feature_counts.where(
        meets_precision & (g_statistic >= settings.min_evidence)
    )
    top_features = candidates.orderBy(g_statistic.desc(), "feature").limit(
        settings.max_cues
    )
    return np.sort(top_features.select("feature").toArrow()["feature"].to_numpy())


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the Bernoulli log-likelihood at the observed rate. In Spark, log(0) is null."""
    return sum(
        F.coalesce(n * F.log(n / trials), F.lit(0))
        for n in (successes, trials - successes)
    )


def _extract_features(words: Words) -> np.ndarray:
    """Return one row per word, holding the feature hashes of the word and its stem."""
    return np.stack([words.hashes(), ~words.hashes(_STEM_BYTES)], axis=1).view(np.int64)


def _extract_distinct_features(texts: pa.Array) -> pa.Array:
    words = Words.of_prose(texts)
    per_text = np.split(_extract_features(words), words.bounds[1:-1])
    return pa.array(
        [pd.unique(features.ravel()) for features in per_text], pa.list_(pa.int64())
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
