"""Test the masked language model on sentences from a synthetic grammar."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from playmart.llm.queries import document_likelihoods
from playmart.llm.texts import Words
from playmart.llm.window_network import (
    Vocabulary,
    WindowNetwork,
    WindowSettings,
    compute_word_keys,
)
from tests.llm.corpus import assert_gradients_match, documents, edge_case_rows
from tests.support import to_multiset

SETTINGS = WindowSettings(max_common_words=200, averagings=2, batch_words=128)
WORDS_BY_ROLE = [
    ["red", "old", "shy"],
    ["fox", "owl", "elk"],
    ["sees", "likes"],
    ["moss", "rain"],
]


def random_story(rng):
    sentences = (
        [*map(rng.choice, WORDS_BY_ROLE), f"n{rng.randrange(900)}"] for _ in range(10)
    )
    return " ".join(word for sentence in sentences for word in sentence)


def get_word_keys(text):
    return compute_word_keys(Words.of_prose(pa.array([text])))


@pytest.fixture(scope="module")
def stories():
    rng = random.Random(2)
    return [random_story(rng) for _ in range(400)]


@pytest.fixture(scope="module")
def model(spark, stories):
    return train_masked_model(documents(spark, stories), SETTINGS)


def score_texts(spark, model, texts):
    scored_df = score_pseudo_likelihood(documents(spark, texts), model)
    return [row.pseudo_log_likelihood for row in sorted(scored_df.collect())]


def test_scores_equal_sum_of_masked_word_log_probabilities(spark, model, stories):
    network = model.network
    vocabulary = model.network.vocabulary
    corpus = get_word_keys(" ".join(stories))
    corpus_classes = vocabulary.classes[vocabulary.look_up(corpus)[0]]
    assert model.rare_counts.count() > 100

    def brute_force_score(text):
        entries, embedding_ids = vocabulary.look_up(keys := get_word_keys(text))
        padded = np.pad(embedding_ids, SETTINGS.radius)
        total = 0.0
        for position, (key, entry) in enumerate(zip(keys, entries)):
            target_class = vocabulary.classes[entry]
            class_probs = network.forward(
                padded[position : position + 2 * SETTINGS.radius + 1]
            )[-1]
            class_count = (corpus_classes == target_class).sum() + (entry < 0)
            total += math.log(
                class_probs[target_class, 0]
                * max(1, (corpus == key).sum())
                / class_count
            )
        return total

    texts = [*stories[:5], "", "fox", "an unknown word", " ".join(stories[5:12])]
    assert score_texts(spark, model, texts) == pytest.approx(
        [*map(brute_force_score, texts)], rel=1e-5
    )


def test_unseen_stories_score_higher_than_shuffled_versions(spark, model):
    rng = random.Random(3)
    unseen = [random_story(rng) for _ in range(20)]
    scores = score_texts(
        spark, model, unseen + [" ".join(rng.sample(s.split(), 50)) for s in unseen]
    )
    assert all(
        original > shuffled + 20 for original, shuffled in zip(scores, scores[20:])
    )


def test_prediction_uses_bidirectional_context_and_ignores_masked_word(model):
    def predict(text):
        return model.network.forward(
            model.network.vocabulary.look_up(get_word_keys(text))[1]
        )[-1]

    baseline = predict("red fox sees moss n1")
    assert baseline.sum() == pytest.approx(1)
    assert np.array_equal(baseline, predict("red fox owl moss n1"))
    assert not np.allclose(baseline, predict("red rain sees moss n1"))
    assert not np.allclose(baseline, predict("red fox sees old n1"))


def test_gradients_match_finite_differences():
    vocabulary = Vocabulary(np.arange(9), np.arange(9) + 2, 60, SETTINGS)
    network = WindowNetwork(vocabulary, SETTINGS)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    sequence = np.array([0, 0, 5, 7, 5, 0, 0, 9, 0, 0])
    positions = [0, 1, 2, 5]
    classes = [1, 3, 1, 0]
    assert_gradients_match(
        network.weights,
        network.gradients(sequence, positions, classes),
        lambda: -np.log(network.forward(sequence)[-1][classes, positions]).mean(),
    )


def test_scores_each_edge_case_row(odd_docs):
    rows = score_pseudo_likelihood(
        odd_docs, train_masked_model(odd_docs, SETTINGS)
    ).collect()
    token_counts = [
        (doc_id, len(get_word_keys(text or "")))
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(token_counts)
    assert {row[2:] for row in rows if not row.n_tokens} == {(0.0, None)}
    assert all(1 <= row.pseudo_perplexity < math.inf for row in rows if row.n_tokens)


def test_model_trained_on_empty_input_scores_zero(spark, no_docs):
    model = train_masked_model(no_docs, SETTINGS)
    assert score_pseudo_likelihood(no_docs, model).collect() == []
    assert score_texts(spark, model, ["any text"]) == [0.0]


def test_every_sample_document_is_scored(spark, sample_dir, sample):
    rows = document_likelihoods(spark, sample_dir).collect()
    token_counts = [
        (doc["doc_id"], len(get_word_keys(doc["text"]))) for doc in sample("documents")
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(token_counts)
