"""Test the positive-unlabelled (PU) toxicity classifier. The insults are invented words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm.queries import document_toxicity
from playmart.llm.toxicity import (
    Passages,
    ToxicitySettings,
    compute_risk_gradients,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    assert_gradients_match,
    documents,
    edge_case_rows,
    random_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

INSULTS = ["grobnik", "zwarf", "blenk", "Quibbelhead"]
LABELS_SCHEMA = "doc_id long, toxic int"


def random_toxic_text(rng):
    words = random_prose(rng, 60).split() + rng.choices(INSULTS, k=3)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    """Train on a 20% toxic corpus, with a third of the positives labelled and no negative labels."""
    rng = random.Random(6)
    rows = [
        (n, random_prose(rng, 60) if n % 5 else random_toxic_text(rng))
        for n in range(1000, 1900)
    ]
    labels = [(n, 1) for n in range(1005, 1900, 15)] + [
        (None, 1),
        (1001, None),
        (9, None),
    ]
    docs = documents(spark, rows + edge_case_rows())
    labels_df = make_df(spark, LABELS_SCHEMA, labels * 2)
    return train_toxicity(
        with_conflicting_columns(docs),
        with_conflicting_columns(labels_df),
        ToxicitySettings(prior=0.2),
    )


def test_separates_unseen_toxic_and_clean_texts(model):
    rng = random.Random(7)
    assert (
        min(
            model.score(
                pa.array([random_toxic_text(rng) for _ in range(100)])
            ).to_pylist()
        )
        > 0.5
    )
    assert (
        max(
            model.score(
                pa.array([random_prose(rng, 60) for _ in range(100)])
            ).to_pylist()
        )
        < 0.3
    )


def test_long_text_is_flagged_only_with_toxic_suffix(model):
    rng = random.Random(8)
    long_text = random_prose(rng, 200_000)
    clean_score, toxic_score = model.score(
        pa.array([long_text, f"{long_text} {random_toxic_text(rng)}"])
    ).to_pylist()
    assert clean_score < 0.3 < toxic_score


def test_edge_cases_score_below_threshold(odd_docs, model):
    rows = score_toxicity(odd_docs, model).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        row[:1] for row in edge_case_rows()
    )
    assert all(0 <= row.score < 0.3 for row in rows)


def test_scores_default_to_prior_without_positive_labels(spark, no_docs):
    model = train_toxicity(no_docs, make_df(spark, LABELS_SCHEMA, []))
    assert score_toxicity(no_docs, model).collect() == []
    assert model.score(pa.array(["zwarf", ""])).to_pylist() == pytest.approx([0.1, 0.1])


@pytest.mark.parametrize(
    "lead", [0.0, 9.0], ids=["estimate above zero", "estimate below zero"]
)
def test_corrected_risk_gradients_match_finite_differences(lead):
    is_positive, prior = np.arange(10) < 4, 0.4
    log_odds = np.random.default_rng(0).normal(size=10) + lead * (is_positive - 0.5)

    def objective():
        scores = 1 / (1 + np.exp(-log_odds))
        negative_risk = scores[~is_positive].mean() - prior * scores[is_positive].mean()
        assert (negative_risk < 0) == bool(lead)
        return (
            -negative_risk
            if lead
            else prior * (1 - scores[is_positive]).mean() + negative_risk
        )

    gradients = compute_risk_gradients(log_odds, is_positive, prior)
    assert_gradients_match({"log_odds": log_odds}, {"log_odds": gradients}, objective)


def test_most_toxic_passage_matches_brute_force():
    rng = random.Random(9)
    weights = np.array([0.0, 0.5, 2.0])
    positions_by_doc = [
        sorted(rng.choices(range(60), k=rng.randrange(9))) for _ in range(200)
    ]
    matches = [
        {"places": positions, "cues": rng.choices(range(3), k=len(positions))}
        for positions in positions_by_doc
    ]
    doc_indices, cues = Passages(pa.array(matches), 10).worst(weights)

    def score_window(start, places, cues):
        return sum(
            weights[cue]
            for position, cue in zip(places, cues)
            if start <= position < start + 10
        )

    expected = [
        max(score_window(start, **doc) for start in range(60)) for doc in matches
    ]
    assert np.bincount(doc_indices, weights[cues], len(matches)).tolist() == expected


def test_false_positive_rate_and_recall_on_held_out_sample_data(
    spark, sample_dir, sample
):
    labels_by_id = {label["doc_id"]: label["toxic"] for label in sample("labels")}
    rows = document_toxicity(spark, sample_dir).collect()
    assert len(rows) == len(sample("documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    positive_rates = [
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and labels_by_id.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.03
    assert positive_rates[1] > 0.55
