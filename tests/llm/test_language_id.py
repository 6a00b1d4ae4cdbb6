"""Tests for the byte-level language classifier, including gradient checks and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm.language_id import (
    ByteConvNet,
    ConvolutionSettings,
    identify_languages,
    filter_by_language_score,
    train_language_id,
)
from playmart.llm.learning import sample_ids
from playmart.llm.queries import document_languages
from tests.llm.corpus import (
    assert_gradients_match,
    documents,
    edge_case_rows,
    random_prose,
)
from tests.support import to_multiset

SETTINGS = ConvolutionSettings(steps=80)


@pytest.fixture(scope="module")
def network(odd_docs):
    return train_language_id(odd_docs, SETTINGS)


def has_letter(text):
    return any(map(str.isalpha, text or ""))


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample):
    langs = {doc["doc_id"]: doc["lang"] for doc in sample("documents")}
    rows = document_languages(spark, sample_dir).collect()
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in langs
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected_split)
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_prediction_uses_full_text(network):
    rng = random.Random(4)
    text = random_prose(rng, 20_000, "aa") + " " + random_prose(rng, 60_000, "bb")
    (prediction,) = network.predict(pa.array([text])).to_pylist()
    assert prediction["lang_pred"] == "bb"
    assert 0.7 < prediction["score"] < 0.85


def test_handles_edge_case_rows(odd_docs, network):
    rows = identify_languages(odd_docs, network).collect()
    expected = [
        (doc_id, lang or "aa" if has_letter(text) else "und")
        for doc_id, text, lang, _ in edge_case_rows()
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected)
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1 for row in rows
    )


def test_filter_keeps_identified_rows_unchanged(spark, odd_docs, network):
    filtered_df = filter_by_language_score(odd_docs, network)
    assert filtered_df.columns == odd_docs.columns
    assert to_multiset(row[:4] for row in filtered_df.collect()) == to_multiset(
        r for r in edge_case_rows() if has_letter(r[1])
    )
    rng = random.Random(5)
    multilingual_df = documents(
        spark, [" ".join(random_prose(rng, 99, lang) for lang in ("aa", "bb", "cc"))]
    )
    assert filter_by_language_score(multilingual_df, network, min_score=0.6).isEmpty()


def test_training_is_independent_of_partitioning(odd_docs, network):
    retrained = train_language_id(odd_docs.repartition(5), SETTINGS)
    assert np.array_equal(retrained.weights["filters"], network.weights["filters"])


def test_empty_training_set_predicts_undetermined_language(spark, no_docs):
    network = train_language_id(no_docs, SETTINGS)
    docs = documents(spark, ["word", "42"])
    assert identify_languages(no_docs, network).collect() == []
    assert to_multiset(identify_languages(docs, network)) == to_multiset(
        [(0, "und", 0.0), (1, "und", 0.0)]
    )
    assert to_multiset(
        filter_by_language_score(docs, network).select("text")
    ) == to_multiset([("word",)])


def test_sample_is_bounded_and_keeps_rare_strata(spark):
    df = spark.range(5000).selectExpr("id AS doc_id", "id < 10 AS is_rare")
    ids = [row.doc_id for row in sample_ids(df, 100, 0, df.is_rare).collect()]
    assert len(set(ids)) == 100
    assert set(range(10)) <= set(ids)


def test_gradients_match_finite_differences():
    network = ByteConvNet(["aa", "bb", "cc"], ConvolutionSettings(window_bytes=12))
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = np.random.default_rng(0).integers(
        256, size=(4, network.window_size), dtype=np.uint8
    )
    labels = np.array([0, 2, 1, 2])
    assert_gradients_match(
        network.weights,
        network.gradients(windows, labels),
        lambda: -np.log(network.probabilities(windows)[range(4), labels]).mean(),
    )
