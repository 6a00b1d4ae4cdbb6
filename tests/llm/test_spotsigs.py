"""Test SpotSigs extraction and matching against brute-force Python implementations."""

import random
import re
from collections import Counter
from itertools import islice
from unittest.mock import patch

import pyarrow as pa
import pytest

from playmart.llm import spotsigs
from playmart.llm.spot_matching import match_fingerprints
from playmart.llm.spotsigs import SpotSettings, jaccard_similarity, spot_signatures
from playmart.llm.texts import Words
from tests.llm.corpus import (
    documents,
    brute_force_components,
    edge_case_rows,
    random_prose,
    min_ids_by_group,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def count_spot_signatures(text, settings=SpotSettings()):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchors = settings.anchors.split()
    stopwords = {*anchors, *settings.function_words.split()}
    step = settings.spot_distance

    def build_chain(start):
        content_words = (
            words[n] for n in range(start + 1, len(words)) if words[n] not in stopwords
        )
        return words[start], *islice(
            content_words, step - 1, step * settings.chain_length, step
        )

    chains = [build_chain(i) for i, word in enumerate(words) if word in anchors]
    return Counter(
        [chain for chain in chains if len(chain) > 1]
        or map(build_chain, range(len(words)))
    )


def jaccard(left, right):
    small, large = sorted([left, right], key=len)
    overlap = (small & large).total()
    return (
        overlap / (left.total() + right.total() - overlap)
        if overlap
        else float(left == right)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(3)] = random_prose(
            rng, rng.randrange(3)
        ).split()
    return " ".join(words)


@pytest.mark.parametrize("settings", [SpotSettings(), SpotSettings("a", "of", 2, 2)])
def test_signature_jaccard_similarity_matches_reference(spark, settings):
    rng = random.Random(1)
    words = ["The", "a", "of", "x", "y,", "É", "é"]
    texts = [
        None,
        *(" ".join(rng.choices(words, k=rng.randrange(14))) for _ in range(600)),
    ]
    pairs = [(text, f"{rng.choice(texts)} {text}") for text in texts] + [
        (None, ""),
        ("a x",) * 2,
    ]
    left, right = (spot_signatures(side, settings) for side in "lr")
    actual = make_df(spark, "l string, r string", pairs).select(
        "l", "r", jaccard_similarity(left, right)
    )
    expected = [
        (*pair, jaccard(*(count_spot_signatures(text, settings) for text in pair)))
        for pair in pairs
    ]
    assert to_multiset(actual.coalesce(1)) == to_multiset(expected)


def test_signatures_ignore_case_and_leading_boilerplate(spark):
    text = random_prose(random.Random(2), 80)
    docs = documents(spark, [text, f"Home | News | Contact\n{text.upper()}"])
    assert docs.select(spot_signatures("text")).distinct().count() == 1


@pytest.mark.parametrize(
    "settings, spots", [(SpotSettings(), 1), (SpotSettings("", ""), 4)]
)
def test_word_lists_are_not_retokenized_per_block(monkeypatch, settings, spots):
    monkeypatch.setattr(spotsigs, "map_texts", lambda per_block, text, kind: per_block)
    process_block = spot_signatures("text", settings)
    with patch.object(Words, "of_prose", wraps=Words.of_prose) as tokenize_spy:
        signatures = [
            process_block(pa.array([text])) for text in ("The house of cards", "", "?!")
        ]
    assert tokenize_spy.call_count == 3
    assert [len(block[0]) for block in signatures] == [spots, 0, 0]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_groups_match_brute_force(spark, threshold):
    rng, texts = random.Random(3), []
    for size in (12, 30, 90):
        variants = [random_prose(rng, size) + " the very same closing words"]
        for _ in range(70):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(5))
            )
        texts += variants
    rows = edge_case_rows() + list(zip(rng.sample(range(200, 900), len(texts)), texts))
    ids = [row[0] for row in rows]
    signatures = [count_spot_signatures(row[1]) for row in rows]
    groups = brute_force_components(
        signatures, lambda left, right: jaccard(left, right) >= threshold
    )
    actual = match_fingerprints(
        with_conflicting_columns(documents(spark, rows)), threshold
    )
    assert to_multiset(actual) == to_multiset(zip(ids, min_ids_by_group(ids, groups)))


def test_empty_input_returns_no_rows(no_docs):
    assert match_fingerprints(no_docs).collect() == []
