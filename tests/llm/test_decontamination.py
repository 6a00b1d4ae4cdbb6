"""Tests for the multi-pattern search against a brute-force n-gram reference."""

import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.decontamination import (
    Matcher,
    PatternTable,
    SearchSettings,
    drop_contaminated,
    find_contamination,
)
from playmart.llm.queries import CONTAMINATION_SQL, benchmark_contamination
from playmart.sources.dataset import table_path
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import to_multiset, make_df

ITEMS_SCHEMA = "item_id long, text string"
TEXT = st.lists(
    st.sampled_from(["a ", "A, ", "b\n", "é ", "a b a b " * 20]), max_size=9
)


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def hits(text, items, ngram_size):
    """Return (item id, word index) pairs for the words of ``text`` covered by an item's n-grams."""
    words, covered = tokenize(text), set()
    for item_id, item in items:
        item = tokenize(item)
        length = min(ngram_size, len(item))
        ngrams = {
            tuple(item[start : start + length])
            for start in range(len(item) - length + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                covered |= {
                    (item_id, word_index) for word_index in range(start, start + length)
                }
    return covered


def edge_case_items():
    words_by_doc = {row[0]: (row[1] or "").split() for row in edge_case_rows()}
    return [
        (9, " ".join(words_by_doc[3][:12]).upper()),
        (10, ", ".join(words_by_doc[3][5:20])),
        *[(11, "before " + " ".join(words_by_doc[105][-10:]))] * 2,
        (12, "12 34"),
        (None, " ".join(words_by_doc[8][:10])),
        (13, " ".join(words_by_doc[9][:9]) + " other"),
        (14, None),
        (15, "..."),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(TEXT.map("".join), min_size=1),
    st.lists(TEXT.map("".join)),
    st.integers(1, 5),
)
def test_match_coverage_equals_brute_force(texts, item_texts, ngram_size):
    items = [(str(index), text) for index, text in enumerate(item_texts)]
    matcher = Matcher([(item_id, text.encode()) for item_id, text in items], ngram_size)
    for text, result in zip(texts, matcher.search(pa.array(texts)).to_pylist()):
        covered = []
        for match in result["matches"]:
            start, end = match["first_word"], match["end_word"]
            assert (
                tokenize(text[match["start"] : match["end"]])
                == tokenize(text)[start:end]
            )
            covered += [
                (match["item_id"], word_index) for word_index in range(start, end)
            ]
        assert sorted(covered) == sorted(hits(text, items, ngram_size))


def test_shifts_skip_most_words_of_unrelated_text(monkeypatch):
    pattern, text = np.split(
        np.random.default_rng(0).integers(2**63, size=9010, dtype="u8"), [10]
    )
    table = PatternTable(pattern, np.array([0]), 10)
    probes = []
    original_slots = table._slots
    monkeypatch.setattr(
        table, "_slots", lambda *args: probes.extend(args[1]) or original_slots(*args)
    )
    table.stops(text)
    assert len(probes) < len(text) / 8


def test_hash_collisions_do_not_match(monkeypatch):
    monkeypatch.setattr(
        "playmart.llm.texts.Words.hashes", lambda words: np.zeros(len(words), "u8")
    )
    results = (
        Matcher([("1", b"a b c")], 3).search(pa.array(["x y z a b c"])).to_pylist()
    )
    assert [match["first_word"] for match in results[0]["matches"]] == [3]


@pytest.mark.parametrize(
    "block_bytes", [10**6, 250], ids=["one block", "several blocks"]
)
def test_handles_edge_case_rows_and_items(spark, odd_docs, block_bytes):
    items = edge_case_items()
    options = SearchSettings(block_bytes=block_bytes)
    benchmark = with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, items)).coalesce(
        1
    )
    expected = []
    clean_rows = []
    for row in edge_case_rows():
        covered = hits(row[1], items, 10)
        item_ids = sorted({str(item_id) for item_id, _ in covered if item_id})
        expected.append(
            (
                row[0],
                len(tokenize(row[1])),
                len({word_index for _, word_index in covered}),
                item_ids,
            )
        )
        clean_rows += [row] * (not covered)
    assert (3, 20, ["10", "9"]) in [(row[0], *row[2:]) for row in expected]
    assert to_multiset(
        find_contamination(odd_docs, benchmark, options).drop("matches")
    ) == to_multiset(expected)
    clean_df = drop_contaminated(odd_docs, benchmark, options)
    assert clean_df.columns == odd_docs.columns
    assert to_multiset(row[:4] for row in clean_df.collect()) == to_multiset(clean_rows)


def test_handles_empty_tables(spark, no_docs):
    assert (
        find_contamination(no_docs, make_df(spark, ITEMS_SCHEMA, [(1, "a")])).collect()
        == []
    )
    actual = find_contamination(
        documents(spark, ["a b"]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert to_multiset(actual) == to_multiset([(0, 2, 0, [], [])])


def test_sample_results_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(sample_dir, name)}'"
            )
        expected = connection.sql(CONTAMINATION_SQL)
        actual = benchmark_contamination(spark, sample_dir)
        assert actual.columns == expected.columns
        assert to_multiset(actual) == to_multiset(expected.fetchall())
