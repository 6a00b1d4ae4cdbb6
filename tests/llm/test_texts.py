"""Test tokenization and text batching against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.llm.texts import Words, map_texts, slice_by_budget, iter_text_blocks

FRAGMENTS = st.sampled_from([*"aB7 .\0é_", "longword", "x" * 31])
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_match_regex_and_hash_without_collisions(texts):
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    words = Words([text.encode() for text in texts])
    tokens = [words.spelled(i, 1)[0] for i in range(len(words))]
    assert tokens == [word for text in expected for word in text]
    assert words.sums(np.ones(len(words))).tolist() == [len(text) for text in expected]
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_prose_tokenizer_lowercases_and_strips_unicode_punctuation():
    words = Words.of_prose(pa.array(["«Été»—ДА x"]))
    assert [word.decode() for word in words.spelled(0, len(words))] == [
        "été",
        "да",
        "x",
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30)))
def test_slices_cover_all_items_and_stop_once_budget_is_reached(costs):
    batches = [
        costs[batch_slice] for batch_slice in slice_by_budget(np.array(costs, int), 20)
    ]
    assert [cost for batch in batches for cost in batch] == costs
    assert all(sum(batch[:-1]) < 20 for batch in batches)


def test_texts_are_not_split_across_blocks():
    texts = ["a" * 400_000, None, "b" * 2_000_000, "c"]
    blocks = [block.to_pylist() for block in iter_text_blocks(pa.array(texts))]
    assert blocks == [[texts[0], "", texts[2]], ["c"]]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_utf8 = F.unhex(F.lit("61FF62")).cast("string")
    result_df = spark.range(1).select(
        map_texts(lambda texts: texts, invalid_utf8, "string")
    )
    assert result_df.first()[0] == "a\N{REPLACEMENT CHARACTER}b"
