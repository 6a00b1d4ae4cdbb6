"""Small test corpora. All texts and languages are synthetic."""

import random
from functools import cache

import numpy as np
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "po", "ta"],
    "bb": ["schr", "ung", "eit", "ö", "zw", "ich"],
    "cc": ["да", "ко", "ли", "ст", "вы", "же"],
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    amount before copies count digest first found group key matches node page payload position
    range row row_number score shard size slot spans target weight _salt _ways
""".split()


def random_prose(rng, num_words, lang="aa"):
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join("the " + word if rng.random() < 0.2 else word for word in words)


def edge_case_rows():
    """Return normal documents plus nulls in each column, empty and long texts, ties and duplicates."""
    return list(_build_edge_case_rows())


@cache
def _build_edge_case_rows():
    rng = random.Random(1)
    langs = [*SYLLABLES] * 10
    rows = [
        (n, random_prose(rng, 40, lang), lang, f"s{n % 2}")
        for n, lang in enumerate(langs)
    ]
    return [
        *rows,
        *[rows[3]] * 2,
        (4, random_prose(rng, 40), "aa", "s0"),
        (None, rows[5][1], "cc", "s1"),
        (None, random_prose(rng, 40), "aa", "s1"),
        (None, None, None, None),
        (100, None, "aa", "s0"),
        (101, "", "aa", "s0"),
        (102, " \t\n", None, "s0"),
        (103, "12 + 34", "aa", None),
        (104, "Ka", None, None),
        (105, random_prose(rng, 100_000), "aa", "s1"),
        (106, "ka" * 50_000 + " \0 \U0001f3ac", "aa", "é"),
        (-(2**63), rows[7][1], "bb", "s0"),
    ]


def documents(spark, rows):
    """Build a documents DataFrame from tuples (padded with nulls) or plain texts (numbered from 0)."""
    records = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    ]
    return make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in records]
    ).coalesce(3)


def with_conflicting_columns(df):
    extra_columns = {
        name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    }
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("a"), F.lit(1))})


def brute_force_components(values, are_linked):
    """Label each value with the lowest index in its connected component, comparing all pairs."""
    components = [None] * len(values)
    for root in range(len(values)):
        queue = [root] if components[root] is None else []
        for node in queue:
            components[node] = root
            for candidate, value in enumerate(values):
                if components[candidate] is None and are_linked(values[node], value):
                    components[candidate] = root
                    queue.append(candidate)
    return components


def min_ids_by_group(ids, groups):
    sorted_pairs = sorted(
        (doc_id, group) for doc_id, group in zip(ids, groups) if doc_id is not None
    )
    min_ids = {group: doc_id for doc_id, group in reversed(sorted_pairs)}
    return [min_ids.get(group) for group in groups]


def assert_gradients_match(weights, gradients, loss_fn):
    """Check the largest gradients of each array against finite differences of ``loss_fn()``."""
    for name, values in weights.items():
        for index in np.argsort(-np.abs(gradients[name]), axis=None)[:5]:
            original_value, losses = values.flat[index], []
            for delta in (1e-6, -1e-6, 0):
                values.flat[index] = original_value + delta
                losses.append(loss_fn())
            numerical_grad = (losses[0] - losses[1]) / 2e-6
            assert np.isclose(
                gradients[name].flat[index], numerical_grad, rtol=1e-3, atol=1e-8
            ), name
