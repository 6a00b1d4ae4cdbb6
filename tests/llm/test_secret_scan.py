"""Test the secret scanner. All keys, passwords and tokens in this file are fake."""

import hashlib
import random
import re
import string
import uuid

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.queries import document_secrets
from playmart.llm.secret_scan import SecretScanner, ScanSettings, find_secrets
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import to_multiset

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
FRAGMENTS = [
    "Token",
    "ſecret",
    "API_KEY",
    "=",
    " : ",
    '"',
    "AKIA",
    "ABC123",
    "0a1b" * 4,
    "\U0001f511",
]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(ScanSettings())


def find_pattern_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_spans(scanner, text):
    return [tuple(span.values()) for span in scanner.scan(pa.array([text]))[0].as_py()]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_are_leftmost_matches_meeting_min_length(scanner, text):
    assert [
        span for span in scan_spans(scanner, text) if span[0] != "random"
    ] == find_pattern_spans(text)


def test_rejected_match_still_consumes_input(scanner):
    assert scan_spans(scanner, "token=secret:abcdefghij") == []


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + "+/", string.ascii_lowercase]
)
def test_detects_random_strings_without_keyword(scanner, alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet + string.digits, k=32)) for _ in range(300)]
    detected = [scan_spans(scanner, f"é {key}.") == [("random", 2, 34)] for key in keys]
    assert sum(detected) >= 0.97 * len(keys)


@pytest.mark.parametrize(
    "text",
    [
        hashlib.sha256(b"a").hexdigest().upper(),
        f"builds/{hashlib.md5(b'a').hexdigest().upper()}/log",
        str(uuid.UUID(int=3**80)),
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "parseXMLHttpRequest2Json",
        "x86_64-pc-linux-gnu-gcc-12",
        "Donaudampfschifffahrtsgesellschaft",
        "31415926535897932384626",
        "the2nd3rdandlastplaceinthe4thrace",
    ],
)
def test_ignores_digests_identifiers_and_words(scanner, text):
    assert scan_spans(scanner, text) == []


def test_handles_edge_cases_and_secret_at_end_of_long_text(spark, no_docs):
    long_text = "é " * 10**6 + "Zq8xK2vLp0Wm4TnB7yHd"
    actual = find_secrets(
        with_conflicting_columns(
            documents(spark, [*edge_case_rows(), (200, long_text)])
        )
    )
    expected = [(row[0], []) for row in edge_case_rows()] + [
        (200, [("random", 2 * 10**6, len(long_text))])
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert find_secrets(no_docs).collect() == []


def test_matches_reference_regexes_on_sample_data(spark, sample_dir, sample):
    texts = {doc["doc_id"]: doc["text"] for doc in sample("documents")}
    rows = document_secrets(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_pattern_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        kinds = [span[0] for span in spans]
        assert row[1:4] == tuple(map(kinds.count, ["assign", "access", "hex"]))
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))
