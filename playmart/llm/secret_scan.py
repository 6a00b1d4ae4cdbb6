"""Secret detection using known regex patterns and a characters-per-token heuristic.

A BPE vocabulary has long tokens for human-written strings, whereas a random string splits into
tokens of one or two characters. Digests and identifiers look equally random but are not
credentials, so an allowlist excludes them before the randomness check.
"""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from playmart.llm.texts import map_texts

#: Known secret formats: an assignment to a sensitive name, an access key id, a long hex string.
SECRET_PATTERNS = {
    "assign": r"(?i)(password|passwd|secret|token|api_?key)"
    r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
RANDOM_KIND = "random"
_MIN_ASSIGNED_CHARS = 8

_ALLOWLIST_PATTERN = r"""
    (?i: md5 | sha1 | sha256 | sha384 | sha512 ) - [A-Za-z0-9+/]++ =*+      # integrity attributes
  | (?: [+/_-]*+                                                            # names and paths of
        (?: (?i: [0-9a-f]{8} (?: -[0-9a-f]{4} ){3} -[0-9a-f]{12} )          # ... UUIDs,
          | [0-7] [0-9A-HJKMNP-TV-Z]{25}                                    # ... ULIDs,
          | (?:0x)? (?i: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56}         # ... MD5 and SHA,
                       | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128} )
          | [0-9]++ (?: T[0-9]++Z? )?                                       # ... numbers, times,
          | [a-z]*+ [0-9]{0,4}+ (?: [A-Z]++ [a-z]{2,}+ [0-9]{0,4}+ )*+      # ... and words
            [A-Z]*+ [0-9]{0,4}+
        ) (?![A-Za-z0-9])
    )++ =?
"""
# The pre-tokenization regex that public BPE vocabularies use to split text before merging.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of a pre-token, so long strings are tokenized in chunks.
_PART_CHARS = 512
_MAX_VOCABULARY_BYTES = 32 * 1024 * 1024
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class ScanSettings:
    """Vocabulary and thresholds for detecting random strings."""

    #: Path to a tiktoken rank file. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``.
    vocabulary: str | None = None
    #: Minimum length of a candidate run of standard or URL-safe Base64 characters.
    min_chars: int = 20
    #: Random Base64 averages about 1.35 characters per token, random hex 1.7, and words 3 or more.
    max_chars_per_token: float = 2.0


class SecretScanner:
    """Finds secret spans. The vocabulary is serialized with it, so executors need no local file."""

    def __init__(self, settings: ScanSettings):
        path = Path(
            settings.vocabulary
            or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
        )
        if path.stat().st_size > _MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{path} is too large for a vocabulary that every task receives"
            )
        self.settings = settings
        self.rank_file = path.read_bytes()
        self.encoding = None
        self.patterns = {
            **SECRET_PATTERNS,
            RANDOM_KIND: rf"[A-Za-z0-9+/_-]{{{settings.min_chars},}}={{0,2}}",
        }
        self.harmless = regex.compile(_ALLOWLIST_PATTERN, regex.VERBOSE)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's secret spans, sorted by start offset and then by pattern order."""
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, pattern in self.patterns.items():
            # Prefilter with Arrow's regex engine: much faster than Python's, but gives no offsets.
            for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
                matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
                spans[row] += [
                    (kind, *match.span())
                    for match in matches
                    if self._holds(kind, match)
                ]
        return pa.array(
            [list(_sort_and_deduplicate_spans(row_spans)) for row_spans in spans],
            pa.list_(_SPAN_TYPE),
        )

    def chars_per_token(self, text: str) -> float:
        if self.encoding is None:
            entries = (line.split() for line in self.rank_file.splitlines() if line)
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            self.encoding = tiktoken.Encoding(
                "secret_scan",
                pat_str=_PRETOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        chunks = (
            text[start : start + _PART_CHARS]
            for start in range(0, len(text), _PART_CHARS)
        )
        return len(text) / sum(
            len(self.encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def _holds(self, kind: str, match: re.Match) -> bool:
        if kind == "assign":
            return len(match[2]) >= _MIN_ASSIGNED_CHARS
        if kind == RANDOM_KIND:
            if self.harmless.fullmatch(match[0]):
                return False
            return self.chars_per_token(match[0]) < self.settings.max_chars_per_token
        return True


def find_secrets(docs: DataFrame, settings: ScanSettings = ScanSettings()) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``).

    Offsets are zero-based code point indices with an exclusive end. For each ``SECRET_PATTERNS``
    entry, spans cover the full leftmost non-overlapping matches, so an assignment includes its
    name. A ``random`` span is reported unless one of those already covers it. Texts are scanned in
    full, without a shuffle. Null and empty texts have no spans, and rows with null or duplicate ids
    get no special handling.
    """
    return_type = "array<struct<kind: string, start: long, end: long>>"
    return docs.select(
        "doc_id",
        map_texts(SecretScanner(settings).scan, "text", return_type).alias("spans"),
    )


def _sort_and_deduplicate_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)
