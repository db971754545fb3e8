"""Detect secrets in text using fixed patterns and the guess cost of values found in credential contexts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.corpus import get_column_type
from barloom.llm.guess_cost import COMMON_WORDS, GuessCostEstimator

# Each entry is (kind, regex, capture group, minimum group length). The reported span covers the full match.
_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
PATTERN_KINDS = tuple(kind for kind, *_ in _PATTERNS)
KINDS = (*PATTERN_KINDS, "weak", "strong")

# Credential contexts: assignments, prose, command-line options, HTTP headers and URLs.
_CREDENTIAL_NAMES = "pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret|private)[_-]?key"
_VALUE = r"""(?:"([^"\r\n]+)"|'([^'\r\n]+)'|([^\s"']*[^\s"'.,;)]))"""
_CONTEXT_PATTERNS = (
    rf"""(?:{_CREDENTIAL_NAMES})["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE}""",
    rf"\bpass(?:word|phrase|code) (?:is|was):? {_VALUE}",
    rf"--(?:{_CREDENTIAL_NAMES}) +{_VALUE}",
    rf"\bauthorization: *(?:bearer|basic) +{_VALUE}",
    r"://[^\s/:@]+:([^\s/@]+)@",
)
# Variables and template placeholders reference a secret without containing it.
_PLACEHOLDER_PATTERN = r"\$\{.*\}|\$[A-Z_]+|\{\{.*\}\}|<.*>|%\w+%"
# Linear-time prefilter that matches every text containing a finding.
_PREFILTER_PATTERN = (
    rf"(?i:{_CREDENTIAL_NAMES}|authorization:)|AKIA|[0-9a-f]{{32}}|://[^ /:@]+:[^ /@]+@"
)

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "guess_cost": pa.float64(),
        "patterns": pa.string(),
    }
)


class Span(NamedTuple):
    """A finding with end-exclusive code point offsets. Values in credential contexts include their guess cost."""

    kind: str
    start: int
    end: int
    guess_cost: float | None = None
    patterns: str | None = None


class SecretScanner:
    """Scans a single text for secrets.

    A value in a credential context is ``strong`` if its guess cost (log10 guesses) is at least ``strong_cost``, or
    else ``weak`` if it is at least ``weak_cost``. Values below that, such as "changeme" or "xxxxxxxx", are ignored as
    placeholders or ordinary words.
    """

    def __init__(
        self,
        words: Sequence[str] = COMMON_WORDS,
        weak_cost: float = 3.0,
        strong_cost: float = 10.0,
    ):
        self._prices = GuessCostEstimator(words)
        self._weak_cost = weak_cost
        self._strong_cost = strong_cost
        self._patterns = [
            (kind, re.compile(pattern, re.ASCII), *rest)
            for kind, pattern, *rest in _PATTERNS
        ]
        self._contexts = re.compile(
            "|".join(_CONTEXT_PATTERNS), re.ASCII | re.IGNORECASE
        )

    def spans(self, text: str) -> list[Span]:
        """Return all findings sorted by start offset, then by position in ``KINDS``."""
        pattern_spans = [
            Span(kind, *match.span())
            for kind, pattern, group, min_length in self._patterns
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        ]
        return sorted(
            [*pattern_spans, *self._credentials(text)],
            key=lambda span: (span.start, KINDS.index(span.kind)),
        )

    def _credentials(self, text: str) -> Iterator[Span]:
        for match in self._contexts.finditer(text):
            value = match[match.lastindex]
            if re.fullmatch(_PLACEHOLDER_PATTERN, value):
                continue
            cost, segments = self._prices.cheapest(value)
            if cost >= self._weak_cost:
                kind = "strong" if cost >= self._strong_cost else "weak"
                yield Span(
                    kind,
                    *match.span(match.lastindex),
                    cost,
                    "+".join(segment.pattern for segment in segments),
                )


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Scan each document (doc_id, text) in full, in a single pass with no shuffle.

    Returns one row per input row: doc_id and ``spans`` (kind, start, end, guess_cost, patterns). Secret values
    are not included in the output. Spans of the same kind never overlap; spans of different kinds may.

    Null or empty text has no spans. Rows are scanned independently, regardless of id or length. Extra columns
    are ignored, and empty input produces empty output.
    """
    scanner = scanner or SecretScanner()

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            candidate_mask = pc.match_substring_regex(
                texts, _PREFILTER_PATTERN
            ).fill_null(False)
            spans = [()] * len(batch)
            for i in np.flatnonzero(candidate_mask.to_numpy(zero_copy_only=False)):
                spans[i] = scanner.spans(texts[i].as_py())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                }
            )

    input_df = docs.selectExpr("doc_id", "string(text) AS text")
    span_schema = (
        "struct<kind string, start long, end long, guess_cost double, patterns string>"
    )
    return input_df.mapInArrow(
        scan_batches,
        f"doc_id {get_column_type(input_df, 'doc_id')}, spans array<{span_schema}>",
    )
