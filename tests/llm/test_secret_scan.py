"""Tests for secret detection and guess cost estimation. All credentials are synthetic."""

import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.guess_cost import (
    CHARACTER_COST,
    SEGMENT_BOUNDARY_COST,
    GuessCostEstimator,
    find_periodic_runs,
)
from barloom.llm.secret_scan import PATTERN_KINDS, SecretScanner, find_secrets
from tests.llm import by_definition
from tests.llm.made_up_corpus import (
    make_edge_case_rows,
    to_sorted_tuples,
    make_prose,
    table,
)

PRICES = GuessCostEstimator()
SCANNER = SecretScanner()
FRAGMENTS = [
    "pass",
    "P@ss",
    "word",
    "qwe",
    "rty",
    "1990",
    "12",
    "-",
    "aa",
    "xK",
    "7",
    "é",
]
EXPECTED_FINDINGS = {
    "😀 Password = 'k9#Lm2$vQx81'": [("strong", "k9#Lm2$vQx81")],
    'API_KEY: "changeme"': [("assign", 'API_KEY: "changeme')],
    "token=short secret:xxxxxxxxxxxx": [
        ("weak", "short"),
        ("assign", "secret:xxxxxxxxxxxx"),
    ],
    "my password is Summer2019!, sorry": [("weak", "Summer2019!")],
    "a password is required": [],
    "pwd=${DB_PASSWORD} pwd=<your-own>": [],
    "db://app:Zr8wq0Lp3vTn@host.example": [("strong", "Zr8wq0Lp3vTn")],
    "run --passphrase tr0mb-Vk29-zzqp now": [("strong", "tr0mb-Vk29-zzqp")],
    "Authorization: Bearer h7Gq.Zp0x.Lw93": [("strong", "h7Gq.Zp0x.Lw93")],
    "AKIA0123456789A AKIA0123456789ABz": [("access", "AKIA0123456789AB")],
    f"{'a' * 31} x{'0f' * 16}F": [("hex", "0f" * 16)],
    "toKen=Zr8wq0Lp3vTn": [],
}


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=7).map("".join))
def test_segmentation_minimizes_guess_cost(value):
    matches = list(PRICES.matches(value))

    @cache
    def min_cost_from(start):
        steps = [(match.end, match.cost) for match in matches if match.start == start]
        steps += [
            (end, (end - start) * CHARACTER_COST)
            for end in range(start + 1, len(value) + 1)
        ]
        return min(
            (
                cost + SEGMENT_BOUNDARY_COST * (start > 0) + min_cost_from(end)
                for end, cost in steps
            ),
            default=0,
        )

    cost, segments = PRICES.cheapest(value)
    assert cost == pytest.approx(min_cost_from(0))
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert cost == pytest.approx(
        sum(segment.cost for segment in segments)
        + SEGMENT_BOUNDARY_COST * len(segments[1:])
    )


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("dragon24.12.1987", ["word", "date"]),
        ("zxcvbnm,./", ["keyboard_walk"]),
        ("1qazXSW@", ["keyboard_walk"]),
        ("k7Qk7Qk7Qk7Q", ["repeat"]),
        ("k7Qz93LmXw0pB5vRt8YhN2cJ6dGf41sUeA9oZ" * 2, ["repeat"]),
        ("mnopqrstuv", ["sequence"]),
        ("x9Tq2monkey", ["brute_force", "word"]),
    ],
)
def test_detects_password_patterns(value, patterns):
    cost, segments = PRICES.cheapest(value)
    assert [segment.pattern for segment in segments] == patterns
    assert cost < len(value) * CHARACTER_COST


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.builds(str.__mul__, st.text("ab", max_size=7), st.integers(1, 4)), max_size=5
    ),
    st.integers(1, 2),
)
def test_periodic_runs_match_reference(parts, n_repeats):
    value = "".join(parts) * n_repeats
    actual = (
        (start, end - start, period) for start, end, period in find_periodic_runs(value)
    )
    assert sorted(actual) == sorted(
        by_definition.runs(list(value), min_words=2, min_repeats=2)
    )


def test_query_classifies_common_passwords_as_weak(spark, tmp_path):
    expected_kinds = dict.fromkeys(
        ["basketball", "jennifer123", "liverpool1", "abcdefghij"], "weak"
    )
    expected_kinds["Zr8wq0Lp3vTn"] = "strong"
    table(spark, enumerate(f"pwd={value}" for value in expected_kinds)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = [
        row.spans for row in sorted(queries.secret_findings(spark, tmp_path).collect())
    ]
    assert actual == [
        f"{kind}:4:{4 + len(value)}" for value, kind in expected_kinds.items()
    ]


@pytest.mark.parametrize("text", EXPECTED_FINDINGS)
def test_scanner_returns_expected_findings(text):
    assert [
        (span.kind, text[span.start : span.end]) for span in SCANNER.spans(text)
    ] == EXPECTED_FINDINGS[text]


def test_match_below_min_length_still_consumes_input():
    assert [
        span
        for span in SCANNER.spans("secret:token: abcdefgh")
        if span.kind in PATTERN_KINDS
    ] == []


def test_long_and_adversarial_values_are_not_truncated():
    value = (
        re.sub(r"\s", "", make_prose(0, 3000)) + "ab" * 5000 + "qw" * 100 + "1" * 5000
    )
    end_offsets = {span.kind: span.end for span in SCANNER.spans(f"token={value}")}
    assert end_offsets == dict.fromkeys(["assign", "strong", "hex"], len(value) + 6)
    assert SCANNER.spans("://a:" * 20_000 + "password " * 20_000) == []


def test_spark_job_matches_local_scanner(spark):
    rows = [(n, text) for n, text in enumerate(EXPECTED_FINDINGS)] + [
        (99, make_prose(9, 30_000) + " pwd=Zr8wq0Lp3vTn"),
        *make_edge_case_rows(),
    ]
    actual = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in find_secrets(table(spark, rows)).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (row[0], list(map(tuple, SCANNER.spans(row[1] or "")))) for row in rows
    )
    assert find_secrets(table(spark, [])).count() == 0
