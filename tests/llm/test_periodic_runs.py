"""Tests for periodic run detection against a brute-force search of all periods. All repeated text is synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import periodic_runs, queries
from barloom.llm.batches import split_words
from barloom.llm.periodic_runs import RunThresholds, find_runs
from tests.llm import by_definition
from tests.llm.made_up_corpus import (
    make_edge_case_rows,
    to_sorted_tuples,
    split,
    table,
    words,
)


def make_periodic_words(
    seed: int, period: int, length: int, vocab_size: int = 5000
) -> list[str]:
    return (words(seed, period, vocab_size) * (length // period + 1))[:length]


def make_fibonacci_word(length: int) -> list[str]:
    """Return a Fibonacci word prefix, which has double and triple repeats at every scale but no fourfold repeats."""
    previous, current = ["a"], ["a", "b"]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def assert_runs_match_reference(
    texts: list[list[str]], thresholds: RunThresholds
) -> None:
    actual = zip(
        *periodic_runs._runs(
            split_words(pa.array(map(" ".join, texts), pa.string())), thresholds
        )
    )
    expected = (
        by_definition.runs(text, thresholds.min_words, thresholds.min_repeats)
        for text in texts
    )
    assert list(actual) == [
        (doc_index, *run) for doc_index, runs in enumerate(expected) for run in runs
    ]


NESTED_REPEATS = st.recursive(
    st.lists(st.sampled_from("abc"), max_size=12),
    lambda children: st.builds(
        lambda segments, repeats, tail_length: (
            sum(segments, []) * repeats + sum(segments, [])[:tail_length]
        )[:900],
        st.lists(children, min_size=1, max_size=3),
        st.integers(1, 5),
        st.integers(0, 40),
    ),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(NESTED_REPEATS, min_size=1, max_size=3),
    st.integers(1, 40),
    st.integers(3, 6),
)
def test_finds_all_nested_runs(texts, min_words, min_repeats):
    assert_runs_match_reference(texts, RunThresholds(min_words, min_repeats))


@pytest.mark.parametrize("vocabulary", [2, 5000])
def test_requires_four_full_repeats_for_every_period(vocabulary):
    for period in [*range(1, 70), 127, 128, 129, 255, 256, 511, 512]:
        sequences = (
            make_periodic_words(period, period, 4 * period - n_missing, vocabulary)
            for n_missing in (0, 1)
        )
        assert_runs_match_reference(
            [
                text
                for sequence in sequences
                for text in (sequence, ["x", *sequence, "y"])
            ],
            RunThresholds(),
        )


@pytest.mark.parametrize("min_repeats", [3, 4])
def test_near_threshold_repeats_at_every_scale(min_repeats):
    assert_runs_match_reference(
        [make_fibonacci_word(3000), make_fibonacci_word(89) * 4, ["a"] * 500],
        RunThresholds(6, min_repeats),
    )


def test_runs_do_not_cross_documents():
    assert_runs_match_reference(
        [make_periodic_words(1, 20, 60)] * 5 + [["a"] * 3] * 5, RunThresholds()
    )


def test_edge_case_rows_and_overlapping_runs(spark):
    rng = random.Random(3)
    rows = [
        *make_edge_case_rows(),
        (1, "a a a a a a b a b a b a b"),
        (2, "é\t😀\né 😀  é 😀\r\né 😀 É"),
        (
            3,
            " ".join(
                [*make_periodic_words(3, 9, 40), "x", *make_periodic_words(4, 10, 40)]
            ),
        ),
        (4, " ".join((["a"] * 7 + ["b"]) * 5)),
        *((n, " ".join(rng.choices("ab", k=200))) for n in range(5, 30)),
    ]
    runs_by_text = {text: by_definition.runs(split(text)) for _, text, *_ in rows}
    expected = [
        (
            n,
            len(split(t)),
            runs_by_text[t],
            by_definition.collapsed(split(t), runs_by_text[t]),
        )
        for n, t, *_ in rows
    ]
    actual = [
        (*row[:2], list(map(tuple, row.runs)), row.collapsed)
        for row in find_runs(table(spark, rows)).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert (1, 13, [(0, 6, 1), (5, 8, 2)], "a b") in actual
    summaries = (
        by_definition.expected_run_summary(doc_id, split(text))
        for doc_id, text, *_ in rows
    )
    assert to_sorted_tuples(
        queries.run_summaries(table(spark, rows))
    ) == to_sorted_tuples(summaries)


def test_long_text_with_long_period(spark):
    tokens = [
        "first",
        *make_periodic_words(1, 70_001, 300_000),
        "between",
        *["again"] * 200_000,
    ]
    (row,) = find_runs(table(spark, [(1, " ".join(tokens))])).collect()
    assert list(map(tuple, row.runs)) == [(1, 300_000, 70_001), (300_002, 200_000, 1)]
    assert row.collapsed == " ".join([*tokens[:70_002], "between", "again"])


def test_empty_input_and_invalid_min_repeats(spark):
    assert queries.run_summaries(table(spark, [])).count() == 0
    with pytest.raises(ValueError, match="three repeats"):
        RunThresholds(min_repeats=2)
