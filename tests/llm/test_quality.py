"""Tests for quality metrics against a pure-Python reference, and for rule ordering in the filter cascade."""

import random
from collections import Counter

from barloom.llm import quality
from barloom.llm.quality import RuleProfile, Rule
from tests.llm.made_up_corpus import (
    make_edge_case_rows,
    to_sorted_tuples,
    make_prose,
    split,
    table,
    words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic low-quality texts: each violates only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": make_prose(1, 19),
    "repetitive": " ".join(words(2, 10) * 2 + words(3, 40)),
    "odd_word_length": " ".join(word * 3 for word in words(4, 30)),
    "many_symbols": " ".join(word + "#" for word in words(5, 30)),
    "repeated_lines": "\n".join(f"{word}\nsame\nsame" for word in words(6, 30)),
    "shouting": make_prose(7, 30).upper(),
    "few_real_words": " ".join(f"{word} {n}{n}" for n, word in enumerate(words(8, 30))),
    "cut_off_lines": make_prose(9, 60).replace("\n", "...\n"),
    None: make_prose(10, 20),
}


def reference_counts(text):
    tokens, text = split(text), text or ""
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    lines = [line for line in text.split("\n") if split(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(tokens),
        len(b"".join(tokens).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a\n", "é#\n", "\n", "\x0b"]
    rows = [(n, "".join(rng.choices(fragments, k=n)), "a") for n in range(120)] + [
        (0, "x " * 40_000, "a"),
        *make_edge_case_rows(),
    ]
    result = quality.apply_quality_rules(
        table(spark, rows), report=COUNT_COLUMNS
    ).select("doc_id", *COUNT_COLUMNS)
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (doc_id, *reference_counts(text)) for doc_id, text, _ in rows
    )


def test_each_rule_rejects_its_example_regardless_of_rule_order(spark):
    docs = table(spark, enumerate(LOW_QUALITY_TEXTS.values()))
    for rules, report, sample_rows in (
        (quality.RULES, (), 100),
        (quality.RULES[::-1], COUNT_COLUMNS, 0),
    ):
        result = quality.apply_quality_rules(docs, rules, report, sample_rows).select(
            "doc_id", "rejected_by", "kept"
        )
        assert to_sorted_tuples(result) == [
            (n, name, name is None) for n, name in enumerate(LOW_QUALITY_TEXTS)
        ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    cheap, redundant, expensive, noop = (
        Rule(name, "") for name in ("cheap", "twin", "dear", "idle")
    )
    outcomes = {
        frozenset([cheap, redundant]): 10,
        frozenset([expensive]): 30,
        frozenset(): 60,
    }
    assert RuleProfile(
        {noop: 5, expensive: 100, redundant: 2, cheap: 1}, outcomes
    ).cascade() == [cheap, expensive, redundant, noop]


def test_profiling_measures_cost_and_selectivity(spark):
    docs = table(spark, [(n, make_prose(n, 3000 if n % 4 else 3)) for n in range(40)])
    profile = quality.profile_rules(docs, [quality.REPETITIVE, quality.TOO_SHORT])
    assert profile.outcomes == {frozenset(): 30, frozenset([quality.TOO_SHORT]): 10}
    assert profile.costs[quality.REPETITIVE] > profile.costs[quality.TOO_SHORT] > 0


def test_rejection_short_circuits_later_rules(spark):
    raising_rule = Rule(
        "trap", "if({n_words} < 20, raise_error('reached'), boolean(NULL))"
    )
    result = quality.apply_quality_rules(
        table(spark, [(1, "short"), (2, make_prose(2, 30))]),
        [quality.TOO_SHORT, raising_rule],
        sample_rows=0,
    )
    assert to_sorted_tuples(result.select("doc_id", "kept")) == [(1, False), (2, True)]


def test_plan_is_single_scan_without_python_udfs_or_shuffle(spark, sample_data, capsys):
    quality.apply_quality_rules(
        spark.read.parquet(f"{sample_data}/documents.parquet"), report=COUNT_COLUMNS
    ).filter("kept").explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert quality.apply_quality_rules(table(spark, [])).count() == 0
