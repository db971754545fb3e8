"""Tests for text statistics, the lasso solver and compiled rules. All low-quality text is synthetic."""

import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barloom.llm import queries, rule_ensemble
from barloom.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.compare import to_pandas
from tests.llm.made_up_corpus import (
    make_edge_case_rows,
    to_sorted_tuples,
    split,
    table,
    words,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def reference_statistics(text):
    text = text or ""
    tokens = [word.decode() for word in split(text)]
    lines = [
        line.strip().decode() for line in text.encode().split(b"\n") if line.strip()
    ]
    ngrams = list(zip(tokens, tokens[1:], tokens[2:], tokens[3:]))

    def mean(values):
        return np.mean(list(values) or 0)

    def duplicate_ratio(items):
        return 1 - len(set(items)) / len(items) if items else 0

    char_classes = (
        string.ascii_uppercase,
        string.digits,
        ".",
        ",;:",
        "!?",
        "#$%&*+=@^_`~",
        "/<>[\\]{|}",
    )
    values = (
        len(text),
        *(mean(char in char_class for char in text) for char_class in char_classes),
        mean(not char.isascii() for char in text),
        len(tokens),
        mean(map(len, tokens)),
        max(map(len, tokens), default=0),
        mean(
            len(word) <= 3 and bool(word.strip(string.punctuation + string.digits))
            for word in tokens
        ),
        mean(not word.strip(string.punctuation + string.digits) for word in tokens),
        len(set(tokens)) / max(len(tokens), 1),
        max(Counter(tokens).values(), default=0) / max(len(tokens), 1),
        duplicate_ratio(ngrams),
        len(lines),
        mean(map(len, lines)),
        duplicate_ratio(lines),
        mean(bool(re.search(r"""[.!?]["')\]]*\Z""", line)) for line in lines),
    )
    return dict(zip(STATISTICS, values, strict=True))


def make_labelled_text(seed):
    """Return (text, label): 0 if it has uppercase and digits, or is short with neither. No additive model fits this."""
    rng = random.Random(seed)
    has_uppercase, has_digits, is_short = (rng.random() < 0.5 for _ in range(3))
    tokens = words(seed, rng.randrange(10, 30) if is_short else rng.randrange(60, 200))
    tokens = [
        word.upper() if has_uppercase and i % 2 else word
        for i, word in enumerate(tokens)
    ]
    tokens = [
        word[:3] + "123" if has_digits and i % 3 == 0 else word
        for i, word in enumerate(tokens)
    ]
    return " ".join(tokens), int(
        not (
            has_uppercase
            and has_digits
            or is_short
            and not has_uppercase
            and not has_digits
        )
    )


LABELLED_DOCS = [(n, *make_labelled_text(n)) for n in range(1200)]


@pytest.fixture(scope="module")
def ensemble(spark):
    noisy_labels = [
        (n, label if n % 25 else 1 - label) for n, _, label in LABELLED_DOCS[:900]
    ]
    edge_case_labels = [
        (None, 1),
        (5, None),
        (6, 7),
        (9001, 0),
        (9002, 0),
        (9006, 1),
        (9006, 1),
        (9007, 0),
        (9007, 1),
    ]
    docs = table(spark, [row[:2] for row in LABELLED_DOCS] + make_edge_case_rows())
    return rule_ensemble.fit(
        docs, table(spark, noisy_labels + edge_case_labels, LABEL_SCHEMA), n_trees=24
    )


def test_statistics_match_reference(spark):
    rows = [
        *make_edge_case_rows(),
        (1, 'A b, 12 #!\n\n a b c d a b c d a."\r\nA b, 12 #!\n<|> é? ...'),
        (2, "x " * 50),
    ]
    actual = sorted(
        (row.doc_id or 0, *row[1:])
        for row in compute_text_statistics(table(spark, rows)).collect()
    )
    expected = sorted(
        (row[0] or 0, *reference_statistics(row[1]).values()) for row in rows
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_sparse_ensemble_learns_interaction_despite_label_noise(spark, ensemble):
    scores = dict(
        ensemble.score(table(spark, [row[:2] for row in LABELLED_DOCS[900:]]))
        .drop("objection")
        .collect()
    )
    assert (
        np.mean([(scores[n] >= 0.5) == label for n, _, label in LABELLED_DOCS[900:]])
        >= 0.98
    )
    assert 2 <= len(ensemble.weights) <= 20
    assert max(len(rule.conditions) for rule in ensemble.weights) > 1


def test_compiled_rules_match_reference(spark, ensemble):
    rows = [*make_edge_case_rows(), *(row[:2] for row in LABELLED_DOCS[:40])]

    def apply_rules(text):
        values = reference_statistics(text)
        matched = {
            rule.sql: weight
            for rule, weight in ensemble.weights.items()
            if all(
                (values[name] > threshold) == (operator == ">")
                for name, operator, threshold in rule.conditions
            )
        }
        score = 1 / (1 + math.exp(-ensemble.intercept - sum(matched.values())))
        return round(score, 9), (
            min(matched, key=matched.get)
            if min(matched.values(), default=0) < 0
            else None
        )

    scored_df = ensemble.score(table(spark, rows)).selectExpr(
        "doc_id", "round(score, 9)", "objection"
    )
    assert to_sorted_tuples(scored_df) == to_sorted_tuples(
        (row[0], *apply_rules(row[1])) for row in rows
    )


@pytest.mark.parametrize("penalty", [0.5, 5, 40])
def test_lasso_satisfies_optimality_conditions(penalty):
    rng = np.random.default_rng(1)
    rule_matrix = rng.random((30, 500)) < 0.3
    sizes = rng.integers(1, 5, 500)
    positives = rng.binomial(
        sizes, 1 / (1 + np.exp(1 - 3.0 * rule_matrix[0] + 2.0 * rule_matrix[1]))
    )
    model = rule_ensemble.fit_lasso(
        rule_matrix, positives, sizes, penalty, np.zeros(31)
    )
    residuals = sizes / (1 + np.exp(-model[0] - model[1:] @ rule_matrix)) - positives
    active = model[1:] != 0
    assert abs(residuals.sum()) < 0.01 and active[:2].all() and not active.all()
    assert (rule_matrix @ residuals)[active] == pytest.approx(
        -penalty * np.sign(model[1:][active]), abs=0.01
    )
    assert (abs(rule_matrix @ residuals)[~active] <= penalty + 0.01).all()


def test_fit_handles_empty_input_single_class_and_max_labelled(spark):
    docs = table(spark, [row[:2] for row in LABELLED_DOCS[:50]])
    empty_df = table(spark, [])
    empty_model = rule_ensemble.fit(empty_df, table(spark, [], LABEL_SCHEMA))
    assert empty_model.score(empty_df).count() == 0
    assert {row[1:] for row in empty_model.score(docs).collect()} == {(0.5, None)}
    single_class_model = rule_ensemble.fit(
        docs, table(spark, [(n, 1) for n in range(50)], LABEL_SCHEMA), max_labelled=8
    )
    assert single_class_model == rule_ensemble.RuleEnsemble(math.log(9), {})


def test_held_out_accuracy_is_high_without_label_leakage(spark, sample_data, tmp_path):
    larger_data_dir = sample_data.replace("sf0.001", "sf0.01")
    labels, docs = (
        pd.read_parquet(f"{larger_data_dir}/{name}.parquet")
        for name in ("labels", "documents")
    )
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    labels.assign(
        quality=labels.quality.where(~held_out, 1 - labels.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    docs[::-1].drop(columns=["lang", "source"]).to_parquet(
        tmp_path / "documents.parquet"
    )
    scores = queries.quality_scores(spark, larger_data_dir)
    assert to_sorted_tuples(scores) == to_sorted_tuples(
        queries.quality_scores(spark, tmp_path)
    )
    merged = labels.merge(to_pandas(scores))
    assert (merged.held_out == held_out).all() and (
        merged.predicted == (merged.score >= 0.7)
    ).all()
    assert (merged.predicted == merged.quality)[held_out].mean() >= 0.95
