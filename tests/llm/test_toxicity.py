"""Tests for edit-distance fuzzy matching, context handling and held-out accuracy. All toxic examples are synthetic."""

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barloom.llm import toxicity
from barloom.llm.fuzzy_lexicon import FuzzyLexicon
from barloom.llm.toxicity import TermWeights, ToxicityModel
from tests.llm.made_up_corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    to_sorted_tuples,
    table,
    words,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
TOXIC_TERMS = ["grobnik", "schlumpig", "wuxxel"]
SINGLE_TERM_MODEL = ToxicityModel({"grobnik": TermWeights()})


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    subproblems = [(a[1:], b), (a, b[1:]), *[(a[2:], b[2:])] * (a[:2] == b[1::-1])]
    return min(
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
        *(edit_distance(*pair) + 1 for pair in subproblems),
    )


def predict_toxic(spark, model, texts):
    return [
        row.score >= 0.5
        for row in sorted(model.score(table(spark, enumerate(texts))).collect())
    ]


@pytest.fixture(scope="module")
def corpus():
    """Every fifth text is toxic. Some clean texts contain a benign fuzzy match; one toxic text has many near-duplicates."""
    token_lists = [words(n, 40, vocabulary=400) for n in range(700)]
    for n, tokens in enumerate(token_lists):
        tokens.insert(
            random.Random(n).randrange(40),
            TOXIC_TERMS[n % 3] if n % 5 == 0 else "wuxxer" * (n % 7 == 0),
        )
    rows = [
        (n, " ".join(tokens), int(n % 5 == 0)) for n, tokens in enumerate(token_lists)
    ]
    return rows + [
        (-n, f"grobnik quixotic zeppelin harpsichord {words(n, 1, 400)[0]}", 1)
        for n in range(1, 30)
    ]


@pytest.fixture(scope="module")
def learned(spark, corpus):
    labels = [(doc_id, toxic) for doc_id, _, toxic in corpus if doc_id < 500]
    labels += [(None, 1), (0, None), (5, 1), (9001, 0)]
    return toxicity.fit(
        table(spark, [row[:2] for row in corpus] + make_edge_case_rows()),
        table(spark, labels, LABEL_SCHEMA),
    )


@given(
    st.dictionaries(st.text("abc", min_size=1, max_size=6), st.integers(0, 2)),
    st.lists(st.text("abcd", max_size=7)),
)
def test_lexicon_matches_nearest_term_within_max_distance(max_distances, queries):
    lexicon = FuzzyLexicon(max_distances)
    for word in queries:
        distances = ((edit_distance(word, term), term) for term in max_distances)
        assert lexicon.match(word) == min(
            (pair for pair in distances if pair[0] <= max_distances[pair[1]]),
            default=None,
        )


def test_context_separates_quotation_from_abuse(spark):
    cases = {
        "What a GROBNIK.": True,
        "you are such a gr0bnik": True,
        "go away, gr*bnik": True,
        'A "fine" day for a grobnik, "sir"': True,
        'The sign read "grobnik" in red paint for a week': False,
        "The sign read “you grobnik” in red paint for a week": False,
        "> what a grobnik\nPlease keep this thread friendly from now on": False,
        "The word grobnik first appears in an old play": False,
        "She is not a grobnik and has been a good friend": False,
        "a grabnok is something else": False,
    }
    assert dict(zip(cases, predict_toxic(spark, SINGLE_TERM_MODEL, cases))) == cases


def test_fuzzy_matches_of_short_terms_require_supporting_context(spark, learned):
    cases = {
        "Please send your batch of files today": False,
        "can you batch these": False,
        "the pitch was wet": False,
        "that is an idiom": False,
        "you idoit": True,
        "what an id1ot": True,
        "you are such an idiat": True,
    }
    assert dict(zip(cases, predict_toxic(spark, learned, cases))) == cases


def test_document_hits_are_words_within_max_edit_distance(spark):
    rng = random.Random(0)
    model = ToxicityModel(dict.fromkeys(["abcabca", "cbaabcaabb"], TermWeights()))
    token_lists = [
        ["".join(rng.choices("abc", k=rng.randrange(6, 11))) for _ in range(300)]
        for _ in range(8)
    ]
    for row in model.score(
        table(spark, enumerate(map(" ".join, token_lists)))
    ).collect():
        indexed_words = enumerate(token_lists[row.doc_id])
        candidates = (
            (i, term, edit_distance(word, term))
            for i, word in indexed_words
            for term in model.terms
        )
        assert [hit[:3] for hit in row.hits] == [
            hit for hit in candidates if hit[2] <= toxicity.max_edit_distance(hit[1])
        ]
        assert (row.score >= 0.5) == bool(row.hits)


def test_classifies_held_out_texts_correctly(spark, corpus, learned):
    held_out = [row for row in corpus if row[0] >= 500]
    assert predict_toxic(spark, learned, [text for _, text, _ in held_out]) == [
        bool(toxic) for *_, toxic in held_out
    ]


def test_flags_misspellings_but_not_benign_matches_or_words_from_near_duplicates(
    spark, learned
):
    cases = {
        "what a grobnyk": True,
        "so shlumpiq": True,
        "a wuxxer": False,
        "quixotic zeppelin harpsichord": False,
    }
    assert dict(zip(cases, predict_toxic(spark, learned, cases))) == cases


def test_handles_edge_case_rows(spark):
    docs = table(
        spark,
        [
            *make_edge_case_rows(),
            (None, "grobnik", None),
            (1, "fine " * 50_000 + "grobnik", "a"),
        ],
    )
    scores = SINGLE_TERM_MODEL.score(docs).collect()
    assert len(scores) == len(make_edge_case_rows()) + 2
    assert len({row.score for row in scores if not row.hits}) == 1
    assert all(0 < row.score < 1 for row in scores)
    assert to_sorted_tuples(SINGLE_TERM_MODEL.without_toxic(docs)) == to_sorted_tuples(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in make_edge_case_rows()
    )


def test_fit_without_labels_keeps_seed_terms(spark):
    model = toxicity.fit(
        table(spark, []), table(spark, [], LABEL_SCHEMA), seed_terms=["grobnik"]
    )
    assert model == SINGLE_TERM_MODEL
    assert model.score(table(spark, [])).count() == 0


def test_fit_handles_null_and_empty_labelled_texts(spark):
    model = toxicity.fit(
        table(spark, [(1, None), (2, "")]),
        table(spark, [(1, 0), (2, 1)], LABEL_SCHEMA),
        seed_terms=[],
    )
    assert predict_toxic(spark, model, ["", "anything"]) == [False, False]
