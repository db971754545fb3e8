"""Test the suffix tree against a recursive reference implementation and check its gain on held-out text."""

import math
import random
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barloom.llm import exchange, suffix_tree
from barloom.llm.batches import hash_words
from tests.llm.made_up_corpus import make_edge_case_rows, split, table, words

END = b""


def tokens(text):
    return [*(word.lower() for word in split(text)), END]


def patterned_text(seed):
    """Generate random text in which the word after "then" depends on the word before it."""
    rng = random.Random(seed)
    phrases = [
        "Left then right",
        "up then down",
        *words(seed, 6, vocabulary=30),
        *words(seed, 1, vocabulary=900),
    ]
    return " ".join(rng.choices(phrases, k=rng.randrange(40)))


def build_reference_scorer(texts, least):
    counts = Counter(
        tuple(doc_tokens[start : start + length])
        for doc_tokens in map(tokens, texts)
        for length in range(1, 5)
        for start in range(len(doc_tokens) - length + 1)
    )
    unigram_counts = [n for ngram, n in counts.items() if len(ngram) == 1]
    frequent = {ngram: n for ngram, n in counts.items() if n >= least}

    @cache
    def build_node(context):
        next_counts = {
            ngram[-1]: n for ngram, n in frequent.items() if ngram[:-1] == context
        }
        backoff_probs = {word: probability(context[1:], word) for word in next_counts}
        context_count = counts[context]
        cells = [
            *zip(next_counts.values(), backoff_probs.values()),
            (
                context_count - sum(next_counts.values()),
                1 - sum(backoff_probs.values()),
            ),
        ]
        if 2 * sum(
            n * math.log(n / (context_count * prob)) for n, prob in cells if n
        ) <= 8 * len(next_counts):
            return {}, 1
        smoothed_probs = {
            word: (n + 30 * backoff_probs[word]) / (context_count + 30)
            for word, n in next_counts.items()
        }
        return smoothed_probs, (1 - sum(smoothed_probs.values())) / (
            1 - sum(backoff_probs.values())
        )

    @cache
    def probability(context, word):
        if not context:
            return (counts[(word,)] + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
        smoothed_probs, escape = build_node(context) if context in frequent else ({}, 1)
        return smoothed_probs.get(word) or escape * probability(context[1:], word)

    def score(text):
        doc_tokens = tokens(text)
        return (
            len(doc_tokens),
            sum((word,) in counts for word in doc_tokens),
            sum(math.log10(probability((), word)) for word in doc_tokens),
            sum(
                math.log10(probability(tuple(doc_tokens[max(i - 3, 0) : i]), word))
                for i, word in enumerate(doc_tokens)
            ),
        )

    return score


TRAINING_TEXTS = [*map(patterned_text, range(300)), None, "", *["a copied line"] * 9]


@pytest.fixture(scope="module")
def tree(spark):
    return suffix_tree.fit(table(spark, enumerate(TRAINING_TEXTS)))


@given(
    st.lists(
        st.none()
        | st.lists(
            st.sampled_from([*" \t\n\x0b\x0c\r\0\x1fé", "abcdefg", "a" * 24])
        ).map("".join)
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, word_counts = hash_words(pa.array(texts, pa.string()))
    all_words = [word for text in texts for word in split(text)]
    assert word_counts.tolist() == [len(split(text)) for text in texts]
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_scores_match_reference(spark, tree, many_partitions):
    rows = [
        *enumerate(TRAINING_TEXTS[250:]),
        *((n, patterned_text(n)) for n in range(1000, 1040)),
        *make_edge_case_rows(),
    ]
    reference_scorer = build_reference_scorer(TRAINING_TEXTS, least=5)
    actual = sorted(
        (row.doc_id or 0, *row[1:]) for row in tree.score(table(spark, rows)).collect()
    )
    assert actual == [
        pytest.approx(row)
        for row in sorted((row[0] or 0, *reference_scorer(row[1])) for row in rows)
    ]
    assert tree.train_tokens == sum(len(tokens(text)) for text in TRAINING_TEXTS)


@pytest.mark.parametrize(
    ("share", "slots"),
    [(0.01, 1 << 22), (1, 1)],
    ids=["partly joined", "full sieve, all joined"],
)
def test_ngrams_below_min_share_still_contribute_to_scores(
    spark, many_partitions, monkeypatch, share, slots
):
    monkeypatch.setattr(suffix_tree, "_SIEVE_SLOTS", slots, raising=False)
    texts = [
        *TRAINING_TEXTS[280:],
        "a copied word",
        *map(patterned_text, range(1000, 1020)),
    ]
    reference_scorer = build_reference_scorer(TRAINING_TEXTS, least=5)
    tree = suffix_tree.fit(table(spark, enumerate(TRAINING_TEXTS)), min_share=share)
    actual = sorted(tree.score(table(spark, enumerate(texts))).collect())
    assert [row[1:] for row in actual] == [
        pytest.approx(reference_scorer(text)) for text in texts
    ]
    assert all(len(level.keys) <= 1 / share for level in tree.levels)


def test_two_stage_shuffle_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr(exchange, "MIN_BUCKETS", 7)
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 4)
    tree = suffix_tree.fit(table(spark, enumerate(TRAINING_TEXTS)), min_share=0.01)
    actual = sorted(tree.score(table(spark, enumerate(TRAINING_TEXTS))).collect())
    reference_scorer = build_reference_scorer(TRAINING_TEXTS, 5)
    assert [row[1:] for row in actual] == [
        pytest.approx(reference_scorer(text)) for text in TRAINING_TEXTS
    ]


def test_longest_context_takes_precedence_and_improves_held_out_scores(spark, tree):
    texts = [
        "left then right",
        "left then down",
        *map(patterned_text, range(1000, 1100)),
    ]
    seen_phrase, unseen_phrase, *held_out = sorted(
        tree.score(table(spark, enumerate(texts))).collect()
    )
    assert seen_phrase.score > unseen_phrase.score + 1
    assert sum(row.score for row in held_out) > 0.85 * sum(
        row.base_score for row in held_out
    )


def test_uninformative_contexts_are_pruned_and_min_share_bounds_tree_size(spark):
    noise_df = table(
        spark, [(n, " ".join(words(n, 2000, vocabulary=12))) for n in range(20)]
    )
    levels = suffix_tree.fit(noise_df, min_share=0.002).levels
    assert [len(level.keys) for level in levels] == [12, 144, 0]
    assert (levels[1].escapes == 1).all()


@pytest.mark.parametrize("held", [10, 150], ids=["partial sums", "folded in the task"])
def test_counts_are_exact_when_bucket_exceeds_task_buffer(spark, monkeypatch, held):
    monkeypatch.setattr(suffix_tree, "_HELD_COUNTS", held)
    monkeypatch.setattr(exchange, "MIN_BUCKETS", 32)
    texts = [
        " ".join(words(n, 300, vocabulary=200) + ["common", "pair"] * 2)
        for n in range(8)
    ]
    counts = Counter(token for text in texts for token in tokens(text))
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_batch_size = spark.conf.get(batch_size_key)
    spark.conf.set(batch_size_key, 1)
    try:
        tree = suffix_tree.fit(
            table(spark, enumerate(texts)).repartition(8), max_context=1, min_count=12
        )
    finally:
        spark.conf.set(batch_size_key, original_batch_size)
    assert sorted(tree.levels[0].counts) == sorted(
        n for n in counts.values() if n >= 12
    )
    assert sorted(row.n for row in tree.rare_words.collect()) == sorted(
        n for n in counts.values() if n < 12
    )
    assert tree.levels[1].counts.tolist() == [16]


def test_handles_empty_input(spark):
    tree = suffix_tree.fit(table(spark, []))
    assert tree.score(table(spark, [])).count() == 0
    assert tuple(tree.score(table(spark, [(1, "new words")])).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )
