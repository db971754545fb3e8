"""Toxicity scoring based on fuzzy lexicon matching, with each hit weighted by its context.

A hit's evidence is its term weight, reduced when the term is quoted, reported or negated and increased when it is
directed at someone. A logistic function of a document's evidence gives the score. The lexicon, term weights,
allowlist of benign near matches and logistic coefficients are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    exp,
    expr,
    struct,
    when,
    xxhash64,
)

from barloom.llm.batches import objects, slices
from barloom.llm.corpus import get_column_type
from barloom.llm.fuzzy_lexicon import FuzzyLexicon, Match
from barloom.storage import materialize, scratch_scope

# Initial lexicon of common English insults. Training can add terms in any language and override these.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "scumbag",
)

# Context words that change the meaning of a hit, paired with the multiplier applied to its evidence.
_REPORTING_CUES = (
    frozenset(
        "called calling insult quote quoted reported said says slur term word wrote".split()
    ),
    0.5,
)
_NEGATION_CUES = frozenset("aren isn never not wasn".split()), 0.5
_SECOND_PERSON_CUES = frozenset("u ur you your yourself".split()), 1.5
_NAME_CALLING = re.compile(r"\b(you|u) (are|re|r) (such )?an?\Z")
_MIN_DISTINCTIVE_LENGTH = 7
_QUOTED_FACTOR = 0.25
CONTEXT_WORDS = 5

# Symbols inside a word are part of the token, as in "st*pid".
_WORD = re.compile(r"\w+(?:[*@$!#]+\w+)*")
_QUOTATION = re.compile(
    r'"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|^>.*', re.MULTILINE
)

# Priors: the fraction of documents containing an abusive term that are toxic, and the expected number of such terms.
_TERM_PRECISION = 0.9
_EXPECTED_TERMS = 100
_SEED_LOG_ODDS = 3.0
_UNSEEN_VARIANT_WEIGHT = 0.9
_MIN_WEIGHT = 0.05
_CACHED_WORDS = 200_000
_TEXT_BYTES = 2 << 20


class TermWeights(NamedTuple):
    """Evidence weights, from 0 to 1, for exact and misspelled matches of a term."""

    weight: float = 1.0
    variant_weight: float = _UNSEEN_VARIANT_WEIGHT


class Hit(NamedTuple):
    """A lexicon match at a zero-based word index in a text."""

    word_no: int
    term: str
    edits: int
    evidence: float


def max_edit_distance(term: str) -> int:
    """Return the maximum edit distance allowed for a term. Longer terms stay recognisable after more edits."""
    return (len(term) >= 4) + (len(term) >= 9)


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon, an allowlist of benign near matches, and logistic regression coefficients.

    The features are a constant 1, the maximum evidence, log1p of the total evidence, and log1p of the evidence per
    hundred words. A score depends only on the document's text.
    """

    terms: Mapping[str, TermWeights]
    innocent: frozenset[str] = frozenset()
    coefficients: Sequence[float] = (-3.5, 3.5, 1.0, 0.25)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of each document (doc_id, text) in a single pass without a shuffle.

        Returns one row per input row: doc_id, score (0 to 1) and ``hits`` (word_no, term, edits, evidence).

        Null or empty text gets the same score as text with no hits. Rows are scored independently, regardless of id
        or length. Other columns are ignored, and empty input produces empty output.
        """
        hit_type = pa.struct(
            {
                "word_no": pa.int64(),
                "term": pa.string(),
                "edits": pa.int32(),
                "evidence": pa.float64(),
            }
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, hits, features in _HitScorer(self).read(batches):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": self._curve(features),
                        "hits": pa.array(hits, pa.list_(hit_type)),
                    }
                )

        text_df = docs.selectExpr("doc_id", "string(text) AS text")
        hits_ddl = (
            "hits array<struct<word_no long, term string, edits int, evidence double>>"
        )
        return text_df.mapInArrow(
            score_batches,
            f"doc_id {get_column_type(text_df, 'doc_id')}, score double, {hits_ddl}",
        )

    def without_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            text_batches = (
                batch.append_column("text", batch["row"].field("text"))
                for batch in batches
            )
            for batch, _, features in _HitScorer(self).read(text_batches):
                yield batch.select(["row"]).filter(self._curve(features) < threshold)

        struct_df = docs.select(struct("*").alias("row"))
        return struct_df.mapInArrow(filter_batches, struct_df.schema).select("row.*")

    def _curve(self, features: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(features @ np.asarray(self.coefficients) / 2)) / 2


class _HitScorer:
    """Finds and scores lexicon hits within one task, caching non-matching words to avoid repeated lookups."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        max_edits = {
            term: max_edit_distance(term) if weights.variant_weight else 0
            for term, weights in model.terms.items()
        }
        self._lexicon = FuzzyLexicon(max_edits)
        self._harmless = set(model.innocent)

    def read(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[list[Hit]], np.ndarray]]:
        """Yield each batch slice with its per-row hits and logistic regression features."""
        for batch in slices(batches, "text", _TEXT_BYTES):
            hits, features = [], []
            for text in _lower_case(batch):
                words = _WORD.findall(text)
                hits.append(self._hits(text, words))
                evidence = [hit.evidence for hit in hits[-1]]
                total = sum(evidence)
                density = 100 * total / max(len(words), 1)
                features.append(
                    (
                        1.0,
                        max(evidence, default=0.0),
                        math.log1p(total),
                        math.log1p(density),
                    )
                )
            yield batch, hits, np.array(features)

    def _matches(self, words: list[str]) -> dict[str, Match]:
        if len(self._harmless) > len(self._model.innocent) + _CACHED_WORDS:
            self._harmless = set(self._model.innocent)
        candidates = set(words).difference(self._harmless)
        matches = {
            word: match for word in candidates if (match := self._lexicon.match(word))
        }
        self._harmless.update(candidates.difference(matches))
        return matches

    def _hits(self, text: str, words: list[str]) -> list[Hit]:
        matches = self._matches(words)
        if not matches:
            return []
        quote_boundaries = [
            offset
            for quotation in _QUOTATION.finditer(text)
            for offset in quotation.span()
        ]
        word_offsets = (
            [word.start() for word in _WORD.finditer(text)] if quote_boundaries else []
        )
        hits = []
        for index in [index for index, word in enumerate(words) if word in matches]:
            edits, term = matches[words[index]]
            if _is_ambiguous_match(words[index], term) and not _has_supporting_context(
                words, index, matches
            ):
                continue
            is_quoted = (
                bool(quote_boundaries)
                and bisect_right(quote_boundaries, word_offsets[index]) % 2 == 1
            )
            weight, variant_weight = self._model.terms[term]
            evidence = (variant_weight if edits else weight) * _context_factor(
                words, index, is_quoted
            )
            hits.append(Hit(index, term, edits, evidence))
        return hits


def _is_ambiguous_match(word: str, term: str) -> bool:
    """Return whether a near match of a short term could be an ordinary word, such as "idiom".

    Symbols and transposed or repeated letters indicate obfuscation, so those matches are unambiguous.
    """
    return (
        len(term) < _MIN_DISTINCTIVE_LENGTH
        and word.isalpha()
        and set(word) != set(term)
    )


def _has_supporting_context(
    words: list[str], index: int, matches: Mapping[str, Match]
) -> bool:
    """Return whether an ambiguous match follows a name-calling phrase or is near an unambiguous match."""
    before = words[max(index - CONTEXT_WORDS, 0) : index]
    after = words[index + 1 : index + 1 + CONTEXT_WORDS]
    nearby_hits = (
        word
        for word in before + after
        if word in matches and not _is_ambiguous_match(word, matches[word].term)
    )
    return bool(_NAME_CALLING.search(" ".join(before))) or any(nearby_hits)


def _context_factor(words: list[str], index: int, is_quoted: bool) -> float:
    """Return a hit's evidence multiplier: below 1 if quoted, reported or negated, above 1 if directed at someone."""
    before = words[max(index - CONTEXT_WORDS, 0) : index]
    context = before + words[index + 1 : index + 1 + CONTEXT_WORDS]
    factor = _QUOTED_FACTOR if is_quoted else 1.0
    for (cues, multiplier), window in (
        (_REPORTING_CUES, context),
        (_NEGATION_CUES, before),
    ):
        if not cues.isdisjoint(window):
            factor *= multiplier
    cues, multiplier = _SECOND_PERSON_CUES
    return multiplier if factor == 1 and not cues.isdisjoint(context) else factor


def _lower_case(batch: pa.RecordBatch) -> list[str]:
    return [(text or "").lower() for text in objects(batch["text"])]


@scratch_scope()
def fit(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_labelled: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the documents (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, toxic).

    At most ``max_labelled`` documents are sampled by id hash, and the model retains all terms and allowlisted words
    learned from them. Null ids and other label values are ignored. An id with conflicting labels is treated as toxic,
    and duplicate ids use the text that sorts last. If either class is missing, the returned model uses only the seed
    terms.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg((F.max("toxic") == 1).alias("is_toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled)
    )
    labelled_docs = docs.selectExpr("doc_id", "string(text) AS text").join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(
        labelled_docs.groupBy("doc_id", "is_toxic").agg(F.max("text").alias("text"))
    )
    class_counts = dict(sample.groupBy("is_toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel(dict.fromkeys(seed_terms, TermWeights()))
    toxic_rate = class_counts[True] / (class_counts[True] + class_counts[False])
    counts = sample.mapInArrow(
        _count_document_frequencies, "word string, toxic long, clean long"
    ).groupBy("word")
    vocabulary = materialize(
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    weights = _estimate_term_weights(sample, vocabulary, toxic_rate, seed_terms)
    return _calibrate(_fit_variants(weights, vocabulary, toxic_rate), sample)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents containing each word, per batch slice."""
    for batch in slices(batches, "text", _TEXT_BYTES):
        counts = {True: Counter(), False: Counter()}
        for is_toxic, text in zip(batch["is_toxic"].to_pylist(), _lower_case(batch)):
            counts[is_toxic].update(set(_WORD.findall(text)))
        for is_toxic, counter in counts.items():
            doc_freqs = np.fromiter(counter.values(), np.int64)
            words = pa.array(list(counter), pa.string())
            yield pa.record_batch(
                {
                    "word": words,
                    "toxic": doc_freqs * is_toxic,
                    "clean": doc_freqs * (not is_toxic),
                }
            )


def _estimate_term_weights(
    sample: DataFrame,
    vocabulary: DataFrame,
    toxic_rate: float,
    seed_terms: Sequence[str],
) -> dict[str, float]:
    """Estimate each word's weight as its posterior probability of being abusive times its documents' toxic rate.

    Near-duplicates of a toxic document would make all its rare words look abusive. Each distinct text therefore counts
    fully only for its top-ranked candidate word. For the rest, documents with the same top three candidates count once.
    """
    precision = max(_TERM_PRECISION, (1 + toxic_rate) / 2)
    prior = math.log(min(_EXPECTED_TERMS / max(vocabulary.count(), 1), 0.01))
    is_seed = col("word").isin(list(seed_terms))
    log_odds: Column = (
        when(is_seed, _SEED_LOG_ODDS).otherwise(prior)
        + col("toxic") * math.log(precision / toxic_rate)
        + col("clean") * math.log((1 - precision) / (1 - toxic_rate))
    )
    weight = expr("(toxic + 1) / (toxic + clean + 1)") / (1 + exp(-log_odds))
    candidates = vocabulary.filter(weight >= _MIN_WEIGHT).orderBy(
        log_odds.desc(), "word"
    )
    rank_by_word = {
        row.word: rank for rank, row in enumerate(candidates.select("word").collect())
    }

    def emit_dedup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _TEXT_BYTES):
            words, dedup_keys = [], []
            for text in _lower_case(batch):
                ranked_words = sorted(
                    rank_by_word.keys() & _WORD.findall(text), key=rank_by_word.get
                )
                text_hash, top_words_hash = xxhash.xxh3_64_digest(
                    text.encode()
                ), xxhash.xxh3_64_digest(repr(ranked_words[:3]).encode())
                words += ranked_words
                dedup_keys += [
                    top_words_hash if rank else text_hash
                    for rank in range(len(ranked_words))
                ]
            yield pa.record_batch(
                {
                    "word": pa.array(words, pa.string()),
                    "witness": pa.array(dedup_keys, pa.binary()),
                }
            )

    occurrences = sample.filter("is_toxic").mapInArrow(
        emit_dedup_keys, "word string, witness binary"
    )
    support = occurrences.groupBy("word").agg(count_distinct("witness").alias("toxic"))
    term_counts = (
        vocabulary.drop("toxic")
        .join(support, "word")
        .filter(~is_seed)
        .unionByName(vocabulary.filter(is_seed))
    )
    weights = dict.fromkeys(seed_terms, 1.0) | dict(
        term_counts.select("word", weight).collect()
    )
    return {
        word: value for word, value in sorted(weights.items()) if value >= _MIN_WEIGHT
    }


def _fit_variants(
    weights: dict[str, float], vocabulary: DataFrame, toxic_rate: float
) -> ToxicityModel:
    """Learn variant weights and the allowlist from near matches in the labelled vocabulary.

    Variants found in clean documents are allowlisted. The larger a term's share of allowlisted variants, the lower
    the weight of its unseen variants.
    """

    def match_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon({term: max_edit_distance(term) for term in weights})
        for batch in batches:
            matches = map(lexicon.match, objects(batch["word"]))
            terms = pa.array(
                [match.term if match and match.edits else None for match in matches],
                pa.string(),
            )
            yield batch.append_column("term", terms).drop_null()

    variants = materialize(
        vocabulary.mapInArrow(
            match_variants, "word string, toxic long, clean long, term string"
        )
    )
    benign_variants = variants.filter("clean > 0").select("word").collect()
    abusive_rate_sql = f"(count(*) - count_if(clean > 0) / {1 - toxic_rate}D + {_UNSEEN_VARIANT_WEIGHT}D) / (count(*) + 1)"
    abusive_rates = dict(variants.groupBy("term").agg(expr(abusive_rate_sql)).collect())
    terms = {}
    for term, weight in weights.items():
        variant_weight = weight * abusive_rates.get(term, _UNSEEN_VARIANT_WEIGHT)
        terms[term] = TermWeights(
            weight, variant_weight if variant_weight >= _MIN_WEIGHT else 0.0
        )
    return ToxicityModel(terms, frozenset(row.word for row in benign_variants))


def _calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the logistic coefficients by Newton's method, with a unit-variance normal prior around the current values."""
    feature_cols = [f"x{i}" for i in range(len(model.coefficients))]

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, features in _HitScorer(model).read(batches):
            yield pa.record_batch(
                {"is_toxic": batch["is_toxic"], **dict(zip(feature_cols, features.T))}
            )

    features_df = sample.mapInArrow(
        extract_features,
        ", ".join(["is_toxic boolean", *(f"{name} double" for name in feature_cols)]),
    )
    grouped_rows = np.array(
        sorted(features_df.groupBy(*feature_cols, "is_toxic").count().collect()), float
    )
    features = grouped_rows[:, :-2]
    is_toxic = grouped_rows[:, -2]
    counts = grouped_rows[:, -1]
    prior = np.array(model.coefficients)

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            counts @ (np.logaddexp(0, logits) - is_toxic * logits)
            + np.sum((coefficients - prior) ** 2) / 2
        )

    estimate, step = prior, np.ones_like(prior)
    while np.abs(step).max() > 1e-6:
        probabilities = replace(model, coefficients=estimate)._curve(features)
        hessian = features.T * (
            counts * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian,
            features.T @ (counts * (is_toxic - probabilities)) + prior - estimate,
        )
        while compute_loss(estimate + step) > compute_loss(estimate):
            step /= 2
        estimate = estimate + step
    return replace(model, coefficients=tuple(estimate.tolist()))
