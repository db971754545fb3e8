"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit

from barloom.llm import (
    embedding_dedup,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    page_archive,
    periodic_runs,
    prefix_trie,
    quality,
    rule_ensemble,
    secret_scan,
    suffix_tree,
    toxicity,
)
from barloom.llm.corpus import is_held_out, read_table
from barloom.llm.digests import ordered_sha256
from barloom.llm.guess_cost import COMMON_WORDS
from barloom.llm.tokens import Vocabulary, load_ranked_words
from barloom.storage import create_session_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
QUALITY_THRESHOLD = 0.7


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the standard tokenizer's path in ``tokenizer_dir``, defaulting to the TOKENIZER_DIR env variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def standard_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its token ids and their CRC-32."""
    vocabulary = Vocabulary(tokenizer_file(tokenizer_dir), END_ID)
    pieces = packing.pack(docs, vocabulary, window=2048).withColumn(
        "ids_crc32", crc32("ids")
    )
    placement_cols = ("doc_tokens", "sequence_id", "offset", "source", "doc_position")
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", *placement_cols, "ids"
    )


def build_standard_mix(docs: DataFrame) -> mixing.Mixture:
    """Mix sources with a budget of 150% of corpus words, cycling weights 5, 2, 1, and at most two epochs per source."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, budget=1.5, max_epochs=2)


def fit_standard_toxicity_model(
    docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, holding out one fifth of them."""
    return toxicity.fit(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(
            ~is_held_out(TOXICITY_FOLDS)
        ),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the positions of each document's tokens in packed training sequences, stratified by source."""
    return standard_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's match count per fixed pattern, a digest of those spans, and all detected spans.

    Guess costs are estimated from a ranked dictionary of common passwords followed by the tokenizer's words.
    """
    scanner = secret_scan.SecretScanner(
        [*COMMON_WORDS, *load_ranked_words(tokenizer_file(tokenizer_dir))]
    )

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), scanner
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql(f'filter(spans, span -> span.kind IN {kinds})')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "array_max(spans.guess_cost) AS max_guess_cost",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score, and prediction at a threshold of 0.5."""
    docs = read_table(spark, data_dir, "documents")
    scored = (
        fit_standard_toxicity_model(docs, data_dir)
        .score(docs)
        .withColumn("held_out", is_held_out(TOXICITY_FOLDS))
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size(hits) AS n_hits",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line passages across the corpus, keeping the first occurrence."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"), window=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage and position in the standard mix, with its source's size and target."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).usage()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_template = " OR ".join(
        rule.rejects for rule in (quality.TOO_SHORT, quality.REPETITIVE)
    )
    base_failed = base_template.format_map({name: name for name in metrics})
    evaluated = quality.apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=metrics
    )
    return evaluated.selectExpr(
        "doc_id", *metrics, f"{base_failed} AS base_failed", "kept"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    similarity_config = near_dedup.SimilarityConfig(shingle_words=4, percent=80)
    return near_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity_config
    )


def page_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive every page, then read the records back.

    If ``archive_dir`` is omitted, archives are stored under the checkpoint directory for the application's lifetime.
    """
    archive_dir = archive_dir or create_session_folder(spark).path
    page_archive.archive_pages(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    return page_archive.read_archived_pages(spark, archive_dir)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and suffix tree models trained on 90% of documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS).alias("held_out")
    tree = suffix_tree.fit(docs.filter(~held_out))
    train_tokens = lit(tree.train_tokens).cast("long").alias("train_tokens")
    return tree.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group at a cosine similarity threshold of 0.95."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, model quality score, and prediction at a threshold of 0.7."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(QUALITY_FOLDS, QUALITY_HELD_OUT)
    scored = rule_ensemble.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "objection"
    )


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each trie node with a digest of the conversation ids ending there. Each byte counts as one token."""
    trie = prefix_trie.build_trie(turns, conversations)
    node_keys = ["conv_id", "depth"]
    ending_digests = ordered_sha256(
        trie.endings, node_keys, "conv_ids[0]", "array_join(conv_ids, ',')"
    )
    return trie.nodes.join(ending_digests, node_keys, "left").selectExpr(
        *node_keys,
        *("parent_conv_id", "n_convs", "n_children", "n_leaves"),
        "saved_bytes AS saved_tokens",
        "ifnull(sha256, sha2('', 256)) AS ends_sha256",
    )


def run_summaries(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of all runs and of the collapsed text."""
    longest_expr = "array_min(transform(runs, run -> struct(-run.length, run.start, run.period, run))).run"
    serialized_runs = r"array_join(transform(runs, run -> concat(concat_ws(',', run.start, run.length, run.period), '\n')), '')"
    doc_runs = periodic_runs.find_runs(
        docs, periodic_runs.RunThresholds(min_words=6, min_repeats=4)
    )
    return doc_runs.withColumn("longest", expr(longest_expr)).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length div longest.period AS exponent_milli",
        f"sha2({serialized_runs}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
