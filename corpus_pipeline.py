"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a session, the previous stage's output, and the data directory. All but the last preserve their
input columns. Texts are never truncated, extra columns may have any name, and empty input produces empty
output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barloom.llm.corpus import read_table
from barloom.llm.line_dedup import remove_duplicate_lines
from barloom.llm.near_dedup import SimilarityConfig, without_near_duplicates
from barloom.llm.queries import (
    build_standard_mix,
    standard_pieces,
    fit_standard_toxicity_model,
)
from barloom.sources.outputs import resumable_job


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. Each row is scored on its own full text, even if it is a duplicate or has a null id.
    """
    return fit_standard_toxicity_model(docs, sf_dir).without_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, drop documents containing nothing else, and update ``n_chars`` if present.

    Null texts and texts under three lines are unchanged. The occurrence with the smallest id counts as the first.
    """
    deduped = remove_duplicate_lines(docs, window=3)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates (five-word shingle similarity of at least 0.8).

    The smallest id is kept, and identical rows are deduplicated. Null texts and texts without words never match others.
    """
    return without_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, in schedule order. A document sampled twice produces two rows.

    Null is treated as a regular source. Null texts and texts without words contribute nothing and are never sampled.
    """
    return build_standard_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences that each preserve the mix's source proportions.

    Null or empty texts yield only an end token, long texts span sequences, and duplicate rows are each packed.
    """
    return standard_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the resumable pipeline on the documents in ``sf_dir`` and return the packed segments.

    Each stage's output is written as Parquet under its name, by default in the checkpoint directory, and read by the
    next. Rerunning an interrupted job with the same ``output_dir`` and inputs skips the completed stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    with resumable_job(spark, output_dir, "corpus_pipeline", input_paths) as job:
        for name, stage in STAGES:
            docs = job.stage(name, partial(stage, spark, docs, sf_dir))
    return docs
