"""Tests for the corpus queries and pipeline on sample data and edge-case rows."""

import hashlib
import zlib

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barloom.llm import queries, queries_sql
from barloom.sources.outputs import Outputs
from tests.compare import run_sql, to_pandas
from tests.faults import Stopped, counting_calls
from tests.llm.made_up_corpus import (
    make_edge_case_rows,
    to_sorted_tuples,
    make_prose,
    table,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
        (queries.page_round_trip, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["lines", "quality", "pages"],
)
def test_query_matches_reference_sql(spark, sample_data, query, sql):
    actual = query(spark, sample_data).toArrow()
    expected = run_sql(sample_data, sql)
    assert to_sorted_tuples(
        row.items() for row in actual.to_pylist()
    ) == to_sorted_tuples(row.items() for row in expected.to_pylist())


def test_secret_findings_digest_covers_only_fixed_patterns(spark, tmp_path):
    # Fake token, used only for testing.
    rows = [(1, f"é token={'9f3a61c07be2d854' + 'e1b7c3059ad8f264'}"), (2, None)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    base_findings = "assign:2:40,hex:8:40"
    assert to_sorted_tuples(
        queries.secret_findings(spark, tmp_path).drop("max_guess_cost")
    ) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_findings.encode()).hexdigest(),
            f"{base_findings},strong:8:40",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_held_out_labels_do_not_affect_toxicity_scores(spark, sample_data, tmp_path):
    labels = pd.read_parquet(f"{sample_data}/labels.parquet")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(toxic=labels.toxic.where(~held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    pd.read_parquet(f"{sample_data}/documents.parquet").to_parquet(
        tmp_path / "documents.parquet"
    )
    scores = queries.toxicity_scores(spark, sample_data)
    assert to_sorted_tuples(scores) == to_sorted_tuples(
        queries.toxicity_scores(spark, tmp_path)
    )
    labeled_scores = labels.merge(to_pandas(scores))
    assert (labeled_scores.held_out == held_out).all()
    assert (labeled_scores.predicted == labeled_scores.toxic).mean() > 0.92


def test_language_model_training_excludes_held_out_rows(spark, sample_data):
    scores = to_pandas(queries.language_model_scores(spark, sample_data))
    train = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert (
        scores.held_out
        == scores.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0)
    ).all()
    assert set(scores.train_tokens) == {train.n_tokens.sum()} == {train.n_known.sum()}
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insult is synthetic test data.
    clean_rows = [(n, make_prose(100 + n, 60), "ab"[n % 2]) for n in range(30)]
    dirty_rows = [
        (40, "you idiot " + make_prose(40, 30), "a"),
        (41, f"{clean_rows[0][1]}\n{make_prose(41, 30)}", "a"),
        (42, clean_rows[1][1].replace("\n", " ") + " more", "b"),
    ]
    pq.write_table(pa.table({"doc_id": [0], "toxic": [0]}), tmp_path / "labels.parquet")
    docs = table(spark, clean_rows + dirty_rows + make_edge_case_rows()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    input_dtypes = docs.dtypes
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows_by_stage[name] = docs.collect()
    ids_by_stage = {
        name: {row.doc_id for row in rows} for name, rows in rows_by_stage.items()
    }
    assert ids_by_stage["input"] - ids_by_stage["toxicity"] == {40}
    assert ids_by_stage["toxicity"] - ids_by_stage["line_dedup"] == {9009}
    assert ids_by_stage["line_dedup"] - ids_by_stage["near_dedup"] == {42}
    assert [
        (row.text, row.n_chars)
        for row in rows_by_stage["near_dedup"]
        if row.doc_id == 41
    ] == [(make_prose(41, 30), 209)]
    assert len(rows_by_stage["mixing"]) > len(rows_by_stage["near_dedup"])
    assert ids_by_stage["mixing"] <= ids_by_stage["near_dedup"]
    first_pieces = [piece for piece in rows_by_stage["packing"] if piece.start == 0]
    assert to_sorted_tuples(
        [piece.doc_id] for piece in first_pieces
    ) == to_sorted_tuples([row.doc_id] for row in rows_by_stage["mixing"])


def test_pipeline_resumes_after_failure_in_last_stage(spark, sample_data, tmp_path):
    with counting_calls(corpus_pipeline, "standard_pieces", stop_at=1), pytest.raises(
        Stopped
    ):
        corpus_pipeline.run(spark, sample_data, tmp_path)
    with counting_calls(Outputs, "write") as writes:
        pieces = corpus_pipeline.run(spark, sample_data, tmp_path)
    assert [name for _, name, _ in writes] == ["packing"]
    row_counts = [
        len(pd.read_parquet(tmp_path / name)) for name, _ in corpus_pipeline.STAGES[:4]
    ]
    assert (
        200 > row_counts[0] >= row_counts[1] >= row_counts[2] > 100
        and pieces.filter("start = 0").count() == row_counts[3]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(pa.table({"doc_id": [0], "toxic": [0]}), tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
