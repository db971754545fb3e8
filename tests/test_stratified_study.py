"""Tests for assigning stratified folds in the same pass that builds the model table."""

from dataclasses import replace
from functools import partial

import pytest
from barloom.operators.folds import with_stratified_folds
from barloom.operators.series import Series

FOLD_COLUMNS = ("test_fold", "train_folds")


@pytest.mark.parametrize("most", [40, 1000], ids=["in blocks", "whole"])
def test_unlabeled_rows_are_excluded_from_folds(spark, task_rows, most):
    task_rows(most)
    df = spark.range(90).selectExpr(
        "'A' AS key", "id", "pmod(hash(id), 3) AS label", "id % 7 > 0 AS counts"
    )
    actual = with_stratified_folds(
        Series.of(df, ["key"], ["id"]), 4, [0, 1, 2], "if(counts, label, NULL)"
    )
    expected = with_stratified_folds(
        Series.bounded(df.where("counts"), ["key"], ["id"]), 4, [0, 1, 2]
    )
    assigned_df = actual.frame(*FOLD_COLUMNS).dropna(how="all", subset=FOLD_COLUMNS)
    assert sorted(assigned_df.collect()) == sorted(
        expected.frame(*FOLD_COLUMNS).collect()
    )
