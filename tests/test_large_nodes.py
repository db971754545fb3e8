"""Tests that distributed tree nodes get the same splits as a single-task fit, without moving rows at every level."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from barloom.models import large_nodes
from barloom.models.cart import build_tree
from barloom.models.trees import TreeSpec, fit_trees, fit_tree_nodes
from tests.faults import counting_calls


@pytest.mark.parametrize("classes", [(), (0, 1)], ids=["regression", "classes"])
def test_splits_match_single_task_for_clustered_tied_and_weighted_values(
    spark, task_rows, monkeypatch, classes
):
    task_rows(1200)
    monkeypatch.setattr(large_nodes, "_FIRST_OPENED", 8)
    monkeypatch.setattr(large_nodes, "_HELD_BINS", 500)
    rng = np.random.default_rng(5)
    x = np.array(
        [
            4e-5 * rng.normal(size=4000),
            rng.integers(0, 4, 4000),
            rng.standard_t(2, size=4000),
        ]
    )
    y = x[0] / 4e-5 + x[1] / 2 + np.sin(x[2]) + rng.normal(size=4000)
    y, weights = (y > 1) * 1.0 if classes else y, rng.uniform(0.5, 2, 4000)
    train_pdf = pd.DataFrame(x.T, columns=[*"abc"]).assign(
        id=range(4000), y=y, w=weights, is_train=True
    )
    spec = TreeSpec(["id"], [*"abc"], "y", min_leaf=300, classes=classes, weight="w")
    nodes = (
        fit_tree_nodes(spark.createDataFrame(train_pdf), spec)
        .where("feature IS NOT NULL")
        .collect()
    )
    _, expected = build_tree(
        x,
        weights,
        np.array([y == label for label in classes] or [y], float),
        300,
        math.inf,
    )
    assert sorted(
        (node.path, "abc".index(node.feature), node.threshold) for node in nodes
    ) == sorted(expected)


def test_parquet_write_count_is_independent_of_tree_depth(spark, task_rows):
    task_rows(10)
    df = spark.range(40).selectExpr(
        "id", "double(id) AS x", "power(9, id) AS y", "true AS is_train"
    )
    write_counts = []
    for depth in (1, 8):
        with counting_calls(DataFrameWriter, "parquet") as writes:
            tree = fit_trees(
                df, TreeSpec(["id"], ["x"], "y", min_leaf=1, max_depth=depth)
            )
        write_counts.append(len(writes))
        assert (tree.nodes.count(), tree.rows.count()) == (2 * depth + 1, 40)
    assert write_counts[0] == write_counts[1]


class AccessCountingValues(np.ndarray):
    """Array that counts the elements read through ``take``."""

    n_picked = 0

    def take(self, indices):
        AccessCountingValues.n_picked += len(indices)
        return np.asarray(self).take(indices)


def test_routing_through_chained_splits_avoids_copying_remaining_rows(monkeypatch):
    monkeypatch.setattr(AccessCountingValues, "n_picked", 0)
    x = np.random.default_rng(0).permutation(1000)
    splits = {2 * depth: (0, 20 * depth + 19.5, 2 * depth + 1) for depth in range(49)}
    rows_by_leaf = dict(
        large_nodes.route_to_leaves(
            splits, np.zeros(1000, int), x[None].view(AccessCountingValues)
        )
    )
    assert {node: list(rows) for node, rows in rows_by_leaf.items()} == {
        min(2 * step + 1, 98): list(np.flatnonzero(x // 20 == step))
        for step in range(50)
    }
    assert AccessCountingValues.n_picked < len(x)
