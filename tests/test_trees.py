"""Test decision trees against an exact greedy tree, with both distributed and task-local split finding."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from barloom.models.trees import TreeSpec, fit_trees, predict
from barloom.operators.features import DAILY_INDICATORS, MOMENTUM_FEATURES
from barloom.operators.rules import backtest_rules
from barloom.plans import features_sql
from tests import brute_force
from tests.compare import assert_same_rows, to_pandas

KEY = ["symbol", "trade_date"]


@pytest.fixture(scope="module")
def indicators(sql):
    return sql(features_sql.DAILY_INDICATOR_TABLE)


@pytest.fixture(scope="module")
def momentum(sql):
    return sql(features_sql.MOMENTUM_VOLATILITY_TABLE)


def join_with_inputs(result_df, input_pdf):
    joined_pdf = to_pandas(result_df).merge(
        input_pdf, on=KEY, suffixes=("", "_expected"), validate="1:1"
    )
    assert len(joined_pdf) == len(input_pdf)
    return joined_pdf


def assert_valid_tree(pdf, feature_cols, targets, min_leaf, depth):
    """Assert that leaves are disjoint, meet the minimum size and reach 99% of the exact tree's impurity reduction."""
    low, high = (
        pdf.groupby("leaf_id")[list(feature_cols)].agg(agg_func).to_numpy()
        for agg_func in ("min", "max")
    )
    assert len(low) <= 2**depth
    assert all(
        (high[a] < low[b]).any() or (high[b] < low[a]).any()
        for a, b in combinations(range(len(low)), 2)
    )
    train_mask = pdf.is_train.to_numpy()
    x, targets, leaves = (
        pdf[list(feature_cols)].to_numpy(float)[train_mask],
        targets[train_mask],
        pdf.leaf_id.to_numpy()[train_mask],
    )
    weights = pdf.weight.to_numpy()[train_mask] if "weight" in pdf else np.ones(len(x))
    assert pd.Series(leaves).value_counts().min() >= min(min_leaf, len(x))
    root_impurity = brute_force.impurity(targets, weights)
    leaf_impurity = sum(
        brute_force.impurity(targets[leaves == leaf], weights[leaves == leaf])
        for leaf in set(leaves)
    )
    exact_impurity = brute_force.greedy_tree_impurity(
        x, targets, weights, min_leaf, depth
    )
    assert (
        root_impurity - leaf_impurity >= 0.99 * (root_impurity - exact_impurity) - 1e-12
    )


def assert_valid_classifier(pdf):
    assert_valid_tree(pdf, DAILY_INDICATORS, np.eye(4)[pdf.label], min_leaf=5, depth=3)
    train = pdf[pdf.is_train].assign(
        weight=lambda train_pdf: train_pdf.get("weight", 1)
    )
    majority_labels = (
        train.pivot_table("weight", "leaf_id", "label", "sum").round(8).idxmax(axis=1)
    )
    assert (pdf.predicted == pdf.leaf_id.map(majority_labels)).all()


def assert_valid_regressor(pdf, min_leaf):
    assert_valid_tree(
        pdf, MOMENTUM_FEATURES, pdf[["fwd_ret"]].to_numpy(), min_leaf, math.inf
    )
    assert (pdf.is_train == pdf.is_train_expected).all()
    leaf_means = pdf[pdf.is_train].groupby("leaf_id").fwd_ret.mean()
    assert np.allclose(pdf.predicted, pdf.leaf_id.map(leaf_means), 0, 1e-12)


@pytest.mark.parametrize("classes", [(), (0, 1, 2)], ids=["regression", "classes"])
def test_tree_is_independent_of_task_size_and_test_rows(spark, task_rows, classes):
    rng = np.random.default_rng(3)
    df = pd.DataFrame(
        {
            "id": range(3000),
            "x": 500 + rng.normal(size=3000),
            "z": rng.integers(-9, 9, 3000),
        }
    )
    df["y"] = np.digitize(df.x - 500 + df.z / 9 + rng.normal(size=3000), [-1, 1])
    df = spark.createDataFrame(df.assign(twin=df.x, is_train=df.id < 2000))
    spec = TreeSpec(["id"], ["x", "z", "twin"], "y", min_leaf=60, classes=classes)
    expected = to_pandas(
        fit_trees(df.where("is_train"), spec).nodes.drop("class_counts")
    )
    task_rows(500)
    assert_same_rows(fit_trees(df, spec).nodes.drop("class_counts"), expected)


def test_finds_exact_split_in_tail_of_large_node(spark, task_rows):
    task_rows(2500)
    df = spark.range(60_000).selectExpr(
        "id", "double(id) AS x", "double(id >= 59400) AS y", "true AS is_train"
    )
    assert fit_trees(df, TreeSpec(["id"], ["x"], "y", min_leaf=400)).leaf_rule(
        "-predicted"
    ) == (3, [("x", ">", 59399.5)])


def test_learns_step_function_and_predicts_unseen_rows(spark):
    df = spark.range(200).selectExpr(
        "id", "id / 2 AS x", "id % 7 AS z", "double(id >= 120) AS y", "true AS is_train"
    )
    spec = TreeSpec(["id"], ["z", "x"], "y", min_leaf=5)
    tree = fit_trees(df, spec)
    assert tree.leaf_rule("-predicted") == (3, [("x", ">", 59.75)])
    unseen_df = spark.createDataFrame([(0, 59.75), (0, 59.76)], "z int, x double")
    assert [
        row.predicted
        for row in predict(unseen_df, tree.nodes, spec).orderBy("x").collect()
    ] == [0, 1]


def test_depth_is_not_limited_by_node_id_bit_width(spark):
    df = spark.range(90).selectExpr(
        "id", "double(id) AS x", "power(9, id) AS y", "true AS is_train"
    )
    tree = fit_trees(df, TreeSpec(["id"], ["x"], "y", min_leaf=1))
    assert to_pandas(tree.nodes).depth.max() == 89
    assert to_pandas(tree.rows).leaf_id.nunique() == 90
