"""Test that scoring from stored nodes reproduces the fitted leaf assignments with a join count independent of depth."""

import numpy as np
import pandas as pd
import pytest

from barloom.models import tree_scoring
from barloom.models.trees import TreeSpec, fit_trees, predict
from tests.compare import assert_same_rows

SPEC = TreeSpec(["k", "id"], ["x", "z"], "y", min_leaf=1, keys=["k"])


@pytest.fixture(scope="module")
def tree(spark):
    """Fit trees per key. Key 0's target quadruples each row, giving a skewed tree too deep for 64-bit node IDs."""
    rng = np.random.default_rng(5)
    skewed_pdf = pd.DataFrame(
        {
            "k": 0,
            "x": np.arange(80.0),
            "z": 0,
            "y": 4.0 ** np.arange(80),
            "is_train": True,
        }
    )
    random_pdf = pd.DataFrame(
        {"k": 1, "x": rng.normal(size=300), "z": rng.integers(0, 9, 300)}
    )
    random_pdf = random_pdf.assign(
        y=rng.normal(size=300), is_train=np.arange(300) < 200
    )
    df = pd.concat(
        [
            skewed_pdf,
            random_pdf,
            random_pdf[:5].assign(k=2, y=1.0),
            random_pdf[-5:].assign(k=3),
        ],
        ignore_index=True,
    )
    df = spark.createDataFrame(df.rename_axis("id").reset_index())
    return df, fit_trees(df, SPEC)


def count_joins(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("Join ")


def test_per_key_scoring_uses_one_join_at_any_depth(tree, capsys):
    df, fitted = tree
    scored_df = predict(df, fitted.nodes, SPEC).select(fitted.rows.columns)
    assert fitted.nodes.selectExpr("max(depth)").first()[0] > 70
    assert count_joins(scored_df, capsys) == 1
    assert_same_rows(scored_df, fitted.rows)


@pytest.mark.parametrize("key", [0, 2, 3], ids=["deep", "one leaf", "no tree"])
def test_single_tree_scoring_uses_no_joins(tree, capsys, key):
    df, nodes_df, expected_df = (
        table.where(f"k = {key}") for table in (tree[0], tree[1].nodes, tree[1].rows)
    )
    scored_df = predict(df, nodes_df, TreeSpec(["id"], SPEC.features, "y", min_leaf=1))
    assert count_joins(scored_df, capsys) == 0
    assert_same_rows(scored_df, expected_df)


def test_oversized_trees_use_one_join_per_page(tree, capsys, monkeypatch):
    monkeypatch.setattr(tree_scoring, "PAGE_LEVELS", 7)
    df, nodes_df, expected_df = (
        table.where("k > 0") for table in (tree[0], tree[1].nodes, tree[1].rows)
    )
    scored_df = predict(df, nodes_df, SPEC).select(expected_df.columns)
    assert (
        count_joins(scored_df, capsys)
        == -(-nodes_df.selectExpr("max(depth)").first()[0] // 7)
        > 1
    )
    assert_same_rows(scored_df, expected_df)
