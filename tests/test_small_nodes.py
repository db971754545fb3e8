"""Tests that a single-task tree node finds the optimal split while skipping features that cannot improve on it."""

import numpy as np
import pytest

from barloom.models.cart import build_tree
from tests.test_large_nodes import AccessCountingValues


@pytest.mark.parametrize("heaviest", [1, 3])
def test_split_search_compares_values_of_best_feature_only(monkeypatch, heaviest):
    monkeypatch.setattr(AccessCountingValues, "n_picked", 0)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4, 200)).round(1)
    weights = rng.uniform(1, heaviest, 200)
    y = 3 * np.sign(x[0]) + rng.normal(size=200)

    def score_split(is_left):
        return sum(
            (weights * y)[mask].sum() ** 2 / weights[mask].sum()
            for mask in (is_left, ~is_left)
        )

    _, ((_, feature, threshold),) = build_tree(
        x.view(AccessCountingValues), weights, y[None], 1, 1
    )
    assert score_split(x[feature] <= threshold) == max(
        score_split(col <= t) for col in x for t in np.unique(col)[:-1]
    )
    assert AccessCountingValues.n_picked == 200
