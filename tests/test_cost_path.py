"""Test that cost values with the same optimal solution reuse a single fit."""

import numpy as np
import pytest

from barloom.models import hinge
from tests.faults import counting_calls

COSTS = [1e4, 0.001, 0.1, *np.linspace(1000, 9000, 20), 0.1]


@pytest.mark.parametrize("noise", [0, 1], ids=["separable", "noisy"])
@pytest.mark.parametrize("n_rows", [20, 60])
def test_reuses_fits_and_reaches_optimum_for_every_cost(n_rows, noise):
    rng = np.random.default_rng(1)
    features = 10 * rng.normal(size=(n_rows, 4))
    sample_weights = rng.uniform(1, 2, n_rows)
    labels = np.sign(features[:, 0] + 10 * noise * rng.normal(size=n_rows))

    def objective(model, cost):
        losses = np.maximum(1 - labels * (model[0] + features @ model[1:]), 0)
        return model[1:] @ model[1:] / 2 + cost * sample_weights @ losses

    with counting_calls(hinge, "solve") as solve_calls:
        models = list(hinge.solve_for_costs(features, labels, sample_weights, COSTS))
    assert len(solve_calls) <= len(COSTS) / 2
    for cost, model in zip(COSTS, models, strict=True):
        exact = hinge.solve(features, labels, cost * sample_weights)
        assert objective(model, cost) == pytest.approx(
            objective(exact, cost), rel=2 * hinge.RELATIVE_GAP
        )
