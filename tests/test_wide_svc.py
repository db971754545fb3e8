"""Test classifiers fitted with the distributed Newton solver against the exact solver and the dual problem."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from barloom.models import feature_maps, hinge, margins
from barloom.models.kernels import Kernel
from barloom.operators import passes
from tests.compare import to_pandas

KEY = ["symbol", "bar_time"]
CLASS_PAIR_NAMES = dict(
    zip(combinations((-1, 0, 1), 2), ("sell_hold", "sell_buy", "hold_buy"))
)
RNG = np.random.default_rng(0)
NORMAL = RNG.normal(size=(5000, 20))
NOISE = RNG.normal(size=5000)
HEAVY_TAILED_POINTS = RNG.standard_t(2, size=(5000, 20))


class FakePointBlocks:
    """In-memory fake of ``PointBlocks`` for testing many hard cases without running Spark jobs."""

    def __init__(self, points, classes):
        self.width = points.shape[1]
        self.sum = lambda block_fn: block_fn(points, classes)


def objective(x, signs, cost, intercept, weights):
    return (
        weights @ weights / 2
        + cost * np.maximum(1 - signs * (intercept + x @ weights), 0).sum()
    )


@pytest.mark.parametrize("degree", range(5))
def test_monomial_features_reproduce_polynomial_kernel(degree):
    feature_map = feature_maps.build_feature_map(
        Kernel(degree=degree), HEAVY_TAILED_POINTS[:9, :6], rank=1
    )
    features = feature_map.features(NORMAL[:40, :6])
    assert np.allclose(
        features @ features.T, (NORMAL[:40, :6] @ NORMAL[:40, :6].T) ** degree
    )


@pytest.mark.parametrize(
    ("x", "classes", "cost"),
    [
        (NORMAL, NORMAL[:, 0] + 3 * NOISE > 0, 1),
        (NORMAL, NORMAL[:, 0] + NORMAL[:, 1] > 0.3, 1e4),
        (NORMAL, NOISE > -0.5, 1),
        (NORMAL, NOISE > 0, 1e-3),
        (HEAVY_TAILED_POINTS**3, HEAVY_TAILED_POINTS[:, 0] + NOISE > 0, 100),
        (NORMAL * np.logspace(-4, 4, 20) + 500, NORMAL[:, 12] + NOISE > 0, 1),
        (
            np.c_[NORMAL[:, :2], NORMAL[:, :2], np.zeros(5000)],
            NORMAL[:, 0] + NOISE > 1,
            1e6,
        ),
        (NORMAL[:2], np.array([0, 1]), 1),
        (
            np.c_[NORMAL[:1200], 1e-3 * RNG.normal(size=(1200, 600))],
            (NORMAL[:, 0] + NOISE > 0)[:1200],
            1,
        ),
    ],
    ids="noisy separable uninformative cheap heavy-tailed unscaled collinear two-rows mostly-weak".split(),
)
def test_fit_is_near_optimal_on_hard_problems(x, classes, cost):
    problem = margins.BinaryProblem(
        feature_maps.build_feature_map(Kernel(), x, 1), 0, 1, cost
    )
    signs = 2.0 * classes - 1
    (solution,) = margins.fit(FakePointBlocks(x, classes), [problem], tolerance=1e-4)
    exact = hinge.solve(x, signs, np.full(len(x), float(cost)))
    assert solution.objective == pytest.approx(
        objective(x, signs, cost, solution.intercept, solution.weights)
    )
    assert solution.objective <= (1 + 2e-4) * objective(
        x, signs, cost, exact[0], exact[1:]
    )


def test_fit_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(margins, "_MAX_STEPS", 2)
    problem = margins.BinaryProblem(
        feature_maps.build_feature_map(Kernel(), NORMAL, 1), 0, 1, 1
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        margins.fit(FakePointBlocks(NORMAL, NOISE > 0), [problem])


@pytest.mark.parametrize(
    "collected_bytes", [1 << 30, 0], ids=["collected", "merged in two stages"]
)
def test_sum_aggregates_all_rows_across_tasks(
    spark, task_rows, monkeypatch, collected_bytes
):
    task_rows(600)
    for name, value in {
        "MAX_COLLECTED_BYTES": collected_bytes,
        "_PIECE_VALUES": 150,
        "_MERGE_WIDTH": 3,
    }.items():
        monkeypatch.setattr(passes, name, value)
    pdf = pd.DataFrame(
        {"_point": NORMAL.tolist(), "_class": np.arange(5000) % 3, "_draw": NOISE}
    )
    points = passes.PointBlocks.pack(spark.createDataFrame(pdf), 5000, 20)
    gram, class_counts = points.sum(
        lambda block, classes: [block.T @ block, np.bincount(classes, minlength=3)]
    )
    assert (
        points.n_tasks == 9
        and np.allclose(gram, NORMAL.T @ NORMAL)
        and list(class_counts) == [1667, 1667, 1666]
    )
