"""Tests that large SVC fits use a subsampled Hessian and still converge to the full-data minimum."""

import numpy as np
import pandas as pd
import pytest

from barloom.models import feature_maps, hinge, margins
from barloom.models.kernels import Kernel
from barloom.operators.passes import PointBlocks
from tests.faults import counting_calls

N_ROWS = 20_000
RNG = np.random.default_rng(1)
POINTS = RNG.standard_t(4, size=(N_ROWS, 3))
NOISE = RNG.normal(size=N_ROWS)
DRAWS = RNG.random(N_ROWS)
CLASSES = np.digitize(
    np.tanh(POINTS[:, 0] * POINTS[:, 1]) + POINTS[:, 2] + NOISE, [-1, 1]
)


class FakePointBlocks:
    """In-memory fake of ``PointBlocks``, so tests can count the rows used for each Hessian."""

    width = 3

    def sum(self, block_fn):
        return block_fn(POINTS, CLASSES)

    def sum_with_draws(self, block_fn, blocks_at_once):
        return block_fn(POINTS, CLASSES, DRAWS)


def assert_at_minimum(problem, solution):
    mask = np.isin(CLASSES, [problem.low, problem.high])
    features = problem.feature_map.features(POINTS[mask])
    signs = np.where(CLASSES[mask] == problem.high, 1.0, -1)
    exact = hinge.solve(features, signs, np.full(len(signs), problem.cost))
    loss = np.maximum(1 - signs * (exact[0] + features @ exact[1:]), 0).sum()
    assert solution.objective == pytest.approx(
        exact[1:] @ exact[1:] / 2 + problem.cost * loss, rel=2e-5
    )
    scores = (
        solution.intercept + problem.feature_map.terms(POINTS[mask]) @ solution.weights
    )
    assert np.maximum(1 - signs * scores, 0).sum() == pytest.approx(loss, rel=1e-3)


@pytest.mark.parametrize("cost", [1.0, 1000.0])
@pytest.mark.parametrize(
    "kernel", [Kernel(), Kernel(degree=3), Kernel(gamma=0.1), Kernel(gamma=30)], ids=str
)
def test_fit_with_subsampled_hessian_converges_to_full_data_minimum(
    monkeypatch, kernel, cost
):
    monkeypatch.setattr(margins, "_CURVATURE_ROWS", N_ROWS // 10)
    feature_map = feature_maps.build_feature_map(kernel, POINTS[:48], 32)
    problems = [
        margins.BinaryProblem(feature_map, *pair, cost) for pair in ((0, 1), (0, 2))
    ]
    with counting_calls(margins._FitState, "curvatures") as calls:
        solutions = margins.fit(FakePointBlocks(), problems, n_rows=N_ROWS)
    assert max(len(row_values) for _, _, row_values in calls) < N_ROWS // 10
    for problem, solution in zip(problems, solutions):
        assert_at_minimum(problem, solution)


def test_large_input_is_fitted_without_a_shuffle(spark, task_rows, monkeypatch):
    task_rows(1000)
    monkeypatch.setattr(margins, "_CURVATURE_ROWS", N_ROWS // 4)
    df = spark.createDataFrame(
        pd.DataFrame({"_point": POINTS.tolist(), "_class": CLASSES, "_draw": DRAWS})
    )
    with counting_calls(type(df), "repartition") as shuffles:
        points = PointBlocks.pack(df, N_ROWS, 3)
    problem = margins.BinaryProblem(
        feature_maps.build_feature_map(Kernel(), POINTS, 1), 0, 1, 1.0
    )
    assert not shuffles
    assert_at_minimum(problem, *margins.fit(points, [problem], n_rows=N_ROWS))


def test_fit_falls_back_to_exact_derivatives_after_estimated_step_limit(monkeypatch):
    monkeypatch.setattr(margins, "_CURVATURE_ROWS", N_ROWS // 10)
    monkeypatch.setattr(margins, "_ESTIMATED_STEPS", 2)
    problem = margins.BinaryProblem(
        feature_maps.build_feature_map(Kernel(), POINTS, 1), 0, 1, 1.0
    )
    with counting_calls(margins, "_estimated_derivatives") as estimate_calls:
        assert_at_minimum(
            problem, *margins.fit(FakePointBlocks(), [problem], n_rows=N_ROWS)
        )
    assert len(estimate_calls) == 2
