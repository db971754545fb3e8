"""Test that large fits warm-start on a subsample and still converge to the full-dataset minimum."""

import numpy as np
import pandas as pd
import pytest

from barloom.models import feature_maps, margins
from barloom.models.kernels import Kernel
from barloom.operators.passes import PointBlocks
from tests.test_many_rows_svc import CLASSES, DRAWS, N_ROWS, POINTS, assert_at_minimum


class PassCountingPointBlocks:
    """In-memory fake of ``PointBlocks`` that counts passes over its rows, excluding passes over subsamples."""

    width = 3

    def __init__(self, points=POINTS, classes=CLASSES, draws=DRAWS):
        self.points = points
        self.classes = classes
        self.draws = draws
        self.n_passes = 0

    def sum(self, block_fn):
        return self.sum_with_draws(
            lambda points, classes, _: block_fn(points, classes), 1
        )

    def sum_with_draws(self, block_fn, blocks_at_once):
        self.n_passes += 1
        return block_fn(self.points, self.classes, self.draws)

    def thinned(self, downsample_factor):
        mask = self.draws * downsample_factor < 1
        return PassCountingPointBlocks(
            self.points[mask], self.classes[mask], self.draws[mask] * downsample_factor
        )


@pytest.fixture(autouse=True)
def few_rows_count_as_many(monkeypatch):
    monkeypatch.setattr(margins, "_CURVATURE_ROWS", N_ROWS // 10)
    monkeypatch.setattr(margins, "_LEAST_WARM_UP_ROWS", N_ROWS // 100)


@pytest.mark.parametrize("cost", [1.0, 1000.0])
@pytest.mark.parametrize(
    "kernel", [Kernel(), Kernel(degree=3), Kernel(gamma=0.1), Kernel(gamma=30)], ids=str
)
def test_warm_start_converges_to_full_dataset_minimum(kernel, cost):
    feature_map = feature_maps.build_feature_map(kernel, POINTS[:48], 32)
    problems = [
        margins.BinaryProblem(feature_map, *pair, cost) for pair in ((0, 1), (0, 2))
    ]
    for problem, solution in zip(
        problems, margins.fit(PassCountingPointBlocks(), problems, n_rows=N_ROWS)
    ):
        assert_at_minimum(problem, solution)


def test_warm_start_reduces_full_dataset_passes(monkeypatch):
    problem = margins.BinaryProblem(
        feature_maps.build_feature_map(Kernel(), POINTS, 1), 0, 1, 1.0
    )
    warm = PassCountingPointBlocks()
    cold = PassCountingPointBlocks()
    margins.fit(warm, [problem], n_rows=N_ROWS)
    monkeypatch.setattr(margins, "_LEAST_WARM_UP_ROWS", N_ROWS)
    margins.fit(cold, [problem], n_rows=N_ROWS)
    assert warm.n_passes <= 0.7 * cold.n_passes


def test_class_missing_from_subsample_is_fitted_on_full_dataset():
    classes = np.where(DRAWS > 0.999, 3, CLASSES)
    feature_map = feature_maps.build_feature_map(Kernel(), POINTS, 1)
    problems = [
        margins.BinaryProblem(feature_map, 0, positive_class, 1.0)
        for positive_class in (1, 3)
    ]
    warm = margins.fit(
        PassCountingPointBlocks(classes=classes), problems, n_rows=N_ROWS
    )
    exact = margins.fit(PassCountingPointBlocks(classes=classes), problems)
    assert [solution.objective for solution in warm] == pytest.approx(
        [solution.objective for solution in exact], rel=2e-5
    )


def test_repeated_subsampling_keeps_rows_with_lowest_draws(spark):
    df = spark.createDataFrame(
        pd.DataFrame({"_point": POINTS.tolist(), "_class": CLASSES, "_draw": DRAWS})
    )
    blocks = PointBlocks.pack(df, N_ROWS, 3)

    def make_filtered_sum_fn(limit):
        return lambda points, classes, draws: [
            (draws < limit) @ np.column_stack([points, classes, draws / limit])
        ]

    (expected,) = blocks.sum_with_draws(make_filtered_sum_fn(1 / 16))
    (actual,) = blocks.thinned(8).thinned(2).sum_with_draws(make_filtered_sum_fn(1))
    assert actual == pytest.approx(expected)
    assert actual[-1] == pytest.approx(N_ROWS / 32, rel=0.15)
