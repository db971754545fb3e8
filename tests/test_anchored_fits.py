"""Test that anchored fits on large datasets converge to the full-data minimum in only a few full passes."""

import numpy as np
import pandas as pd
import pytest

from barloom.models import feature_maps, margins
from barloom.models.kernels import Kernel
from barloom.operators.passes import PointBlocks
from tests.faults import counting_calls
from tests.test_many_rows_svc import CLASSES, DRAWS, N_ROWS, POINTS, assert_at_minimum
from tests.test_warm_start import PassCountingPointBlocks


class FakeSubsetPointBlocks(PassCountingPointBlocks):
    """Test double that also fakes the pass that materializes a subset of rows."""

    def sum_and_keep(self, block_fn, blocks_at_once):
        sums, subset = self.sum_with_draws(block_fn, blocks_at_once)
        return sums, PassCountingPointBlocks(*subset)

    def thinned(self, downsample_factor):
        sample = super().thinned(downsample_factor)
        return FakeSubsetPointBlocks(sample.points, sample.classes, sample.draws)


@pytest.fixture(autouse=True)
def few_rows_count_as_many(monkeypatch):
    monkeypatch.setattr(margins, "_CURVATURE_ROWS", N_ROWS // 10)
    monkeypatch.setattr(margins, "_LEAST_WARM_UP_ROWS", N_ROWS // 100)
    monkeypatch.setattr(margins, "_LEAST_ANCHORED_ROWS", N_ROWS // 10)


@pytest.fixture
def blocks(spark):
    df = spark.createDataFrame(
        pd.DataFrame({"_point": POINTS.tolist(), "_class": CLASSES, "_draw": DRAWS})
    )
    return PointBlocks.pack(df, N_ROWS, 3)


@pytest.mark.parametrize("cost", [1.0, 1000.0])
@pytest.mark.parametrize(
    "kernel", [Kernel(), Kernel(degree=3), Kernel(gamma=0.1), Kernel(gamma=30)], ids=str
)
def test_converges_to_full_data_minimum_in_few_passes(kernel, cost):
    feature_map = feature_maps.build_feature_map(kernel, POINTS[:48], 32)
    points = FakeSubsetPointBlocks()
    problems = [
        margins.BinaryProblem(feature_map, *pair, cost) for pair in ((0, 1), (0, 2))
    ]
    for problem, solution in zip(
        problems, margins.fit(points, problems, n_rows=N_ROWS)
    ):
        assert_at_minimum(problem, solution)
    assert points.n_passes <= 6


def test_fits_with_different_feature_maps_share_spark_passes(blocks):
    maps = [
        feature_maps.build_feature_map(kernel, POINTS[:16], 8)
        for kernel in (Kernel(), Kernel(gamma=0.1))
    ]
    problems = [
        margins.BinaryProblem(feature_map, 0, high_class, 1.0)
        for high_class, feature_map in enumerate(maps, 1)
    ]
    with counting_calls(PointBlocks, "sum_with_draws") as calls:
        solutions = margins.fit(blocks, problems, n_rows=N_ROWS)
    assert all(points is not blocks for points, *_ in calls)
    for problem, solution in zip(problems, solutions):
        assert_at_minimum(problem, solution)


def test_unconverged_anchored_fit_falls_back_to_full_data(monkeypatch):
    monkeypatch.setattr(margins, "_MOST_ANCHORS", 1)
    monkeypatch.setattr(margins, "_OVERSAMPLING", 0.5)
    problem = margins.BinaryProblem(
        feature_maps.build_feature_map(Kernel(), POINTS, 1), 0, 1, 1.0
    )
    assert_at_minimum(
        problem, *margins.fit(FakeSubsetPointBlocks(), [problem], n_rows=N_ROWS)
    )


@pytest.mark.parametrize(
    "classes",
    [
        POINTS[:, 0] > 0,
        np.arange(N_ROWS) % 3 == 0,
        np.arange(N_ROWS) % 2,
        DRAWS > 0.999,
    ],
    ids=["separable", "noise", "even noise", "rare"],
)
@pytest.mark.parametrize(
    "points",
    [POINTS, POINTS.round(), POINTS**5, POINTS * 0],
    ids=["plain", "ties", "wide", "flat"],
)
def test_objective_matches_exact_fit_on_edge_cases(points, classes):
    problem = margins.BinaryProblem(
        feature_maps.build_feature_map(Kernel(gamma=0.5), points[:24], 16), 0, 1, 10.0
    )
    (anchored,) = margins.fit(
        FakeSubsetPointBlocks(points, classes), [problem], n_rows=N_ROWS
    )
    (exact,) = margins.fit(FakeSubsetPointBlocks(points, classes), [problem])
    assert anchored.objective == pytest.approx(exact.objective, rel=2e-5)


@pytest.mark.parametrize("limit", [0, 0.01, 1])
def test_single_pass_sums_all_rows_and_retains_subset(blocks, limit):
    def sum_and_sample(points, classes, draws):
        mask = draws < limit
        return [points.sum(axis=0)], (points[mask, :2], classes[mask], draws[mask])

    (total,), subset = blocks.sum_and_keep(sum_and_sample)
    (expected,) = blocks.sum_with_draws(
        lambda points, classes, draws: [classes * (draws < limit) @ points[:, :2]]
    )
    assert total == pytest.approx(POINTS.sum(axis=0))
    assert subset.sum(lambda points, classes: [classes @ points])[0] == pytest.approx(
        expected
    )
