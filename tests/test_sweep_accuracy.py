"""Test the sweeps' approximate classifiers against exact solvers on synthetic bars."""

import numpy as np
import pytest

from barloom.models.kernels import SvcParams
from tests import brute_force, made_up_market
from tests.compare import to_pandas

BEST_PARAM_COLUMNS = ["kernel", "c", "gamma"]
TOLERANCE = 0.03
XFAIL_CUBIC_KERNEL = pytest.mark.xfail(
    raises=AssertionError,
    reason="a cubic kernel on 60 inputs trails the exact model by 0.06 on these 537 test rows",
)


@pytest.fixture(scope="module")
def long_market(tmp_path_factory):
    bars = made_up_market.make_long_intraday_bars(3, 1400)
    return made_up_market.write(tmp_path_factory.mktemp("long"), intraday_bars=bars)


def compute_accuracies(trades, run_col):
    return (
        (trades.label == trades.predicted)
        .groupby([trades[name] for name in (run_col, *BEST_PARAM_COLUMNS)])
        .mean()
    )


def test_exact_solvers_agree():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(150, 3))
    signs = np.where(x[:, 0] + rng.normal(size=150) > 0.5, 1, -1)
    kernel = brute_force.kernel_matrix(x, x, SvcParams("rbf", 10.0, 0.3))
    solutions = (
        solve(kernel, signs, 10.0)
        for solve in (brute_force.svc_dual, brute_force.svc_dual_by_newton)
    )
    assert np.allclose(
        *(kernel @ multipliers + intercept for multipliers, intercept in solutions),
        atol=0.01
    )
