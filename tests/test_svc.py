"""Test support vector classifiers against exact solvers and datasets with known decision boundaries."""

import math
from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from barloom.models import hinge as solver
from barloom.models import linear_svc
from barloom.models.kernels import SvcParams
from barloom.operators.passes import PointBlocks
from barloom.plans import daily_svc, features_sql, validation_sql
from barloom.session import FIT_ROWS_KEY, setting
from tests import brute_force, made_up_market
from tests.compare import assert_same_rows, run_sql, to_pandas

KEY = ["symbol", "trade_date"]
DAILY_DIRECTION_SQL = features_sql.DAILY_DIRECTION_TABLE
SPREADS = ["open_close", "high_low"]
POINTS = np.random.default_rng(2).normal(size=(900, 2))
LABELS_BY_SHAPE = {
    "half": np.where(POINTS.sum(axis=1) > 0.3, 1, -1),
    "ring": np.where(np.hypot(*POINTS.T) > 1.1, 1, -1),
    "cross": np.where(POINTS.prod(axis=1) > 0, 1, -1),
    "bands": np.digitize(POINTS[:, 0], [-0.5, 0.5]) - 1,
}


@pytest.fixture(scope="module")
def days(sql):
    return sql(DAILY_DIRECTION_SQL)


@pytest.fixture
def few_fit_rows(spark):
    with setting(spark, FIT_ROWS_KEY, 400):
        yield


def train_hinge_losses(pdf):
    return np.maximum(1 - pdf.label * pdf.score, 0)[pdf.is_train]


def with_exact_scores(pdf, params):
    x = pdf[SPREADS].to_numpy()
    train_mask = pdf.is_train.to_numpy()
    kernel = brute_force.kernel_matrix(x, x[train_mask], params)
    multipliers, intercept = brute_force.svc_dual(
        kernel[train_mask], pdf.label.to_numpy()[train_mask], params.c
    )
    return pdf.assign(score=kernel @ multipliers + intercept)


def accuracy(pdf):
    return (pdf.label == np.where(pdf.score > 0, 1, -1)).mean()


def assert_primal_near_optimal(model, pdf, terms, coefficients, term_weights):
    """Recompute the model's metrics from its coefficients and assert that the duality gap is small."""
    pdf = pdf.assign(score=model.intercept + terms @ coefficients)
    train = pdf[pdf.is_train]
    test = pdf[~pdf.is_train]
    assert (model.n_train, model.n_test) == (len(train), len(test))
    assert (model.train_accuracy, model.test_accuracy) == pytest.approx(
        (accuracy(train), accuracy(test))
    )
    assert model.objective == pytest.approx(
        train_hinge_losses(pdf).sum() + (coefficients**2 / term_weights).sum() / 2
    )
    features = terms[pdf.is_train] * np.sqrt(term_weights)
    multipliers, _ = brute_force.svc_dual(
        features @ features.T, train.label.to_numpy(), 1.0
    )
    assert model.objective <= 1.001 * (
        abs(multipliers).sum() - ((multipliers @ features) ** 2).sum() / 2
    )


def test_linear_svc_is_near_optimal(result, days):
    (model,) = result(daily_svc.svc_linear).itertuples()
    assert_primal_near_optimal(
        model,
        days,
        days[SPREADS].to_numpy(),
        np.array([model.w_open_close, model.w_high_low]),
        np.ones(2),
    )


def test_polynomial_svc_is_near_optimal(result, sql, days):
    pdf = sql(validation_sql.SCALE_MINMAX).merge(days)
    models = result(daily_svc.svc_poly)
    a = pdf.open_close_scaled.to_numpy()
    b = pdf.high_low_scaled.to_numpy()
    assert sorted(models.degree) == list(range(7))
    for model in models.itertuples():
        powers = range(model.degree + 1)
        terms = np.column_stack([a ** (model.degree - k) * b**k for k in powers])
        term_weights = np.array(
            [math.comb(model.degree, k) * 0.5**model.degree for k in powers]
        )
        assert_primal_near_optimal(model, pdf, terms, model.coefficients, term_weights)


def test_linear_fit_supports_more_features_than_grid_limit(spark):
    rng = np.random.default_rng(3)
    feature_cols = [f"x{i}" for i in range(30)]
    x = rng.normal(size=(1500, 30))
    signs = np.where(x[:, :9].sum(axis=1) + 2 * rng.normal(size=1500) > 1, 1, -1)
    df = spark.createDataFrame(
        pd.DataFrame(x, columns=feature_cols).assign(label=signs)
    )
    model = linear_svc.fit(
        df, feature_cols, {1: linear_svc.polynomial_terms(feature_cols)}
    )[1]
    assert model == pytest.approx(solver.solve(x, signs, np.ones(1500)), abs=0.005)


def test_per_symbol_svc_approximates_exact_model_with_more_rows_than_landmarks(
    spark, tmp_path
):
    market = make_noisy_daily_bars(tmp_path, spread=4)
    scored = to_pandas(daily_svc.svc_per_symbol(spark, market)).merge(
        to_pandas(run_sql(market, DAILY_DIRECTION_SQL))
    )
    assert scored.is_train.sum() > daily_svc._PER_SYMBOL.landmarks
    exact = with_exact_scores(scored, daily_svc.DEFAULT_SVC_PARAMS)
    assert train_hinge_losses(scored).mean() == pytest.approx(
        train_hinge_losses(exact).mean(), abs=0.002
    )


def test_rbf_svc_approximates_exact_model(result, days):
    scored = result(daily_svc.svc_rbf).merge(days)
    exact = with_exact_scores(days, daily_svc.DEFAULT_SVC_PARAMS)
    assert len(scored) == len(days)
    assert (scored.predicted == np.where(scored.score > 0, 1, -1)).all()
    assert scored.groupby(SPREADS).score.agg(np.ptp).max() < 1e-9
    assert train_hinge_losses(scored).mean() <= train_hinge_losses(exact).mean() + 0.025
    assert accuracy(scored[~scored.is_train]) >= accuracy(exact[~exact.is_train]) - 0.02


def test_gamma_scale_uses_feature_variance(spark, market, days):
    gamma = 0.5 / days[days.is_train][SPREADS].to_numpy().var()
    scored = to_pandas(daily_svc.svc_rbf(spark, market, gamma="scale")).sort_values(
        KEY, ignore_index=True
    )
    assert (
        scored.score - with_exact_scores(days, SvcParams("rbf", 1.0, gamma)).score
    ).abs().mean() < 0.02


def test_per_symbol_rbf_svc_approximates_exact_models(spark, market, days, tmp_path):
    fittable = days.groupby("symbol").filter(
        lambda group: group[group.is_train].label.nunique() == 2
    )
    scored = to_pandas(daily_svc.svc_per_symbol(spark, market, tmp_path)).merge(days)
    assert_same_rows(scored[KEY], fittable[KEY])
    assert set(days.symbol) - set(fittable.symbol) <= set(
        pd.read_parquet(tmp_path / "unfitted").symbol
    )
    for _, group in scored.groupby("symbol"):
        exact = with_exact_scores(group, daily_svc.DEFAULT_SVC_PARAMS)
        assert train_hinge_losses(group).mean() == pytest.approx(
            train_hinge_losses(exact).mean(), abs=0.005
        )


def test_gamma_scale_uses_per_symbol_variance(spark, market, days):
    scored = to_pandas(daily_svc.svc_per_symbol(spark, market, gamma="scale")).merge(
        days
    )
    assert scored.symbol.nunique() > 1
    for _, group in scored.groupby("symbol"):
        gamma = 0.5 / (group[group.is_train][SPREADS].to_numpy().var() or 1)
        exact = with_exact_scores(group, SvcParams("rbf", 1.0, gamma))
        assert train_hinge_losses(group).mean() == pytest.approx(
            train_hinge_losses(exact).mean(), abs=0.005
        )


def test_warm_start_matches_cold_start_and_non_convergence_raises(monkeypatch):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 5))
    signs = np.sign(x[:, 0] + rng.normal(size=4000))
    costs = np.full(4000, 0.01)
    model = solver.solve(x, signs, costs)
    for initial_guess in (
        solver.solve(x, signs, 1.2 * costs),
        solver.solve(x, signs, 50 * costs),
        -model,
    ):
        assert solver.solve_with_warm_start(
            initial_guess, x, signs, costs
        ) == pytest.approx(model, abs=1e-3)
    for cost, actual in zip(
        (1e4, 1, 0.01), solver.solve_for_costs(x, signs, costs, (1e4, 1, 0.01))
    ):
        assert actual == pytest.approx(solver.solve(x, signs, cost * costs), abs=1e-3)
    monkeypatch.setattr(solver, "_MAX_STEPS", 3)
    with pytest.raises(ArithmeticError, match="did not converge"):
        solver.solve(x, signs, costs)


def make_noisy_daily_bars(output_dir, spread=1):
    """Write 6,400 noisy synthetic daily bars with a nearly flat objective, to expose premature convergence."""
    rng = np.random.default_rng(5)
    bars = []
    close = 10_000.0
    for n in range(6400):
        open_offset = spread * rng.normal()
        high_offset = spread * abs(rng.normal())
        bar = {
            "bar_id": n,
            "symbol": "A",
            "trade_date": date(2000, 1, 1) + timedelta(n),
            "received_at": datetime.max,
        }
        bars.append(
            bar
            | {
                "open_px": close + open_offset,
                "close_px": close,
                "low_px": close - 2,
                "high_px": close + high_offset,
            }
        )
        close += 1 if rng.random() < 0.51 + 0.08 * np.sin(2 * open_offset) else -1
    return made_up_market.write(output_dir, daily_bars=bars)


@pytest.mark.parametrize(
    ("query", "size"),
    [(daily_svc.svc_grid_search, 49), (daily_svc.svc_scaled_grid_search, 36)],
)
def test_grid_search_ranks_candidates_by_mean_fold_score(result, days, query, size):
    ranked = result(query).sort_values("candidate_no", ignore_index=True)
    scores = np.stack(ranked.test_scores)
    assert list(ranked.candidate_no) == list(range(size))
    assert (ranked.n_rows == days.is_train.sum()).all()
    assert np.allclose(
        [ranked.mean_test_score, ranked.std_test_score],
        [scores.mean(axis=1), scores.std(axis=1)],
    )
    assert (
        ranked.score_rank
        == ranked.mean_test_score.round(12).rank(method="min", ascending=False)
    ).all()
    assert list(ranked[ranked.is_best].candidate_no) == [ranked.score_rank.idxmin()]
    assert (
        ranked.mean_test_score.max()
        >= days[days.is_train].label.value_counts(normalize=True).max() - 0.01
    )
