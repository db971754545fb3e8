"""Brute-force reference implementations of the numerical methods, written independently of the library."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd

ALPHAS = (1000, 500, 100, 50, 10, 5, 1, 0.5, 0.1)


def deviations(x: np.ndarray) -> np.ndarray:
    """Return each column's population standard deviation, or 1 for constant columns."""
    return np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)


def fit_ridge(
    x: np.ndarray, y: np.ndarray, alpha: float = 0, scale: np.ndarray | float = 1
) -> tuple[float, np.ndarray]:
    """Return the ridge intercept and slopes, using least squares on a matrix augmented with penalty rows."""
    centred = np.where(np.ptp(x, axis=0) > 0, x - x.mean(axis=0), 0) / scale
    augmented = np.vstack([centred, math.sqrt(alpha) * np.eye(x.shape[1])])
    slopes = (
        np.linalg.lstsq(
            augmented, np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=1e-10
        )[0]
        / scale
    )
    return y.mean() - slopes @ x.mean(axis=0), slopes


def holdout_mae(x, y, train: slice, test: slice, alpha: float, scale=None) -> float:
    """Return the mean absolute test error of a ridge fit, by default standardised on the training rows."""
    intercept, slopes = fit_ridge(
        x[train], y[train], alpha, deviations(x[train]) if scale is None else scale
    )
    return np.abs(y[test] - intercept - x[test] @ slopes).mean()


def build_seasonal_tables(reports: pd.DataFrame) -> dict[str, pd.DataFrame]:
    """Build the alpha ``search``, OLS ``coefficients`` and ``forecasts`` tables from reports sorted by date."""
    search, coefficients, forecasts = [], [], []
    for symbol, rows in reports[reports.revenue > 0].groupby("symbol"):
        if len(rows) < 8:
            continue
        quarter = pd.to_datetime(rows.period_date).dt.quarter.to_numpy()
        time = np.arange(len(rows))
        x, y = np.column_stack(
            [quarter == 1, quarter == 2, quarter == 3, time]
        ), np.log(rows.revenue.to_numpy())
        n = int(0.8 * len(rows))
        folds = [
            (slice(start), slice(start, start + n // 6))
            for start in range(n - 5 * (n // 6), n, n // 6)
        ]
        scores = -np.array(
            [[holdout_mae(x, y, *fold, alpha) for fold in folds] for alpha in ALPHAS]
        )
        best = scores.mean(axis=1).round(12).argmax()
        search += [
            (symbol, i, float(ALPHAS[i]), row.mean(), row.std(), i == best)
            for i, row in enumerate(scores)
        ]
        intercept, slopes = fit_ridge(x[:n], y[:n])
        ranked = sorted(
            zip(
                -abs(slopes).round(9),
                ("quarter_1", "quarter_2", "quarter_3", "time"),
                slopes,
            )
        )
        coefficients += [
            (symbol, name, slope, intercept, rank)
            for rank, (_, name, slope) in enumerate(ranked, 1)
        ]
        for model, alpha, scale in (
            ("ols", 0, 1),
            ("ridge", ALPHAS[best], deviations(x[:n])),
        ):
            intercept, slopes = fit_ridge(x[:n], y[:n], alpha, scale)
            errors = np.array(
                [holdout_mae(x, y, *fold, alpha, scale) for fold in folds]
            )
            fitted = intercept + x @ slopes
            margin = np.where(time < n, np.nan, errors.mean() + 1.96 * errors.std())
            records = zip(
                rows.period_date, time < n, y, fitted, fitted - margin, fitted + margin
            )
            forecasts += [(symbol, model, *row) for row in records]
    return {
        "search": pd.DataFrame(
            search,
            columns="symbol candidate_no alpha mean_score std_score is_best".split(),
        ),
        "coefficients": pd.DataFrame(
            coefficients, columns="symbol feature coefficient intercept place".split()
        ),
        "forecasts": pd.DataFrame(
            forecasts,
            columns="symbol model period_date is_train actual predicted lower_bound upper_bound".split(),
        ),
    }


def autocorrelations(y: np.ndarray, max_lag: int) -> np.ndarray:
    """Return the autocorrelations for lags 0 through ``max_lag``."""
    y = y - y.mean()
    return np.array([y[lag:] @ y[: len(y) - lag] for lag in range(max_lag + 1)]) / (
        y @ y
    )


def partial_autocorrelation(acf: np.ndarray, lag: int) -> float:
    """Compute the partial autocorrelation at ``lag`` by solving the Yule-Walker equations of that order."""
    indices = np.arange(lag)
    return (
        np.linalg.solve(acf[abs(indices[:, None] - indices)], acf[1 : lag + 1])[-1]
        if lag
        else 1.0
    )


def dickey_fuller(y: np.ndarray) -> tuple[int, int, float] | None:
    """Return the ADF lag order, observation count and tau statistic, fitting one regression per lag order."""
    max_lag = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
    dy = np.diff(y)

    def fit(lags: int, start: int):
        lagged_diffs = [dy[start - lag : -lag] for lag in range(1, lags + 1)]
        x = np.column_stack(
            [y[start:-1] - y.mean(), np.ones(len(dy) - start), *lagged_diffs]
        )
        beta, _, rank, _ = np.linalg.lstsq(x, dy[start:], rcond=1e-11)
        return x, beta, rank, ((dy[start:] - x @ beta) ** 2).sum()

    if (
        len(y) < 4
        or fit(max_lag, max_lag)[2] < max_lag + 2
        or fit(max_lag, max_lag)[3] <= 1e-18 * (dy @ dy)
    ):
        return None
    lags = int(
        np.argmin(
            [
                (len(dy) - max_lag) * np.log(fit(p, max_lag)[3]) + 2 * p
                for p in range(max_lag + 1)
            ]
        )
    )
    x, beta, _, rss = fit(lags, lags)
    return (
        lags,
        len(x),
        beta[0]
        / math.sqrt(rss / (len(x) - lags - 2) * (np.linalg.pinv(x)[0] ** 2).sum()),
    )


def kernel_matrix(a: np.ndarray, b: np.ndarray, params) -> np.ndarray:
    """Compute the pairwise kernel between the rows of ``a`` and ``b``."""
    if params.kernel == "rbf":
        return np.exp(
            -params.gamma
            * np.maximum(
                (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0
            )
        )
    if params.kernel == "linear":
        return a @ b.T
    return (params.gamma * a @ b.T) ** (3 if params.degree is None else params.degree)


def svc_dual(
    kernel: np.ndarray, signs: np.ndarray, cost: float, steps: int = 50_000
) -> tuple[np.ndarray, float]:
    """Return the exact SVC's signed dual coefficients and intercept, using sequential minimal optimisation."""
    dual_coef = np.zeros(len(signs))
    gradient = signs.astype(float)
    diagonal = np.diag(kernel)
    lower = np.minimum(cost * signs, 0.0)
    upper = np.maximum(cost * signs, 0.0)
    for _ in range(steps):
        grad_up = np.where(dual_coef < upper, gradient, -np.inf)
        grad_low = np.where(dual_coef > lower, gradient, np.inf)
        i = grad_up.argmax()
        if grad_up[i] - grad_low.min() < 1e-4:
            break
        gain = np.maximum(gradient[i] - grad_low, 0)
        curvature = np.maximum(diagonal[i] + diagonal - 2 * kernel[i], 1e-12)
        j = (gain**2 / curvature).argmax()
        step = min(
            gain[j] / curvature[j], upper[i] - dual_coef[i], dual_coef[j] - lower[j]
        )
        dual_coef[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])
    return dual_coef, (grad_up.max() + grad_low.min()) / 2


def svc_dual_by_newton(
    kernel: np.ndarray, signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Solve the SVC dual by a primal-dual method on the full kernel matrix, which converges even at very high costs."""
    hessian = cost * kernel * np.outer(signs, signs)
    intercept = 0.0
    alpha = np.full(len(signs), 0.5)
    surplus = np.ones(len(signs))
    slack = np.ones(len(signs))
    surplus = surplus + np.maximum(hessian @ alpha - 1, 0)
    slack = slack + np.maximum(1 - hessian @ alpha, 0)
    for _ in range(200):
        gradient = hessian @ alpha + intercept * signs - 1
        gap = alpha @ surplus + (1 - alpha) @ slack
        if gap < 1e-5 * alpha.sum() and abs(signs @ alpha) < 1e-6 * alpha.sum():
            return cost * alpha * signs, intercept
        mu = 0.1 * gap / (2 * len(signs))
        system = hessian + np.diag(surplus / alpha + slack / (1 - alpha))
        base_step, correction = np.linalg.solve(
            system, np.column_stack([mu / alpha - mu / (1 - alpha) - gradient, signs])
        ).T
        d_intercept = signs @ (alpha + base_step) / (signs @ correction)
        d_alpha = base_step - d_intercept * correction
        d_surplus = (mu - surplus * d_alpha) / alpha - surplus
        d_slack = (mu + slack * d_alpha) / (1 - alpha) - slack
        max_ratio = np.max(
            [
                -d_alpha / alpha,
                d_alpha / (1 - alpha),
                -d_surplus / surplus,
                -d_slack / slack,
            ]
        )
        step_size = 0.99 / max(0.99, max_ratio)
        alpha = alpha + step_size * d_alpha
        intercept = intercept + step_size * d_intercept
        surplus = surplus + step_size * d_surplus
        slack = slack + step_size * d_slack
    raise ArithmeticError("the exact classifier did not converge")


def svc_predictions(
    x: np.ndarray, labels: np.ndarray, x_test: np.ndarray, params, solver=svc_dual
) -> np.ndarray:
    """Predict labels by one-vs-one voting among exact SVCs."""
    classes = np.unique(labels)
    votes = np.zeros((len(x_test), len(classes)))
    for i, j in combinations(range(len(classes)), 2):
        in_pair = np.isin(labels, classes[[i, j]])
        signs = np.where(labels[in_pair] == classes[j], 1, -1)
        dual_coef, intercept = solver(
            kernel_matrix(x[in_pair], x[in_pair], params), signs, params.c
        )
        is_positive = (
            kernel_matrix(x_test, x[in_pair], params) @ dual_coef + intercept > 0
        )
        votes[:, j] += is_positive
        votes[:, i] += ~is_positive
    return classes[votes.argmax(axis=1)]


def impurity(targets: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted squared error. For one-hot targets, this is the Gini impurity times the total weight."""
    return weights @ (
        (targets - np.average(targets, axis=0, weights=weights)) ** 2
    ).sum(axis=1)


def best_split(
    x: np.ndarray, targets: np.ndarray, weights: np.ndarray, min_leaf: int
) -> np.ndarray | None:
    """Return the left-child mask of the best split, or None if the node is pure or has no valid split."""
    candidates = []
    for column in x.T:
        cumsums = (
            pd.DataFrame(targets * weights[:, None])
            .assign(weight=weights, n=1)
            .groupby(column)
            .sum()
            .cumsum()
        )
        left, right = (
            cumsums.to_numpy()[:-1],
            (cumsums.iloc[-1] - cumsums).to_numpy()[:-1],
        )
        scores = sum(
            (side[:, :-2] ** 2).sum(axis=1) / side[:, -2] for side in (left, right)
        )
        is_valid = (np.minimum(left[:, -1], right[:, -1]) >= min_leaf) & (
            np.diff(cumsums.index) > 1e-7
        )
        if is_valid.any():
            best = np.where(is_valid, scores, -1).argmax()
            candidates.append((scores[best], column <= cumsums.index[best]))
    return (
        max(candidates, key=lambda split: split[0])[1]
        if candidates and np.ptp(targets, axis=0).any()
        else None
    )


def greedy_tree_impurity(x, targets, weights, min_leaf: int, depth: float) -> float:
    """Return the total leaf impurity of the exact greedy tree."""
    left = best_split(x, targets, weights, min_leaf) if depth else None
    if left is None:
        return impurity(targets, weights)
    return sum(
        greedy_tree_impurity(x[mask], targets[mask], weights[mask], min_leaf, depth - 1)
        for mask in (left, ~left)
    )
