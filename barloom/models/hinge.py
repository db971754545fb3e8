"""Soft-margin SVM solvers for in-memory data with explicit features."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

RELATIVE_GAP = 1e-7

_INTERPOLATION_GAP = RELATIVE_GAP / 10
_MAX_STEPS = 1000
_FRACTION_TO_BOUNDARY = 0.99
_RIDGE = 1e-13
_ACTIVE_ROWS_PER_WEIGHT = 4
# A model update shifts a row's margin in proportion to its feature norm, plus this allowance for the intercept.
_INTERCEPT_SEARCH_RADIUS = 1e-5
_MAX_COARSE_STEPS = 80
_COARSE_STEP_LENGTHS = np.exp2(np.arange(-7, 2, dtype=np.float32))


def solve(features: np.ndarray, signs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the intercept and weights that minimise half the squared weight norm plus the cost-weighted hinge loss.

    Uses Mehrotra's (1992) predictor-corrector interior-point method. Each row satisfies margin + slack = 1 + surplus,
    where ``slack`` is the loss. Its dual variables are ``alpha`` and ``beta`` = cost - alpha. The complementarity
    products alpha * surplus and beta * slack sum to the duality gap and are driven to zero. Raises
    ``ArithmeticError`` if the solver does not converge.
    """
    signed_features, scales, penalty = _to_standard_form(
        features, signs, costs, np.float64
    )
    design_t = signed_features.T
    centring_weights = costs / (2 * costs.sum())
    model, weighted_design = np.zeros(len(penalty)), np.empty_like(design_t)
    state = np.array(
        [costs / 2, costs / 2, np.ones(len(signs)), np.full(len(signs), 2.0)]
    )
    alpha, beta, surplus, slack = state
    for _ in range(_MAX_STEPS):
        gap = np.vdot(state[:2], state[2:])
        if gap <= RELATIVE_GAP * (
            costs @ slack + penalty @ model**2 / 2 + RELATIVE_GAP * min(costs.min(), 1)
        ):
            return model / scales
        primal_dual_ratios = state[2:] / state[:2]
        row_weights = 1 / (primal_dual_ratios[0] + primal_dual_ratios[1])
        np.multiply(design_t, np.sqrt(row_weights), out=weighted_design)
        normal_matrix = weighted_design @ weighted_design.T
        np.fill_diagonal(
            normal_matrix, normal_matrix.diagonal() * (1 + _RIDGE) + penalty
        )

        def compute_newton_step(
            target_products: np.ndarray | float,
        ) -> tuple[np.ndarray, np.ndarray, float]:
            """Return the Newton step towards the target complementarity products, and a feasible step size."""
            residuals = target_products / state[:2] - state[2:]
            net_residual = residuals[0] - residuals[1]
            model_step = np.linalg.solve(
                normal_matrix,
                design_t @ (alpha + row_weights * net_residual) - penalty * model,
            )
            state_step = np.empty_like(state)
            state_step[0] = row_weights * (net_residual - model_step @ design_t)
            state_step[1] = -state_step[0]
            state_step[2:] = residuals - primal_dual_ratios * state_step[:2]
            return (
                model_step,
                state_step,
                _FRACTION_TO_BOUNDARY
                / max(_FRACTION_TO_BOUNDARY, -(state_step / state).min()),
            )

        _, state_step, step_size = compute_newton_step(0.0)
        trial_state = state + step_size * state_step
        centring = (np.vdot(trial_state[:2], trial_state[2:]) / gap) ** 3
        model_step, state_step, step_size = compute_newton_step(
            centring * gap * centring_weights - state_step[:2] * state_step[2:]
        )
        state += step_size * state_step
        model += step_size * model_step
    raise ArithmeticError(
        f"a fit of {len(signs)} rows did not converge in {_MAX_STEPS} steps"
    )


def solve_with_warm_start(
    initial_model: np.ndarray,
    features: np.ndarray,
    signs: np.ndarray,
    costs: np.ndarray,
) -> np.ndarray:
    """Find the same optimum as ``solve`` faster by starting from a nearby model, such as one fitted at a similar cost.

    Rows far from the initial model's margin are aggregated into one centroid per class and side of the margin. This
    gives a lower bound on the objective that is exact if no aggregated row changes side, which is checked on all rows.
    If the check fails, the active set grows to include the next nearest rows and the nearest of those that crossed.
    """
    initial_surplus = signs * (initial_model[0] + features @ initial_model[1:]) - 1
    sensitivity = np.sqrt(np.vecdot(features, features)) + _INTERCEPT_SEARCH_RADIUS
    rows_by_distance = np.argsort(abs(initial_surplus) / sensitivity)
    is_active = np.zeros(len(signs), bool)
    group_masks = 2 * (initial_surplus < 0) + (signs > 0) == np.arange(4)[:, None]
    active_size = _active_set_size(features)
    while 3 * active_size < len(signs):
        is_active[rows_by_distance[:active_size]] = True
        group_costs = (group_masks & ~is_active) * costs
        group_costs = group_costs[group_costs.any(axis=1)]
        model = solve(
            np.vstack(
                [
                    features[is_active],
                    group_costs @ features / group_costs.sum(axis=1, keepdims=True),
                ]
            ),
            np.concatenate([signs[is_active], np.sign(group_costs @ signs)]),
            np.concatenate([costs[is_active], group_costs.sum(axis=1)]),
        )
        surplus = signs * (model[0] + features @ model[1:]) - 1
        crossed_margin = ~is_active & ((surplus < 0) != (initial_surplus < 0))
        if costs[crossed_margin] @ abs(surplus[crossed_margin]) <= RELATIVE_GAP * (
            costs @ np.maximum(-surplus, 0)
        ):
            return model
        is_active[rows_by_distance[crossed_margin[rows_by_distance]][:active_size]] = (
            True
        )
        active_size = 3 * active_size // 2
    return solve(features, signs, costs)


def solve_for_costs(
    features: np.ndarray,
    signs: np.ndarray,
    sample_weights: np.ndarray,
    costs: Iterable[float],
) -> Iterator[np.ndarray]:
    """Yield the optimal model for each cost, scaled per row by its weight. Fastest when similar costs are adjacent."""
    if 3 * _active_set_size(features) >= len(signs):
        costs = list(costs)
        yield from map(
            _RegularizationPath(features, signs, sample_weights, costs).minimum, costs
        )
        return
    coarse_fit = _CoarseFit(features, signs, sample_weights)
    model = np.zeros(features.shape[1] + 1)
    for cost in costs:
        yield (
            model := solve_with_warm_start(
                coarse_fit.guess(model, cost), features, signs, cost * sample_weights
            )
        )


class _RegularizationPath:
    """Solves a small problem at several costs, reusing a fit for costs that have the same optimum.

    The optimal objective is concave in the cost, so the chord between two fitted costs is a lower bound. A model that
    attains this bound is optimal, which is common at high costs. Otherwise the cost range is bisected.
    """

    def __init__(
        self,
        features: np.ndarray,
        signs: np.ndarray,
        sample_weights: np.ndarray,
        costs: list[float],
    ):
        self._features = features
        self._signs = signs
        self._importance = sample_weights
        self._costs = sorted(set(costs))
        self._models: dict[float, np.ndarray] = {}
        self._losses: dict[float, float] = {}

    def minimum(self, cost: float) -> np.ndarray:
        """Return the optimal model for one of the costs on the path."""
        bracket = self._costs
        while cost not in (endpoints := (bracket[0], bracket[-1])):
            lower_bound = np.interp(
                cost,
                endpoints,
                [self._objective(endpoint, endpoint) for endpoint in endpoints],
            )
            best_objective, best_cost = min(
                (self._objective(endpoint, cost), endpoint) for endpoint in endpoints
            )
            if best_objective <= lower_bound * (1 + _INTERPOLATION_GAP):
                return self._fitted(best_cost)
            middle = len(bracket) // 2
            bracket = (
                bracket[: middle + 1] if cost <= bracket[middle] else bracket[middle:]
            )
        return self._fitted(cost)

    def _objective(self, fitted_cost: float, cost: float) -> float:
        weights = self._fitted(fitted_cost)[1:]
        return weights @ weights / 2 + cost * self._losses[fitted_cost]

    def _fitted(self, cost: float) -> np.ndarray:
        if cost not in self._models:
            model = solve(self._features, self._signs, cost * self._importance)
            violations = 1 - self._signs * (model[0] + self._features @ model[1:])
            self._models[cost], self._losses[cost] = (
                model,
                self._importance @ np.maximum(violations, 0),
            )
        return self._models[cost]


class _CoarseFit:
    """Computes warm starts with a single-precision version of the smoothed Newton method in ``margins``.

    This affects only the solve time, not the result. Each row's smoothing radius scales with its feature norm, and
    low-curvature rows are importance-sampled when estimating the Hessian.
    """

    def __init__(
        self, features: np.ndarray, signs: np.ndarray, sample_weights: np.ndarray
    ):
        self._rows, self._units, self._penalty = _to_standard_form(
            features, signs, sample_weights, np.float32
        )
        self._weights = sample_weights.astype(np.float32)
        squared_norms = np.vecdot(features, features)
        self._reach = (
            np.sqrt(squared_norms / (squared_norms.mean() or 1)) + 1e-3
        ).astype(np.float32)
        self._leverage = np.vecdot(self._rows, self._rows)
        self._draws = np.random.default_rng(0).random(len(signs), np.float32)
        self._few = _active_set_size(features) // 5

    def guess(self, start: np.ndarray, cost: float) -> np.ndarray:
        """Return a near-optimal model for which only a few rows could still cross the margin."""
        rows = self._rows
        weights = self._weights
        penalty = self._penalty / cost
        model = start * self._units
        radius = curvature_radius = 0.25 if model.any() else 2.0
        violations = 1 - rows @ model.astype(np.float32)
        for _ in range(_MAX_COARSE_STEPS):
            radii = radius * self._reach
            hinge_slopes = smoothed_hinge_slope(violations, radii)
            gradient = penalty * model - (weights * hinge_slopes) @ rows
            model_step = -np.linalg.solve(
                self._curvature(violations, curvature_radius) + np.diag(penalty),
                gradient,
            )
            margin_step = rows @ model_step.astype(np.float32)
            expected_decrease = -gradient @ model_step
            loss_slopes = smoothed_hinge_slope(
                violations - _COARSE_STEP_LENGTHS[:, None] * margin_step, radii
            ) @ (weights * margin_step)
            slopes = (
                (penalty * model_step) @ model
                + _COARSE_STEP_LENGTHS * (penalty @ model_step**2)
                - loss_slopes
            )
            step_size = float(
                np.interp(
                    0,
                    np.append(-expected_decrease, slopes),
                    np.append(0, _COARSE_STEP_LENGTHS),
                )
            )
            is_close = expected_decrease < weights @ (
                np.maximum(violations, 0) - hinge_slopes * violations
            )
            model = model + step_size * model_step
            violations = violations - step_size * margin_step
            curvature_radius = radius
            if is_close and (
                radius < 1e-4 or (abs(violations) < radii).sum() < self._few
            ):
                break
            radius /= 4 if is_close else 1
        return model / self._units if np.isfinite(model).all() else start

    def _curvature(self, violations: np.ndarray, radius: float) -> np.ndarray:
        curvatures = self._weights * smoothed_hinge_curvature(
            violations, radius * self._reach
        )
        probabilities = np.minimum(
            2
            * curvatures
            * self._leverage
            / ((curvatures * self._leverage).mean() + 1e-30),
            1,
        )
        sampled_indices = np.flatnonzero(self._draws < probabilities)
        weighted_rows = self._rows.take(sampled_indices, axis=0)
        weighted_rows *= np.sqrt(
            curvatures[sampled_indices] / probabilities[sampled_indices]
        )[:, None]
        hessian = (weighted_rows.T @ weighted_rows).astype(float)
        return hessian + np.diag(1e-5 * hessian.diagonal() + _RIDGE)


def smoothed_hinge_slope(
    violations: np.ndarray, radius: np.ndarray | float
) -> np.ndarray:
    """Return the derivative, from 0 to 1, of the hinge loss max(t, 0) smoothed as (t + sqrt(t**2 + radius**2)) / 2."""
    return (1 + violations / np.sqrt(violations * violations + radius**2)) / 2


def smoothed_hinge_curvature(
    violations: np.ndarray, radius: np.ndarray | float
) -> np.ndarray:
    """Return the second derivative of the smoothed hinge loss."""
    sum_squares = violations * violations + radius**2
    return radius**2 / 2 / sum_squares / np.sqrt(sum_squares)


def _to_standard_form(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray, dtype: type
) -> tuple[np.ndarray, ...]:
    """Return the label-signed design matrix (intercept and unit-RMS features), its column scales and L2 penalties."""
    mean_squares = np.einsum("r,rf,rf->f", costs, features, features) / costs.sum()
    scales = np.append(1, np.sqrt(np.maximum(mean_squares, 1e-24)))
    signed_features = np.ones((len(signs), len(scales)), dtype)
    np.divide(features, scales[1:], out=signed_features[:, 1:])
    signed_features *= signs[:, None].astype(dtype)
    return signed_features, scales, np.append(0, scales[1:] ** -2)


def _active_set_size(features: np.ndarray) -> int:
    return _ACTIVE_ROWS_PER_WEIGHT * (features.shape[1] + 1) + len(features) // 50
