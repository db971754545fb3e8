"""Train soft-margin classifiers on all rows of a table of any size, using Newton's method with Spark aggregations.

The hinge loss max(t, 0) of a row's margin violation t has no curvature, so it is smoothed to (t + sqrt(t^2 + r^2)) / 2
(Chen and Harker 1993), and the smoothing radius r decays as the fit converges. Each step takes two passes: one aggregates
the gradient and Hessian, and one evaluates the directional derivative at many step sizes for the line search. Only the
small linear system is solved on the driver. There is no per-row state between passes, so failed tasks can simply be
retried, and all classifiers share each pass. About ten steps suffice on noisy data, regardless of row count or feature
scaling.

The Hessian costs O(features^2) per row but only determines the search direction, so on large tables it is estimated by
importance sampling. The objective, gradient and directional derivatives, which determine the minimum, use all rows.

Most steps only approach the minimum, so large tables are warm-started on growing subsamples (Mokhtari et al. 2016).

Near the minimum, few rows still change their gradient contribution. One pass then anchors the fit: it computes the full
loss and gradient, and samples rows by leverage and proximity to the margin. Subsequent steps read only that sample to
estimate the change from the anchor (variance reduction; Johnson and Zhang 2013). The sample size scales with the number
of features, not the table size. Every fit must pass the same convergence test on the full loss and gradient, and is
re-anchored until it does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, groupby
from operator import attrgetter

import numpy as np

from barloom.models.feature_maps import FeatureMap
from barloom.models.hinge import smoothed_hinge_curvature, smoothed_hinge_slope
from barloom.operators.passes import PointBlocks
from barloom.storage import scratch_scope

TOLERANCE = 1e-5

_MAX_STEPS = 400
_INITIAL_RADIUS = 2.0
_RADIUS_DECAY = 0.25
_STEP_LENGTHS = np.exp2(np.r_[-30:-6:2, -6:2.5:0.5])
_RIDGE = 1e-12
# Above this feature count, features with curvature below _WEAK_CURVATURE times the penalty's use only the Hessian diagonal.
_MAX_EXACT_HESSIAN_FEATURES = 512
_WEAK_CURVATURE = 0.05
# Target sample size and minimum sampling fraction for estimating the Hessian.
_CURVATURE_ROWS = 100_000
_MIN_SAMPLE_FRACTION = 1 / 64
_MAX_BLOCKS_PER_BATCH = 16
# Fall back to the exact Hessian if a fit has not converged after this many steps with the estimate.
_ESTIMATED_STEPS = 100
# Small enough for a chunk's terms to stay in the CPU cache until they are used.
_CHUNK_ROWS = 256
# Warm-start on a subsample smaller by this factor, provided it has enough rows. The minimum on n rows differs from the
# full-data minimum by about (weight count / n) of the objective, which is its sampling noise.
_SUBSAMPLING_FACTOR = 8
_LEAST_WARM_UP_ROWS = 100_000
_MAX_NOISE = 0.05
# Minimum row count for anchoring. Fits that have not converged after _MOST_ANCHORS anchors fall back to full passes.
_LEAST_ANCHORED_ROWS = 800_000
_MOST_ANCHORS = 8
_STEPS_PER_ANCHOR = 40
_CONFIRMATION_FACTOR = 16
# A row's sampling probability is its leverage times an oversampling factor that grows with each anchor. Leverage scores
# are estimated from a few random projections.
_OVERSAMPLING = 32
_OVERSAMPLING_GROWTH = 1.5
_N_PROBES = 8
_ANCHOR_BLOCKS_PER_BATCH = 4


@dataclass(frozen=True)
class BinaryProblem:
    """Binary classification of class ``low`` (negative scores) against class ``high``. Other classes are ignored."""

    feature_map: FeatureMap
    low: int
    high: int
    cost: float


@dataclass(frozen=True)
class Solution:
    """A fitted classifier, whose score is ``intercept`` plus the dot product of ``weights`` and the feature map's terms.

    ``objective`` is half the squared norm of the model plus the cost times the total hinge loss.
    """

    intercept: float
    weights: np.ndarray
    objective: float


def fit(
    points: PointBlocks,
    problems: Sequence[BinaryProblem],
    tolerance: float = TOLERANCE,
    n_rows: int = 0,
) -> list[Solution]:
    """Fit each problem until its smoothing error plus expected improvement is at most ``tolerance`` times its objective.

    Problems that share a feature map should be adjacent. Raises ``ArithmeticError`` if a fit does not converge.
    If ``n_rows``, the number of points, is omitted, the Hessian is never estimated from a sample.
    """
    fits = [_FitState(problem, points.width) for problem in problems]
    unconverged = fits
    if n_rows > 2 * _CURVATURE_ROWS:
        _warm_start(points, fits, tolerance, n_rows)
        unconverged = _descend_with_estimates(
            points, dict.fromkeys(fits, tolerance), n_rows
        )
    if unconverged := _descend(
        dict.fromkeys(unconverged, tolerance),
        _MAX_STEPS,
        points.sum,
        _compute_derivatives,
        _compute_slopes,
    ):
        raise ArithmeticError(
            f"{len(unconverged)} of {len(fits)} classifiers did not converge in {_MAX_STEPS} steps"
        )
    return [state.solution() for state in fits]


def _warm_start(
    points: PointBlocks, fits: list[_FitState], tolerance: float, n_rows: int
) -> None:
    """Optimise the fits on a subsample, down to its sampling noise. Fits involving rare classes are skipped."""
    if not fits or n_rows < _SUBSAMPLING_FACTOR * _LEAST_WARM_UP_ROWS:
        return
    with scratch_scope():
        sample = points.thinned(_SUBSAMPLING_FACTOR)
        n_sampled = n_rows // _SUBSAMPLING_FACTOR
        classes = sorted(
            {
                label
                for state in fits
                for label in (state.problem.low, state.problem.high)
            }
        )
        class_counts = dict(
            zip(
                classes,
                *sample.sum(
                    lambda _, labels: [np.equal.outer(classes, labels).sum(axis=1)]
                ),
            )
        )
        noise = {
            state: len(state.model)
            / (
                2
                * min(class_counts[state.problem.low], class_counts[state.problem.high])
                + 1
            )
            for state in fits
        }
        tolerances = {
            state: max(tolerance, noise[state])
            for state in fits
            if noise[state] < _MAX_NOISE
        }
        for state in tolerances:
            state.weigh_rows(_SUBSAMPLING_FACTOR)
        _warm_start(sample, list(tolerances), tolerance, n_sampled)
        _descend_with_estimates(sample, tolerances, n_sampled)
        for state in tolerances:
            state.weigh_rows(1 / _SUBSAMPLING_FACTOR)


def _descend_with_estimates(
    points: PointBlocks, tolerances: Mapping[_FitState, float], n_rows: int
) -> list[_FitState]:
    """Optimise with sampled estimates and return the unconverged fits. Anchoring a fit requires a previous step."""
    anchored = unconverged = [
        state
        for state in tolerances
        if state.system is not None and n_rows >= _LEAST_ANCHORED_ROWS
    ]
    for anchor_no in range(_MOST_ANCHORS):
        if unconverged:
            unconverged = _descend_from_anchor(
                points, {state: tolerances[state] for state in unconverged}, anchor_no
            )
    remaining = {
        state: tolerance
        for state, tolerance in tolerances.items()
        if state in unconverged or state not in anchored
    }
    return _descend(remaining, _ESTIMATED_STEPS, *_make_estimators(points, n_rows))


def _descend_from_anchor(
    points: PointBlocks, tolerances: Mapping[_FitState, float], number: int
) -> list[_FitState]:
    """Check convergence in one full pass. Return the unconverged fits after optimising them on the sampled rows."""
    fits = list(tolerances)
    oversampling = _OVERSAMPLING * _OVERSAMPLING_GROWTH**number
    probes = {state: state.probes(number) * np.sqrt(oversampling) for state in fits}
    with scratch_scope():
        sums, sample = points.sum_and_keep(
            partial(_aggregate_and_sample, probes), _ANCHOR_BLOCKS_PER_BATCH
        )
        for fit_idx, (state, fit_sums) in enumerate(zip(fits, batched(sums, 2))):
            state.anchor = _Anchor(
                state.model, state.radius, *fit_sums, points.width, fit_idx
            )
            state.curvature_radius = state.radius
        for state, deltas in _aggregate_per_fit(
            sample.sum, fits, _anchored_derivatives
        ):
            state.aim(*deltas)
        snapshots = {
            state: dict(vars(state))
            for state in fits
            if state.is_within(tolerances[state])
        }
        # Reserve half of the tolerance for estimation error. A small radius can mask remaining improvement, so a fit
        # that passes is accepted only if optimising on the sample to a much tighter tolerance does not beat it.
        tight_tolerances = {
            state: tolerances[state]
            / (_CONFIRMATION_FACTOR if state in snapshots else 2)
            for state in fits
        }
        for state, deltas in _aggregate_per_fit(sample.sum, fits, _anchored_slopes):
            state.advance(*deltas, tight_tolerances[state])
        _descend(
            tight_tolerances,
            _STEPS_PER_ANCHOR,
            sample.sum,
            _anchored_derivatives,
            _anchored_slopes,
        )
    converged = [
        state
        for state, snapshot in snapshots.items()
        if state.objective >= (1 - tolerances[state]) * snapshot["objective"]
    ]
    for state in converged:
        vars(state).update(snapshots[state])
    for state in fits:
        state.anchor = None
    return [state for state in fits if state not in converged]


def _make_estimators(
    points: PointBlocks, n_rows: int
) -> tuple[Callable, Callable, Callable]:
    """Return the aggregation, derivative and slope functions for running ``_descend`` with a sampled Hessian."""
    sample_fraction = min(max(_CURVATURE_ROWS / n_rows, _MIN_SAMPLE_FRACTION), 1 / 2)
    aggregate_fn = partial(
        points.sum_with_draws,
        blocks_at_once=min(int(1 / sample_fraction), _MAX_BLOCKS_PER_BATCH),
    )
    return (
        aggregate_fn,
        partial(_estimated_derivatives, sample_fraction),
        _compute_slopes_in_chunks,
    )


def _descend(
    tolerances: Mapping[_FitState, float],
    max_steps: int,
    aggregate_fn: Callable,
    derivatives_fn: Callable,
    slopes_fn: Callable,
) -> list[_FitState]:
    """Run up to ``max_steps`` Newton steps and return the fits that have not converged."""
    unconverged = list(tolerances)
    for _ in range(max_steps):
        for state, sums in _aggregate_per_fit(
            aggregate_fn, unconverged, derivatives_fn
        ):
            state.aim(*sums)
        if not (
            unconverged := [
                state for state in unconverged if not state.is_within(tolerances[state])
            ]
        ):
            break
        for state, sums in _aggregate_per_fit(aggregate_fn, unconverged, slopes_fn):
            state.advance(*sums, tolerances[state])
    return unconverged


def _aggregate_per_fit(
    aggregate_fn: Callable, fits: list[_FitState], stats_fn: Callable
) -> list[tuple[_FitState, tuple]]:
    """Pair each fit with its sums from ``stats_fn(feature_map, fits, points, signs, *draws)``, called per feature map."""

    def compute_block_sums(
        block: np.ndarray, classes: np.ndarray, *draws: np.ndarray
    ) -> list[np.ndarray]:
        sums = []
        for feature_map, (*group,) in groupby(fits, attrgetter("problem.feature_map")):
            sums += stats_fn(feature_map, group, block, _signs(group, classes), *draws)
        return sums

    if not fits:
        return []
    totals = aggregate_fn(compute_block_sums)
    return list(zip(fits, batched(totals, len(totals) // len(fits))))


def _signs(fits: list[_FitState], classes: np.ndarray) -> np.ndarray:
    return np.array(
        [
            (classes == state.problem.high).astype(float)
            - (classes == state.problem.low)
            for state in fits
        ]
    )


def _compute_derivatives(
    feature_map: FeatureMap,
    fits: list[_FitState],
    points: np.ndarray,
    signs: np.ndarray,
) -> list[np.ndarray]:
    features = feature_map.features(points)
    return [
        stat
        for state, fit_signs in zip(fits, signs)
        for stat in state.derivatives(features, fit_signs)
    ]


def _compute_slopes(
    feature_map: FeatureMap,
    fits: list[_FitState],
    points: np.ndarray,
    signs: np.ndarray,
) -> list[np.ndarray]:
    terms = feature_map.terms(points)
    scores = (
        state.line[0] + terms @ feature_map.term_weights(state.line[1:])
        for state in fits
    )
    return list(map(_FitState.slopes, fits, scores, signs))


def _chunk_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _CHUNK_ROWS) for start in range(0, n_rows, _CHUNK_ROWS)
    )


def _estimated_derivatives(
    share: float,
    feature_map: FeatureMap,
    fits: list[_FitState],
    points: np.ndarray,
    signs: np.ndarray,
    draws: np.ndarray,
) -> list[np.ndarray]:
    """Compute exact losses and gradients from the terms, and estimate the Hessians from a sample.

    Only the sampled fraction ``share`` of the rows is transformed into features.
    """
    models = np.array([state.model for state in fits])
    radii = np.array([[state.radius] for state in fits])
    weights = feature_map.term_weights(models[:, 1:].T).T
    scales = np.array(
        [1 / (1 + state.problem.cost * state.term_curvature) for state in fits]
    )
    violations = np.empty_like(signs)
    leverages = np.empty_like(signs)
    term_sums = np.zeros(weights.shape)
    for chunk in _chunk_slices(len(points)):
        terms = feature_map.terms(points[chunk])
        violations[:, chunk] = 1 - signs[:, chunk] * (models[:, :1] + weights @ terms.T)
        term_sums += (
            signs[:, chunk] * smoothed_hinge_slope(violations[:, chunk], radii)
        ) @ terms
        leverages[:, chunk] = scales @ np.square(terms, out=terms).T
    sums = []
    for fit_idx, state in enumerate(fits):
        row_idx = np.flatnonzero(signs[fit_idx])
        violation = violations[fit_idx, row_idx]
        hinge_slope = smoothed_hinge_slope(violation, state.radius)
        hinge_loss = np.maximum(violation, 0).sum()
        gradient = -np.append(
            signs[fit_idx, row_idx] @ hinge_slope,
            feature_map.of_terms(term_sums[fit_idx]),
        )
        # Sample rows by their contribution to the curvature of the terms and the intercept, so outliers are retained.
        curvature = smoothed_hinge_curvature(violation, state.curvature_radius)
        importances = (
            curvature * leverages[fit_idx, row_idx],
            leverages[fit_idx, row_idx],
            curvature,
        )
        probs = np.max(
            [
                _sampling_probabilities(
                    importance, share * len(row_idx) / len(importances)
                )
                for importance in importances
            ],
            axis=0,
        )
        sample_idx = np.flatnonzero(draws[row_idx] < probs)
        terms = feature_map.terms(points[row_idx[sample_idx]])
        curvature = curvature[sample_idx] / probs[sample_idx]
        features = np.vstack([np.ones(len(sample_idx)), feature_map.of_terms(terms).T])
        losses = np.array([hinge_loss, hinge_loss - hinge_slope @ violation])
        sums += [
            losses,
            gradient,
            *state.curvatures(features, curvature),
            curvature @ np.square(terms, out=terms),
        ]
    return sums


def _sampling_probabilities(importance: np.ndarray, sample_size: float) -> np.ndarray:
    """Return probabilities proportional to ``importance``, capped at 1 with the excess redistributed to other rows."""
    if not len(importance):
        return importance
    descending = np.sort(importance)[::-1]
    suffix_sums = descending[::-1].cumsum()[::-1]
    return np.minimum(
        importance
        * np.max((sample_size - np.arange(len(importance))) / (suffix_sums + 1e-100)),
        1,
    )


def _compute_slopes_in_chunks(
    feature_map: FeatureMap,
    fits: list[_FitState],
    points: np.ndarray,
    signs: np.ndarray,
    _draws: np.ndarray,
) -> list[np.ndarray]:
    lines = np.hstack([state.line for state in fits])
    weights = feature_map.term_weights(lines[1:])
    sums = np.zeros((len(fits), len(_STEP_LENGTHS)))
    for chunk in _chunk_slices(len(points)):
        scores = lines[0] + feature_map.terms(points[chunk]) @ weights
        sums += list(
            map(_FitState.slopes, fits, np.hsplit(scores, len(fits)), signs[:, chunk])
        )
    return list(sums)


def _aggregate_and_sample(
    probes: Mapping[_FitState, np.ndarray],
    points: np.ndarray,
    classes: np.ndarray,
    draws: np.ndarray,
) -> tuple[list[np.ndarray], tuple[np.ndarray, ...]]:
    """Return each fit's exact losses and gradient, and the sampled points with a sample weight column appended per fit."""
    sums, sample_weights = [], []
    for feature_map, (*fits,) in groupby(probes, attrgetter("problem.feature_map")):
        signs = _signs(fits, classes)
        radii = np.array([[state.radius] for state in fits])
        columns = np.column_stack(
            [*(state.model for state in fits), *(probes[state] for state in fits)]
        )
        weights = feature_map.term_weights(columns[1:]).T
        scores = np.empty((len(weights), len(points)))
        hinge_slopes = np.empty_like(signs)
        term_sums = np.zeros((len(fits), weights.shape[1]))
        for chunk in _chunk_slices(len(points)):
            terms = feature_map.terms(points[chunk])
            scores[:, chunk] = columns[:1].T + weights @ terms.T
            hinge_slopes[:, chunk] = smoothed_hinge_slope(
                1 - signs[:, chunk] * scores[: len(fits), chunk], radii
            )
            term_sums += (signs[:, chunk] * hinge_slopes[:, chunk]) @ terms
        violations = abs(signs) - signs * scores[: len(fits)]
        leverages = (
            np.square(scores[len(fits) :])
            .reshape(len(fits), _N_PROBES, len(points))
            .sum(axis=1)
        )
        probs = abs(signs) * np.minimum(
            leverages / np.sqrt(violations**2 + radii**2), 1
        )
        sample_weights.extend(
            np.divide(1, probs, out=np.zeros_like(probs), where=1 - draws <= probs)
        )
        for fit_signs, violation, hinge_slope, fit_term_sums in zip(
            signs, violations, hinge_slopes, term_sums
        ):
            hinge_loss = np.maximum(violation, 0).sum()
            gradient = -np.append(
                fit_signs @ hinge_slope, feature_map.of_terms(fit_term_sums)
            )
            sums += [
                np.array([hinge_loss, hinge_loss - hinge_slope @ violation]),
                gradient,
            ]
    sample_idx = np.flatnonzero(np.any(sample_weights, axis=0))
    return sums, (
        np.hstack([points[sample_idx], np.transpose(sample_weights)[sample_idx]]),
        classes[sample_idx],
        draws[sample_idx],
    )


def _anchored_derivatives(
    feature_map: FeatureMap, fits: list[_FitState], drawn: np.ndarray, signs: np.ndarray
) -> list[np.ndarray]:
    """Estimate each fit's Hessian, and its loss and gradient corrections relative to the hinge slopes at its anchor."""
    sums = []
    for state, all_signs in zip(fits, signs):
        points, fit_signs, sample_weights = state.anchor.own_rows(drawn, all_signs)
        rows = np.vstack([np.ones(len(points)), feature_map.features(points).T])
        violation, anchor_violation = 1 - fit_signs * (
            np.array([state.model, state.anchor.model]) @ rows
        )
        hinge_slope = smoothed_hinge_slope(violation, state.radius)
        anchor_slope = smoothed_hinge_slope(anchor_violation, state.anchor.radius)
        losses = (
            np.maximum(violation, 0) - np.array([anchor_slope, hinge_slope]) * violation
        ) @ sample_weights
        gradient = rows @ (sample_weights * fit_signs * (anchor_slope - hinge_slope))
        sums += [
            losses,
            gradient,
            *state.curvatures(
                rows,
                sample_weights
                * smoothed_hinge_curvature(violation, state.curvature_radius),
            ),
        ]
    return sums


def _anchored_slopes(
    feature_map: FeatureMap, fits: list[_FitState], drawn: np.ndarray, signs: np.ndarray
) -> list[np.ndarray]:
    sums = []
    for state, all_signs in zip(fits, signs):
        points, fit_signs, sample_weights = state.anchor.own_rows(drawn, all_signs)
        models = np.column_stack([state.line, state.anchor.model])
        scores = models[0] + feature_map.terms(points) @ feature_map.term_weights(
            models[1:]
        )
        margin, margin_delta, anchor_margin = fit_signs * scores.T
        hinge_slopes = smoothed_hinge_slope(
            1 - margin - _STEP_LENGTHS[:, None] * margin_delta, state.radius
        )
        sums.append(
            (
                smoothed_hinge_slope(1 - anchor_margin, state.anchor.radius)
                - hinge_slopes
            )
            @ (sample_weights * margin_delta)
        )
    return sums


@dataclass(frozen=True)
class _Anchor:
    """Snapshot of the full-data losses and gradient at one model and radius, for the fit at index ``place``."""

    model: np.ndarray
    radius: float
    losses: np.ndarray
    gradient: np.ndarray
    n_inputs: int
    place: int

    def own_rows(self, drawn: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the points sampled for this fit, with their signs and inverse-probability weights."""
        sample_weights = drawn[:, self.n_inputs + self.place]
        row_idx = np.flatnonzero(sample_weights)
        return drawn[row_idx, : self.n_inputs], signs[row_idx], sample_weights[row_idx]

    def completed(
        self, model: np.ndarray, losses: np.ndarray, gradient: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the full-data losses and gradient from the sampled corrections. Exact at the anchor itself."""
        if model is self.model:
            return self.losses, self.gradient
        linearized_loss = (
            self.losses[0] - self.losses[1] + self.gradient @ (model - self.model)
        )
        return losses + [linearized_loss, 0], gradient + self.gradient


class _FitState:
    """Optimiser state for one problem. ``model`` holds the intercept followed by the feature weights.

    ``derivatives`` and ``slopes`` run on executors, where rows of other classes have sign 0.
    """

    def __init__(self, problem: BinaryProblem, n_inputs: int):
        self.problem = problem
        n_params = 1 + problem.feature_map.features(np.empty((0, n_inputs))).shape[1]
        self.model = np.zeros(n_params)
        self.direction = np.zeros(n_params)
        self.penalty = np.append(0, np.ones(n_params - 1))
        self.coupled = np.arange(
            n_params if n_params <= _MAX_EXACT_HESSIAN_FEATURES + 1 else 1
        )
        # The step after a radius decay uses the previous radius for the Hessian, which tracks the solution path better.
        self.radius = self.curvature_radius = _INITIAL_RADIUS
        self.objective = self.rounding_error = self.expected_gain = np.inf
        self.is_newton_step = False
        self.term_curvature = problem.feature_map.term_weights(np.zeros(n_params - 1))
        self.anchor: _Anchor | None = None
        self.system: tuple[np.ndarray, ...] | None = None

    def __getstate__(self) -> dict:
        """Exclude the last step's Hessian from pickling, since executors do not need it."""
        return vars(self) | {"system": None}

    @property
    def line(self) -> np.ndarray:
        return np.column_stack([self.model, self.direction])

    def weigh_rows(self, factor: float) -> None:
        """Multiply each row's weight by ``factor`` to continue on ``1 / factor`` times as many rows."""
        self.problem = replace(self.problem, cost=self.problem.cost * factor)
        self.term_curvature = self.term_curvature / factor

    def probes(self, seed: int) -> np.ndarray:
        """Return random probe vectors. A row's squared projections sum to about its leverage per unit of curvature."""
        hessian_diag, coupled, hessian = self.system
        scales = np.sqrt(hessian_diag)
        eigvals, eigvecs = np.linalg.eigh(
            hessian / np.outer(scales[coupled], scales[coupled])
        )
        probes = np.random.default_rng(seed).normal(size=(len(scales), _N_PROBES))
        probes[coupled] = (
            eigvecs
            / np.sqrt(np.maximum(eigvals, _RIDGE))
            @ (eigvecs.T @ probes[coupled])
        )
        return probes / scales[:, None] * np.sqrt(self.problem.cost / _N_PROBES)

    def derivatives(self, features: np.ndarray, signs: np.ndarray) -> list[np.ndarray]:
        row_idx = np.flatnonzero(signs)
        rows = np.vstack([np.ones(len(row_idx)), features.T.take(row_idx, axis=1)])
        violation = 1 - signs[row_idx] * (self.model @ rows)
        hinge_slope = smoothed_hinge_slope(violation, self.radius)
        hinge_loss = np.maximum(violation, 0).sum()
        gradient = -rows @ (signs[row_idx] * hinge_slope)
        curvatures = self.curvatures(
            rows, smoothed_hinge_curvature(violation, self.curvature_radius)
        )
        return [
            np.array([hinge_loss, hinge_loss - hinge_slope @ violation]),
            gradient,
            *curvatures,
        ]

    def curvatures(
        self, rows: np.ndarray, row_curvatures: np.ndarray
    ) -> list[np.ndarray]:
        """Return the Hessian diagonal and the dense block for the coupled features. Modifies ``rows`` in place."""
        rows *= np.sqrt(row_curvatures)
        coupled = rows if len(self.coupled) == len(rows) else rows[self.coupled]
        return [np.vecdot(rows, rows), coupled @ coupled.T]

    def aim(
        self,
        losses: np.ndarray,
        gradient: np.ndarray,
        loss_hessian_diag: np.ndarray,
        loss_hessian: np.ndarray,
        term_curvature: np.ndarray | None = None,
    ) -> None:
        if term_curvature is not None:
            self.term_curvature = term_curvature
        if self.anchor:
            losses, gradient = self.anchor.completed(self.model, losses, gradient)
        cost, coupled = self.problem.cost, self.coupled
        self.objective = cost * losses[0] + self.penalty @ self.model**2 / 2
        self.rounding_error = cost * losses[1]
        gradient = cost * gradient + self.penalty * self.model
        hessian = cost * loss_hessian
        hessian_diag = cost * loss_hessian_diag * (1 + _RIDGE) + self.penalty
        np.fill_diagonal(hessian, hessian_diag[coupled])
        self.system = hessian_diag, coupled, hessian
        self.direction = -gradient / hessian_diag
        self.direction[coupled] = -np.linalg.solve(hessian, gradient[coupled])
        self.expected_gain = -gradient @ self.direction
        self.coupled = np.union1d(
            coupled, np.flatnonzero(cost * loss_hessian_diag > _WEAK_CURVATURE)
        )
        self.is_newton_step = (
            self.radius == self.curvature_radius
            and len(coupled) > len(self.coupled) // 2
        )

    def is_within(self, tolerance: float) -> bool:
        return (
            self.is_newton_step
            and self.rounding_error + self.expected_gain <= tolerance * self.objective
        )

    def slopes(self, scores: np.ndarray, signs: np.ndarray) -> np.ndarray:
        """Return the loss's directional derivative at each step size, given row scores for both columns of ``line``."""
        margin, margin_delta = (signs[:, None] * scores)[signs != 0].T
        return (
            -smoothed_hinge_slope(
                1 - margin - _STEP_LENGTHS[:, None] * margin_delta, self.radius
            )
            @ margin_delta
        )

    def advance(self, loss_slopes: np.ndarray, tolerance: float) -> None:
        if self.anchor:
            loss_slopes = loss_slopes + self.anchor.gradient @ self.direction
        penalized_direction = self.penalty * self.direction
        slopes = (
            self.problem.cost * loss_slopes
            + penalized_direction @ self.model
            + _STEP_LENGTHS * (penalized_direction @ self.direction)
        )
        step_size = np.interp(
            0, np.append(-self.expected_gain, slopes), np.append(0, _STEP_LENGTHS)
        )
        self.model = self.model + step_size * self.direction
        self.curvature_radius = self.radius
        can_decay_radius = self.is_newton_step or self.radius < _INITIAL_RADIUS
        if can_decay_radius and self.rounding_error > max(
            self.expected_gain, tolerance * self.objective / 2
        ):
            self.radius *= _RADIUS_DECAY

    def solution(self) -> Solution:
        weights = self.problem.feature_map.term_weights(self.model[1:])
        return Solution(float(self.model[0]), weights, float(self.objective))
