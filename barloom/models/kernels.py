"""Kernel parameters and the Nystroem feature map (Williams and Seeger, 2001) used to linearize kernel models."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

DEFAULT_DEGREE = 3

# Drop a landmark as redundant when its residual is at most this fraction of its own kernel value.
_RANK_TOLERANCE = 1e-9

# Clamp similarities at exp(-30) so that their products do not become slow subnormal numbers.
MIN_EXPONENT = -30.0

# Sized so that a batch of similarities stays in the CPU cache until it is used.
_SIMILARITIES_PER_BATCH = 1 << 16

# In float32, an exponent is rounded three times, each error amplified up to 30x, and its term is rounded a few more.
_ROUNDING_ERRORS_PER_TERM = 128
_ROUNDING_ERRORS_PER_FACTOR = 10
# Beyond this many multiplications, computing an exponential is just as cheap.
_MAX_STEPS = 5
# Smaller weights would produce subnormal float32 terms, so they only contribute to the error bound.
_MIN_WEIGHT = 1e-20


@dataclass(frozen=True)
class Kernel:
    """An RBF kernel, exp(-gamma * squared distance), if ``gamma`` is set; otherwise (dot product) ** ``degree``."""

    gamma: float | None = None
    degree: int = 1

    def similarities(self, points: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between points and landmarks.

        For polynomial kernels, landmarks are normalized to unit length because only their directions matter.
        """
        if self.gamma is None:
            products = points @ _normalize_rows(landmarks).T
            powers = products ** min(self.degree, 2)
            for _ in range(2, self.degree):
                powers *= products
            return powers
        exponents = squared_distances(points, landmarks, times=-self.gamma)
        return np.exp(np.clip(exponents, MIN_EXPONENT, 0, out=exponents), out=exponents)

    def combined(
        self, points: np.ndarray, landmarks: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Multiply the kernel matrix by ``weights`` (one row per landmark), in batches to limit memory use."""
        result = np.empty((len(points), weights.shape[1]))
        batch_size = max(
            _SIMILARITIES_PER_BATCH // max(len(landmarks), 1), 2 * weights.shape[1], 1
        )
        for start in range(0, len(points), batch_size):
            result[start : start + batch_size] = (
                self.similarities(points[start : start + batch_size], landmarks)
                @ weights
            )
        return result

    def whitening(
        self, landmarks: np.ndarray, rank: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of non-redundant landmarks and the matrix that maps their similarities to features.

        Dot products of these features reproduce the kernel within the landmarks' top ``rank`` principal
        directions.
        """
        gram = self.similarities(
            _normalize_rows(landmarks) if self.gamma is None else landmarks, landmarks
        )
        pivots, factor = _cholesky_with_pivot_fallback(gram)
        whitening = np.linalg.inv(factor).T
        if len(pivots) <= rank:
            return pivots, whitening
        features = gram[:, pivots] @ whitening
        return (
            pivots,
            whitening @ np.linalg.eigh(features.T @ features).eigenvectors[:, -rank:],
        )


@dataclass(frozen=True)
class SvcParams:
    """Support-vector classifier hyperparameters: the kernel ('rbf', 'linear' or 'poly') and the cost ``c``.

    'poly' is (gamma * dot product) ** degree, with no constant term.
    """

    kernel: str
    c: float
    gamma: float | None = None
    degree: int | None = None

    def __post_init__(self):
        if self.kernel not in ("rbf", "linear", "poly"):
            raise ValueError(f"unknown kernel {self.kernel!r}")
        if self.c <= 0 or (self.kernel != "linear" and not (self.gamma or 0) > 0):
            raise ValueError(f"c and gamma must be positive: {self}")

    def reduced(self) -> tuple[Kernel, float]:
        """Return an equivalent kernel and cost. A polynomial kernel's scale factor is absorbed into the cost."""
        if self.kernel == "rbf":
            return Kernel(gamma=self.gamma), self.c
        if self.kernel == "linear":
            return Kernel(), self.c
        degree = DEFAULT_DEGREE if self.degree is None else self.degree
        return Kernel(degree=degree), self.c * self.gamma**degree


@dataclass(frozen=True)
class KernelApproximation:
    """Nystroem settings: the number of landmark rows and the maximum number of output features (``rank``)."""

    landmarks: int = 256
    rank: int = 64


def squared_distances(
    points: np.ndarray, landmarks: np.ndarray, times: float = 1
) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between points and landmarks, scaled by ``times``."""
    left = np.column_stack([points, (points**2).sum(axis=1), np.ones(len(points))])
    right = np.column_stack(
        [-2 * landmarks, np.ones(len(landmarks)), (landmarks**2).sum(axis=1)]
    )
    return left @ (times * right).T


def approximate_rbf_scores(
    points: np.ndarray, landmarks: np.ndarray, weights: Mapping[Kernel, np.ndarray]
) -> dict[Kernel, tuple[np.ndarray, np.ndarray]]:
    """Return float32 scores (weights @ similarities) and their error bounds for each RBF kernel.

    A kernel's similarities equal those of the next lower gamma times those of the gamma difference. Evenly spaced
    gammas differ by a few equal steps, so most kernels need only multiplications instead of a new exponential.
    """
    kernels = sorted(weights, key=lambda kernel: kernel.gamma)
    rates = _decay_rates(np.diff([0.0, *(kernel.gamma for kernel in kernels)]))
    batch_size = max(_SIMILARITIES_PER_BATCH // 2 // max(len(landmarks), 1), 1)
    min_log2 = MIN_EXPONENT / math.log(2)
    coefs = {}
    sums = {
        kernel: np.empty((len(weights[kernel]) + 1, len(points)), np.float32)
        for kernel in kernels
    }
    with np.errstate(over="ignore", invalid="ignore"):
        for kernel, kernel_weights in weights.items():
            max_abs = abs(kernel_weights).max(axis=0, initial=_MIN_WEIGHT)
            coefs[kernel] = np.vstack(
                [kernel_weights * (abs(kernel_weights) > _MIN_WEIGHT), max_abs]
            ).astype(np.float32)
        for start in range(0, len(points), batch_size) if kernels else ():
            distances = squared_distances(
                landmarks, points[start : start + batch_size]
            ).astype(np.float32)
            similarities, floor, factors = (
                np.ones_like(distances),
                np.full_like(distances, 2**min_log2),
                {},
            )
            for kernel, kernel_rates in zip(kernels, rates):
                for rate in kernel_rates:
                    if rate not in factors:
                        exponents = distances * rate
                        factors[rate] = np.exp2(
                            np.clip(exponents, min_log2, 0, out=exponents),
                            out=exponents,
                        )
                    similarities *= factors[rate]
                    np.maximum(similarities, floor, out=similarities)
                sums[kernel][:, start : start + batch_size] = (
                    coefs[kernel] @ similarities
                )
    n_roundings = (
        len(landmarks)
        + _ROUNDING_ERRORS_PER_TERM
        + _ROUNDING_ERRORS_PER_FACTOR * (np.cumsum([*map(len, rates)]) - 1)
    )
    return {
        kernel: (sums[kernel][:-1], count * (sums[kernel][-1] * 2.0**-24 + _MIN_WEIGHT))
        for kernel, count in zip(kernels, n_roundings)
    }


def _decay_rates(gamma_deltas: np.ndarray) -> list[np.ndarray]:
    """Convert each gamma delta to base-2 decay rates: a few steps of the smallest delta if possible, else one step."""
    min_delta = gamma_deltas[1:].min(initial=math.inf)
    rates = []
    for delta in gamma_deltas:
        multiples = (
            n_steps
            for n_steps in range(2, _MAX_STEPS + 1)
            if math.isclose(n_steps * min_delta, delta)
        )
        n_steps = next(multiples, 1)
        rates.append(np.full(n_steps, delta / n_steps / -math.log(2), np.float32))
    return rates


def _normalize_rows(points: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return points / np.where(norms > 0, norms, 1)


def _cholesky_with_pivot_fallback(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a Gram matrix's retained row indices and Cholesky factor, pivoting only if it is rank-deficient."""
    try:
        factor = np.linalg.cholesky(gram)
        if (np.diag(factor) ** 2 > _RANK_TOLERANCE).all():
            return np.arange(len(gram)), factor
    except np.linalg.LinAlgError:
        pass
    residuals = np.diag(gram).copy()
    columns = np.empty_like(gram)
    pivots = []
    while residuals[pivot := int(residuals.argmax())] > _RANK_TOLERANCE:
        previous = columns[: len(pivots)]
        columns[len(pivots)] = column = (
            gram[pivot] - previous[:, pivot] @ previous
        ) / np.sqrt(residuals[pivot])
        residuals -= column**2
        pivots.append(pivot)
    return np.array(pivots, dtype=int), columns[: len(pivots), pivots].T
